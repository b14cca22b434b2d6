"""Each job with a reference SQL statement gives the same rows as DuckDB
running that statement over the same tables."""

import pytest

from contextcast.plans import evaluation, imputation, quality, registry, scoring
from helpers import assert_frames_match, duck

CASES = {
    "train_test_split": (evaluation.train_test_split, evaluation.TRAIN_TEST_SPLIT_SQL, ["block_id"]),
    "context_sample": (evaluation.context_sample, evaluation.CONTEXT_SAMPLE_SQL, ["block_id"]),
    "eval_head": (evaluation.eval_head, evaluation.EVAL_HEAD_SQL, ["rank"]),
    "context_fit": (evaluation.context_fit, evaluation.CONTEXT_FIT_SQL, ["pos"]),
    "kernel_regression_scoring": (evaluation.kernel_regression_scoring,
                                  evaluation.KERNEL_REGRESSION_SCORING_SQL, ["block_id"]),
    "holdout_metrics_full_split": (evaluation.holdout_metrics_full_split,
                                   evaluation.HOLDOUT_METRICS_FULL_SPLIT_SQL, None),
    "metrics_by_district": (evaluation.metrics_by_district, evaluation.METRICS_BY_DISTRICT_SQL, ["district"]),
    "sampled_holdout_metrics": (evaluation.sampled_holdout_metrics,
                                evaluation.SAMPLED_HOLDOUT_METRICS_SQL, None),
    "context_size_sweep": (evaluation.context_size_sweep, evaluation.CONTEXT_SIZE_SWEEP_SQL, ["n"]),
    "k_fold_evaluation": (evaluation.k_fold_evaluation, evaluation.K_FOLD_EVALUATION_SQL, ["fold"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql, keys = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert_frames_match(got, want, keys=keys)


MORE = {
    "batch_score_all_blocks": (scoring.batch_score_all_blocks, scoring.BATCH_SCORE_ALL_BLOCKS_SQL, ["block_id"]),
    "range_check": (scoring.range_check, scoring.RANGE_CHECK_SQL, ["case_id"]),
    "nearest_context_rows": (scoring.nearest_context_rows, scoring.NEAREST_CONTEXT_ROWS_SQL, ["case_id", "rank"]),
    "align_predictions": (scoring.align_predictions, scoring.ALIGN_PREDICTIONS_SQL, ["block_id", "version"]),
    "rmse": (scoring.rmse, scoring.RMSE_SQL, ["model", "version"]),
    "r2": (scoring.r2, scoring.R2_SQL, ["model", "version"]),
    "fill_missing_features": (imputation.fill_missing_features, imputation.FILL_MISSING_FEATURES_SQL, ["block_id"]),
    "rescore_stale": (scoring.rescore_stale, scoring.RESCORE_STALE_SQL, ["block_id"]),
    "row_reconciliation": (scoring.row_reconciliation, scoring.ROW_RECONCILIATION_SQL, None),
    "stale_prediction_summary": (scoring.stale_prediction_summary, scoring.STALE_PREDICTION_SUMMARY_SQL, ["model"]),
    "rollback_version_diff": (scoring.rollback_version_diff, scoring.ROLLBACK_VERSION_DIFF_SQL, ["block_id"]),
    "compact_predictions": (scoring.compact_predictions, scoring.COMPACT_PREDICTIONS_SQL, ["block_id", "model"]),
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_scoring_job_matches_reference_sql(spark, sf001, name):
    job, sql, keys = MORE[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert_frames_match(got, want, keys=keys)


REGISTRY_AND_QUALITY = {
    "latest_version": (registry.latest_version, registry.LATEST_VERSION_SQL, ["model"]),
    "registry_status_audit": (registry.registry_status_audit, registry.REGISTRY_STATUS_AUDIT_SQL, ["model", "version"]),
    "version_signature_features": (registry.version_signature_features,
                                   registry.VERSION_SIGNATURE_FEATURES_SQL, ["model", "version"]),
    "stale_context_rows": (registry.stale_context_rows, registry.STALE_CONTEXT_ROWS_SQL,
                           ["model", "version", "block_id"]),
    "model_load": (registry.model_load, registry.MODEL_LOAD_SQL, ["block_id"]),
    "model_save": (registry.model_save, registry.MODEL_SAVE_SQL, ["block_id"]),
    "district_contexts": (registry.district_contexts, registry.DISTRICT_CONTEXTS_SQL, ["task", "block_id"]),
    "evaluate_and_register_model": (registry.evaluate_and_register_model,
                                    registry.EVALUATE_AND_REGISTER_MODEL_SQL, None),
    "labeled_scan": (quality.labeled_scan, quality.LABELED_SCAN_SQL, None),
    "feature_projection": (quality.feature_projection, quality.FEATURE_PROJECTION_SQL, None),
    "signature_check": (quality.signature_check, quality.SIGNATURE_CHECK_SQL, None),
    "curate_labeled_blocks": (quality.curate_labeled_blocks, quality.CURATE_LABELED_BLOCKS_SQL, ["block_id"]),
    "validation_summary": (quality.validation_summary, quality.VALIDATION_SUMMARY_SQL, ["district", "reason"]),
    "label_latency_report": (quality.label_latency_report, quality.LABEL_LATENCY_REPORT_SQL, ["day"]),
}


@pytest.mark.parametrize("name", sorted(REGISTRY_AND_QUALITY))
def test_registry_and_quality_jobs_match_reference_sql(spark, sf001, name):
    job, sql, keys = REGISTRY_AND_QUALITY[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert_frames_match(got, want, keys=keys)


EVALUATION_MORE = {
    "predict_ensemble": (evaluation.predict_ensemble, evaluation.PREDICT_ENSEMBLE_SQL, ["block_id"]),
    "ensemble_size_sweep": (evaluation.ensemble_size_sweep, evaluation.ENSEMBLE_SIZE_SWEEP_SQL, ["n_estimators"]),
    "predict_classification": (evaluation.predict_classification, evaluation.PREDICT_CLASSIFICATION_SQL, ["block_id"]),
    "value_band_accuracy": (evaluation.value_band_accuracy, evaluation.VALUE_BAND_ACCURACY_SQL, None),
    "predict_per_task": (evaluation.predict_per_task, evaluation.PREDICT_PER_TASK_SQL, ["block_id"]),
    "per_task_lift": (evaluation.per_task_lift, evaluation.PER_TASK_LIFT_SQL, None),
    "bandwidth_selection": (evaluation.bandwidth_selection, evaluation.BANDWIDTH_SELECTION_SQL, ["h"]),
    "split_seed_stability": (evaluation.split_seed_stability, evaluation.SPLIT_SEED_STABILITY_SQL, ["seed"]),
}


@pytest.mark.parametrize("name", sorted(EVALUATION_MORE))
def test_more_evaluation_jobs_match_reference_sql(spark, sf001, name):
    job, sql, keys = EVALUATION_MORE[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001, sql)
    assert_frames_match(got, want, keys=keys)


def test_smoke_checks_match_reference_sql(spark, sf001):
    from contextcast.plans import release

    got = release.end_to_end_smoke_checks(spark, sf001).toPandas()
    want = duck(sf001, release.END_TO_END_SMOKE_CHECKS_SQL)
    assert_frames_match(got, want, keys=["check", "case_id"])


@pytest.mark.parametrize("name,keys", [("prediction_calibration", ["bin_lo"]),
                                       ("feature_drift_by_month", ["month", "feature"])])
def test_monitoring_jobs_match_reference_sql(spark, sf001, name, keys):
    from contextcast.plans import monitoring

    got = getattr(monitoring, name)(spark, sf001).toPandas()
    want = duck(sf001, getattr(monitoring, name.upper() + "_SQL"))
    assert_frames_match(got, want, keys=keys)


def test_published_function_matches_reference_sql(spark, sf001):
    from contextcast.plans import release

    got = release.catalog_forecast_function(spark, sf001).toPandas()
    assert_frames_match(got, duck(sf001, release.CATALOG_FORECAST_FUNCTION_SQL), keys=["district"])
    again = spark.newSession().sql("SELECT forecasts.house_value(2.1, 37, 4.4, 3.3) a, forecasts.house_value(-1, 1, 1, 1) b")
    assert again.first()["a"].startswith('{"forecast":') and again.first()["b"] is None
