"""Jobs over the small table set with nulls, repeated rows and repeated keys
give the same rows as their reference SQL."""

import pytest

from contextcast.plans import evaluation, quality, registry, scoring
from helpers import assert_frames_match, duck

CASES = {
    "train_test_split": (evaluation.train_test_split, evaluation.TRAIN_TEST_SPLIT_SQL),
    "kernel_regression_scoring": (evaluation.kernel_regression_scoring, evaluation.KERNEL_REGRESSION_SCORING_SQL),
    "predict_per_task": (evaluation.predict_per_task, evaluation.PREDICT_PER_TASK_SQL),
    "batch_score_all_blocks": (scoring.batch_score_all_blocks, scoring.BATCH_SCORE_ALL_BLOCKS_SQL),
    "row_reconciliation": (scoring.row_reconciliation, scoring.ROW_RECONCILIATION_SQL),
    "stale_prediction_summary": (scoring.stale_prediction_summary, scoring.STALE_PREDICTION_SUMMARY_SQL),
    "curate_labeled_blocks": (quality.curate_labeled_blocks, quality.CURATE_LABELED_BLOCKS_SQL),
    "validation_summary": (quality.validation_summary, quality.VALIDATION_SUMMARY_SQL),
    "stale_context_rows": (registry.stale_context_rows, registry.STALE_CONTEXT_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_reference_sql(spark, odd, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, odd).toPandas(), duck(odd, sql))
