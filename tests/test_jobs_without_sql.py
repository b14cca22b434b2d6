"""Jobs whose result SQL does not state exactly: checked against brute force,
exact round trips, their stated error bounds, or held-out accuracy."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contextcast.plans import approx, evaluation, quality, release, scoring
from contextcast.sources.tables import SchemaMismatch, read_table
from helpers import duck


def within_rank(values, q, reported, n):
    """True when ``reported`` is a group value whose rank is within 0.01 n
    (at least 1) of the exact rank ceil(q n)."""
    values = sorted(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, reported, rel_tol=1e-12, abs_tol=1e-12)]
    return any(abs(r - target) <= slack for r in ranks)


def test_prediction_quantiles_within_rank_error(spark, sf001):
    got = scoring.prediction_quantiles_approx(spark, sf001).collect()
    preds = read_table(spark, sf001, "predictions").where("prediction IS NOT NULL").toPandas()
    for row in got:
        vals = preds[(preds.model == row["model"]) & (preds.version == row["version"])].prediction.tolist()
        assert row["n"] == len(vals)
        assert row["p10"] <= row["p50"] <= row["p90"]
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert within_rank(vals, q, row[name], len(vals)), (row, name)


def test_error_quantiles_within_rank_error(spark, sf001):
    got = evaluation.error_quantiles_approx(spark, sf001).collect()
    df = duck(sf001, evaluation.KERNEL_REGRESSION_SCORING_SQL)
    per = {}
    split = evaluation.split_blocks(spark, sf001, also=["district"]).select(
        "block_id", F.regexp_replace(F.lower(F.trim("district")), " ", "_").alias("district")).toPandas()
    merged = df.merge(split, on="block_id")
    merged["err"] = (merged.prediction - merged.MedHouseVal).abs()
    for d, g in merged.groupby(merged.district.fillna("<null>")):
        per[d] = g.err.tolist()
    for row in got:
        vals = per[row["district"] if row["district"] is not None else "<null>"]
        assert row["n"] == len(vals) and row["p50"] <= row["p90"]
        assert within_rank(vals, 0.5, row["p50"], len(vals))
        assert within_rank(vals, 0.9, row["p90"], len(vals))


def test_request_struct_round_trips(spark, sf001):
    rows = scoring.request_struct_job(spark, sf001).collect()
    cases = {r["case_id"]: r for r in read_table(spark, sf001, "range_cases").collect()}
    for r in rows:
        parsed = json.loads(r["request_json"])
        assert list(parsed) == ["MedInc", "HouseAge", "AveRooms", "AveOccup"]
        for f in parsed:
            assert parsed[f] == cases[r["case_id"]][f] == r["request"][f]


def test_response_json_round_trips_and_keeps_null(spark, sf001):
    out = scoring.response_json(spark, sf001).toPandas()
    preds = read_table(spark, sf001, "predictions").toPandas()
    assert len(out) == len(preds)
    both = out.assign(prediction=preds.prediction.values)
    for resp, p in zip(both.response, both.prediction):
        if p is None or (isinstance(p, float) and math.isnan(p)):
            assert resp is None
        else:
            assert json.loads(resp) == {"forecast": p}


def test_report_lines_follow_range_check(spark, sf001):
    checked = {r["case_id"]: r for r in scoring.range_check(spark, sf001).collect()}
    for r in scoring.report_format(spark, sf001).collect():
        c = checked[r["case_id"]]
        assert r["line"].startswith(f"Case {r['case_id']}: MedInc=")
        assert r["line"].endswith(f"-> {c['status']}")
        if c["prediction"] is not None:
            assert f"prediction={c['prediction']:.3f}" in r["line"] or abs(
                float(r["line"].split("prediction=")[1].split(",")[0]) - c["prediction"]) <= 0.0005 + 1e-12


def test_labeled_scan_refuses_a_mismatched_file(spark, sf0001, scratch):
    df = read_table(spark, sf0001, "housing_blocks").withColumn("MedInc", F.col("MedInc").cast("string"))
    df.write.parquet(f"{scratch}/housing_blocks.parquet")
    with pytest.raises(SchemaMismatch):
        quality.labeled_scan(spark, scratch)
    assert quality.labeled_scan(spark, sf0001).count() == read_table(spark, sf0001, "housing_blocks").count()


def test_signature_check_needs_every_signature_column(spark, sf0001, scratch):
    read_table(spark, sf0001, "housing_blocks").drop("Population").write.parquet(
        f"{scratch}/housing_blocks.parquet")
    read_table(spark, sf0001, "model_versions").write.parquet(f"{scratch}/model_versions.parquet")
    with pytest.raises(quality.MissingColumn):
        quality.signature_check(spark, scratch)


def test_sql_function_is_case_insensitive_and_values_equal_table_rows(spark, sf001):
    out = release.sql_forecast_function(spark, sf001).toPandas()
    assert out.case_id.is_unique
    model = scoring.registry_model(spark, sf001)
    for text in out.forecast.dropna():
        value = json.loads(text)
        assert list(value) == ["forecast"]
        assert model.y.min() - 1e-9 <= value["forecast"] <= model.y.max() + 1e-9
    row = out.dropna().iloc[0]
    lit = spark.sql(
        f"SELECT PREDICT_HOUSE_VALUE({float(row.MedInc)!r}, {float(row.HouseAge)!r}, "
        f"{float(row.AveRooms)!r}, {float(row.AveOccup)!r}) AS f"
    ).collect()[0]["f"]
    assert lit == row.forecast
    assert spark.sql("SELECT predict_house_value(1.0, -1.0, 2.0, 3.0) AS f").collect()[0]["f"] is None
    desc = " ".join(str(r[0]) for r in spark.sql("DESCRIBE FUNCTION EXTENDED predict_house_value").collect())
    assert "MedInc" in desc and "HouseAge" in desc


def test_release_chain_resumes_after_a_stop(spark, sf0001, scratch):
    state = f"{scratch}/chain"
    first = release.run_chain(spark, sf0001, state, release.CHAIN[:2])
    assert [r["step"] for r in first.orderBy("position").collect()] == release.CHAIN[:2]
    done = release.run_chain(spark, sf0001, state)
    steps = [r["step"] for r in done.orderBy("position").collect()]
    assert steps == release.CHAIN
    assert done.count() == len(release.CHAIN)
    # The function serves the version that the chain registered.
    new = int(done.where("position = 1").first()["detail"].split(" v")[1].split()[0])
    exported = read_table(spark, sf0001, "model_versions").where("model = 'house_value_icl'").collect()
    assert new == max(int(r["version"]) for r in exported) + 1
    assert f"version {new}," in release.describe_function(spark, release.FUNCTION)


def test_nearest_rows_scoring_is_close_to_the_full_context(spark, sf001):
    full = scoring.batch_score_all_blocks(spark, sf001).select("block_id", F.col("prediction").alias("full"))
    out = approx.nearest_context_scoring_approx(spark, sf001).join(full, "block_id").toPandas().dropna()
    diff = (out.prediction - out.full).abs()
    assert len(out) > 1000 and diff.mean() < 0.05


def test_scoring_report_has_the_three_settings(spark, sf0001):
    rows = approx.scoring_throughput_benchmark(spark, sf0001).collect()
    assert [(r["n_context"], r["n_estimators"]) for r in rows][0][1] == 2
    assert all(r["rows_per_sec"] > 0 and r["r2"] is not None for r in rows)


def test_batch_model_udf_equals_kernel_scoring(spark, sf0001):
    a = {r["block_id"]: r["prediction"] for r in scoring.batch_model_udf(spark, sf0001).collect()}
    b = {r["block_id"]: r["prediction"] for r in scoring.batch_score_all_blocks(spark, sf0001).collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-12 for k in a)


def test_predictor_beats_a_constant_guess_on_held_out_blocks(spark, sf001):
    row = evaluation.holdout_metrics_full_split(spark, sf001).collect()[0]
    assert row["r2"] >= 0.35
    band = evaluation.value_band_accuracy(spark, sf001).collect()[0]
    assert band["accuracy"] >= band["majority_share"] + 0.02
    lift = evaluation.per_task_lift(spark, sf001).collect()[0]
    assert lift["lift"] >= 0.05


def test_smoke_checks_write_rows_then_fail_without_a_registered_model(spark, sf0001, scratch):
    from contextcast.sources.store import SnapshotTable

    tables = f"{scratch}/t"
    for name in ["version_contexts", "range_cases"]:
        read_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    read_table(spark, sf0001, "model_versions").where("model != 'house_value_icl'").write.parquet(
        f"{tables}/model_versions.parquet")
    out = SnapshotTable(spark, f"{scratch}/checks", release.CHECK_SCHEMA)
    with pytest.raises(release.CheckFailed):
        release.smoke_checks(spark, tables, out)
    rows = {(r["check"], r["status"]) for r in out.read().where("case_id IS NULL").collect()}
    assert ("model_registered", "FAIL") in rows
    assert out.read().where("check = 'prediction_range' AND status = 'WARN'").count() == \
        read_table(spark, sf0001, "range_cases").count()
