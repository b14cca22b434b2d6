"""Hand-built edge cases: constant labels, bounds, reordered columns, small contexts."""

import pytest
from pyspark.sql import functions as F

from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.metrics import regression_metrics
from contextcast.plans.quality import MissingColumn, project_features
from contextcast.plans.scoring import range_status


def test_r2_is_null_for_constant_labels_and_negative_for_bad_predictions(spark):
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "MedHouseVal double, prediction double")
    row = regression_metrics(const).collect()[0]
    assert row["n"] == 2 and row["r2"] is None and row["rmse"] == pytest.approx(1.0)
    off = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "MedHouseVal double, prediction double")
    assert regression_metrics(off).collect()[0]["r2"] < -49


def test_range_status_bounds_are_inclusive_and_never_repaired(spark):
    rows = [(1, 2.0, 2.0, 3.0), (2, 3.0, 2.0, 3.0), (3, 2.5, 3.0, 2.0), (4, 2.5, 2.0, None),
            (5, None, 1.0, 4.0), (6, 3.0000001, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "id int, prediction double, lo double, hi double")
    got = {r["id"]: r["s"] for r in df.select("id", range_status("prediction", "lo", "hi").alias("s")).collect()}
    assert got == {1: "OK", 2: "OK", 3: "WARN", 4: "WARN", 5: "WARN", 6: "WARN"}


def test_projection_matches_names_in_any_case_and_order(spark):
    df = spark.createDataFrame([(1.0, "x", 7, 2.0, 3.0, 4.0, 5.0)],
                               "aveoccup double, district string, BLOCK_ID long, medinc double, "
                               "HOUSEAGE double, averooms double, medhouseval double")
    out = project_features(df, "block_id", ["MedInc", "HouseAge", "AveRooms", "AveOccup"], "MedHouseVal")
    assert out.columns == ["block_id", "MedInc", "HouseAge", "AveRooms", "AveOccup", "MedHouseVal"]
    assert tuple(out.collect()[0]) == (7, 2.0, 3.0, 4.0, 1.0, 5.0)
    with pytest.raises(MissingColumn):
        project_features(df.drop("averooms"), "block_id", ["MedInc", "AveRooms"])


def test_context_smaller_than_n_uses_all_and_empty_context_fails(spark):
    rows = [(i, "train", float(i), 1.0 + i) for i in range(5)] + [(9, "test", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "block_id long, split string, a double, y double")
    sample = B.context_sample(df, n=100)
    assert sample.count() == 5
    model = K.fit(sample, ["a"], "y")
    assert model.n == 5
    with pytest.raises(K.ContextError):
        K.fit(sample.where(F.lit(False)), ["a"], "y")


def test_invalid_context_rows_are_left_out(spark):
    rows = [(1, 1.0, 1.0), (2, None, 2.0), (3, float("nan"), 3.0), (4, -1.0, 4.0), (5, 2.0, None)]
    ctx = spark.createDataFrame(rows, "block_id long, a double, y double")
    assert K.fit(ctx, ["a"], "y").n == 1


def test_utc_days_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from contextcast.plans import quality

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, quality.label_latency_report(spark, sf0001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(map(tuple, quality.label_latency_report(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo
