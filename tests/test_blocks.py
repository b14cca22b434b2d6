"""Current rows, splits and seeded samples over hand-built rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from contextcast.functions.columns import seeded_digest
from contextcast.operators import blocks as B

T0 = dt.datetime(2025, 1, 1)


def blocks_df(spark, rows):
    cols = ("block_id long, district string, MedInc double, HouseAge double, AveRooms double, "
            "AveBedrms double, Population double, AveOccup double, MedHouseVal double, "
            "observed_at timestamp, ingested_at timestamp")
    return spark.createDataFrame(rows, cols)


def row(bid, val, hours, district="a", inc=3.0, age=20.0):
    return (bid, district, inc, age, 5.0, 1.0, 100.0, 3.0, val, T0, T0 + dt.timedelta(hours=hours))


def test_current_row_latest_then_greatest_label_nulls_last(spark):
    rows = [row(1, 1.0, 1), row(1, 2.0, 5), row(1, 1.5, 3),        # latest wins
            row(2, None, 4), row(2, 2.5, 4), row(2, 1.0, 4),       # tie: greatest non-null
            row(3, None, 2), row(3, None, 2),                       # exact reload
            row(4, 3.0, 1)]
    cur = {r["block_id"]: r["MedHouseVal"] for r in B.current_blocks(blocks_df(spark, rows)).collect()}
    assert cur == {1: 2.0, 2: 2.5, 3: None, 4: 3.0}


def test_split_is_deterministic_and_monotone_in_share(spark):
    df = spark.range(2000).withColumnRenamed("id", "block_id")
    a = {r["block_id"] for r in B.assign_split(df, test_size=0.2).where("split = 'test'").collect()}
    b = {r["block_id"] for r in B.assign_split(df.repartition(7), test_size=0.2).where("split = 'test'").collect()}
    c = {r["block_id"] for r in B.assign_split(df, test_size=0.3).where("split = 'test'").collect()}
    assert a == b
    assert a <= c
    assert 300 < len(a) < 500


def test_grouped_sample_matches_a_plain_window_even_with_one_hot_group(spark):
    # One group holds most rows (the skewed case the two-level top-n serves).
    df = spark.range(5000).select(F.col("id").alias("block_id"),
                                  F.when(F.col("id") % 10 < 7, "hot").otherwise(
                                      F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"))
    got = {(r["g"], r["block_id"]) for r in B.smallest_by_digest(df, n=25, seed=42, by="g", salt_buckets=8).collect()}
    w = Window.partitionBy("g").orderBy("d", "block_id")
    want = {(r["g"], r["block_id"]) for r in
            df.withColumn("d", seeded_digest(42, "context", F.col("block_id")))
            .withColumn("rn", F.row_number().over(w)).where("rn <= 25").collect()}
    assert got == want


def test_sample_takes_all_when_fewer_and_excludes_null_group(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "block_id long, g string")
    got = sorted(r["block_id"] for r in B.smallest_by_digest(df, n=5, by="g").collect())
    assert got == [1, 2]


def test_eval_head_prefixes(spark):
    df = B.assign_split(spark.range(3000).withColumnRenamed("id", "block_id"))
    head100 = [r["block_id"] for r in B.eval_head(df, n=100).orderBy("rank").collect()]
    head5 = [r["block_id"] for r in B.eval_head(df, n=5).orderBy("rank").collect()]
    assert head5 == head100[:5]


def test_tied_copy_with_a_nulled_field_loses_to_the_complete_row(spark):
    complete = row(7, 2.0, 4, inc=3.5, age=30.0)
    nulled = row(7, 2.0, 4, inc=3.5, age=None)
    for order in ([complete, nulled], [nulled, complete]):
        cur = B.current_blocks(blocks_df(spark, order)).collect()
        assert len(cur) == 1 and cur[0]["HouseAge"] == 30.0


def test_few_rows_of_a_large_group_are_sorted(spark):
    df = spark.range(40_000).select(F.col("id").alias("block_id"), F.when(F.col("id") < 30, "small").otherwise("large").alias("_group"))
    ranked = df.withColumn("_digest", F.md5(F.col("block_id").cast("string")))
    left = {r["_group"]: r["count"] for r in B.digest_candidates(ranked, 50).groupBy("_group").count().collect()}
    assert left["small"] == 30 and 50 <= left["large"] < 400
