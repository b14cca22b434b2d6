"""Damaged JSON is refused, literal values keep their type, and saves survive a stop.

The payloads, responses and tool calls are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES
from contextcast.operators import kernel as K
from contextcast.operators.blocks import current_blocks
from contextcast.operators.registry import RegistryError, inferred_signature
from contextcast.plans import evaluation, quality
from contextcast.sources.inline import inline_values
from contextcast.sources.store import ModelStore
from contextcast.sources.tables import SchemaMismatch, read_table


def parsed(spark, texts, parse):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["v"] for r in frame.select("i", parse("t").alias("v")).orderBy("i").collect()]


def test_literal_values_are_doubles(spark):
    frame = inline_values(spark, [(1.25, math.nan), (math.inf, None), (1e-7, -math.inf)], ["a", "b"])
    assert [t for _, t in frame.dtypes] == ["double", "double"]
    rows = [tuple(r) for r in frame.collect()]
    assert rows[0][0] == 1.25 and math.isnan(rows[0][1]) and rows[1:] == [(math.inf, None), (1e-7, -math.inf)]


def context(spark, n, more=()):
    names = [*FEATURES, *more, "MedHouseVal"]
    return spark.range(n).select(F.col("id").alias("block_id"), *[
        (F.col("id") % (7 + i) + 1).cast("double").alias(c) for i, c in enumerate(names)])


def test_a_repeated_save_has_only_its_own_rows(spark, scratch, monkeypatch):
    store, rows = ModelStore(spark, scratch), context(spark, 30)
    signature = inferred_signature(rows, FEATURES)
    with monkeypatch.context() as stop:
        # The save ends after its context rows, before its version row.
        stop.setattr("contextcast.sources.store.VERSION_SCHEMA", "not a schema ,,")
        with pytest.raises(Exception):
            store.save("m", rows, {}, signature)
    assert store.save("m", rows, {}, signature) == 1
    assert store.load("m").count() == store.contexts().count() == 30
    assert '"MedInc"' in store.versions().first()["input_example"]
    with pytest.raises(RegistryError, match="no rows"):
        store.save("m", rows.limit(0), {}, signature)
    assert store.next_version("m") == 2


def test_a_context_needs_train_blocks(spark, sf0001, scratch):
    read_table(spark, sf0001, "housing_blocks").withColumn("MedHouseVal", F.lit(None).cast("double")).write.parquet(
        f"{scratch}/housing_blocks.parquet")
    with pytest.raises(K.ContextError):
        evaluation.context_sample(spark, scratch)


def test_unused_columns_are_not_read(spark, sf0001):
    def scanned(frame):
        plan = frame._jdf.queryExecution().toString()
        return plan[plan.rindex("ReadSchema"):]

    assert "observed_at" not in scanned(evaluation.train_test_split(spark, sf0001))
    blocks = read_table(spark, sf0001, "housing_blocks")
    assert "MedInc" not in scanned(current_blocks(blocks, "block_id", ["MedHouseVal"]))


def test_one_file_without_a_column_fails(spark, sf0001, scratch):
    blocks = read_table(spark, sf0001, "housing_blocks")
    path = f"{scratch}/housing_blocks.parquet"
    read_table(spark, sf0001, "model_versions").write.parquet(f"{scratch}/model_versions.parquet")
    blocks.repartition(3).write.parquet(path)
    assert quality.labeled_scan(spark, scratch).count() == quality.signature_check(spark, scratch).count() == blocks.count()
    blocks.drop("Population").limit(5).write.mode("append").parquet(path)
    for job in (quality.labeled_scan, quality.signature_check):
        with pytest.raises((SchemaMismatch, quality.MissingColumn), match="Population"):
            job(spark, scratch)
