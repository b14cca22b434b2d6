"""Stateful jobs: model store versions, deployment, compaction, curation."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES
from contextcast.operators.registry import RegistryError, latest_versions
from contextcast.plans import quality, registry, scoring
from contextcast.sources.store import ModelStore, SnapshotTable
from contextcast.sources.tables import read_table


def test_store_saves_new_versions_and_rolls_back(spark, sf0001, scratch):
    store = registry.seeded_store(spark, sf0001, f"{scratch}/store")
    first = registry.model_save(spark, sf0001, store=store).collect()
    second = registry.model_save(spark, sf0001, store=store).collect()
    v1, v2 = first[0]["version"], second[0]["version"]
    assert v2 == v1 + 1 == 14
    strip = lambda rows: sorted((r["block_id"], r["MedHouseVal"]) for r in rows)
    assert strip(first) == strip(second) and len(first) == 100
    old = store.load("house_value_icl", 9)
    assert old.select("version").distinct().collect()[0][0] == 9
    with pytest.raises(RegistryError):
        store.load("house_value_icl", 11)  # failed registration: no context


def test_evaluate_and_register_appends_run(spark, sf0001, scratch):
    store = registry.seeded_store(spark, sf0001, f"{scratch}/store")
    out = registry.evaluate_and_register(spark, read_table(spark, sf0001, "housing_blocks"), store)
    runs = store.runs().collect()
    assert len(runs) == 1 and runs[0]["version"] == out["version"]
    assert runs[0]["metrics"]["rmse"] == pytest.approx(out["rmse"])
    registry.evaluate_and_register(spark, read_table(spark, sf0001, "housing_blocks"), store)
    assert store.runs().count() == 2


def test_deploy_second_run_scores_nothing(spark, sf0001, scratch):
    model = scoring.registry_model(spark, sf0001)
    table = scoring.seeded_predictions(spark, sf0001, f"{scratch}/preds")
    blocks = read_table(spark, sf0001, "housing_blocks")
    first = scoring.deploy_latest(spark, blocks, model, table)
    rows1 = sorted(map(tuple, table.read().where("model = 'house_value_icl'")
                       .select("block_id", "version", "prediction").collect()))
    second = scoring.deploy_latest(spark, blocks, model, table)
    rows2 = sorted(map(tuple, table.read().where("model = 'house_value_icl'")
                       .select("block_id", "version", "prediction").collect()))
    assert first > 0 and second == 0
    assert rows1 == rows2
    assert {r[1] for r in rows1} == {model.meta["version"]}
    others_before = read_table(spark, sf0001, "predictions").where("model != 'house_value_icl'").count()
    assert table.read().where("model != 'house_value_icl'").count() == others_before
    lo, hi = model.y.min(), model.y.max()
    preds = np.array([r[2] for r in rows1])
    assert (preds >= lo - 1e-9).all() and (preds <= hi + 1e-9).all()


def test_a_later_deployment_goes_on_with_the_table(spark, sf0001, monkeypatch):
    scored = []
    deploy = scoring.deploy_latest
    monkeypatch.setattr(scoring, "deploy_latest", lambda *a: scored.append(deploy(*a)))
    first, second = (sorted(map(tuple, scoring.deploy_latest_version(spark, sf0001).collect())) for _ in range(2))
    assert first == second and scored[1] == 0


def test_deployment_leaves_files_of_other_models(spark, sf0001, scratch):
    table = scoring.seeded_predictions(spark, sf0001, f"{scratch}/preds")
    scoring.deploy_latest(spark, read_table(spark, sf0001, "housing_blocks"), scoring.registry_model(spark, sf0001), table)
    written = spark.read.parquet(f"{scratch}/preds/snapshot-*").select("model").distinct().collect()
    assert [r["model"] for r in written] == ["house_value_icl"]


def test_rescore_stale_is_empty_after_deploy(spark, sf0001, scratch):
    stale = scoring.rescore_stale(spark, sf0001).count()
    assert stale > 0
    model = scoring.registry_model(spark, sf0001)
    table = scoring.seeded_predictions(spark, sf0001, f"{scratch}/preds")
    scoring.deploy_latest(spark, read_table(spark, sf0001, "housing_blocks"), model, table)
    table.read().write.parquet(f"{scratch}/tables/predictions.parquet")
    for name in ["housing_blocks", "model_versions"]:
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/tables/{name}.parquet")
    assert scoring.rescore_stale(spark, f"{scratch}/tables").count() == 0


def test_compaction_is_idempotent(spark, sf0001, scratch):
    table = scoring.seeded_predictions(spark, sf0001, f"{scratch}/preds")
    blocks = read_table(spark, sf0001, "housing_blocks")
    once = sorted(map(tuple, scoring.compact(spark, blocks, table).collect()))
    table.replace(table.read().unionByName(table.read()))
    twice = sorted(map(tuple, scoring.compact(spark, blocks, table).collect()))
    assert once == twice
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_snapshot_replace_is_all_or_nothing(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t", scoring.PREDICTIONS_SCHEMA)
    assert t.read().count() == 0
    good = spark.createDataFrame([(1, "m", 1, 1.0, dt.datetime(2025, 1, 1))], scoring.PREDICTIONS_SCHEMA)
    t.replace(good)
    bad = good.withColumn("prediction", F.raise_error("boom").cast("double"))
    with pytest.raises(Exception):
        t.replace(bad)
    assert t.read().count() == 1


def test_curation_is_order_and_batch_independent(spark, sf0001, scratch):
    loads = read_table(spark, sf0001, "housing_blocks")
    whole = quality.curate_labeled_blocks(spark, sf0001, f"{scratch}/whole")
    table = SnapshotTable(spark, f"{scratch}/parts/c", quality.CURATED_SCHEMA)
    quarantine = SnapshotTable(spark, f"{scratch}/parts/q", quality.QUARANTINE_SCHEMA)
    # Newest loads first, in three batches, then a repeat of the first batch.
    bucket = F.pmod(F.hash("block_id", "ingested_at"), F.lit(3))
    for b in [2, 1, 0, 2]:
        quality.curate(spark, loads.where(bucket == b), table, quarantine)
    got = sorted(map(repr, table.read().collect()))
    want = sorted(map(repr, whole.collect()))
    assert got == want
    assert whole.select("block_id").distinct().count() == whole.count()


def test_latest_version_compares_integers(spark, sf0001):
    out = {r["model"]: r["version"] for r in latest_versions(read_table(spark, sf0001, "model_versions")).collect()}
    assert out["house_value_icl"] == 12
    with pytest.raises(RegistryError):
        registry.latest_version(spark, sf0001, name="no_such_model")


def test_merge_on_read_table_skips_replays_and_compacts(spark, sf0001, scratch):
    from contextcast.operators import blocks as B
    from contextcast.sources.store import MergeOnReadTable

    loads = quality.normalize_loads(read_table(spark, sf0001, "housing_blocks")).select(
        *quality.CURATED_SCHEMA.fieldNames())
    def merge(rows):
        return B.latest_per_key(rows, ["block_id"], ["ingested_at", "MedHouseVal"])
    table = MergeOnReadTable(spark, f"{scratch}/m", quality.CURATED_SCHEMA, merge, max_deltas=2)
    part = F.pmod(F.hash("block_id", "ingested_at"), F.lit(4))
    for epoch, b in enumerate([3, 1, 0, 2]):
        assert table.apply(loads.where(part == b), epoch)
        table.compact()
    assert not table.apply(loads.where(part == 0), 2)   # a replayed epoch changes nothing
    want = sorted(map(repr, quality.curate_labeled_blocks(spark, sf0001, f"{scratch}/w").collect()))
    assert sorted(map(repr, table.read().collect())) == want
