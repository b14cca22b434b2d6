"""Registry jobs: versions, saving and loading contexts, evaluation runs.

Jobs that write get a model store (a folder of Parquet tables). When no store
is given, a fresh one is made below the session's checkpoint folder and seeded
from the exported registry tables, so every run starts from the same state.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES, TARGET, all_finite, normalize_name
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.metrics import r2_expr, rmse_expr
from contextcast.operators.registry import (
    RegistryError,
    distinct_versions,
    inferred_signature,
    latest_versions,
    signature_inputs,
)
from contextcast.operators.sizing import broadcast_if_small
from contextcast.plans import sql_parts as S
from contextcast.session import run_folder, written_once
from contextcast.sources.store import ModelStore, load_version
from contextcast.sources.tables import read_table

MODEL = "house_value_icl"
DISTRICT_MODEL = "house_value_icl_by_district"


def seeded_store(spark: SparkSession, tables: str, root: str | None = None) -> ModelStore:
    """A model store seeded from the exported registry tables of ``tables``."""
    store = ModelStore(spark, root or run_folder(spark, "model-store"))
    return store.import_registry(read_table(spark, tables, "model_versions"),
                                 read_table(spark, tables, "version_contexts"))


# ---- read-only registry reports -----------------------------------------------------

def latest_version(spark: SparkSession, tables: str, name: str | None = None) -> DataFrame:
    """Per model, the greatest integer version with its creation time and status."""
    out = latest_versions(read_table(spark, tables, "model_versions"), name)
    out = out.select("model", "version", "created_at", "status")
    if name is not None and out.limit(1).count() == 0:
        raise RegistryError(f"model {name!r} has no registered version")
    return out


def registry_status_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flags versions that should not be served: latest not ready, ready without
    context, or context without a ready status."""
    versions = distinct_versions(read_table(spark, tables, "model_versions"))
    counts = (read_table(spark, tables, "version_contexts")
              .groupBy("model", "version").agg(F.count(F.lit(1)).alias("n_context")))
    latest = latest_versions(versions).select("model", F.col("version").alias("_latest"))
    joined = (versions.join(latest, "model", "left")
              .join(counts, ["model", "version"], "left")
              .withColumn("n_context", F.coalesce("n_context", F.lit(0)).cast("bigint"))
              .withColumn("is_latest", F.col("version") == F.col("_latest")))
    ready = F.col("status") == "READY"
    flag = (F.when(F.col("is_latest") & ~ready, "latest_not_ready")
            .when(ready & (F.col("n_context") == 0), "ready_without_context")
            .when(~ready & (F.col("n_context") > 0), "context_without_ready"))
    return joined.select("model", "version", "status", "is_latest", "n_context", flag.alias("flag"))


def version_signature_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each version's ordered signature inputs, checked against its stored
    ``features`` and ``n_features`` parameters."""
    versions = distinct_versions(read_table(spark, tables, "model_versions"))
    feats = signature_inputs("signature")
    with_feats = versions.withColumn("features", feats).withColumn(
        "n_features", F.size("features").cast("int"))
    same_list = F.array_join("features", ",") == F.col("params")["features"]
    same_n = F.col("n_features") == F.col("params")["n_features"].try_cast("int")
    consistent = F.coalesce(same_list & same_n, F.lit(False))
    return with_feats.select("model", "version", "status", "features", "n_features",
                             consistent.alias("consistent"))


def stale_context_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Saved context rows whose block was restated, lost its label or vanished."""
    ctx = read_table(spark, tables, "version_contexts").select(
        "model", "version", "block_id", F.col(TARGET).alias("saved_value"))
    # Only the loads of saved blocks matter. Contexts are small but their number grows
    # with versions: their ids are broadcast only when proven few.
    loads = read_table(spark, tables, "housing_blocks").join(
        broadcast_if_small(ctx.select("block_id").distinct()), "block_id", "left_semi")
    current = B.current_blocks(loads, "block_id", [TARGET]).select(
        "block_id", F.col(TARGET).alias("current_value"), F.lit(True).alias("_present"))
    joined = ctx.join(current, "block_id", "left")
    reason = (F.when(F.col("_present").isNull(), "block_absent")
              .when(F.col("current_value").isNull(), "unlabeled")
              .when(F.col("current_value") != F.col("saved_value"), "restated"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("model", "version", "block_id", "saved_value", "current_value", "reason"))


# ---- saving, loading, evaluating ------------------------------------------------------

def _default_params(n: int, seed, n_estimators: int = 1, features=FEATURES) -> dict:
    return {"context_samples": str(n), "n_features": str(len(features)),
            "n_estimators": str(n_estimators), "seed": str(seed),
            "features": ",".join(features), "model_type": "zero_shot_in_context"}


def model_load(spark: SparkSession, tables: str, model: str = MODEL,
               version: int | None = None) -> DataFrame:
    """Context rows and parameters of a saved version (default: latest)."""
    versions = read_table(spark, tables, "model_versions")
    contexts = read_table(spark, tables, "version_contexts")
    if version is None:
        latest = latest_versions(versions, model).select("version").collect()
        if not latest:
            raise RegistryError(f"model {model!r} has no version")
        version = latest[0]["version"]
    return load_version(versions, contexts, model, int(version))


def model_save(spark: SparkSession, tables: str, model: str = MODEL, n: int = 100, seed=42,
               test_size: float = 0.2, store: ModelStore | None = None) -> DataFrame:
    """Save the sampled context as the model's next version and read it back."""
    store = store or seeded_store(spark, tables)
    split = B.labeled_split(read_table(spark, tables, "housing_blocks"), "block_id", test_size, seed)
    context = B.context_sample(split, "block_id", n, seed).select("block_id", *FEATURES, TARGET)
    version = store.save(model, context, _default_params(n, seed), inferred_signature(context, FEATURES))
    saved = store.load(model, version)
    return saved.select("model", "version", "block_id", *FEATURES, TARGET)


def evaluate_and_register(spark: SparkSession, blocks: DataFrame, store: ModelStore,
                          model: str = MODEL, seed=42, test_size: float = 0.2, n: int = 100,
                          n_eval: int = 100, h: float = 0.5, verify_rows: int = 5) -> dict:
    """Split, sample, predict the evaluation rows, measure, save and verify.

    Returns the run summary. Steps, in order: the context rows are saved under
    a new version, then its version row; a run record with RMSE, R^2 and the
    parameters is appended; the saved version is reloaded and must reproduce
    the first ``verify_rows`` evaluation predictions.
    """
    split = written_once(B.labeled_split(blocks, "block_id", test_size, seed), "split-blocks")
    ctx_rows = K.collect_context(B.context_sample(split, "block_id", n, seed), FEATURES, TARGET,
                                 "block_id", 1, seed)
    fitted = K.model_from_pandas(ctx_rows, FEATURES, 1, h)
    head = written_once(B.eval_head(split, "block_id", n_eval, seed), "evaluation-rows")
    scored = K.predict(fitted, head)
    stats = scored.agg(F.count(F.lit(1)).alias("n_eval"), rmse_expr(TARGET).alias("rmse"),
                       r2_expr(TARGET).alias("r2")).collect()[0]
    n_test = split.where(F.col("split") == "test").count()

    saved_ctx = spark.createDataFrame(
        ctx_rows[["_key"] + [f"_x{i}" for i in range(len(FEATURES))] + ["_y"]]
        .rename(columns={"_key": "block_id", "_y": TARGET,
                         **{f"_x{i}": f for i, f in enumerate(FEATURES)}}))
    params = _default_params(fitted.n if n > fitted.n else n, seed)
    version = store.save(model, saved_ctx, params, inferred_signature(saved_ctx, FEATURES))
    metrics = {"rmse": stats["rmse"], "r2": stats["r2"]}
    run_params = {k: params[k] for k in ("context_samples", "n_features", "n_estimators", "seed", "model_type")}
    run_id = store.append_run("in_context_eval", model, version, metrics, run_params)

    reloaded = store.load(model, version)
    again = K.fit(reloaded, FEATURES, TARGET, "block_id", 1, seed, h)
    check = (K.predict(again, head.where(F.col("rank") <= verify_rows), out="_again")
             .join(scored.select("block_id", "prediction"), "block_id")
             .where(F.abs(F.col("_again") - F.col("prediction")) > 1e-9).count())
    if check:
        raise RuntimeError(f"reloaded {model} v{version} disagrees on {check} verification rows")
    return {"model": model, "version": version, "n_context": fitted.n, "n_test": n_test,
            "n_eval": stats["n_eval"], "rmse": stats["rmse"], "r2": stats["r2"], "run_id": run_id}


def evaluate_and_register_model(spark: SparkSession, tables: str, model: str = MODEL,
                                store: ModelStore | None = None) -> DataFrame:
    """One-row summary of an evaluate-and-register run against a seeded store."""
    store = store or seeded_store(spark, tables)
    out = evaluate_and_register(spark, read_table(spark, tables, "housing_blocks"), store, model)
    return spark.createDataFrame(
        [(out["model"], out["version"], out["n_context"], out["n_test"], out["n_eval"],
          out["rmse"], out["r2"])],
        "model string, version int, n_context bigint, n_test bigint, n_eval bigint, rmse double, r2 double")


def onboard_labeled_table(spark: SparkSession, table: DataFrame, key: str, target: str, model: str,
                          store: ModelStore | None = None, n: int = 100, n_examples: int = 3, seed=42,
                          test_size: float = 0.2, h: float = 0.5) -> DataFrame:
    """Turn any labeled table into an evaluated, registered model; one row tells how it did.

    Every column but ``key`` (a whole number) and ``target`` is a feature, with the type
    it has in the table; values may be negative, rows with a value that is null, NaN or
    infinite are left out. ``n`` training rows are the context. Accuracy is measured on
    all test rows. The context, the signature and the first ``n_examples`` test rows are
    saved together, and the version is reloaded and must predict those rows as before.
    """
    store = store or ModelStore(spark, run_folder(spark, "model-store"))
    features = [c for c in table.columns if c not in (key, target)]
    usable = table.where(all_finite([*features, target]))
    split = written_once(B.assign_split(usable, key, test_size, seed), "labeled-table")
    context = B.context_sample(split, key, n, seed).select(key, *features, target)
    fitted = K.fit(context, features, target, key, 1, seed, h, signed=True)
    measured = K.predict(fitted, split.where("split = 'test'")).agg(
        F.count(F.lit(1)).alias("n_test"), rmse_expr(target).alias("rmse"), r2_expr(target).alias("r2")).first()
    head = K.predict(fitted, B.eval_head(split, key, n_examples, seed)).orderBy("rank").select(
        key, "prediction", F.to_json(F.struct(*features)).alias("row")).collect()

    signature = inferred_signature(table, features, target)
    version = store.save_examples(model, context, key, features, target, _default_params(fitted.n, seed, 1, features),
                                  signature, [r["row"] for r in head])
    saved, params, examples = store.load_examples(model, version)
    again = K.fit(saved, params["features"].split(","), params["target"], params["key"], int(params["n_estimators"]),
                  params["seed"], h, signed=True)
    types = ", ".join(f"`{f}` {saved.schema[f].dataType.simpleString()}" for f in features)
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(examples)], "i int, row string").select(
        "i", F.from_json("row", types).alias("r")).select("i", "r.*")
    for r in K.predict(again, rows).collect():
        if abs(r["prediction"] - head[r["i"]]["prediction"]) > 1e-9:
            raise RuntimeError(f"reloaded {model} v{version} disagrees on example row {r['i'] + 1}")
    inputs = [(i["name"], i["type"]) for i in json.loads(signature)["inputs"]]
    return spark.createDataFrame(
        [(model, version, inputs, [r[key] for r in head], fitted.n, measured["n_test"], measured["rmse"], measured["r2"])],
        "model string, version int, inputs array<struct<name:string,type:string>>, example_keys array<bigint>, "
        "n_context bigint, n_test bigint, rmse double, r2 double")


def run_log(spark: SparkSession, tables: str, model: str = MODEL,
            store: ModelStore | None = None) -> DataFrame:
    """The run record appended by one evaluate-and-register run."""
    store = store or seeded_store(spark, tables)
    out = evaluate_and_register(spark, read_table(spark, tables, "housing_blocks"), store, model)
    return (store.runs().where(F.col("run_id") == F.lit(out["run_id"]))
            .select("run_id", "run_name", "model", "version", "metrics", "params"))


def district_contexts(spark: SparkSession, tables: str, n: int = 100, seed=42,
                      test_size: float = 0.2, store: ModelStore | None = None) -> DataFrame:
    """Save one context per district as the next version of the per-district model."""
    store = store or seeded_store(spark, tables)
    split = B.labeled_split(read_table(spark, tables, "housing_blocks"), "block_id", test_size, seed, also=["district"])
    split = written_once(split.withColumn("task", normalize_name("district")), "split-blocks")
    ctx = B.context_sample(split, "block_id", n, seed, by="task").select(
        "task", "block_id", *FEATURES, TARGET)
    params = dict(_default_params(n, seed), task_column="district")
    version = store.save(DISTRICT_MODEL, ctx, params, inferred_signature(ctx, FEATURES), task_col="task")
    saved = store.load(DISTRICT_MODEL, version)
    return saved.select("model", "version", "task", "block_id", *FEATURES, TARGET)


# ---- reference SQL (DuckDB) restating each job's rule -------------------------------


_VERSIONS = """versions AS (SELECT DISTINCT ON (model, CAST(version AS INTEGER))
                        model, CAST(version AS INTEGER) AS version, created_at, status, signature, params
                 FROM model_versions ORDER BY model, CAST(version AS INTEGER))"""

LATEST_VERSION_SQL = f"""WITH {_VERSIONS}
SELECT model, version, created_at, status FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY version DESC) AS _rn FROM versions)
WHERE _rn = 1"""

REGISTRY_STATUS_AUDIT_SQL = f"""WITH {_VERSIONS},
latest AS (SELECT model, max(version) AS top FROM versions GROUP BY model),
counts AS (SELECT model, version, count(*) AS n_context FROM version_contexts GROUP BY model, version),
joined AS (SELECT v.model, v.version, v.status, v.version = l.top AS is_latest,
                  coalesce(c.n_context, 0) AS n_context
           FROM versions v JOIN latest l USING (model) LEFT JOIN counts c USING (model, version))
SELECT model, version, status, is_latest, n_context,
       CASE WHEN is_latest AND status <> 'READY' THEN 'latest_not_ready'
            WHEN status = 'READY' AND n_context = 0 THEN 'ready_without_context'
            WHEN status <> 'READY' AND n_context > 0 THEN 'context_without_ready' END AS flag
FROM joined"""

VERSION_SIGNATURE_FEATURES_SQL = f"""WITH {_VERSIONS},
feats AS (SELECT model, version, status, params,
                 CAST(json_extract_string(signature, '$.inputs[*].name') AS VARCHAR[]) AS features
          FROM versions)
SELECT model, version, status, features, CAST(len(features) AS INTEGER) AS n_features,
       coalesce(array_to_string(features, ',') = params['features']
                AND len(features) = TRY_CAST(params['n_features'] AS INTEGER), false) AS consistent
FROM feats"""

STALE_CONTEXT_ROWS_SQL = f"""WITH {S.CURRENT}
SELECT c.model, c.version, c.block_id, c.MedHouseVal AS saved_value, b.MedHouseVal AS current_value,
       CASE WHEN b.block_id IS NULL THEN 'block_absent'
            WHEN b.MedHouseVal IS NULL THEN 'unlabeled'
            ELSE 'restated' END AS reason
FROM version_contexts c LEFT JOIN current_blocks b ON b.block_id = c.block_id
WHERE b.block_id IS NULL OR b.MedHouseVal IS NULL OR b.MedHouseVal <> c.MedHouseVal"""

MODEL_LOAD_SQL = f"""WITH {_VERSIONS},
lv AS (SELECT * FROM versions WHERE model = 'house_value_icl' ORDER BY version DESC LIMIT 1)
SELECT c.model, c.version, c.task, c.block_id, c.MedInc, c.HouseAge, c.AveRooms, c.AveOccup,
       c.Population, c.MedHouseVal, CAST(lv.params['n_estimators'] AS INTEGER) AS n_estimators,
       CAST(lv.params['seed'] AS INTEGER) AS seed
FROM version_contexts c JOIN lv ON c.model = lv.model AND c.version = lv.version"""

_NEXT = "(SELECT coalesce(max(CAST(version AS INTEGER)), 0) + 1 FROM model_versions WHERE model = '{m}')"

MODEL_SAVE_SQL = f"""WITH {S.split_ctes()}, {S.context_cte()}
SELECT 'house_value_icl' AS model, CAST({_NEXT.format(m='house_value_icl')} AS INTEGER) AS version,
       block_id, MedInc, HouseAge, AveRooms, AveOccup, MedHouseVal FROM ctx"""

DISTRICT_CONTEXTS_SQL = f"""WITH {S.split_ctes()},
tasks AS (SELECT *, {S.district()} AS task FROM split WHERE split = 'train' AND district IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY task ORDER BY {S.digest(42, 'context')}, block_id) AS _rn FROM tasks)
SELECT 'house_value_icl_by_district' AS model,
       CAST({_NEXT.format(m='house_value_icl_by_district')} AS INTEGER) AS version,
       task, block_id, MedInc, HouseAge, AveRooms, AveOccup, MedHouseVal
FROM ranked WHERE _rn <= 100"""

EVALUATE_AND_REGISTER_MODEL_SQL = f"""WITH {S.split_ctes()}, {S.context_cte()},
head AS (SELECT block_id AS _qkey, * FROM split WHERE split = 'test'
         ORDER BY {S.digest(42, 'split')}, block_id LIMIT 100),
{S.kernel_ctes('ctx', 'head')},
scored AS (SELECT h.MedHouseVal AS y, p.prediction AS p FROM head h JOIN k_p p USING (_qkey))
SELECT 'house_value_icl' AS model, CAST({_NEXT.format(m='house_value_icl')} AS INTEGER) AS version,
       (SELECT count(*) FROM ctx) AS n_context,
       (SELECT count(*) FROM split WHERE split = 'test') AS n_test,
       count(*) AS n_eval, sqrt(avg(power(y - p, 2))) AS rmse,
       1 - sum(power(y - p, 2)) / nullif(count(*) * var_pop(y), 0) AS r2
FROM scored"""
