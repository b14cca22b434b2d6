"""Scoring jobs: score tables with a pinned version, keep the predictions table
current, reconcile it, and report on range cases.

The pinned version's context is loaded once (bounded) and shipped to the
executors; the block table is scored where it lies, without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.functions.columns import FEATURES, TARGET, all_valid, invalid_reason
from contextcast.functions.formats import fixed_decimals, forecast_json, request_struct, shortest_decimal
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.metrics import approx_quantiles
from contextcast.operators.metrics import r2 as r2_metric
from contextcast.operators.registry import latest_versions, pinned_model
from contextcast.operators.sizing import broadcast_if_small
from contextcast.plans import sql_parts as S
from contextcast.session import checkpoint_root, run_folder
from contextcast.sources.store import SnapshotTable
from contextcast.sources.tables import read_table, table_path

MODEL = "house_value_icl"

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCORED_SCHEMA = T.StructType(PREDICTIONS_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def registry_model(spark: SparkSession, tables: str, model: str = MODEL,
                   version: int | None = None) -> K.KernelModel:
    """The pinned kernel model of a registered version (default: latest)."""
    return pinned_model(read_table(spark, tables, "model_versions"),
                        read_table(spark, tables, "version_contexts"), model, version)


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def score_blocks(model: K.KernelModel, rows: DataFrame) -> DataFrame:
    """Rows with ``reason`` (why a row cannot be scored) and ``prediction``
    (null when a reason is set). Follows each row's own values."""
    feats = model.features
    reason = invalid_reason(feats)
    return (rows.withColumn("reason", reason)
            .withColumn("prediction", F.when(F.col("reason").isNull(), K.predict_column(model, *feats))))


# ---- full and incremental scoring ------------------------------------------------------

def batch_score(spark: SparkSession, blocks: DataFrame, model: K.KernelModel,
                table: SnapshotTable) -> DataFrame:
    """Score every current block with ``model`` and replace ``table`` with the result."""
    current = B.current_blocks(blocks, "block_id", model.features)
    scored = score_blocks(model, current).select(
        "block_id", F.lit(model.meta["model"]).alias("model"),
        F.lit(model.meta["version"]).cast("int").alias("version"), "prediction",
        F.lit(_now()).alias("scored_at"), "reason")
    table.replace(scored)
    return table.read()


def batch_score_all_blocks(spark: SparkSession, tables: str, model: str = MODEL,
                           version: int | None = None, out: str | None = None) -> DataFrame:
    """Every block, labeled or not, scored by one pinned version; unscorable blocks
    keep their row with a reason. Writes the predictions table and reads it back."""
    m = registry_model(spark, tables, model, version)
    table = SnapshotTable(spark, out or run_folder(spark, "scored-blocks"), SCORED_SCHEMA,
                          partition_by="model")
    done = batch_score(spark, read_table(spark, tables, "housing_blocks"), m, table)
    return done.select("block_id", "model", "version", "prediction", "reason")


def deploy_latest(spark: SparkSession, blocks: DataFrame, model: K.KernelModel,
                  table: SnapshotTable) -> int:
    """Bring ``table``'s rows of the model to ``model``'s version.

    Blocks already holding a non-null prediction on the version keep it (their
    latest-scored row on it); every other scorable block is scored now. Files of
    other models are untouched. Returns the number of blocks scored, so a
    second run returns 0.
    """
    name, version = model.meta["model"], model.meta["version"]
    table.create_if_absent()
    existing = table.read()
    mine = existing.where(F.col("model") == F.lit(name))
    keep = B.latest_per_key(
        mine.where((F.col("version") == F.lit(version)) & F.col("prediction").isNotNull()),
        ["block_id"], ["scored_at", "prediction"])
    scorable = B.scorable_blocks(B.current_blocks(blocks, "block_id", model.features), model.features)
    todo = scorable.join(keep.select("block_id"), "block_id", "left_anti")
    fresh = K.predict(model, todo).select(
        "block_id", F.lit(name).alias("model"), F.lit(version).cast("int").alias("version"),
        "prediction", F.lit(_now()).alias("scored_at"))
    kept = keep.join(scorable.select("block_id"), "block_id", "left_semi").select(
        *[f.name for f in PREDICTIONS_SCHEMA.fields])
    staged_path = f"{table.root}/_staged-{version}-{_now().strftime('%Y%m%d%H%M%S%f')}"
    # The new rows are written once (cutting lineage back to the old snapshot),
    # counted, and then published as the table's next snapshot.
    fresh.write.parquet(staged_path)
    staged = spark.read.schema(PREDICTIONS_SCHEMA).parquet(staged_path)
    n_scored = staged.count()
    if n_scored == 0 and mine.count() == kept.count():
        # Every stored row of the model is a kept current row: nothing to publish.
        return 0
    table.replace(kept.unionByName(staged), part=name)
    return n_scored


def seeded_predictions(spark: SparkSession, tables: str, root: str | None = None) -> SnapshotTable:
    """The predictions table at ``root``, at first the stored ``predictions`` where they lie."""
    table = SnapshotTable(spark, root or run_folder(spark, "predictions"), PREDICTIONS_SCHEMA,
                          partition_by="model")
    if not table.exists():
        table.adopt(table_path(tables, "predictions"))
    return table


def deploy_latest_version(spark: SparkSession, tables: str, model: str = MODEL,
                          table: SnapshotTable | None = None) -> DataFrame:
    """The model's rows of the predictions table after bringing it to the latest
    version: current blocks keep their prediction, missing or outdated ones are
    scored. Without a ``table``, each ``tables`` folder has one below the checkpoint
    folder, which later runs go on with, so a second run scores no block."""
    m = registry_model(spark, tables, model)
    own = f"{checkpoint_root(spark)}/deployed-predictions-{md5(tables.rstrip('/').encode()).hexdigest()[:12]}"
    table = table or seeded_predictions(spark, tables, own)
    deploy_latest(spark, read_table(spark, tables, "housing_blocks"), m, table)
    return table.read().where(F.col("model") == F.lit(model)).select(
        "block_id", "model", "version", "prediction")


def _model_version(spark: SparkSession, tables: str, model: str) -> int:
    return latest_versions(read_table(spark, tables, "model_versions"), model) \
        .select("version").collect()[0]["version"]


def _block_status(spark: SparkSession, tables: str, model: str, version: int) -> DataFrame:
    """Per block of the model's predictions: has a non-null row on ``version``
    (current) and has any row at all. Aggregated map-side per block."""
    preds = read_table(spark, tables, "predictions").where(F.col("model") == F.lit(model))
    on_v = (F.col("version") == F.lit(version)) & F.col("prediction").isNotNull()
    return preds.groupBy("block_id").agg(
        F.max(on_v.cast("int")).cast("boolean").alias("is_current"),
        F.count(F.lit(1)).alias("n_rows"))


def rescore_stale(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Blocks whose prediction must be made ('missing') or redone ('outdated')
    for the model's latest version."""
    version = _model_version(spark, tables, model)
    scorable = B.scorable_blocks(B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", FEATURES))
    status = _block_status(spark, tables, model, version)
    joined = scorable.select("block_id").join(status, "block_id", "left")
    reason = F.when(F.col("n_rows").isNull(), "missing").otherwise("outdated")
    return (joined.where(~F.coalesce(F.col("is_current"), F.lit(False)))
            .select("block_id", reason.alias("reason")))


def row_reconciliation(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Inputs against predictions of the latest version: every scorable block
    should have exactly one prediction and no prediction should be orphaned."""
    version = _model_version(spark, tables, model)
    inputs = B.scorable_blocks(B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", FEATURES)) \
        .select("block_id", F.lit(True).alias("_input"))
    outs = (read_table(spark, tables, "predictions")
            .where((F.col("model") == F.lit(model)) & (F.col("version") == F.lit(version)))
            .groupBy("block_id").agg(F.count(F.lit(1)).alias("n_out"),
                                     F.count("prediction").alias("n_nonnull")))
    joined = inputs.join(outs, "block_id", "full")
    is_in = F.coalesce(F.col("_input"), F.lit(False))
    agg = joined.agg(
        F.count_if(is_in).alias("n_input"),
        F.count_if(is_in & (F.col("n_nonnull") > 0)).alias("n_predicted"),
        F.count_if(is_in & ~F.coalesce(F.col("n_nonnull") > 0, F.lit(False))).alias("n_missing"),
        F.count_if(is_in & (F.col("n_out") > 1)).alias("n_duplicated"),
        F.coalesce(F.sum(F.when(~is_in, F.col("n_out"))), F.lit(0)).cast("bigint").alias("n_orphan"))
    balanced = (F.col("n_missing") == 0) & (F.col("n_duplicated") == 0) & (F.col("n_orphan") == 0)
    return agg.select("n_input", "n_predicted", "n_missing", "n_duplicated", "n_orphan",
                      balanced.alias("balanced"))


def _latest_predictions(preds: DataFrame, keys) -> DataFrame:
    """Per key: the latest ``scored_at`` row; ties to the greatest prediction, nulls last."""
    return B.latest_per_key(preds, keys, ["scored_at", "prediction"])


def _current_labels(spark: SparkSession, tables: str) -> DataFrame:
    return B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", [TARGET]).select(
        "block_id", F.col(TARGET).alias("label"), F.lit(True).alias("matched"))


def align_predictions(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Stored predictions of the model paired with their blocks' current labels."""
    preds = read_table(spark, tables, "predictions").where(F.col("model") == F.lit(model))
    latest = _latest_predictions(preds, ["block_id", "version"])
    joined = latest.join(_current_labels(spark, tables), "block_id", "left")
    return joined.select("block_id", "version", "prediction", "label",
                         F.coalesce("matched", F.lit(False)).alias("matched"))


def rmse(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE of stored predictions against current labels per model and version."""
    latest = _latest_predictions(read_table(spark, tables, "predictions"),
                                 ["block_id", "model", "version"])
    pairs = latest.join(_current_labels(spark, tables), "block_id", "inner").where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("label") - F.col("prediction")
    return pairs.groupBy("model", "version").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def r2(spark: SparkSession, tables: str) -> DataFrame:
    """R^2 (1 - SSE/SST) of stored predictions against current labels, per model
    and version; the pairs are those of ``rmse``. Null when the labels of a
    group are constant."""
    latest = _latest_predictions(read_table(spark, tables, "predictions"),
                                 ["block_id", "model", "version"])
    pairs = latest.join(_current_labels(spark, tables), "block_id", "inner")
    return r2_metric(pairs, "label", "prediction", by=["model", "version"]).select(
        "model", "version", "n", "r2")


def compact(spark: SparkSession, blocks: DataFrame, table: SnapshotTable) -> DataFrame:
    """Replace ``table`` with one row per (block_id, model) for existing blocks:
    greatest version, then latest scored_at, then greatest prediction."""
    preds = table.read()
    present = blocks.select("block_id").distinct()
    compacted = B.latest_per_key(preds.join(present, "block_id", "left_semi"),
                                 ["block_id", "model"], ["version", "scored_at", "prediction"])
    table.replace(compacted)
    return table.read()


def compact_predictions(spark: SparkSession, tables: str,
                        table: SnapshotTable | None = None) -> DataFrame:
    """The predictions table compacted to one current row per block and model."""
    table = table or seeded_predictions(spark, tables)
    return compact(spark, read_table(spark, tables, "housing_blocks"), table)


def stale_prediction_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per registered model: scorable blocks current, outdated or missing on its
    latest version, and orphaned predictions."""
    latest = latest_versions(read_table(spark, tables, "model_versions")).select(
        "model", F.col("version").alias("latest"))
    all_blocks = B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", FEATURES).select(
        "block_id", all_valid(FEATURES).alias("scorable"))
    n_scorable = all_blocks.agg(F.count_if("scorable").alias("n")).collect()[0]["n"]
    preds = read_table(spark, tables, "predictions").join(broadcast_if_small(latest), "model")
    on_v = (F.col("version") == F.col("latest")) & F.col("prediction").isNotNull()
    per_block = preds.groupBy("model", "block_id").agg(F.max(on_v).alias("is_current"))
    tagged = per_block.join(all_blocks, "block_id", "left")
    counts = tagged.groupBy("model").agg(
        F.count_if(F.col("scorable") & F.col("is_current")).alias("n_current"),
        F.count_if(F.col("scorable") & ~F.col("is_current")).alias("n_outdated"),
        F.count_if(F.col("scorable").isNull()).alias("n_orphan"))
    out = latest.join(counts, "model", "left").withColumn("n_scorable", F.lit(n_scorable))
    cur = F.coalesce("n_current", F.lit(0))
    old = F.coalesce("n_outdated", F.lit(0))
    return out.select(
        "model", F.col("latest").alias("version"), cur.cast("bigint").alias("n_current"),
        old.cast("bigint").alias("n_outdated"),
        (F.col("n_scorable") - cur - old).cast("bigint").alias("n_missing"),
        F.coalesce("n_orphan", F.lit(0)).cast("bigint").alias("n_orphan"))


def rollback_version_diff(spark: SparkSession, tables: str, model: str = MODEL,
                          a: int = 12, b: int = 10) -> DataFrame:
    """Block-by-block difference between two versions' stored predictions.

    One scan and one shuffle: per block, the latest row of each version is a
    conditional ``max`` of (scored_at, prediction), combined map-side.
    """
    preds = read_table(spark, tables, "predictions").where(
        (F.col("model") == F.lit(model)) & F.col("version").isin(a, b))

    def latest_on(version):
        return F.max(F.when(F.col("version") == version, F.struct("scored_at", "prediction")))

    per_block = preds.groupBy("block_id").agg(latest_on(a).alias("_a"), latest_on(b).alias("_b"))
    both = per_block.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return both.select("block_id", F.col("_a.prediction").alias("pred_a"),
                       F.col("_b.prediction").alias("pred_b"),
                       (F.col("_a.prediction") - F.col("_b.prediction")).alias("diff"))


def prediction_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of stored predictions per
    model and version (exact counts)."""
    preds = read_table(spark, tables, "predictions")
    return approx_quantiles(preds, "prediction", ["model", "version"], [0.1, 0.5, 0.9],
                            ["p10", "p50", "p90"])


# ---- range cases ------------------------------------------------------------------------

def range_status(prediction, lo, hi):
    """'OK' when lo <= prediction <= hi (inclusive), else 'WARN' -- including a
    null prediction or bound and reversed bounds (nothing is repaired)."""
    ok = (F.col(prediction) >= F.col(lo)) & (F.col(prediction) <= F.col(hi))
    return F.when(F.coalesce(ok, F.lit(False)), "OK").otherwise("WARN")


def range_check(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Each range case predicted by the latest version and labeled OK or WARN."""
    m = registry_model(spark, tables, model)
    cases = K.predict(m, read_table(spark, tables, "range_cases"))
    return cases.select("case_id", "prediction", "lo", "hi",
                        range_status("prediction", "lo", "hi").alias("status"))


def report_format(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """One text line per range case: prediction to 3 decimals, range and status."""
    m = registry_model(spark, tables, model)
    cases = K.predict(m, read_table(spark, tables, "range_cases"))
    pred = F.coalesce(fixed_decimals("prediction", 3), F.lit("null"))
    line = F.concat(
        F.lit("Case "), F.col("case_id").cast("string"), F.lit(": MedInc="), shortest_decimal("MedInc"),
        F.lit(", prediction="), pred, F.lit(", expected=["), shortest_decimal("lo"), F.lit(", "),
        shortest_decimal("hi"), F.lit("] -> "), range_status("prediction", "lo", "hi"))
    return cases.select("case_id", line.alias("line"))


def nearest_context_rows(spark: SparkSession, tables: str, model: str = MODEL, k: int = 3) -> DataFrame:
    """The ``k`` context rows carrying the most weight in each range case's
    prediction by the latest version."""
    m = registry_model(spark, tables, model)
    return K.nearest_rows(m, read_table(spark, tables, "range_cases"), "case_id", k)


def request_struct_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each range case's features as a request struct and its JSON text."""
    cases = read_table(spark, tables, "range_cases")
    req = request_struct(FEATURES)
    return cases.select("case_id", req.alias("request"), F.to_json(req).alias("request_json"))


def response_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored prediction as the JSON text {"forecast": n}; null stays null."""
    preds = read_table(spark, tables, "predictions")
    return preds.select("block_id", "model", "version", forecast_json("prediction").alias("response"))


def batch_model_udf(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Every current block scored through the generic model UDF: the model is
    loaded once per task by a loader function, then predicts Arrow batches."""
    from contextcast.operators.model_udf import FramePredictor, model_udf

    m = registry_model(spark, tables, model)
    score = model_udf(lambda: FramePredictor(m), m.features)
    current = B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", m.features)
    return current.select("block_id", score(*m.features).alias("prediction"))


# ---- reference SQL (DuckDB) restating each job's rule -------------------------------


_LATEST = S.latest_version_cte()
_VCTX = """vctx AS (SELECT c.* FROM version_contexts c JOIN lv ON c.model = 'house_value_icl'
                                                 AND c.version = lv.version)"""
_REGISTRY_KERNEL = dict(n_estimators="(SELECT CAST(params['n_estimators'] AS INTEGER) FROM lv)",
                        seed="(SELECT params['seed'] FROM lv)")

BATCH_SCORE_ALL_BLOCKS_SQL = f"""WITH {S.CURRENT}, {_LATEST}, {_VCTX},
q AS (SELECT block_id AS _qkey, *, {S.reason(S.FEATURES)} AS reason FROM current_blocks),
ok_q AS (SELECT * FROM q WHERE reason IS NULL),
{S.kernel_ctes('vctx', 'ok_q', **_REGISTRY_KERNEL)}
SELECT q.block_id, 'house_value_icl' AS model, (SELECT version FROM lv) AS version,
       p.prediction, q.reason
FROM q LEFT JOIN k_p p ON p._qkey = q._qkey"""

RANGE_CHECK_SQL = f"""WITH {_LATEST}, {_VCTX},
q AS (SELECT case_id AS _qkey, * FROM range_cases),
ok_q AS (SELECT * FROM q WHERE {S.reason(S.FEATURES)} IS NULL),
{S.kernel_ctes('vctx', 'ok_q', **_REGISTRY_KERNEL)}
SELECT q.case_id, p.prediction, q.lo, q.hi,
       CASE WHEN p.prediction >= q.lo AND p.prediction <= q.hi THEN 'OK' ELSE 'WARN' END AS status
FROM q LEFT JOIN k_p p ON p._qkey = q._qkey"""

NEAREST_CONTEXT_ROWS_SQL = f"""WITH {_LATEST}, {_VCTX},
q AS (SELECT case_id AS _qkey, * FROM range_cases WHERE {S.all_ok(S.FEATURES)}),
stats AS (SELECT {', '.join(f'avg({f}) AS m{i}, stddev_pop({f}) AS s{i}, max({f}) = min({f}) AS c{i}' for i, f in enumerate(S.FEATURES))} FROM vctx),
d AS (SELECT q._qkey AS case_id, c.block_id, c.MedHouseVal,
             {' + '.join(f'CASE WHEN c{i} THEN 0 ELSE power((q.{f} - c.{f}) / s{i}, 2) END' for i, f in enumerate(S.FEATURES))} AS d
      FROM q, vctx c, stats),
w AS (SELECT *, exp(-(d - min(d) OVER (PARTITION BY case_id)) / 0.5) AS w FROM d),
nw AS (SELECT case_id, block_id, MedHouseVal, w / sum(w) OVER (PARTITION BY case_id) AS weight FROM w),
ranked AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY weight DESC, block_id) AS rank FROM nw)
SELECT case_id, CAST(rank AS INTEGER) AS rank, block_id, MedHouseVal, weight FROM ranked WHERE rank <= 3"""

_LATEST_PRED = """latest_pred AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY block_id, model, version
                                 ORDER BY scored_at DESC, prediction DESC NULLS LAST) AS _rn
    FROM predictions) WHERE _rn = 1)"""

ALIGN_PREDICTIONS_SQL = f"""WITH {S.CURRENT}, {_LATEST_PRED}
SELECT p.block_id, p.version, p.prediction, c.MedHouseVal AS label, c.block_id IS NOT NULL AS matched
FROM latest_pred p LEFT JOIN current_blocks c ON c.block_id = p.block_id
WHERE p.model = 'house_value_icl'"""

RMSE_SQL = f"""WITH {S.CURRENT}, {_LATEST_PRED}
SELECT p.model, p.version, count(*) AS n, sqrt(avg(power(c.MedHouseVal - p.prediction, 2))) AS rmse
FROM latest_pred p JOIN current_blocks c ON c.block_id = p.block_id
WHERE p.prediction IS NOT NULL AND c.MedHouseVal IS NOT NULL
GROUP BY p.model, p.version"""

_SCORABLE = f"scorable AS (SELECT block_id FROM current_blocks WHERE {S.all_ok(S.FEATURES)})"

RESCORE_STALE_SQL = f"""WITH {S.CURRENT}, {_LATEST}, {_SCORABLE},
mine AS (SELECT * FROM predictions WHERE model = 'house_value_icl')
SELECT s.block_id,
       CASE WHEN EXISTS (SELECT 1 FROM mine m WHERE m.block_id = s.block_id) THEN 'outdated' ELSE 'missing' END AS reason
FROM scorable s
WHERE NOT EXISTS (SELECT 1 FROM mine m, lv WHERE m.block_id = s.block_id AND m.version = lv.version
                                             AND m.prediction IS NOT NULL)"""

ROW_RECONCILIATION_SQL = f"""WITH {S.CURRENT}, {_LATEST}, {_SCORABLE},
outs AS (SELECT p.* FROM predictions p, lv WHERE p.model = 'house_value_icl' AND p.version = lv.version),
per_input AS (SELECT s.block_id, count(o.block_id) AS n_out, count(o.prediction) AS n_nonnull
              FROM scorable s LEFT JOIN outs o ON o.block_id = s.block_id GROUP BY s.block_id),
agg AS (SELECT count(*) AS n_input, count(*) FILTER (WHERE n_nonnull > 0) AS n_predicted,
               count(*) FILTER (WHERE n_nonnull = 0) AS n_missing,
               count(*) FILTER (WHERE n_out > 1) AS n_duplicated,
               (SELECT count(*) FROM outs o WHERE o.block_id NOT IN (SELECT block_id FROM scorable)) AS n_orphan
        FROM per_input)
SELECT n_input, n_predicted, n_missing, n_duplicated, n_orphan,
       n_missing = 0 AND n_duplicated = 0 AND n_orphan = 0 AS balanced FROM agg"""

STALE_PREDICTION_SUMMARY_SQL = f"""WITH {S.CURRENT},
versions AS (SELECT model, max(CAST(version AS INTEGER)) AS version FROM model_versions GROUP BY model),
scorable AS (SELECT block_id FROM current_blocks WHERE {S.all_ok(S.FEATURES)}),
per_block AS (SELECT v.model, p.block_id,
                     bool_or(p.version = v.version AND p.prediction IS NOT NULL) AS is_current
              FROM versions v JOIN predictions p ON p.model = v.model GROUP BY v.model, p.block_id)
SELECT v.model, v.version,
       (SELECT count(*) FROM per_block b JOIN scorable s USING (block_id) WHERE b.model = v.model AND b.is_current) AS n_current,
       (SELECT count(*) FROM per_block b JOIN scorable s USING (block_id) WHERE b.model = v.model AND NOT b.is_current) AS n_outdated,
       (SELECT count(*) FROM scorable s WHERE NOT EXISTS (SELECT 1 FROM per_block b WHERE b.model = v.model AND b.block_id = s.block_id)) AS n_missing,
       (SELECT count(*) FROM per_block b WHERE b.model = v.model AND b.block_id NOT IN (SELECT block_id FROM current_blocks)) AS n_orphan
FROM versions v"""

ROLLBACK_VERSION_DIFF_SQL = f"""WITH {_LATEST_PRED},
a AS (SELECT block_id, prediction AS pred_a FROM latest_pred WHERE model = 'house_value_icl' AND version = 12),
b AS (SELECT block_id, prediction AS pred_b FROM latest_pred WHERE model = 'house_value_icl' AND version = 10)
SELECT block_id, pred_a, pred_b, pred_a - pred_b AS diff FROM a JOIN b USING (block_id)"""

COMPACT_PREDICTIONS_SQL = f"""WITH present AS (SELECT DISTINCT block_id FROM housing_blocks)
SELECT block_id, model, version, prediction, scored_at FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.block_id, p.model
                                 ORDER BY p.version DESC, p.scored_at DESC, p.prediction DESC NULLS LAST) AS _rn
  FROM predictions p JOIN present USING (block_id)) WHERE _rn = 1"""

RESPONSE_JSON_ROWS_SQL = """SELECT block_id, model, version, prediction IS NULL AS null_response FROM predictions"""

R2_SQL = f"""WITH {S.CURRENT}, {_LATEST_PRED},
pairs AS (SELECT p.model, p.version, c.MedHouseVal AS y, p.prediction AS p
          FROM latest_pred p JOIN current_blocks c ON c.block_id = p.block_id
          WHERE p.prediction IS NOT NULL AND c.MedHouseVal IS NOT NULL)
SELECT model, version, count(*) AS n,
       1 - avg(power(y - p, 2)) / nullif(var_pop(y), 0) AS r2
FROM pairs GROUP BY model, version"""
