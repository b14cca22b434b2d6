"""Monitoring jobs: where the predictor is biased, and when a saved context
no longer describes the incoming blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES, TARGET, utc_date
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.registry import latest_versions, version_contexts
from contextcast.plans import sql_parts as S
from contextcast.plans.evaluation import global_model, split_blocks, test_rows
from contextcast.sources.tables import read_table

MODEL = "house_value_icl"


def prediction_calibration(spark: SparkSession, tables: str, width: float = 0.5, n: int = 100,
                           seed=42, h: float = 0.5) -> DataFrame:
    """Held-out mean prediction against mean label per prediction bin.

    Bins are fixed-width intervals of the prediction (``[k w, (k + 1) w)``), so
    the job is one map-side-combined aggregate, with no global sort. A bin
    whose ``bias`` (mean prediction - mean label) is far from zero shows where
    the kernel predictor is pulled toward the context mean.
    """
    split = split_blocks(spark, tables, seed)
    model = global_model(split, n, seed, h)
    scored = K.predict(model, test_rows(split))
    binned = scored.withColumn("_bin", F.floor(F.col("prediction") / F.lit(width)))
    out = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean_prediction"),
        F.avg(TARGET).alias("mean_label"))
    return out.select(
        (F.col("_bin") * F.lit(width)).alias("bin_lo"), ((F.col("_bin") + 1) * F.lit(width)).alias("bin_hi"),
        "n", "mean_prediction", "mean_label",
        (F.col("mean_prediction") - F.col("mean_label")).alias("bias"))


def feature_drift_by_month(spark: SparkSession, tables: str, model: str = MODEL) -> DataFrame:
    """Per UTC observation month and feature: mean of the current scorable
    blocks against the latest saved context, as a shift in context standard
    deviations.

    The context statistics are one small aggregate (a few numbers, used as
    literals); the monthly means are one aggregate over the blocks.
    """
    version = latest_versions(read_table(spark, tables, "model_versions"), model) \
        .select("version").collect()[0]["version"]
    ctx = version_contexts(read_table(spark, tables, "version_contexts"), model, version)
    stats = ctx.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
                    *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]).collect()[0]
    current = B.scorable_blocks(B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id",
                                                 [*FEATURES, "observed_at"]))
    monthly = current.groupBy(F.trunc(utc_date("observed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"a{i}") for i, f in enumerate(FEATURES)])
    # The context's mean and deviation per feature are a few numbers: literals.
    rows = monthly.select("month", "n", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"a{i}").alias("mean"),
                 F.lit(stats[f"m{i}"]).cast("double").alias("context_mean"),
                 F.lit(stats[f"s{i}"]).cast("double").alias("context_std"))
        for i, f in enumerate(FEATURES)])).alias("r"))
    shift = F.try_divide(F.col("r.mean") - F.col("r.context_mean"), F.col("r.context_std"))
    return rows.select("month", F.col("r.feature").alias("feature"), "n", F.col("r.mean").alias("mean"),
                       F.col("r.context_mean").alias("context_mean"), shift.alias("shift"))


# ---- reference SQL (DuckDB) restating each job's rule -------------------------------


PREDICTION_CALIBRATION_SQL = f"""WITH {S.split_ctes()}, {S.context_cte()},
test_q AS (SELECT block_id AS _qkey, * FROM split WHERE split = 'test'), {S.kernel_ctes('ctx', 'test_q')},
scored AS (SELECT t.MedHouseVal AS y, p.prediction AS p, floor(p.prediction / 0.5) AS b
           FROM test_q t JOIN k_p p USING (_qkey))
SELECT b * 0.5 AS bin_lo, (b + 1) * 0.5 AS bin_hi, count(*) AS n, avg(p) AS mean_prediction,
       avg(y) AS mean_label, avg(p) - avg(y) AS bias
FROM scored GROUP BY b"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {S.CURRENT}, {S.latest_version_cte()},
ctx AS (SELECT c.* FROM version_contexts c JOIN lv ON c.model = 'house_value_icl' AND c.version = lv.version),
ok AS (SELECT * FROM current_blocks WHERE {S.all_ok(S.FEATURES)}),
monthly AS (SELECT CAST(date_trunc('month', CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
                   count(*) AS n, {', '.join(f'avg({f}) AS a{i}' for i, f in enumerate(S.FEATURES))}
            FROM ok GROUP BY 1),
stats AS (SELECT {', '.join(f'avg({f}) AS m{i}, stddev_pop({f}) AS s{i}' for i, f in enumerate(S.FEATURES))} FROM ctx)
{' UNION ALL '.join(
    f"SELECT month, '{f}' AS feature, n, a{i} AS mean, m{i} AS context_mean, "
    f"CASE WHEN s{i} <> 0 THEN (a{i} - m{i}) / s{i} END AS shift FROM monthly, stats"
    for i, f in enumerate(S.FEATURES))}"""
