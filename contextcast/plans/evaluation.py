"""Held-out evaluation jobs: split, sample, fit, score and measure.

Every job reads the raw block loads, reduces them to one current row per block,
keeps usable blocks (features and label non-null, finite, not negative), splits
them by a seeded key digest and draws contexts by another digest. Scoring never
shuffles query rows: the bounded context travels to the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextcast.functions.columns import (
    FEATURES,
    TARGET,
    normalize_name,
    seeded_digest,
    seeded_uniform,
    unit_interval,
)
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.metrics import approx_quantiles, r2_expr, regression_metrics, rmse_expr
from contextcast.plans import sql_parts as S
from contextcast.session import written_once
from contextcast.sources.tables import read_table

KEY = "block_id"
BANDS = [("low", None, 1.5), ("mid", 1.5, 3.0), ("high", 3.0, None)]


# ---- shared steps -------------------------------------------------------------

def split_blocks(spark: SparkSession, tables: str, seed=42, test_size: float = 0.2, also=(),
                 passes: int = 2) -> DataFrame:
    """Current usable blocks with their train/test split, written once when a job
    passes over them more than once (to draw a context, then to score)."""
    split = B.labeled_split(read_table(spark, tables, "housing_blocks"), KEY, test_size, seed, also=also)
    return written_once(split, "split-blocks") if passes > 1 else split


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def global_model(split: DataFrame, n: int = 100, seed=42, h: float = 0.5,
                 n_estimators: int = 1) -> K.KernelModel:
    return K.fit(B.context_sample(split, KEY, n, seed), FEATURES, TARGET, KEY,
                 n_estimators=n_estimators, seed=seed, h=h)


def value_band(col) -> "F.Column":
    """Value band of a house value: low below 1.5, mid below 3.0, high from 3.0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), None).when(c < 1.5, "low").when(c < 3.0, "mid").otherwise("high")


# ---- split, sample, fit ---------------------------------------------------------

def train_test_split(spark: SparkSession, tables: str, test_size: float = 0.2, seed=42) -> DataFrame:
    """Every usable block assigned to 'train' or 'test' (about ``test_size`` test)."""
    return split_blocks(spark, tables, seed, test_size, passes=1).select(KEY, "split")


def context_sample(spark: SparkSession, tables: str, n: int = 100, seed=42,
                   by: str | None = None) -> DataFrame:
    """The ``n`` train blocks smallest by seeded digest (per normalized group if ``by``).

    Without any train block the job fails."""
    split = split_blocks(spark, tables, seed, also=[by] if by else [], passes=2 if by else 1)
    group = normalize_name(by) if by else None
    sample = written_once(B.context_sample(split, KEY, n, seed, group).select(KEY, *FEATURES, TARGET), "context")
    if sample.isEmpty():
        raise K.ContextError("there is no usable train block to draw a context from")
    return sample


def eval_head(spark: SparkSession, tables: str, n: int = 100, seed=42) -> DataFrame:
    """The first ``n`` test blocks in seeded order, ranked 1..n."""
    head = B.eval_head(split_blocks(spark, tables, seed, passes=1), KEY, n, seed)
    return head.select(F.col("rank").cast("int"), KEY, *FEATURES, TARGET)


def context_fit(spark: SparkSession, tables: str, n: int = 100, seed=42) -> DataFrame:
    """Per feature of the fitted context: size, mean and population deviation."""
    ctx = B.context_sample(split_blocks(spark, tables, seed, passes=1), KEY, n, seed)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(FEATURES):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"),
                 (F.max(f) == F.min(f)).alias(f"c{i}")]
    stats = ctx.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"c{i}"), F.lit(0.0)).otherwise(F.col(f"s{i}")).alias("std"))
        for i, f in enumerate(FEATURES)]))
    return stats.select("n", rows.alias("r")).select(
        F.col("r.pos").cast("int").alias("pos"), F.col("r.feature").alias("feature"),
        F.col("n").cast("bigint").alias("n"), F.col("r.mean").alias("mean"), F.col("r.std").alias("std"))


# ---- scoring ----------------------------------------------------------------------

def kernel_regression_scoring(spark: SparkSession, tables: str, n: int = 100, seed=42,
                              h: float = 0.5) -> DataFrame:
    """Every test block scored by the kernel predictor from an ``n``-row context."""
    split = split_blocks(spark, tables, seed)
    model = global_model(split, n, seed, h)
    scored = K.predict(model, test_rows(split))
    return scored.select(KEY, TARGET, "prediction")


def predict_regression(spark: SparkSession, tables: str, n: int = 100, seed=42,
                       h: float = 0.5) -> DataFrame:
    """Predicted house value of every held-out block from ``n`` labeled context rows."""
    return kernel_regression_scoring(spark, tables, n, seed, h)


def predict_ensemble(spark: SparkSession, tables: str, n_estimators: int = 2, n: int = 100,
                     seed=42, h: float = 0.5) -> DataFrame:
    """Mean prediction of ``n_estimators`` members, each on a seeded 80% of the context."""
    split = split_blocks(spark, tables, seed)
    model = global_model(split, n, seed, h, n_estimators)
    return K.predict(model, test_rows(split)).select(KEY, TARGET, "prediction")


def predict_classification(spark: SparkSession, tables: str, n: int = 100, seed=42,
                           h: float = 0.5) -> DataFrame:
    """Value band of every test block with kernel-weight class probabilities."""
    split = split_blocks(spark, tables, seed).withColumn("band", value_band(TARGET))
    ctx = B.context_sample(split, KEY, n, seed)
    rows = K.collect_context(ctx, FEATURES, TARGET, KEY, seed=seed, label_col="band")
    model = K.model_from_pandas(rows, FEATURES, 1, h)
    scored = test_rows(split).withColumn("_p", K.probability_column(model, *FEATURES))
    probs = {}
    for band, _, _ in BANDS:
        name = f"p_{band}"
        probs[band] = F.col(f"_p.{name}") if band in set(model.classes.tolist()) else F.lit(0.0)
    # Highest probability wins; ties go to the alphabetically smallest band.
    ranked = F.array(*[F.struct((-probs[b]).alias("neg"), F.lit(b).alias("band"))
                       for b in sorted(probs)])
    predicted = F.when(F.col("_p").isNotNull(), F.array_min(ranked)["band"])
    return scored.select(KEY, "band", predicted.alias("predicted"),
                         *[probs[b].alias(f"p_{b}") for b, _, _ in BANDS])


def _per_task_models(contexts: pd.DataFrame, task_col: str, features, h: float,
                     n_estimators: int = 1) -> dict:
    return {task: K.model_from_pandas(rows.drop(columns=[task_col]), features, n_estimators, h)
            for task, rows in contexts.groupby(task_col, sort=False)}


def predict_per_task(spark: SparkSession, tables: str, n: int = 100, seed=42,
                     h: float = 0.5, max_rows: int = K.MAX_CONTEXT_ROWS) -> DataFrame:
    """Each test block scored from its own district's context.

    Contexts are drawn per district in one two-level top-n (balanced even when
    one district holds most blocks). Within the context bound they are sent
    with the scoring function and query rows are not shuffled; beyond it the
    scoring runs as a salted cogroup (see ``kernel.predict_by_task``).
    """
    split = split_blocks(spark, tables, seed, also=["district"]).withColumn("task", normalize_name("district"))
    ctx = B.context_sample(split, KEY, n, seed, by="task")
    scored = K.predict_by_task(test_rows(split), ctx, "task", KEY, FEATURES, TARGET, h, seed,
                               max_rows=max_rows)
    return scored.select(KEY, "task", TARGET, "prediction")


# ---- metrics jobs -------------------------------------------------------------------

def holdout_metrics_full_split(spark: SparkSession, tables: str, n: int = 100, seed=42,
                               h: float = 0.5) -> DataFrame:
    """RMSE and R^2 over the whole test split: the predictor's acceptance measure."""
    split = split_blocks(spark, tables, seed)
    model = global_model(split, n, seed, h)
    scored = K.predict(model, test_rows(split))
    return scored.agg(
        F.lit(model.n).cast("bigint").alias("n_context"),
        F.count(F.lit(1)).alias("n_test"),
        rmse_expr(TARGET, "prediction").alias("rmse"),
        r2_expr(TARGET, "prediction").alias("r2"),
        F.avg(TARGET).alias("label_mean"))


def metrics_by_district(spark: SparkSession, tables: str, n: int = 100, seed=42,
                        h: float = 0.5) -> DataFrame:
    """Held-out RMSE, R^2 and bias of the global-context predictor per district."""
    split = split_blocks(spark, tables, seed, also=["district"])
    model = global_model(split, n, seed, h)
    scored = K.predict(model, test_rows(split)).withColumn("district", normalize_name("district"))
    err = F.col(TARGET) - F.col("prediction")
    return scored.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
        r2_expr(TARGET, "prediction").alias("r2"),
        F.avg(F.col("prediction") - F.col(TARGET)).alias("bias"))


def sampled_holdout_metrics(spark: SparkSession, tables: str, share: float = 0.1, n: int = 100,
                            seed=42, h: float = 0.5) -> DataFrame:
    """RMSE estimated from a seeded ``share`` of the test blocks, with its sample size."""
    split = split_blocks(spark, tables, seed)
    model = global_model(split, n, seed, h)
    sample = test_rows(split).where(seeded_uniform(seed, "sample", F.col(KEY)) < F.lit(share))
    scored = K.predict(model, sample)
    return scored.agg(F.count(F.lit(1)).alias("n_sample"),
                      rmse_expr(TARGET, "prediction").alias("rmse_sample"))


def error_quantiles_approx(spark: SparkSession, tables: str, n: int = 100, seed=42,
                           h: float = 0.5) -> DataFrame:
    """Approximate median and 90th percentile of absolute held-out error per district."""
    split = split_blocks(spark, tables, seed, also=["district"])
    model = global_model(split, n, seed, h)
    scored = K.predict(model, test_rows(split)).select(
        normalize_name("district").alias("district"),
        F.abs(F.col("prediction") - F.col(TARGET)).alias("err"))
    return approx_quantiles(scored, "err", ["district"], [0.5, 0.9], ["p50", "p90"])


def _unpivot_metrics(scored: DataFrame, cases: list, case_name: str, case_type: str,
                     extra=None) -> DataFrame:
    """One row per case from prediction columns ``_p<i>`` in a single aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for i, _ in enumerate(cases):
        aggs += [rmse_expr(TARGET, f"_p{i}").alias(f"rmse{i}"), r2_expr(TARGET, f"_p{i}").alias(f"r2{i}")]
    stats = scored.agg(*aggs)
    structs = []
    for i, case in enumerate(cases):
        fields = [F.lit(case).cast(case_type).alias(case_name)]
        if extra is not None:
            fields.append(F.lit(extra[i]).cast("bigint").alias("n_context"))
        fields += [F.col("n_test"), F.col(f"rmse{i}").alias("rmse"), F.col(f"r2{i}").alias("r2")]
        structs.append(F.struct(*fields))
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def context_size_sweep(spark: SparkSession, tables: str, sizes=(50, 100, 500), seed=42,
                       h: float = 0.5) -> DataFrame:
    """Held-out accuracy for nested contexts of several sizes, scored in one pass."""
    split = split_blocks(spark, tables, seed)
    largest = B.context_sample(split, KEY, max(sizes), seed).withColumn(
        "_order", seeded_digest(seed, "context", F.col(KEY)))
    rows = K.collect_context(largest, FEATURES, TARGET, KEY, seed=seed, extra=["_order"])
    rows = rows.sort_values(["_order", "_key"], kind="stable").reset_index(drop=True)
    models = [K.model_from_pandas(rows.head(s), FEATURES, 1, h) for s in sizes]
    scored = test_rows(split)
    for i, m in enumerate(models):
        scored = scored.withColumn(f"_p{i}", K.predict_column(m, *FEATURES))
    out = _unpivot_metrics(scored, list(sizes), "n", "int", extra=[m.n for m in models])
    return out.select("n", "n_context", "n_test", "rmse", "r2")


def ensemble_size_sweep(spark: SparkSession, tables: str, sizes=(1, 2, 4, 8), n: int = 100,
                        seed=42, h: float = 0.5) -> DataFrame:
    """Held-out accuracy for ensembles of several sizes over one context.

    Members 1..E of a larger ensemble are the members of a smaller one, so one
    fit with the largest size serves all.
    """
    split = split_blocks(spark, tables, seed)
    big = global_model(split, n, seed, h, max(sizes))
    scored = test_rows(split)
    for i, e in enumerate(sizes):
        members = big.members[:e] if e > 1 else np.ones((1, big.n), dtype=bool)
        m = K.KernelModel(big.features, big.ids, big.X, big.y, big.mean, big.std, members, h)
        scored = scored.withColumn(f"_p{i}", K.predict_column(m, *FEATURES))
    return _unpivot_metrics(scored, list(sizes), "n_estimators", "int")


def bandwidth_selection(spark: SparkSession, tables: str, grid=(0.25, 0.5, 1.0, 2.0), n: int = 100,
                        seed=42, valid_share: float = 0.25) -> DataFrame:
    """Bandwidth chosen by validation RMSE on training blocks, with its test RMSE.

    Validation and test errors for every bandwidth are computed in one pass
    each; the choice (least validation error, ties to the smaller bandwidth) is
    a window over the few grid rows.
    """
    split = split_blocks(spark, tables, seed).withColumn(
        "_valid", (F.col("split") == "train") & (seeded_uniform(seed, "valid", F.col(KEY)) < F.lit(valid_share)))
    ctx = B.smallest_by_digest(split.where((F.col("split") == "train") & ~F.col("_valid")), KEY, n, seed, "context")
    rows = K.collect_context(ctx, FEATURES, TARGET, KEY, seed=seed)
    models = [K.model_from_pandas(rows, FEATURES, 1, h) for h in grid]
    scored = split.where((F.col("split") == "test") | F.col("_valid"))
    for i, m in enumerate(models):
        scored = scored.withColumn(f"_p{i}", K.predict_column(m, *FEATURES))
    aggs = []
    for i, _ in enumerate(grid):
        err = F.col(TARGET) - F.col(f"_p{i}")
        aggs.append(F.sqrt(F.avg(F.when(F.col("_valid"), err * err))).alias(f"v{i}"))
        aggs.append(F.sqrt(F.avg(F.when(F.col("split") == "test", err * err))).alias(f"t{i}"))
    stats = scored.agg(*aggs)
    per_h = stats.select(F.explode(F.array(*[
        F.struct(F.lit(h).cast("double").alias("h"), F.col(f"v{i}").alias("valid_rmse"),
                 F.col(f"t{i}").alias("test_rmse_h")) for i, h in enumerate(grid)])).alias("r")).select("r.*")
    best = Window.orderBy(F.col("valid_rmse").asc_nulls_last(), F.col("h"))
    ranked = per_h.withColumn("_rank", F.row_number().over(best))
    chosen_test = F.first(F.when(F.col("_rank") == 1, F.col("test_rmse_h")), ignorenulls=True).over(
        Window.partitionBy(F.lit(1)))
    return ranked.select("h", "valid_rmse", (F.col("_rank") == 1).alias("chosen"),
                         chosen_test.alias("test_rmse"))


def k_fold_evaluation(spark: SparkSession, tables: str, k: int = 5, n: int = 100, seed=42,
                      h: float = 0.5) -> DataFrame:
    """k-fold cross-validation: each fold scored from a context drawn from the others.

    The context of fold f is the ``n`` smallest of the other folds, which lies
    within the union of each other fold's own ``n`` smallest, so one per-fold
    top-n (k * n rows) yields every context.
    """
    blocks = written_once(B.usable_blocks(B.current_blocks(
        read_table(spark, tables, "housing_blocks"), KEY, [*FEATURES, TARGET])), "usable-blocks")
    fold = (F.conv(F.substring(seeded_digest(seed, "fold", F.col(KEY)), 1, 8), 16, 10)
            .cast("bigint") % F.lit(k)).cast("int")
    folded = blocks.withColumn("fold", fold)
    tops = B.smallest_by_digest(folded, KEY, n, seed, "context", by="fold").withColumn(
        "_order", seeded_digest(seed, "context", F.col(KEY)))
    rows = K.collect_context(tops, FEATURES, TARGET, KEY, seed=seed, extra=["fold", "_order"],
                             max_rows=k * K.MAX_CONTEXT_ROWS)
    models = {}
    for f in range(k):
        others = rows[rows["fold"] != f].sort_values(["_order", "_key"], kind="stable").head(n)
        models[f] = K.model_from_pandas(others.drop(columns=["fold", "_order"]), FEATURES, 1, h)
    scored = folded.withColumn("prediction", K.per_task_column(models, "fold", *FEATURES))
    # One pass: a rollup gives every fold and the pooled row (fold null) from
    # the same scored rows, so the blocks are scored once.
    pairs = scored.where(F.col(TARGET).isNotNull() & F.col("prediction").isNotNull())
    out = pairs.rollup("fold").agg(F.count(F.lit(1)).alias("n"), rmse_expr(TARGET).alias("rmse"),
                                   r2_expr(TARGET).alias("r2"))
    return out.select(F.col("fold").cast("int").alias("fold"), "n", "rmse", "r2")


def split_seed_stability(spark: SparkSession, tables: str, seeds=tuple(range(1, 11)), n: int = 100,
                         test_size: float = 0.2, h: float = 0.5) -> DataFrame:
    """Accuracy over repeated seeded splits, contexts and evaluations.

    All seeds run in one job: usable blocks are paired with each seed, each
    seed's context is a per-seed top-n, and every seed's test rows are scored
    by that seed's model.
    """
    blocks = written_once(B.usable_blocks(B.current_blocks(
        read_table(spark, tables, "housing_blocks"), KEY, [*FEATURES, TARGET])), "usable-blocks")
    seed_col = F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed")
    paired = blocks.select("*", seed_col)
    paired = paired.withColumn(
        "split", F.when(unit_interval(seeded_digest(F.col("seed"), "split", F.col(KEY))) < F.lit(test_size),
                        "test").otherwise("train"))
    ctx = B.smallest_by_digest(paired.where(F.col("split") == "train"), KEY, n, F.col("seed"), "context", by="seed")
    rows = K.collect_context(ctx, FEATURES, TARGET, KEY, extra=["seed"],
                             max_rows=len(seeds) * K.MAX_CONTEXT_ROWS)
    models = _per_task_models(rows, "seed", FEATURES, h)
    scored = paired.where(F.col("split") == "test").withColumn(
        "prediction", K.per_task_column(models, "seed", *FEATURES))
    out = regression_metrics(scored, TARGET, "prediction", by="seed", n_name="n_test")
    return out.select(F.col("seed").cast("int"), "n_test", "rmse", "r2")


def value_band_accuracy(spark: SparkSession, tables: str, n: int = 100, seed=42,
                        h: float = 0.5) -> DataFrame:
    """Share of test blocks whose predicted value band is right, against the
    majority-band rate."""
    scored = predict_classification(spark, tables, n, seed, h)
    per_band = [F.count_if(F.col("band") == b) for b, _, _ in BANDS]
    out = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("predicted") == F.col("band")).cast("double")).alias("accuracy"),
                     F.greatest(*per_band).alias("_top"))
    return out.select("n", "accuracy", (F.col("_top") / F.col("n")).alias("majority_share"))


def per_task_lift(spark: SparkSession, tables: str, n: int = 100, seed=42, h: float = 0.5,
                  min_train: int = 100) -> DataFrame:
    """RMSE of per-district contexts against one shared context of the same size,
    over test blocks of districts with at least ``min_train`` train blocks."""
    split = split_blocks(spark, tables, seed, also=["district"]).withColumn("task", normalize_name("district"))
    counts = (split.where((F.col("split") == "train") & F.col("task").isNotNull())
              .groupBy("task").agg(F.count(F.lit(1)).alias("n_train"))
              .where(F.col("n_train") >= min_train))
    shared = global_model(split, n, seed, h)
    ctx = B.context_sample(split.join(counts.select("task"), "task", "left_semi"), KEY, n, seed, by="task")
    queries = (test_rows(split).join(counts.select("task"), "task", "left_semi")
               .withColumn("p_shared", K.predict_column(shared, *FEATURES)))
    scored = K.predict_by_task(queries, ctx, "task", KEY, FEATURES, TARGET, h, seed, out="p_task")
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     rmse_expr(TARGET, "p_shared").alias("rmse_shared"),
                     rmse_expr(TARGET, "p_task").alias("rmse_task"))
    lift = F.when(F.col("n") > 0, F.lit(1.0) - F.try_divide(F.col("rmse_task"), F.col("rmse_shared")))
    return agg.select("n", "rmse_shared", "rmse_task", lift.alias("lift"))



# ---- reference SQL (DuckDB) restating each job's rule -------------------------------


_SPLIT = S.split_ctes()
_CTX = S.context_cte()
_TEST = "test_q AS (SELECT block_id AS _qkey, * FROM split WHERE split = 'test')"

TRAIN_TEST_SPLIT_SQL = f"WITH {_SPLIT} SELECT block_id, split FROM split"

CONTEXT_SAMPLE_SQL = f"""WITH {_SPLIT}, {_CTX}
SELECT block_id, MedInc, HouseAge, AveRooms, AveOccup, MedHouseVal FROM ctx"""

EVAL_HEAD_SQL = f"""WITH {_SPLIT}
SELECT CAST(row_number() OVER (ORDER BY {S.digest(42, 'split')}, block_id) AS INTEGER) AS rank,
       block_id, MedInc, HouseAge, AveRooms, AveOccup, MedHouseVal
FROM split WHERE split = 'test'
ORDER BY {S.digest(42, 'split')}, block_id LIMIT 100"""

CONTEXT_FIT_SQL = f"""WITH {_SPLIT}, {_CTX}
{' UNION ALL '.join(
    f"SELECT {i} AS pos, '{f}' AS feature, count(*) AS n, avg({f}) AS mean, "
    f"CASE WHEN max({f}) = min({f}) THEN 0.0 ELSE stddev_pop({f}) END AS std FROM ctx"
    for i, f in enumerate(S.FEATURES))}"""

KERNEL_REGRESSION_SCORING_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST}, {S.kernel_ctes('ctx', 'test_q')}
SELECT t.block_id, t.MedHouseVal, p.prediction FROM test_q t JOIN k_p p ON p._qkey = t._qkey"""

PREDICT_REGRESSION_SQL = KERNEL_REGRESSION_SCORING_SQL

HOLDOUT_METRICS_FULL_SPLIT_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST}, {S.kernel_ctes('ctx', 'test_q')},
scored AS (SELECT t.MedHouseVal AS y, p.prediction AS p FROM test_q t JOIN k_p p ON p._qkey = t._qkey)
SELECT (SELECT count(*) FROM ctx) AS n_context, count(*) AS n_test,
       sqrt(avg(power(y - p, 2))) AS rmse,
       1 - sum(power(y - p, 2)) / nullif(sum(power(y - (SELECT avg(y) FROM scored), 2)), 0) AS r2,
       avg(y) AS label_mean
FROM scored"""

METRICS_BY_DISTRICT_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST}, {S.kernel_ctes('ctx', 'test_q')},
scored AS (SELECT {S.district('t.district')} AS district, t.MedHouseVal AS y, p.prediction AS p
           FROM test_q t JOIN k_p p ON p._qkey = t._qkey),
means AS (SELECT district, avg(y) AS ybar FROM scored GROUP BY district)
SELECT s.district, count(*) AS n, sqrt(avg(power(y - p, 2))) AS rmse,
       1 - sum(power(y - p, 2)) / nullif(sum(power(y - ybar, 2)), 0) AS r2,
       avg(p - y) AS bias
FROM scored s JOIN means m ON s.district IS NOT DISTINCT FROM m.district
GROUP BY s.district"""

SAMPLED_HOLDOUT_METRICS_SQL = f"""WITH {_SPLIT}, {_CTX},
test_q AS (SELECT block_id AS _qkey, * FROM split WHERE split = 'test' AND {S.unit(42, 'sample')} < 0.1),
{S.kernel_ctes('ctx', 'test_q')}
SELECT count(*) AS n_sample, sqrt(avg(power(t.MedHouseVal - p.prediction, 2))) AS rmse_sample
FROM test_q t JOIN k_p p ON p._qkey = t._qkey"""

CONTEXT_SIZE_SWEEP_SQL = f"""WITH {_SPLIT}, {_TEST},
{S.context_cte('c50', 50)}, {S.context_cte('c100', 100)}, {S.context_cte('c500', 500)},
{S.kernel_ctes('c50', 'test_q', prefix='a')}, {S.kernel_ctes('c100', 'test_q', prefix='b')},
{S.kernel_ctes('c500', 'test_q', prefix='c')},
scored AS (SELECT 50 AS n, (SELECT count(*) FROM c50) AS n_context, t.MedHouseVal AS y, p.prediction AS p
           FROM test_q t JOIN a_p p USING (_qkey)
           UNION ALL
           SELECT 100, (SELECT count(*) FROM c100), t.MedHouseVal, p.prediction FROM test_q t JOIN b_p p USING (_qkey)
           UNION ALL
           SELECT 500, (SELECT count(*) FROM c500), t.MedHouseVal, p.prediction FROM test_q t JOIN c_p p USING (_qkey)),
means AS (SELECT n, avg(y) AS ybar FROM scored GROUP BY n)
SELECT CAST(s.n AS INTEGER) AS n, CAST(any_value(n_context) AS BIGINT) AS n_context, count(*) AS n_test,
       sqrt(avg(power(y - p, 2))) AS rmse, 1 - sum(power(y - p, 2)) / nullif(sum(power(y - ybar, 2)), 0) AS r2
FROM scored s JOIN means USING (n) GROUP BY s.n"""

K_FOLD_EVALUATION_SQL = f"""WITH {S.CURRENT},
usable AS (SELECT *, CAST(('0x' || left({S.digest(42, 'fold')}, 8))::BIGINT % 5 AS INTEGER) AS fold
           FROM current_blocks WHERE {S.all_ok(S.FEATURES + ['MedHouseVal'])}),
folds AS (SELECT DISTINCT fold AS f FROM usable),
ctxs AS (SELECT * FROM (SELECT f.f, u.*, row_number() OVER (PARTITION BY f.f ORDER BY {S.digest(42, 'context', 'u.block_id')}, u.block_id) AS rn
                        FROM folds f JOIN usable u ON u.fold <> f.f) WHERE rn <= 100),
stats AS (SELECT f, {', '.join(f'avg({c}) AS m{i}, stddev_pop({c}) AS s{i}, max({c}) = min({c}) AS c{i}' for i, c in enumerate(S.FEATURES))}
          FROM ctxs GROUP BY f),
cz AS (SELECT c.f, c.MedHouseVal AS y, {', '.join(f'CASE WHEN c{i} THEN 0 ELSE (c.{c} - m{i}) / s{i} END AS z{i}' for i, c in enumerate(S.FEATURES))}
       FROM ctxs c JOIN stats USING (f)),
qz AS (SELECT u.block_id, u.fold, u.MedHouseVal, {', '.join(f'CASE WHEN c{i} THEN 0 ELSE (u.{c} - m{i}) / s{i} END AS z{i}' for i, c in enumerate(S.FEATURES))}
       FROM usable u JOIN stats s ON s.f = u.fold),
d AS (SELECT qz.block_id, qz.fold, qz.MedHouseVal, cz.y, {' + '.join(f'power(qz.z{i} - cz.z{i}, 2)' for i in range(4))} AS d
      FROM qz JOIN cz ON cz.f = qz.fold),
w AS (SELECT *, exp(-(d - min(d) OVER (PARTITION BY block_id)) / 0.5) AS w FROM d),
scored AS (SELECT block_id, fold, any_value(MedHouseVal) AS y, sum(w * y) / sum(w) AS p FROM w GROUP BY block_id, fold),
per_fold AS (SELECT fold, count(*) AS n, sqrt(avg(power(y - p, 2))) AS rmse,
                    1 - sum(power(y - p, 2)) / nullif(count(*) * var_pop(y), 0) AS r2 FROM scored GROUP BY fold),
pooled AS (SELECT CAST(NULL AS INTEGER) AS fold, count(*) AS n, sqrt(avg(power(y - p, 2))) AS rmse,
                  1 - sum(power(y - p, 2)) / nullif(count(*) * var_pop(y), 0) AS r2 FROM scored)
SELECT * FROM per_fold UNION ALL SELECT * FROM pooled"""

PREDICT_ENSEMBLE_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST}, {S.kernel_ctes('ctx', 'test_q', n_estimators=2, seed=42)}
SELECT t.block_id, t.MedHouseVal, p.prediction FROM test_q t JOIN k_p p ON p._qkey = t._qkey"""

ENSEMBLE_SIZE_SWEEP_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST},
{', '.join(S.kernel_ctes('ctx', 'test_q', prefix=f'e{e}', n_estimators=e, seed=42) for e in (1, 2, 4, 8))},
scored AS ({' UNION ALL '.join(
    f"SELECT {e} AS n_estimators, t.MedHouseVal AS y, p.prediction AS p FROM test_q t JOIN e{e}_p p USING (_qkey)"
    for e in (1, 2, 4, 8))})
SELECT CAST(n_estimators AS INTEGER) AS n_estimators, count(*) AS n_test, sqrt(avg(power(y - p, 2))) AS rmse,
       1 - sum(power(y - p, 2)) / nullif(count(*) * var_pop(y), 0) AS r2
FROM scored GROUP BY n_estimators"""

_BAND = "CASE WHEN {c} < 1.5 THEN 'low' WHEN {c} < 3.0 THEN 'mid' ELSE 'high' END"

_CLASSIFIED = f"""{_SPLIT}, {_CTX}, {_TEST},
stats AS (SELECT {', '.join(f'avg({f}) AS m{i}, stddev_pop({f}) AS s{i}, max({f}) = min({f}) AS c{i}' for i, f in enumerate(S.FEATURES))} FROM ctx),
d AS (SELECT q.block_id, q.MedHouseVal, {_BAND.format(c='c.MedHouseVal')} AS cband,
             {' + '.join(f'CASE WHEN c{i} THEN 0 ELSE power((q.{f} - c.{f}) / s{i}, 2) END' for i, f in enumerate(S.FEATURES))} AS d
      FROM test_q q, ctx c, stats),
w AS (SELECT *, exp(-(d - min(d) OVER (PARTITION BY block_id)) / 0.5) AS w FROM d),
probs AS (SELECT block_id, any_value(MedHouseVal) AS y,
                 sum(w) FILTER (WHERE cband = 'low') / sum(w) AS p_low,
                 sum(w) FILTER (WHERE cband = 'mid') / sum(w) AS p_mid,
                 sum(w) FILTER (WHERE cband = 'high') / sum(w) AS p_high
          FROM w GROUP BY block_id),
classified AS (SELECT block_id, {_BAND.format(c='y')} AS band,
                      coalesce(p_low, 0) AS p_low, coalesce(p_mid, 0) AS p_mid, coalesce(p_high, 0) AS p_high
               FROM probs)"""

PREDICT_CLASSIFICATION_SQL = f"""WITH {_CLASSIFIED}
SELECT block_id, band,
       CASE WHEN p_high >= p_low AND p_high >= p_mid THEN 'high'
            WHEN p_low >= p_mid THEN 'low' ELSE 'mid' END AS predicted,
       p_low, p_mid, p_high
FROM classified"""

VALUE_BAND_ACCURACY_SQL = f"""WITH {_CLASSIFIED},
pred AS (SELECT band, CASE WHEN p_high >= p_low AND p_high >= p_mid THEN 'high'
                           WHEN p_low >= p_mid THEN 'low' ELSE 'mid' END AS predicted FROM classified),
majority AS (SELECT max(c) AS top FROM (SELECT band, count(*) AS c FROM pred GROUP BY band))
SELECT count(*) AS n, avg(CASE WHEN predicted = band THEN 1.0 ELSE 0.0 END) AS accuracy,
       (SELECT top FROM majority) / count(*) AS majority_share
FROM pred"""

_TASK_CTX = f"""tasked AS (SELECT *, {S.district()} AS task FROM split),
task_ctx AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY {S.digest(42, 'context')}, block_id) AS _rn
  FROM tasked WHERE split = 'train' AND task IS NOT NULL) WHERE _rn <= 100),
task_stats AS (SELECT task, {', '.join(f'avg({f}) AS m{i}, stddev_pop({f}) AS s{i}, max({f}) = min({f}) AS c{i}' for i, f in enumerate(S.FEATURES))}
               FROM task_ctx GROUP BY task),
task_d AS (SELECT q.block_id, c.MedHouseVal AS cy,
                  {' + '.join(f'CASE WHEN st.c{i} THEN 0 ELSE power((q.{f} - c.{f}) / st.s{i}, 2) END' for i, f in enumerate(S.FEATURES))} AS d
           FROM tasked q JOIN task_ctx c ON c.task = q.task JOIN task_stats st ON st.task = q.task
           WHERE q.split = 'test'),
task_w AS (SELECT *, exp(-(d - min(d) OVER (PARTITION BY block_id)) / 0.5) AS w FROM task_d),
task_p AS (SELECT block_id, sum(w * cy) / sum(w) AS prediction FROM task_w GROUP BY block_id)"""

PREDICT_PER_TASK_SQL = f"""WITH {_SPLIT}, {_TASK_CTX}
SELECT t.block_id, t.task, t.MedHouseVal, p.prediction
FROM tasked t LEFT JOIN task_p p USING (block_id) WHERE t.split = 'test'"""

PER_TASK_LIFT_SQL = f"""WITH {_SPLIT}, {_CTX}, {_TEST}, {S.kernel_ctes('ctx', 'test_q')}, {_TASK_CTX},
big AS (SELECT task FROM tasked WHERE split = 'train' AND task IS NOT NULL GROUP BY task HAVING count(*) >= 100),
scored AS (SELECT t.MedHouseVal AS y, s.prediction AS ps, p.prediction AS pt
           FROM tasked t JOIN big USING (task) JOIN k_p s ON s._qkey = t.block_id JOIN task_p p USING (block_id)
           WHERE t.split = 'test'),
agg AS (SELECT count(*) AS n, sqrt(avg(power(y - ps, 2))) AS rmse_shared, sqrt(avg(power(y - pt, 2))) AS rmse_task
        FROM scored)
SELECT n, rmse_shared, rmse_task, CASE WHEN n > 0 THEN 1 - rmse_task / rmse_shared END AS lift FROM agg"""

_VALID = f"{S.unit(42, 'valid')} < 0.25"

BANDWIDTH_SELECTION_SQL = f"""WITH {_SPLIT},
{S.context_cte('ctx', 100, 42, 'split', f"split = 'train' AND NOT ({_VALID})")},
valid_q AS (SELECT block_id AS _qkey, * FROM split WHERE split = 'train' AND {_VALID}),
{_TEST},
{', '.join(S.kernel_ctes('ctx', 'valid_q', h=h, prefix=f'v{i}') + ', ' + S.kernel_ctes('ctx', 'test_q', h=h, prefix=f't{i}')
           for i, h in enumerate((0.25, 0.5, 1.0, 2.0)))},
per_h AS ({' UNION ALL '.join(
    f"SELECT CAST({h} AS DOUBLE) AS h, "
    f"(SELECT sqrt(avg(power(q.MedHouseVal - p.prediction, 2))) FROM valid_q q JOIN v{i}_p p USING (_qkey)) AS valid_rmse, "
    f"(SELECT sqrt(avg(power(q.MedHouseVal - p.prediction, 2))) FROM test_q q JOIN t{i}_p p USING (_qkey)) AS test_rmse_h"
    for i, h in enumerate((0.25, 0.5, 1.0, 2.0)))}),
best AS (SELECT h AS best_h, test_rmse_h AS best_test FROM per_h ORDER BY valid_rmse, h LIMIT 1)
SELECT h, valid_rmse, h = best_h AS chosen, best_test AS test_rmse FROM per_h, best"""

SPLIT_SEED_STABILITY_SQL = f"""WITH {S.CURRENT},
usable AS (SELECT * FROM current_blocks WHERE {S.all_ok(S.FEATURES + ['MedHouseVal'])}),
paired AS (SELECT s.seed, u.*,
                  CASE WHEN ('0x' || left(md5(CAST(s.seed AS VARCHAR) || ':split:' || CAST(u.block_id AS VARCHAR)), 8))::BIGINT
                            / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
           FROM range(1, 11) s(seed), usable u),
ctxs AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY md5(CAST(seed AS VARCHAR) || ':context:' || CAST(block_id AS VARCHAR)), block_id) AS _rn
  FROM paired WHERE split = 'train') WHERE _rn <= 100),
stats AS (SELECT seed, {', '.join(f'avg({f}) AS m{i}, stddev_pop({f}) AS s{i}, max({f}) = min({f}) AS c{i}' for i, f in enumerate(S.FEATURES))}
          FROM ctxs GROUP BY seed),
d AS (SELECT q.seed, q.block_id, q.MedHouseVal AS y, c.MedHouseVal AS cy,
             {' + '.join(f'CASE WHEN st.c{i} THEN 0 ELSE power((q.{f} - c.{f}) / st.s{i}, 2) END' for i, f in enumerate(S.FEATURES))} AS d
      FROM paired q JOIN ctxs c USING (seed) JOIN stats st USING (seed) WHERE q.split = 'test'),
w AS (SELECT *, exp(-(d - min(d) OVER (PARTITION BY seed, block_id)) / 0.5) AS w FROM d),
p AS (SELECT seed, block_id, any_value(y) AS y, sum(w * cy) / sum(w) AS p FROM w GROUP BY seed, block_id)
SELECT CAST(seed AS INTEGER) AS seed, count(*) AS n_test, sqrt(avg(power(y - p, 2))) AS rmse,
       1 - sum(power(y - p, 2)) / nullif(count(*) * var_pop(y), 0) AS r2
FROM p GROUP BY seed"""
