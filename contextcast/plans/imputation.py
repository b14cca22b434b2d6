"""Predict blocks that lack one feature by estimating that feature first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES, TARGET, all_valid
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.plans import sql_parts as S
from contextcast.session import written_once
from contextcast.sources.tables import read_table

KEY = "block_id"


def fill_one_feature(rows: DataFrame, context: DataFrame, features=FEATURES, target: str = TARGET, key: str = KEY,
                     seed=42, h: float = 0.5) -> DataFrame:
    """``rows`` that lack exactly one feature, with ``feature`` (its name), ``filled`` and ``prediction``.

    The same context rows serve both steps: first the missing feature is the target
    and the others predict it, then all features together predict ``target``. A feature
    is missing if it is null, NaN, infinite or negative. Nothing is shuffled.
    """
    features = list(features)
    collected = K.collect_context(context, features, target, key, 1, seed)
    models = {}
    for f in features:
        others = [c for c in features if c != f]
        renamed = {f"_x{features.index(c)}": f"_x{i}" for i, c in enumerate(others)} | {f"_x{features.index(f)}": "_y"}
        models[f] = K.model_from_pandas(collected.drop(columns="_y").rename(columns=renamed), others, 1, h)
    missing = F.filter(F.array(*[F.when(~all_valid([f]), F.lit(f)) for f in features]), lambda f: f.isNotNull())
    lacking = rows.withColumn("_missing", missing).where(F.size("_missing") == 1).withColumn(
        "feature", F.col("_missing")[0]).drop("_missing")
    filled = lacking.withColumn("filled", K.per_task_column(models, "feature", *features))
    whole = [F.when(F.col("feature") == f, F.col("filled")).otherwise(F.col(f)) for f in features]
    return filled.withColumn("prediction", K.predict_column(K.model_from_pandas(collected, features, 1, h), *whole))


def fill_missing_features(spark: SparkSession, tables: str, n: int = 100, seed=42) -> DataFrame:
    """Current blocks with one unusable feature: the feature's estimate and the house
    value that it leads to. Labels of these blocks are not used."""
    current = written_once(B.current_blocks(read_table(spark, tables, "housing_blocks"), KEY, [*FEATURES, TARGET]),
                           "current-blocks")
    split = B.assign_split(B.usable_blocks(current), KEY, seed=seed)
    done = fill_one_feature(current.select(KEY, *FEATURES), B.context_sample(split, KEY, n, seed), seed=seed)
    return done.select(KEY, "feature", "filled", "prediction")


# ---- reference SQL (DuckDB) restating the job's rule ----------------------------------------


def _estimate(i: int, feature: str) -> str:
    others = [f for f in S.FEATURES if f != feature]
    return f"""ctx{i} AS (SELECT block_id, {', '.join(others)}, {feature} AS MedHouseVal FROM ctx),
q{i} AS (SELECT * FROM lacking WHERE feature = '{feature}'),
{S.kernel_ctes(f'ctx{i}', f'q{i}', prefix=f'k{i}', features=others)}"""


FILL_MISSING_FEATURES_SQL = f"""WITH {S.split_ctes()}, {S.context_cte()},
lacking AS (SELECT block_id AS _qkey, {', '.join(S.FEATURES)},
                   CASE {' '.join(f"WHEN NOT {S.ok(f)} THEN '{f}'" for f in S.FEATURES)} END AS feature
            FROM current_blocks WHERE {' + '.join(f'CAST(NOT {S.ok(f)} AS INTEGER)' for f in S.FEATURES)} = 1),
{', '.join(_estimate(i, f) for i, f in enumerate(S.FEATURES))},
estimates AS ({' UNION ALL '.join(f'SELECT _qkey, prediction AS filled FROM k{i}_p' for i in range(4))}),
whole AS (SELECT _qkey, feature, filled,
                 {', '.join(f"CASE WHEN feature = '{f}' THEN filled ELSE {f} END AS {f}" for f in S.FEATURES)}
          FROM lacking JOIN estimates USING (_qkey)),
{S.kernel_ctes('ctx', 'whole')}
SELECT w._qkey AS block_id, w.feature, w.filled, p.prediction FROM whole w JOIN k_p p USING (_qkey)"""
