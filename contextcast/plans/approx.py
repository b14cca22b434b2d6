"""Faster approximate scoring and the scoring throughput report."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES, TARGET
from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.operators.metrics import r2_expr, rmse_expr
from contextcast.operators.nearest import build_index, nearest_predict_column
from contextcast.plans.evaluation import split_blocks, test_rows
from contextcast.plans.scoring import registry_model
from contextcast.sources.tables import read_table

MODEL = "house_value_icl"


def nearest_context_scoring_approx(spark: SparkSession, tables: str, model: str = MODEL,
                                   k: int = 32, n_probe: int = 4) -> DataFrame:
    """Every current block scored by the latest version from only its nearest
    context rows, found through an inverted-file index (see ``operators.nearest``).
    Null for blocks with an unusable feature."""
    m = registry_model(spark, tables, model)
    whole = K.KernelModel(m.features, m.ids, m.X, m.y, m.mean, m.std,
                          np.ones((1, m.n), dtype=bool), m.h, meta=m.meta)
    index = build_index(whole, k=k, n_probe=n_probe)
    current = B.current_blocks(read_table(spark, tables, "housing_blocks"), "block_id", m.features)
    return current.select("block_id", nearest_predict_column(index, *m.features).alias("prediction"))


def scoring_throughput_benchmark(spark: SparkSession, tables: str,
                                 settings=((100, 2), (100, 4), (500, 8)), seed=42,
                                 h: float = 0.5) -> DataFrame:
    """Rows scored per second with RMSE and R^2 for (context size, members) settings.

    Each setting scores the whole test split; the timed action is the metric
    aggregate, which forces every prediction.
    """
    split = split_blocks(spark, tables, seed)
    rows = []
    for n, e in settings:
        model = K.fit(B.context_sample(split, "block_id", n, seed), FEATURES, TARGET, "block_id",
                      n_estimators=e, seed=seed, h=h)
        scored = K.predict(model, test_rows(split))
        start = time.perf_counter()
        stats = scored.agg(F.count(F.lit(1)).alias("n"), rmse_expr(TARGET).alias("rmse"),
                           r2_expr(TARGET).alias("r2")).collect()[0]
        seconds = time.perf_counter() - start
        rows.append((model.n, e, stats["n"], seconds, stats["n"] / seconds if seconds else None,
                     stats["rmse"], stats["r2"]))
    return spark.createDataFrame(rows, "n_context int, n_estimators int, n_rows bigint, seconds double, "
                                       "rows_per_sec double, rmse double, r2 double")
