"""Accuracy aggregates: RMSE, R^2, bias, exact and approximate quantiles.

All are ordinary Spark aggregates, combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rmse_expr(label="MedHouseVal", prediction="prediction") -> Column:
    err = _c(label) - _c(prediction)
    return F.sqrt(F.avg(err * err))


def r2_expr(label="MedHouseVal", prediction="prediction") -> Column:
    """1 - SSE/SST, null when the labels are constant. Can be negative.

    (Not ``regr_r2``, which is the squared correlation and ignores bias.)
    """
    err = _c(label) - _c(prediction)
    return F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(_c(label)))


def regression_metrics(df: DataFrame, label="MedHouseVal", prediction="prediction",
                       by=None, n_name: str = "n") -> DataFrame:
    """``n``, ``rmse`` and ``r2`` over rows with both label and prediction, per group."""
    pairs = df.where(_c(label).isNotNull() & _c(prediction).isNotNull())
    aggs = [F.count(F.lit(1)).alias(n_name), rmse_expr(label, prediction).alias("rmse"),
            r2_expr(label, prediction).alias("r2")]
    if by:
        return pairs.groupBy(*([by] if isinstance(by, str) else by)).agg(*aggs)
    return pairs.agg(*aggs)


def rmse(df: DataFrame, label="MedHouseVal", prediction="prediction", by=None) -> DataFrame:
    """Root mean squared error (with the pair count) per group."""
    return regression_metrics(df, label, prediction, by).drop("r2")


def r2(df: DataFrame, label="MedHouseVal", prediction="prediction", by=None) -> DataFrame:
    """Coefficient of determination 1 - SSE/SST (with the pair count) per group."""
    return regression_metrics(df, label, prediction, by).drop("rmse")


def approx_quantiles(df: DataFrame, value: str, by, quantiles, names, accuracy: int = 10_000,
                     n_name: str = "n") -> DataFrame:
    """Exact count and approximate quantiles per group (Greenwald-Khanna sketches).

    With ``accuracy`` A the rank error is at most n / A, well inside a 1% rank
    tolerance; each returned value is an actual value of the group. The
    sketches are merged map-side, so a hot group costs no more than a sketch.
    """
    pct = F.percentile_approx(_c(value), list(quantiles), accuracy)
    grouped = df.where(_c(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias(n_name), pct.alias("_q"))
    return grouped.select(*by, n_name, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
