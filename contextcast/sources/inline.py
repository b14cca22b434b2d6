"""Literal rows as a scoring input, written as SQL ``VALUES``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def double_literal(value) -> str:
    """SQL text of a double; NaN and infinity have no digits and are cast from their names."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    if math.isnan(value):
        return "double('NaN')"
    if math.isinf(value):
        return f"double('{'-' if value < 0 else ''}Infinity')"
    return f"{value!r}D"


def values_sql(rows, columns) -> str:
    """``FROM VALUES (...), (...) AS t(columns)`` text for literal double rows."""
    literals = ",\n  ".join(
        "(" + ", ".join(double_literal(v) for v in r) + ")" for r in rows)
    return f"VALUES\n  {literals}\nAS t({', '.join(columns)})"


def inline_values(spark: SparkSession, rows, columns, select: str | None = None) -> DataFrame:
    """Literal rows as a DataFrame through SQL ``VALUES``, optionally with a
    select list (e.g. a SQL function call over the columns)."""
    cols = ", ".join(columns)
    return spark.sql(f"SELECT {select or cols} FROM {values_sql(rows, columns)}")
