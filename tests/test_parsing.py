"""Parsing of payloads, responses, tool arguments and questions.

All payloads, responses, tool calls and questions below are made up for the
tests, including the malformed ones."""

import random

import pytest
from pyspark.sql import functions as F

from contextcast.functions.formats import fixed_decimals, forecast_json, shortest_decimal


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0]["out"]


def test_fixed_decimals_round_by_the_exact_value_ties_to_even(spark):
    assert one(spark, 1.0005, lambda c: fixed_decimals(c, 3), "double") == "1.000"
    assert one(spark, 0.0625, lambda c: fixed_decimals(c, 3), "double") == "0.062"
    assert one(spark, 0.1875, lambda c: fixed_decimals(c, 3), "double") == "0.188"
    assert one(spark, 1234567.5, lambda c: fixed_decimals(c, 0), "double") == "1234568"
    assert one(spark, float("nan"), lambda c: fixed_decimals(c, 3), "double") is None
    draw = random.Random(1)
    values = [2.6745, 0.0005, 12.34549999, 3e9 + 0.0015, 1e-9, 5e12 + 0.5, 9e13 + 0.0625, -2.0015]
    values += [draw.randrange(10**6) / 2000 for _ in range(500)] + [draw.uniform(0, 10) for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for places in (0, 3, 4):
        assert [r[0] for r in frame.select(fixed_decimals("v", places)).collect()] == [f"{v:.{places}f}" for v in values]
    assert one(spark, 2.5, lambda c: fixed_decimals(c, 3), "double") == "2.500"
    assert one(spark, -1.0005, lambda c: fixed_decimals(c, 3), "double") == "-1.000"


def test_shortest_decimal(spark):
    assert one(spark, 3.0, shortest_decimal, "double") == "3.0"
    assert one(spark, 8.3252, shortest_decimal, "double") == "8.3252"
    assert one(spark, None, shortest_decimal, "double") == "null"


def test_forecast_json_keeps_null(spark):
    assert one(spark, None, forecast_json, "double") is None
    assert one(spark, 2.25, forecast_json, "double") == '{"forecast":2.25}'
