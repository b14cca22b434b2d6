"""Physical plans: scoring adds no shuffle, filters reach the scan, and the
per-key and per-group steps combine before their shuffle."""

import contextlib
import io

from pyspark.sql import functions as F

from contextcast.operators import blocks as B
from contextcast.operators import kernel as K
from contextcast.plans import scoring
from contextcast.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scoring_a_scan_adds_no_shuffle(spark, sf0001):
    model = scoring.registry_model(spark, sf0001)
    scored = K.predict(model, read_table(spark, sf0001, "housing_blocks"))
    text = plan(scored)
    assert "ArrowEvalPython" in text
    assert "Exchange" not in text


def test_current_rows_combine_before_the_shuffle(spark, sf0001):
    text = plan(B.current_blocks(read_table(spark, sf0001, "housing_blocks")))
    assert "partial_max" in text
    assert text.count("Exchange") == 1


def test_model_filters_reach_the_parquet_scan(spark, sf0001):
    text = plan(scoring.rollback_version_diff(spark, sf0001))
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,house_value_icl)" in text


def test_grouped_sample_limits_each_group_before_its_shuffle(spark, sf0001):
    df = read_table(spark, sf0001, "housing_blocks")
    text = plan(B.smallest_by_digest(df, n=10, by=F.col("district")))
    assert "WindowGroupLimit" in text and "Partial" in text
