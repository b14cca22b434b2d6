"""Sketches against full shingle sets."""

from pyspark.sql import functions as F

from contextcast.llm.sketches import containment, likeness, merge, sketch

from .conftest import prose


def test_estimates_and_merges(spark, documents):
    base, other = prose(1, 3000), prose(2, 3000)
    rows = [(base, base[:len(base) // 2]), (base, other), (base, base), ("", None), ("a b", "a b"), ("a b", "a c")]
    s = spark.createDataFrame(rows, "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    got = [tuple(r) for r in s.select(likeness(F.col("a"), F.col("b")), containment(F.col("b"), F.col("a"))).collect()]
    assert abs(got[0][0] - 0.5) < 0.08 and got[0][1] > 0.98
    assert got[1] == (0, 0) and got[2] == got[3] == got[4] == (1, 1) and got[5] == (0, 0)
    # Shingles across the seam are the only ones that a merge lacks.
    both = spark.createDataFrame([(base, other, base + " " + other)], "a string, b string, c string").select(
        likeness(merge(sketch(F.col("a")), sketch(F.col("b"))), sketch(F.col("c")))).first()[0]
    assert both > 0.99
    sizes = {r[0]: r[1] for r in documents.select("doc_id", F.size(sketch(F.col("text")))).collect()}
    assert sizes[4] == sizes[5] == sizes[6] == 0 and sizes[7] == sizes[13] == 1 and sizes[8] > 3000
