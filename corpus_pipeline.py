"""A corpus-cleaning pipeline: documents in, a mixed training set out.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` has the columns of the ``documents`` table and ``sf_dir`` holds the other
tables, and returns what it keeps. Null and empty texts have no words: they score as
ordinary, count as copies of each other, hold no benchmark text or credentials, and take
no part in the mix. Repeated rows are copies, documents without an id all stay, texts of
any length are read whole, and an empty table stays empty. ``run`` applies them all; between stages the
documents are written below ``spark.checkpoint.dir``, so a stage can be repeated
without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored
from contextcast.llm.credentials import find_secrets, redacted
from contextcast.llm.decontaminate import find_benchmark_text
from contextcast.llm.mixing import mix_sources
from contextcast.llm.simhash import one_of_each
from contextcast.llm.toxicity import score_toxicity, train_from_labels

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. The classifier learns from the labelled documents of the corpus."""
    model = train_from_labels(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return one_of_each(docs).select(*COLUMNS)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return find_benchmark_text(docs, read(spark, sf_dir, "benchmark")).where("n_hit = 0").select(*COLUMNS)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    clean = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target weight and put the readings in training order."""
    return mix_sources(docs)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("benchmark_text", benchmark_text),
          ("secrets", secrets), ("source_mix", source_mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
