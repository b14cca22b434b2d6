"""Mix text sources to target weights along a time-varying curriculum.

Training time is cut into phases of equal length, and each source has a weight
in every phase. A source's share of the words is its weight integrated over all
phases. No source is repeated more than ``max_repeats`` times; what that limit
takes from one source is shared by weight among the others.

Within a source, documents lie in a seeded order and each takes an interval of
the source's word supply; the supply repeats until the target is reached.
Inverting the source's cumulative demand turns the interval's start into a
position in training time between 0 and 1, and sorting by position gives the
order in which to train.

A source may hold most of the corpus: running word counts are built per hashed bucket
of a source, from sizes alone, and joined by totals that are aggregated first. The only
steps on one task are those over one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextcast.llm.common import WORD, read, stored
from contextcast.operators.sizing import broadcast_if_small

#: Weights by phase. Sources in code-point order take the columns in turn, over and over.
#: The columns average 5, 2 and 1.
CURRICULUM = ((6.0, 1.0, 1.0), (4.0, 3.0, 1.0))
#: Buckets of a source, and places in each.
BUCKETS, SPAN = 1024, 1 << 42


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, curriculum: Sequence[Sequence[float]] = CURRICULUM,
                   max_repeats: float = 3.0) -> DataFrame:
    """Words to take from each source, from one row (source_key, source_size) per source.

    With sources sorted by how soon they reach their limit, the words per unit of
    weight that the rest may take is highest exactly where the limits stop binding.
    """
    slots = len(curriculum[0])
    weights = [sum(phase[i] for phase in curriculum) / len(curriculum) for i in range(slots)]
    slot = (F.row_number().over(Window.orderBy("source_key")) - 1) % slots
    ranked = (sizes.withColumn("slot", slot.cast("int"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("slot") + 1))
              .withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = ranked.withColumn("level", (total - before) / rest)
    return level.select("source_key", "source_size", "slot", F.least(
        "limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def training_time(share: Column, slot: Column, curriculum: Sequence[Sequence[float]] = CURRICULUM) -> Column:
    """When a source has delivered ``share`` of its words: the inverse of its cumulative demand."""
    phases = len(curriculum)
    done, time = [0.0] * len(curriculum[0]), F.lit(0.0)
    totals = [sum(column) for column in zip(*curriculum)]
    at = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), slot + 1)
    for phase in curriculum:
        part = [w / t for w, t in zip(phase, totals)]
        inside = F.coalesce(F.try_divide(share - at(done), at(part)), F.lit(0.0))
        time = time + F.least(F.greatest(inside, F.lit(0.0)), F.lit(1.0)) / phases
        done = [d + p for d, p in zip(done, part)]
    return time


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             curriculum: Sequence[Sequence[float]] = CURRICULUM, max_repeats: float = 3.0,
             seed: int = 7) -> DataFrame:
    """One row per document with what the mix takes of it, and when.

    The row holds the document as struct ``doc`` and ``size``, ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted) and ``readings``:
    for every time that it is read, the ``words`` taken and the ``position`` in
    training time, in this order. The last document that a target reaches is taken in
    part. A null text has size 0 and is never read; null sources form one source,
    ordered last. Repeated rows count as documents of their own, which share an
    interval of the supply.
    """
    source = F.col(f"`{source_col}`")
    # The hash places a document within its source; its first bits are the bucket.
    place = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`").cast("string")).bitwiseAND(BUCKETS * SPAN - 1)
    # Columns stay apart until the end, so that those which the caller drops are never shuffled.
    fields = {f"doc_{i}": c for i, c in enumerate(docs.columns)}
    sized = docs.select(
        *[F.col(f"`{c}`").alias(name) for name, c in fields.items()], word_count(F.col(f"`{text_col}`")).alias("size"),
        place.alias("place"), F.when(source.isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), source)).alias("source_key"))

    sizes = stored(sized.select("source_key", F.floor(F.col("place") / SPAN).alias("bucket"), "place", "size"), "document_sizes")
    parts = sizes.groupBy("source_key", "bucket").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size")),
                             curriculum, max_repeats)
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    layout = stored(parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(
        targets, "source_key").drop("part_size"), "source_layout")

    inside = Window.partitionBy("source_key", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.groupBy("source_key", "bucket", "place").agg(F.sum("size").alias("width")).withColumn(
        "inside", F.coalesce(F.sum("width").over(inside), F.lit(0))).join(
        broadcast_if_small(layout), ["source_key", "bucket"]).withColumn("before", F.col("part_start") + F.col("inside")).drop(
        "bucket", "part_start", "inside")

    # Few numbers meet each text, so the texts need not be sorted for the join.
    placed = sized.join(places.hint("shuffle_hash"), ["source_key", "place"])
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    room = F.greatest(rest - F.col("before"), F.lit(0))
    last = F.when(room >= F.col("width"), F.col("size")).otherwise(F.floor(room * F.col("size") / F.col("width")))
    taken = placed.withColumn("taken", (whole * F.col("size") + last).cast("long"))
    reading = lambda copy: F.struct(
        F.least("size", F.col("taken") - copy * F.col("size")).alias("words"),
        training_time((copy * F.col("source_size") + F.col("before")) / F.col("target"), F.col("slot"), curriculum).alias("position"))
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    doc = F.struct(*[F.col(name).alias(c) for name, c in fields.items()])
    return taken.select(doc.alias("doc"), "size", "source_size", "target", "taken",
                        F.transform(F.coalesce(copies, F.array().cast("array<int>")), reading).alias("readings"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                curriculum: Sequence[Sequence[float]] = CURRICULUM, max_repeats: float = 3.0,
                seed: int = 7) -> DataFrame:
    """The mixed corpus in training order: a row for every time that a document is read.

    Adds ``words`` (how many of its words this reading takes) and ``position``
    (training time from 0 to 1), by which the rows are range-sorted. Columns of
    ``docs`` with these names are replaced. An empty corpus gives an empty mix.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, curriculum, max_repeats, seed)
    mixed = plan.select("doc", F.explode("readings").alias("reading")).select("doc", "reading.*")
    kept = [c for c in docs.columns if c not in ("words", "position")]
    return mixed.orderBy("position", f"doc.{id_col}").select(
        *[F.col(f"doc.`{c}`") for c in kept], "words", "position")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document and when, in training order.

    Beside the sizes and its source's target, a document has the number of times it is
    read and the training time, from 0 to 1, of the first and last. Documents that are
    never read come last and have no time.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = plan_mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken", F.col("readings.position").alias("times"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", F.size("times").cast("long").alias("n_readings"),
        F.array_min("times").alias("first_position"), F.array_max("times").alias("last_position")).orderBy(
        F.col("first_position").asc_nulls_last(), "doc_id")
