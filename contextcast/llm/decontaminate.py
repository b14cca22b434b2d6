"""Find benchmark passages in documents by winnowed fingerprints.

Texts are compared as lower-cased words of letters and digits. Every window of
``span`` consecutive item words counts; an item with fewer words is one window.
Winnowing keeps the smallest hash of ``gram`` words in each window, so a document
that holds a whole window is sure to share a kept fingerprint with the item. The
documents' fingerprints are joined with the benchmark's, and each hit is extended
to the full windows around it.

The benchmark is read in blocks of a bounded number of words. Each block's index
is shipped to the executors, and documents are searched where they lie, without a
shuffle and without limits on hits.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored, with_columns
from contextcast.session import ship_package

SPAN, GRAM = 10, 5
#: Words of one benchmark block; its index takes about 40 bytes a word.
BLOCK_WORDS = 2_000_000

#: ASCII letters in lower case and digits stay, other ASCII bytes separate words.
LETTERS = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FACTOR = 0x9E3779B97F4A7C15
UNKNOWN = np.uint64(2**64 - 1)
FOUND = "n_words int, spans array<struct<start:int,end:int>>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; UNKNOWN where one of them is 0."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, known = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(size):
        part = values[k:k + count]
        out = (out ^ part) * np.uint64(FACTOR)
        out ^= out >> np.uint64(29)
        known &= part != 0
    return np.where(known, out, UNKNOWN)


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of hashes that are the smallest in some ``window`` consecutive ones."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    padded = np.r_[np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)]
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, window).max(axis=1) == hashes)


class BenchmarkIndex:
    """Fingerprints and full windows of a block of items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, str | None]], span: int = SPAN, gram: int = GRAM) -> None:
        self.span, self.gram = span, gram
        self.values: dict[bytes, int] = {}
        holders: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        kept: set[int] = set()
        for item, text in items:
            found = split_words(text)
            if not found:
                continue
            for w in found:
                self.values.setdefault(w, xxhash.xxh64_intdigest(w) or 1)
            values, size = self.numbers(found), min(span, len(found))
            for h in set(gram_hashes(values, size).tolist()):
                holders[size][h].add(item)
            if size == span:
                grams = gram_hashes(values, gram)
                kept.update(grams[winnowed(grams, span - gram + 1)].tolist())
        self.kept = np.array(sorted(kept), np.uint64)
        self.windows = {size: np.array(sorted(at), np.uint64) for size, at in holders.items()}
        self.items = {size: [sorted(at[h]) for h in sorted(at)] for size, at in holders.items()}

    def numbers(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.values.get, found, repeat(0)), np.uint64, len(found))

    @staticmethod
    def _among(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``hashes`` are in the sorted ``table``, and where."""
        at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return table[at] == hashes, at

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, word spans covered by item windows, and the items found."""
        found = split_words(text)
        values = self.numbers(found)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for size, table in self.windows.items():
            hashes = gram_hashes(values, size)
            starts = np.flatnonzero(hashes != UNKNOWN)
            if size == self.span and len(starts):
                grams = gram_hashes(values, self.gram)
                seeds = winnowed(grams, self.span - self.gram + 1)
                seeds = seeds[self._among(self.kept, grams[seeds])[0]]
                around = np.unique(seeds[:, None] - np.arange(self.span - self.gram + 1))
                starts = np.intersect1d(starts, around, assume_unique=True)
            if not len(starts):
                continue
            hit, at = self._among(table, hashes[starts])
            starts = starts[hit]
            for where in np.unique(at[hit]):
                items.update(self.items[size][where])
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > size)
                spans += zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + size).tolist())
        return len(found), sorted(spans), sorted(items)


def _covered(spans: Column) -> Column:
    """How many words lie in at least one span."""
    zero = F.struct(F.lit(0).alias("to"), F.lit(0).alias("words"))
    return F.aggregate(F.sort_array(spans), zero, lambda a, s: F.struct(
        F.greatest(a["to"], s["end"]).alias("to"),
        (a["words"] + F.greatest(s["end"] - F.greatest(s["start"], a["to"]), F.lit(0))).alias("words")),
        lambda a: a["words"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", span: int = SPAN, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside item windows), ``hit_spans`` and ``hit_items``.

    Spans count words, end exclusive. A null text has no words, and an item
    without words is never found; an item without an id is listed as an empty
    string. Repeated documents get equal results and repeated items count once.
    Columns of ``docs`` with these names are replaced. Without benchmark items
    nothing is hit.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (4 * block_words)))
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([(r["item"], r["text"]) for r in block.collect()], span))

        @F.pandas_udf(FOUND)
        def search(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([index.value.search(t) for t in texts], columns=["n_words", "spans", "items"])

        parts.append(f"__block_{k}")
        docs = docs.withColumn(parts[-1], search(F.col(f"`{text_col}`")))
        if blocks > 1:
            docs = stored(docs, "benchmark_hits")  # one block's index in memory at a time
    spans, found = (F.flatten(F.array(*[F.col(p)[field] for p in parts])) for field in ("spans", "items"))
    merged = with_columns(docs, {"n_words": F.col(parts[0])["n_words"].cast("long"), "n_hit": _covered(spans).cast("long"),
                                 "hit_spans": spans, "hit_items": F.sort_array(F.array_distinct(found))})
    return merged.drop(*parts)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = find_benchmark_text(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
