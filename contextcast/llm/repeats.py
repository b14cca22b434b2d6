"""Remove passages that repeat across or within documents, found by doubling window lengths.

A window of ``span`` words can only repeat if the half-length windows in it repeat.
So the search has two levels:

1. Half-length windows. Of those in each full window the one with the smallest hash
   stands for it, so consecutive full windows mostly share one, their anchor. An
   anchor that occurs once settles all its windows: none repeats.
2. Windows of full length, only around anchors that repeat. Where a whole stretch of
   windows around an anchor has been seen before, the stretch is settled at once.
   The rest, at the edges of repeated passages, are compared window by window.

Only the first occurrence of a window, by document id and position, stays. What is
grouped are hashes and positions. Each batch settles its own repeats first, so a
passage in a third of all documents reaches the shuffle once per batch, and no group
grows with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored, with_columns
from contextcast.session import ship_package

SPAN = 20
#: Distinct words whose hashes a worker remembers before it starts anew.
REMEMBERED = 1_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Place of documents without an id: after all others.
LAST = 2**63 - 1

#: What a batch knows of a stretch: it repeats; its anchor is the only one; its anchor
#: occurs again. A witness tells other batches that an anchor exists.
SETTLED, SINGLE, SHARED, WITNESS = range(4)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word."""
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(a: np.ndarray, b: np.ndarray, which: int = 0) -> np.ndarray:
    """One hash for two in order."""
    out = (a * FACTORS[which] ^ b) * FACTORS[1 - which]
    return out ^ out >> np.uint64(31)


def window_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hashes of all windows: a window's is that of its halves, an odd word is added last."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return words
    half = window_hashes(words, length // 2, which)
    out = mixed(half[:len(words) - 2 * (length // 2) + 1], half[length // 2:], which)
    return mixed(out[:len(words) - length + 1], words[length - 1:], which) if length % 2 else out


def anchored_stretches(words: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, first window and number of windows for every anchor of a text."""
    full = window_hashes(words, span)
    if not len(full):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    half = window_hashes(words, span // 2)
    inside = np.lib.stride_tricks.sliding_window_view(half, span - span // 2 + 1)
    anchor = inside.argmin(axis=1) + np.arange(len(full))
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(full)])
    # The first and last window of a stretch overlap, so together they hold all its words.
    stretch = mixed(mixed(full[first], full[first + count - 1]), count.astype(np.uint64))
    return half[anchor[first]], stretch, first, count


def _settle(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows repeat an earlier row of the batch with equal ``keys``."""
    order = np.lexsort((start, doc, *keys))
    new = np.zeros(len(doc), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    first = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
    out = np.empty(len(doc), bool)
    out[order] = (doc[order][first] != doc[order]) | (start[order][first] != start[order])
    return out


def repeated_marks(texts: DataFrame, span: int = SPAN) -> DataFrame:
    """Stretches (doc, start, count, open) that repeat; where ``open``, single windows have to be compared."""
    schema = "anchor long, part long, stretch long, doc long, start int, count int, state int"

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [anchored_stretches(word_hashes(t), span) for t in frame["text"]]
            sizes = [len(f[0]) for f in found]
            anchor, stretch, start, count = (np.concatenate(c) for c in zip(*found))
            anchor, stretch = anchor.view(np.int64), stretch.view(np.int64)
            doc = np.repeat(frame["doc"].to_numpy(np.int64), sizes)
            repeat = _settle([anchor, stretch], doc, start)
            _, first, group, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            shared = times[group] > 1
            # A shared anchor is grouped by its stretch, and one row tells other batches of it.
            part = np.where(repeat, doc, np.where(shared, stretch, 0))
            state = np.where(repeat, SETTLED, np.where(shared, SHARED, SINGLE))
            told = first[times > 1]
            rows = zip((anchor, part, stretch, doc, start, count, state),
                       (anchor[told], np.zeros_like(told), stretch[told], doc[told], start[told], count[told],
                        np.full_like(told, WITNESS)))
            yield pd.DataFrame({c.split()[0]: np.concatenate(pair) for c, pair in zip(schema.split(", "), rows)})

    rows = texts.mapInPandas(anchors, schema)
    group = Window.partitionBy("anchor", "part")
    order = Window.partitionBy("anchor", "part", "stretch").orderBy("doc", "start")
    ranked = rows.withColumn("together", F.count("*").over(group)).withColumn(
        "place", F.rank().over(order)).where(F.col("state") != WITNESS)
    settled = (F.col("state") == SETTLED) | (F.col("place") > 1)
    unique = (F.col("state") == SINGLE) & (F.col("together") == 1)
    return ranked.where(~unique).select("doc", "start", "count", (~settled).alias("open"))


def repeated_windows(texts: DataFrame, marks: DataFrame, span: int = SPAN) -> DataFrame:
    """Single windows (doc, start, count = 1) of open stretches that occur earlier as well."""
    spots = marks.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spots"))
    schema = "hash long, check long, doc long, start int, repeat boolean"

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for doc, text, spots in zip(frame["doc"], frame["text"], frame["spots"]):
                words = word_hashes(text)
                starts = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in spots]))
                hashes = [window_hashes(words, span, k) for k in (0, 1)]
                starts = starts[starts < len(hashes[0])]
                parts.append(pd.DataFrame({"hash": hashes[0][starts].view(np.int64), "check": hashes[1][starts].view(np.int64),
                                           "doc": doc, "start": starts}))
            rows = pd.concat(parts)
            rows["repeat"] = _settle([rows[c].to_numpy() for c in ("hash", "check")], rows["doc"].to_numpy(),
                                     rows["start"].to_numpy())
            yield rows

    rows = texts.join(spots, "doc").select("doc", "text", "spots").mapInPandas(windows, schema)
    part = F.when(F.col("repeat"), F.col("doc")).otherwise(F.lit(None).cast("long"))
    place = F.rank().over(Window.partitionBy("hash", "check", part).orderBy("doc", "start"))
    return rows.withColumn("place", place).where("repeat or place > 1").select("doc", "start", F.lit(1).alias("count"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``span`` words that covers it also starts earlier:
    in a document with a smaller id, or before it in the same one. Kept words are
    joined by one space. Null and short texts have no windows and keep all words.
    Ids should be unique: rows that share one are read as the same place, so
    copies of a row don't remove each other, and lose what either repeats. Rows
    without an id count as such a place after all others. Columns of ``docs``
    with these names are replaced.
    """
    ship_package(docs.sparkSession)
    place = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST))
    texts = docs.select(place.alias("doc"), F.col(f"`{text_col}`").alias("text"))
    marks = stored(repeated_marks(texts, span), "repeated_stretches")
    single = stored(repeated_windows(texts, marks, span), "repeated_windows")
    gone = marks.where("not open").drop("open").unionByName(single).groupBy("doc").agg(
        F.collect_list(F.struct("start", "count")).alias("__gone"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, spots in zip(texts, gone):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            steps = np.zeros(len(words) + 1, np.int64)
            for s in spots if spots is not None else ():
                if s["start"] < len(words):
                    steps[s["start"]] += 1
                    steps[min(len(words), s["start"] + s["count"] + span - 1)] -= 1
            keep = np.cumsum(steps[:-1]) == 0
            kept = words if keep.all() else [w for w, k in zip(words, keep) if k]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    joined = docs.withColumn("__doc", place).join(gone.withColumnRenamed("doc", "__doc"), "__doc", "left")
    done = joined.withColumn("__cut", cut(F.col(f"`{text_col}`"), F.col("__gone")))
    return with_columns(done, {c: F.col("__cut")[c] for c in ("n_words", "n_removed", "kept_text")}).drop("__doc", "__gone", "__cut")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    kept = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
