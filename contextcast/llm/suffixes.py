"""Remove long byte strings that occur more than once, found with suffix arrays.

Two equal strings of ``span`` bytes have the same smallest hash among their short
pieces. So texts are cut into stretches of windows that share this hash, their anchor,
and equal windows always meet under one anchor. Equal stretches are counted once.

Stretches whose anchor occurs again are dealt into shards of bounded size, and each
shard is sorted in two stages. Only suffixes smaller than their successor are sorted
directly. The others follow from them: a scan of the sorted suffixes, byte by byte,
places each suffix's predecessor next in its own bucket. Neighbours with a common prefix
of ``span`` bytes then mark the repeated windows.

An anchor with very many different stretches around it, such as the end of a line that
thousands of texts share, doesn't fit a shard. Its windows are grouped by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored, with_columns
from contextcast.llm.repeats import LAST, mixed, window_hashes
from contextcast.session import ship_package

SPAN = 400
#: Bytes of the pieces whose hashes are compared to find anchors.
PIECE = 16
#: Windows in one stretch at most; a monotonous text has one anchor throughout.
LONGEST = 4096
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
#: Bytes that are sorted together, and different stretches of an anchor that may be among them.
SHARD_BYTES = 2 << 20
CROWDED = 4000


def anchors(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``span`` bytes the smallest hash of the pieces in it, and the hashes of all pieces."""
    size = min(PIECE, span)
    low = window_hashes(data.astype(np.uint64) + np.uint64(1), size)
    width, low = span - size + 1, mixed(low, low >> np.uint64(32))
    known, step = low, 1
    while 2 * step <= width:
        known, step = np.minimum(known[:-step], known[step:]), 2 * step
    return np.minimum(known[:len(low) - width + 1], known[width - step:]), low


def stretches(text: bytes, span: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Anchor, digest, first window and number of windows of every stretch of ``text``, and
    whether its anchor occurs in it again, as it does where the text repeats itself at once."""
    for at in range(0, len(text) - span + 1, BLOCK):
        found, low = anchors(np.frombuffer(text[at:at + BLOCK + span - 1], np.uint8), span)
        more = len(low) - len(found)
        new = np.r_[True, found[1:] != found[:-1]]
        start = np.flatnonzero(new)
        # Long stretches are cut at equal distances from their start.
        new |= (np.arange(len(found)) - start[np.cumsum(new) - 1]) % LONGEST == 0
        start = np.flatnonzero(new)
        count = np.diff(np.r_[start, len(found)])
        for anchor, first, windows in zip(found[start], start.tolist(), count.tolist()):
            again = np.count_nonzero(low[first:first + windows + more] == anchor) > 1
            yield int(anchor.view(np.int64)), digest(text[at + first:at + first + windows + span - 1]), at + first, windows, again


def digest(piece: bytes) -> int:
    return xxhash.xxh64_intdigest(piece) - (1 << 63)


def sorted_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions of ``data`` in the order of the next ``depth`` bytes; ties in any order."""
    data = np.r_[data, np.uint8(255)]
    n = len(data)
    ahead = np.sign(np.diff(data.astype(np.int16)))
    # Within a run of one byte, the byte after the run decides.
    turn = np.minimum.accumulate(np.where(ahead != 0, np.arange(n - 1), n - 1)[::-1])[::-1]
    small = np.r_[np.r_[ahead, -1][turn] > 0, False]
    # A larger suffix needs its successors up to the next smaller one.
    next_small = np.minimum.accumulate(np.where(small, np.arange(n), n - 1)[::-1])[::-1]
    needed = np.zeros(n + 1, np.int32)
    ends = np.flatnonzero(wanted & ~np.r_[wanted[1:], False])
    starts = np.flatnonzero(wanted & ~np.r_[False, wanted[:-1]])
    np.add.at(needed, starts, 1)
    np.add.at(needed, next_small[ends] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0

    text = data.tobytes()
    direct = np.flatnonzero(small & needed)
    direct = direct[np.argsort(data[direct], kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[255].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        placed = waiting[byte]
        last = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        while len(last):
            before = last[last > 0] - 1
            last = before[(data[before] == byte) & needed[before]]
            placed.append(last)
        placed.append(np.array(sorted(direct[bounds[byte]:bounds[byte + 1]].tolist(), key=lambda i: text[i:i + depth]), np.int64))
        bucket = np.concatenate(placed)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & needed[before]]
        target = data[before]
        before = before[np.argsort(target, kind="stable")]
        at = np.flatnonzero(np.bincount(target, minlength=256))
        for goal, part in zip(at, np.split(before, np.cumsum(np.bincount(target, minlength=256)[at])[:-1])):
            waiting[goal].append(part)
        done.append(bucket)
    order = np.concatenate(done)
    return order[np.r_[wanted, False][order]]


def repeated_starts(parts: list[bytes], copied: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positions of the joined ``parts`` start a window that occurs again, in any part; all do in ``copied`` ones.
    And which start a window that occurs at a smaller position too."""
    sizes = np.array([len(p) for p in parts])
    ends, text = np.cumsum(sizes), b"".join(parts)
    inside = np.arange(len(text)) <= np.repeat(ends, sizes) - span
    order = sorted_suffixes(np.frombuffer(text, np.uint8), inside, span)
    same = np.fromiter((text[a:a + span] == text[b:b + span] for a, b in zip(order[:-1].tolist(), order[1:].tolist())),
                       bool, max(0, len(order) - 1))
    out = np.repeat(copied, sizes) & inside
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    later = np.zeros(len(text), bool)
    if len(order):
        heads = np.flatnonzero(np.r_[True, ~same])
        first = np.minimum.reduceat(order, heads)
        later[order] = order > np.repeat(first, np.diff(np.r_[heads, len(order)]))
    return out, later


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of marks."""
    edge = np.flatnonzero(np.diff(np.r_[0, marked.astype(np.int8), 0]))
    return edge[::2], edge[1::2] - edge[::2]


def repeated_bytes(texts: DataFrame, span: int = SPAN, crowded: int = CROWDED) -> DataFrame:
    """``doc``, ``start``, ``count``: runs of windows in rows (doc, text: binary) that occur more than once.

    ``later`` tells whether they also occur earlier: in a smaller ``doc``, or before in the same one.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(*s, doc) for doc, text in zip(frame["doc"], frame["text"]) for s in stretches(text, span)]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "start", "count", "again", "doc"])

    marks = stored(texts.mapInPandas(cut, "anchor long, digest long, start long, count int, again boolean, doc long"), "stretches")
    kinds = marks.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("doc", "start", "count")).alias("at"))
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("together"), F.count("*").alias("kinds"),
                                         F.max("again").alias("again")).where("together > 1 or again").drop("again")
    kinds = stored(kinds.join(shared, "anchor").select(
        "anchor", "digest", (F.col("copies") > 1).alias("copied"), (F.col("kinds") > crowded).alias("crowded"), "at.*"), "repeated_stretches")
    size = kinds.agg(F.sum(F.col("count") + span)).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text, spots in zip(frame["doc"], frame["text"], frame["spots"]):
                for s in spots:
                    piece = text[s["start"]:s["start"] + s["count"] + span - 1]
                    # Another row may have the same id and a different text.
                    if digest(piece) == s["digest"]:
                        rows.append((s["anchor"], s["digest"], s["copied"], s["crowded"], doc, s["start"], piece))
            yield pd.DataFrame(rows, columns=["anchor", "digest", "copied", "crowded", "doc", "start", "piece"])

    spots = kinds.groupBy("doc").agg(F.collect_list(F.struct("anchor", "digest", "copied", "crowded", "start", "count")).alias("spots"))
    parts = stored(texts.join(spots, "doc").select("doc", "text", "spots").mapInPandas(
        pieces, "anchor long, digest long, copied boolean, crowded boolean, doc long, start long, piece binary"), "stretch_texts")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        # Rows with the same id and text bring a stretch twice. In order of place, smaller positions are earlier ones.
        frame = frame.drop_duplicates(["anchor", "digest"]).sort_values(["doc", "start"])
        at = np.cumsum([0, *map(len, frame["piece"])])
        again, later = repeated_starts(frame["piece"].tolist(), frame["copied"].to_numpy(bool), span)
        start, count = map(np.concatenate, zip(_runs(again & ~later), _runs(later)))
        part = np.searchsorted(at, start, "right") - 1
        return frame[["anchor", "digest", "doc", "start"]].iloc[part].assign(
            skip=start - at[part], windows=count, later=later[start])

    found_schema = "anchor long, digest long, doc long, start long, skip long, windows long, later boolean"
    sorted_parts = parts.where("not crowded").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy(
        "shard").applyInPandas(search, found_schema)

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = [window_hashes(np.frombuffer(p, np.uint8).astype(np.uint64) + np.uint64(1), span) for p in frame["piece"]]
            each = frame[["anchor", "digest", "copied", "doc", "start"]].loc[np.repeat(frame.index, list(map(len, hashes)))]
            if hashes:
                yield each.assign(window=np.concatenate(hashes).view(np.int64), skip=np.concatenate([np.arange(len(h)) for h in hashes]))

    single = stored(parts.where("crowded").mapInPandas(
        windows, "window long, anchor long, digest long, doc long, start long, skip long, copied boolean"), "crowded_windows")
    place = F.struct("doc", (F.col("start") + F.col("skip")).alias("at"))
    again = single.groupBy("anchor", "window").agg(
        F.count("*").alias("times"), F.max("copied").alias("copied"), F.min(place).alias("first")).where(
        "times > 1 or copied").select("anchor", "window", "first")
    hashed = single.join(again, ["anchor", "window"]).select(
        "anchor", "digest", "doc", "start", "skip", F.lit(1).cast("long").alias("windows"), (place > F.col("first")).alias("later"))

    found = sorted_parts.unionByName(hashed).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct("doc", "start", "skip", "windows", "later")).alias("runs"))
    # What was searched is the first of equal stretches; all windows of the others occur earlier.
    copy = (F.col("doc") != F.col("run.doc")) | (F.col("start") != F.col("run.start"))
    return marks.join(found, ["anchor", "digest"]).select("doc", "start", F.explode("runs").alias("run")).select(
        "doc", (F.col("start") + F.col("run.skip")).alias("start"), F.col("run.windows").alias("count"),
        (F.col("run.later") | copy).alias("later"))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN,
                          crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_bytes`` and ``n_later``.

    A byte of the UTF-8 text goes if a string of ``span`` bytes that covers it also
    starts anywhere else, in the same text or another; so every copy goes, the first
    included. ``n_spans`` counts the removed stretches. What is left is binary, since
    a cut may fall inside a character. Null and short texts have no such strings.
    ``n_later`` counts the removed bytes in strings that also start earlier, in a text
    of smaller id or before in the same text. So it tells the texts that repeat
    something from the one that has it first; rows that share an id have the same place.
    Repeated rows remove each other. Rows that share an id lose what either repeats;
    rows without one count as such rows. Texts of any length are read whole. Columns
    of ``docs`` with these names are replaced.
    """
    ship_package(docs.sparkSession)
    place = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST))
    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))
    texts = docs.select(place.alias("doc"), text.alias("text")).where(F.length("text") >= span)
    gone = repeated_bytes(texts, span, crowded).groupBy("doc").agg(F.collect_list(F.struct("start", "count", "later")).alias("__gone"))

    def covered(size: int, spots: list) -> np.ndarray:
        steps = np.zeros(size + 1, np.int64)
        for s in spots:
            steps[min(s["start"], size)] += 1
            steps[min(s["start"] + s["count"] + span - 1, size)] -= 1
        return np.cumsum(steps[:-1]) > 0

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_bytes binary, n_later long")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for data, spots in zip(texts, gone):
            if spots is None or not len(spots):
                out.append((len(data), 0, 0, data, 0))
                continue
            removed = covered(len(data), spots)
            later = covered(len(data), [s for s in spots if s["later"]])
            out.append((len(data), int(removed.sum()), len(_runs(removed)[0]), np.frombuffer(data, np.uint8)[~removed].tobytes(),
                        int(later.sum())))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes", "n_later"])

    joined = docs.withColumn("__doc", place).join(gone.withColumnRenamed("doc", "__doc"), "__doc", "left")
    done = joined.withColumn("__cut", cut(text, F.col("__gone")))
    return with_columns(done, {c: F.col("__cut")[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_bytes", "n_later")}).drop(
        "__doc", "__gone", "__cut")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in long strings that occur again, a digest of the rest, and how many occur earlier."""
    kept = remove_repeated_bytes(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"), "n_later")
