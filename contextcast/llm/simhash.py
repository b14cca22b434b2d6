"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has a bit for each of 64 positions: set if over half of the text's
shingle hashes have it set. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and groups are the connected components.

The search is sharded. Fingerprints are cut into ``max_bits`` + 2 blocks; two that
are close agree on at least two whole blocks, so each fingerprint joins one shard
for every pair of blocks. A shard's distinct fingerprints go into a BK-tree, where
a child hangs at its Hamming distance to its parent, and a search follows only the
edges that can hold a match. Each shard reports the links that connect its
members, one per member at most, so groups of copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored
from contextcast.llm.components import smallest_reachable
from contextcast.operators.sizing import broadcast_if_small
from contextcast.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles counted at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words of ``text``; 0 without words."""
    # Both methods of bytes touch ASCII letters and white space only.
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    count = max(1, len(w) - shingle + 1)
    ones, digest, join = np.zeros(64, np.int64), xxhash.xxh64_intdigest, b" ".join
    for at in range(0, count, BLOCK):
        size = min(BLOCK, count - at)
        parts = [w[at + k:at + k + size] for k in range(min(shingle, len(w)))]
        if len(w) < shingle:
            parts = [[x] for x in w]
        hashes = np.fromiter((digest(join(s), SEED) for s in zip(*parts)), np.uint64, size)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row."""
    ship_package(docs.sparkSession)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.array([fingerprint(t, shingle) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(batches, "doc_id long, fingerprint long")


class BKTree:
    """Numbers under Hamming distance; children are keyed by their distance to the parent."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (value ^ node[0]).bit_count()
            if not distance:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root]
        while open_nodes:
            at, children = open_nodes.pop()
            distance = (value ^ at).bit_count()
            if distance <= radius:
                found.append(at)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        return found


def shard_links(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links (id, id) that connect all members (fingerprint, id) within ``radius``, directly or in steps."""
    tree, name, parent, links = BKTree(members[0][0]), dict(members[:1]), {}, []

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    for value, node in members[1:]:
        for near in tree.within(value, radius):
            a, b = root(node), root(name[near])
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((node, name[near]))
        tree.add(value)
        name[value] = node
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between rows (fingerprint, node) of distinct fingerprints."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("part"))
        for i, (a, b) in enumerate(combinations(masks, 2))]))
    rows = distinct.select("fingerprint", "node", shards.alias("s")).select("s.pair", "s.part", "fingerprint", "node")
    rows = rows.repartition("pair", "part").sortWithinPartitions("pair", "part", "fingerprint")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            ends, out = np.r_[starts[1:], len(rows)], []
            for lo, hi in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                values = rows[lo:hi, 2].astype(np.uint64).tolist()
                out += shard_links(list(zip(values, rows[lo:hi, 3].tolist())), max_bits)
            return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

        for frame in frames:
            rows = frame.to_numpy(np.int64)
            # The last shard may go on in the next batch.
            fresh = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = fresh[-1] + 1 if len(fresh) else 0
            if held and (cut or (held[-1][-1, :2] != rows[0, :2]).any()):
                same = cut if cut and (held[-1][-1, :2] == rows[0, :2]).all() else 0
                yield links(np.concatenate([*held, rows[:same]]))
                rows, cut, held = rows[same:], cut - same, []
            if cut:
                yield links(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield links(np.concatenate(held))

    return rows.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included. Null, empty and blank texts have fingerprint 0 and
    are linked like others. Repeated rows come out as often as they go in. Rows
    without a doc_id take part through their text alone; a group of such rows has
    no component_id. An empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    groups = smallest_reachable(near_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest id stays, once.

    Different texts that share an id are judged each by its own group. Rows without an id
    cannot be told apart and all stay. Only the ids of rows that go are joined to the
    documents, so these move only if that list is long.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle, max_bits).where("doc_id is not null"), "near_copies")
    seen = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("times"))
    leave = stored(seen.where("times > 1 or doc_id <> component_id").select(F.col("doc_id").alias("__id"), "times"), "copies_by_id")
    place = F.col(f"`{id_col}`").cast("long")
    single = docs.join(broadcast_if_small(leave), place == F.col("__id"), "left_anti")

    ship_package(docs.sparkSession)
    mark = F.pandas_udf(lambda texts: pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)), "long")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__id"), F.col("fingerprint").alias("__mark")).distinct()
    shared = docs.join(broadcast_if_small(leave.where("times > 1")), place == F.col("__id"), "left_semi").withColumn(
        "__id", place).withColumn("__mark", mark(F.col(f"`{text_col}`")))
    return single.unionByName(shared.join(first, ["__id", "__mark"], "left_semi").dropDuplicates(["__id", "__mark"]).drop("__id", "__mark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id of its group of near copies."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
