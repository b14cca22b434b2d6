"""Group the spelling variants of words with a trie over letter counts.

Letters are dealt into groups, and a word is described by how many of its letters fall
into each. One edit changes at most two of these counts: an added letter is a surplus of
one, a missing letter a deficit of one, a changed letter both. Words hang in a trie that
branches on one group's count after the other, and a depth-first search follows every
branch that the word's remaining surplus and deficit can pay for. Words reached this way
are compared letter by letter.

Words are dealt into shards by their halves. An edit leaves at least one half of a word as
it is, so two words that are one edit apart share the shard of their first half or that of
their last. Many small shards hang in one trie, side by side below its root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextcast.llm.common import stored
from contextcast.session import ship_package

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A variant's form is at least so many times as frequent.
FORM_FACTOR = 10
GROUPS = 16
#: Letters: A-Z, a-z and those of the Latin-1 range.
LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
#: Distinct words that a task counts before it hands them on.
HELD = 200_000
#: Rows that share a trie, unless one shard has more.
TOGETHER = 30_000
#: Open branches that are followed at once, and words below a branch that end the descent.
BLOCK, FEW = 30_000, 2


def lower(text: str) -> str:
    """``text`` with A-Z, and no other letter, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for runs of ``least_letters`` letters or more that occur ``least`` times; null texts have none."""
    ship_package(docs.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                words.update(w for w in WORD.findall(lower(text or "")) if len(w) >= least_letters)
                if len(words) > HELD:
                    yield pd.DataFrame({"word": list(words), "n": list(words.values())})
                    words.clear()
        if words:
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    return docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each word fall into each group."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or changed letter leads from ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


class LetterTrie:
    """Words below their shard and the successive counts of their letter groups."""

    def __init__(self, shards: np.ndarray, words: list[str]) -> None:
        counts = np.column_stack([shards, letter_counts(words)])
        self.order = np.lexsort(counts.T[::-1])
        self.searched, self.counts = counts, counts[self.order]
        self.base = counts.max(axis=0) + 3
        # A node is a run of sorted words with equal counts so far; it is found by its parent and its own count.
        new, node = np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        new[:1] = True
        self.keys, self.first = [], [np.array([0, len(words)])]
        for column, base in zip(self.counts.T, self.base):
            new[1:] |= np.diff(column) != 0
            first = np.flatnonzero(new)
            self.keys.append(node[first] * base + column[first] + 1)
            self.first.append(np.r_[first, len(words)])
            node = np.cumsum(new) - 1

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of two words whose counts differ by a surplus and a deficit of one at most, both ways round."""
        every = np.arange(len(self.order))
        open_branches = [(0, every, np.zeros(len(every), np.int64), np.ones(len(every), np.int64), np.ones(len(every), np.int64))]
        while open_branches:
            level, query, node, surplus, deficit = open_branches.pop()
            if len(query) > BLOCK:
                half = len(query) // 2
                open_branches += [(level, query[s], node[s], surplus[s], deficit[s]) for s in (slice(half), slice(half, None))]
                continue
            start, size = self.first[level][node], self.first[level][node + 1] - self.first[level][node]
            done = (level > 0) & (size <= FEW) | (level == len(self.keys))
            if done.any():
                size, which = size[done], np.repeat(query[done], size[done])
                place = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start[done], size)
                change = self.counts[place, 1:] - self.searched[which, 1:]
                near = (np.abs(change).sum(axis=1) <= 2) & (np.abs(change.sum(axis=1)) <= 1) & (self.order[place] != which)
                yield which[near], self.order[place[near]]
            query, node, surplus, deficit = (x[~done] for x in (query, node, surplus, deficit))
            if not len(query):
                continue
            reached = []
            for step, can in ((0, slice(None)), (1, surplus > 0), (-1, deficit > 0))[:3 if level else 1]:
                key = node[can] * self.base[level] + self.searched[query[can], level] + 1 + step
                at = np.minimum(np.searchsorted(self.keys[level], key), len(self.keys[level]) - 1)
                hit = self.keys[level][at] == key
                reached.append((query[can][hit], at[hit], surplus[can][hit] - (step > 0), deficit[can][hit] - (step < 0)))
            open_branches.append((level + 1, *map(np.concatenate, zip(*reached))))


def near_in_shards(frame: pd.DataFrame) -> pd.DataFrame:
    """For rows (shard, side, short, word, n): how many words of the shard are one edit away, and the most frequent of them.

    A shard holds words of ``short`` letters and of one more. Two of the longer kind
    meet in another shard, and two that share both halves count for the first only.
    """
    words, times = frame["word"].tolist(), frame["n"].tolist()
    short, last = frame["short"].to_numpy(), frame["side"].to_numpy() == 1
    longer = np.fromiter(map(len, words), np.int64, len(words)) > short
    half = (np.maximum(short - 1, 0) // 2).tolist()
    near, best = np.zeros(len(words), np.int64), {}
    for which, other in LetterTrie(pd.factorize(frame["shard"])[0], words).pairs():
        meet = ~(longer[which] & longer[other])
        for a, b in zip(which[meet].tolist(), other[meet].tolist()):
            if one_edit(words[a], words[b]) and not (last[a] and words[a][:half[a]] == words[b][:half[a]]):
                near[a] += 1
                best[a] = min(best.get(a, (0, "")), (-times[b], words[b]))
    found = np.flatnonzero(near).tolist()
    return pd.DataFrame({"word": [words[i] for i in found], "near": near[found],
                         "form": [best[i][1] for i in found], "form_n": [-best[i][0] for i in found]}).astype(
                             {"word": object, "form": object})


def near_words(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form`` and ``form_n`` for every row of distinct words (word, n).

    ``n_near`` counts the words one edit away. The most frequent of them, the first
    in code-point order among equals, is the ``form`` if it occurs ``factor`` times
    as often as the word. A task holds the words of a shard, which have half their
    letters in common.
    """
    half = F.shiftright(F.greatest(F.col("short") - 1, F.lit(0)), 1)
    sides = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("short")).select(
        "word", "n", "short", F.posexplode(F.array(F.left("word", half), F.right("word", half))).alias("side", "part"))
    rows = sides.select(F.concat_ws(" ", "short", "side", "part").alias("shard"), "side", "short", "word", "n").repartition(
        "shard").sortWithinPartitions("shard")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            # The last shard may go on in the next batch.
            open_from = int(np.searchsorted(frame["shard"].to_numpy() == frame["shard"].iloc[-1], True))
            if sum(map(len, held)) + open_from >= TOGETHER and (open_from or held[-1]["shard"].iloc[-1] != frame["shard"].iloc[0]):
                yield near_in_shards(pd.concat([*held, frame[:open_from]], ignore_index=True))
                held, frame = [], frame[open_from:]
            held.append(frame)
        if held:
            yield near_in_shards(pd.concat(held, ignore_index=True))

    found = rows.mapInPandas(search, "word string, near long, form string, form_n long").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    enough = -F.col("best.rank") >= factor * F.col("n")
    return words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.rank")).alias("form_n"))


def group_spellings(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least: int = LEAST_COUNT,
                    factor: int = FORM_FACTOR) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of ``docs``.

    Words are runs of Latin letters with A-Z in lower case, of ``least_letters``
    or more, that occur ``least`` times. ``near_words`` says what a form is;
    ``root`` follows forms to the last one and is the word itself if it has none.
    Repeated rows count as often as they occur. Null and empty texts and an empty
    table have no words. Only the text column is read, whole, so other columns
    don't matter.
    """
    ship_package(docs.sparkSession)
    counted = stored(count_words(docs, text_col, least_letters, least), "word_counts")
    words = stored(near_words(counted, factor), "near_words")
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is much more frequent than its variant, so chains are short; every pass halves what is left of them.
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return words.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
