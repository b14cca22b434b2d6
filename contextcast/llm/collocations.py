"""Phrases whose words belong together, counted over a prefix-free parse of the corpus.

Texts are cut at trigger words, chosen by their hash, so equal passages are cut alike
wherever they stand. A chunk ends with the first words of the next one, which makes
every phrase lie whole in some chunk and tells from the chunk alone which positions
the next one owns. The distinct chunks and how often each occurs form a dictionary.
Phrases are counted inside its entries only, times the entry's frequency, so text that
repeats across documents is read once.

Most word pairs of a corpus are rare, and no phrase around a rare pair can be frequent.
So pairs are first counted by their hash, and texts are also cut inside rare pairs. The
frequent ones travel to the tasks as a bitmap of fixed size. Where two pairs share a
bit, a rare one may stay joined; that costs time and changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored
from contextcast.llm.repeats import FACTORS, mixed
from contextcast.session import ship_package

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
#: A shorter phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
#: One word in so many triggers a cut.
CUT_EVERY = 6
#: Entries that a task counts before it hands them on, and hashes of pairs.
HELD, HELD_PAIRS = 550_000, 4_000_000
#: Bytes of text between two looks at the number of entries.
LOOK_EVERY = 1 << 20
#: Bits of the map of frequent pairs: 16 MB.
PAIR_BITS = 1 << 27
#: Parts in which a language's phrases are ranked first.
PARTS = 64
UNKNOWN = "und"

BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
#: Bytes of a text whose words are hashed at once.
BLOCK = 1 << 20


class _Triggers(dict):
    """Whether a word starts a chunk, remembered per word."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) % CUT_EVERY == 0
        return value


_triggers = _Triggers()


def plain(text: bytes | None) -> bytes:
    """``text`` with A-Z in lower case, a full stop for each punctuation mark or line end, and no tabs."""
    return (text or b"").lower().translate(_TO_BREAK)


def split_words(text: bytes) -> list[bytes]:
    """The words of a ``plain`` text."""
    return text.replace(b".", b" ").split()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = int(FACTORS[0])
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (base, pow(base, -1, 1 << 64)))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of a ``plain`` text, and how many breaks lie before it.

    A word's hash is a polynomial in its bytes: a difference of running sums, moved to
    the start of the word.
    """
    hashes, breaks, at, passed = [], [], 0, 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = end if end > 0 else len(text)
        data = np.frombuffer(text, np.uint8, end - at, at)
        power, inverse = _powers(1 << max(17, len(data).bit_length()))
        edge = np.flatnonzero(np.diff(np.r_[False, (data != 32) & (data != 46), False]))
        sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:len(data)])]
        value = (sums[edge[1::2]] - sums[edge[::2]]) * inverse[edge[::2]]
        stops = np.cumsum(data == 46)
        hashes.append(mixed(value, value >> np.uint64(32)))
        breaks.append(stops[edge[::2]] + passed)
        passed, at = passed + int(stops[-1]), end
    return (np.concatenate(hashes), np.concatenate(breaks)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def pair_hashes(text: bytes, lang: str) -> np.ndarray:
    """A hash for every two neighbouring words of a ``plain`` text in a language; 0 across a break."""
    h, breaks = word_hashes(text)
    seed = np.uint64(xxhash.xxh64_intdigest(lang))
    return np.where(breaks[:-1] == breaks[1:], mixed(h[:-1] ^ seed, h[1:]) | np.uint64(1), np.uint64(0))


def chunks(words: list[bytes], longest: int = LONGEST) -> Iterator[bytes]:
    """``words`` as overlapping chunks; each but the last ends with the next one's first ``longest`` - 1 words."""
    overlap, start = longest - 1, 0
    for at in range(1, len(words) - overlap + 1):
        if _triggers[words[at]]:
            yield b" ".join(words[start:at + overlap])
            start = at
    yield b" ".join(words[start:])


def owned(words: list[bytes], longest: int = LONGEST) -> int:
    """At how many positions of a chunk phrases start that no other chunk counts."""
    overlap = longest - 1
    return len(words) - overlap if len(words) > overlap > 0 and _triggers[words[-overlap]] else len(words)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the hashes of all word pairs that occur ``least`` times in rows (lang, value)."""
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def flush() -> pd.DataFrame:
            keys, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"pair": keys.view(np.int64), "times": times})

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["value"]):
                pairs = pair_hashes(plain(text), lang)
                held.append(pairs[pairs != 0])
                if len(held) > 1000 and sum(map(len, held)) > HELD_PAIRS:
                    yield flush()
        if held:
            yield flush()

    slot = F.shiftrightunsigned("pair", 1).bitwiseAND(PAIR_BITS - 1) + 1
    found = texts.mapInPandas(rows, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    maps = found.where(F.col("times") >= least).select(slot.alias("slot")).groupBy(
        F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros((PAIR_BITS >> 15, 1 << 12), np.uint8)
    for row in maps.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def joined_words(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which neighbours may form a frequent pair."""
    slot = (pairs >> np.uint64(1)) & np.uint64(PAIR_BITS - 1)
    return (pairs != 0) & (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _counted(df: DataFrame, name: str, add) -> DataFrame:
    """``lang``, ``name`` and ``times``, summed over what ``add(counter, lang, value, times)`` counts for each row."""
    schema = f"lang string, {name} binary, times long"

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pd.DataFrame]:
            for lang, counter in counts.items():
                if counter:
                    yield pd.DataFrame({"lang": lang, name: list(counter), "times": list(counter.values())})
            counts.clear()

        read_bytes = 0
        for frame in frames:
            for lang, value, times in zip(frame["lang"], frame["value"], frame["times"]):
                add(counts[lang], lang, value, times)
                read_bytes += len(value or b"")
                if read_bytes > LOOK_EVERY:
                    read_bytes = 0
                    if sum(map(len, counts.values())) > HELD:
                        yield from flush()
        yield from flush()

    return df.mapInPandas(rows, schema).groupBy("lang", name).agg(F.sum("times").alias("times"))


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                  least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase`` (binary, space-joined) and ``times`` for phrases of up to ``longest`` words.

    All words are there, and all longer phrases that occur ``least`` times; of
    rarer ones some may be missing. The empty phrase counts the words of a
    language. Phrases don't cross punctuation or line ends. A null text has none;
    a null language is ``und``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(f"`{text_col}`").cast("binary").alias("value"), F.lit(1).cast("long").alias("times"))
    frequent = spark.sparkContext.broadcast(frequent_pairs(texts.select("lang", "value"), least))

    def add_chunks(counter: Counter, lang: str, text: bytes | None, times: int) -> None:
        text = plain(text)
        words = split_words(text)
        if not words:
            return
        after = np.r_[joined_words(pair_hashes(text, lang), frequent.value), False]
        before = np.r_[False, after[:-1]]
        counter.update(compress(words, ~(before | after)))
        for start, end in zip(np.flatnonzero(after & ~before).tolist(), np.flatnonzero(before & ~after).tolist()):
            if end - start < longest - 1:  # too short to be cut
                counter[b" ".join(words[start:end + 1])] += 1
            else:
                counter.update(chunks(words[start:end + 1], longest))

    def add_phrases(counter: Counter, lang: str, chunk: bytes, times: int) -> None:
        if b" " not in chunk:
            counter[b""] += times
            counter[chunk] += times
            return
        words = chunk.split(b" ")
        own = owned(words, longest)
        counter[b""] += times * own
        for word in words[:own]:
            counter[word] += times
        for size in range(2, longest + 1):
            for phrase in map(b" ".join, zip(words[:own], *(words[k:] for k in range(1, size)))):
                counter[phrase] += times

    dictionary = _counted(texts, "chunk", add_chunks)
    return _counted(dictionary.withColumnRenamed("chunk", "value"), "phrase", add_phrases)


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                      least: int = LEAST_COUNT, covered: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than apart.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l`` and
    ``r`` times; its ``score`` is a²/(l·r) in millionths, rounded down, at the
    weakest cut. Phrases below ``least`` occurrences are left out, and so is one
    with at least ``covered`` percent of its occurrences inside one longer phrase.
    ``n`` is the number of words in the language. Ties rank by ``a``, then by the
    phrase's bytes. Repeated rows count as often as they occur, null and empty
    texts and an empty table add nothing, a null language is ``und``, and other
    columns don't matter. Long texts are read whole.
    """
    counts = stored(count_phrases(docs, text_col, lang_col, longest, least).where(F.col("times") >= least).select(
        "lang", F.col("phrase").cast("string").alias("phrase"), "times"), "phrase_counts")
    # Every language keeps its number of words, however small: none of its phrases can be frequent otherwise.
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))

    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(count))
    # The decimal product has room for 38 digits, and a² never exceeds l·r.
    score = F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))

    spans = [(size, start) for size in range(2, longest) for start in range(1, longest - size + 2)]
    if spans:
        inner = F.array(*[F.when(F.size("words") >= F.lit(max(size + 1, start + size - 1)), joined(F.lit(start), F.lit(size)))
                          for size, start in spans])
        longer = phrases.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around")).where(
            "phrase is not null").groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        scored = scored.join(longer, ["lang", "phrase"], "left").where(
            F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("part", part_of).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return find_collocations(read(spark, tables_dir, "documents").select("text", "lang"))
