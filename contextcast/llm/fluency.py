"""Score documents by masked pseudo-likelihood.

A small network predicts each token from the tokens on both sides of it. A
document's score is the sum of these conditional log-probabilities over all its
tokens, also given per token.

Training covers the whole corpus. In each round every partition starts from the
current weights, learns to predict each of its tokens in small steps, and returns
its weights; their mean, weighted by tokens, starts the next round. Only word
counts and one set of weights per partition are moved.

The output layer has two steps, a class and a token within the class, so a
prediction costs the square root of the number of tokens.

The most frequent words have tokens of their own. The network predicts any other
word's ending from its neighbours, and the word given its ending follows from the
corpus: from its count if it occurs often, else from its spelling, byte by byte.
The list of counted words grows with the corpus, and the probabilities of all
words, seen or not, sum to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored, with_columns
from contextcast.session import ship_package

#: Classes and tokens per class. The last classes hold rare words, by their ending.
CLASSES, PER_CLASS, RARE = 32, 32, 64
TOKENS = CLASSES * PER_CLASS
WIDTH, REACH = 24, 2
ROUNDS = 2
#: Tokens evaluated at once, and tokens per training step.
CHUNK, STEP = 1 << 15, 1 << 12
PAD = TOKENS
#: Stands for the padding in a list of words.
BLANK = b" "
#: From so many occurrences on, a word's count says more than its spelling.
LISTED = 100


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def rare_token(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The token of rare words by their last two bytes; a word of one byte has a blank before it."""
    return TOKENS - RARE + ((before.astype(np.int64) << 8 | last) * 2654435761 >> 16) % RARE


def byte_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of ``words`` with the two after it as one number, where each word starts, and its token.

    A word is read from its end to the blank before it; blanks follow its last byte.
    """
    x = np.frombuffer(b" " + b"  ".join(words) + b"   ", np.uint8).astype(np.int32)
    blank = x == 32
    read = ~(blank[:-2] & blank[1:-1])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    starts = np.flatnonzero(blank[:-2][read])
    return (x[:-2] << 16 | x[1:-1] << 8 | x[2:])[read], starts, rare_token(x[ends - 1], x[ends])


class Spelling:
    """Probabilities of words by their bytes, each given the two bytes after it.

    ``triples`` and ``times`` say how often each triple of bytes occurred. Shorter
    contexts fill in for rare ones, so every word has a probability above zero.
    """

    def __init__(self, triples: np.ndarray, times: np.ndarray) -> None:
        seen = np.unique(np.r_[32, triples >> 16, triples >> 8 & 255, triples & 255]).astype(np.int64)
        n = len(seen) + 1  # the last symbol stands for all bytes that did not occur
        self.symbol = np.full(256, n - 1)
        self.symbol[seen] = np.arange(n - 1)
        self.share = np.where(self.symbol == n - 1, -np.log(max(257 - n, 1)), 0).astype(np.float32)
        counts = np.zeros((n, n, n), np.float32)
        counts[tuple(self.symbol[triples >> k & 255] for k in (16, 8, 0))] = times
        chance = np.full((n, 1, 1), 1 / n, np.float32)
        for table in (counts.sum(axis=(1, 2), keepdims=True), counts.sum(axis=2, keepdims=True), counts):
            kinds = np.maximum((table > 0).sum(axis=0), 1).astype(np.float32)
            chance = (table + kinds * chance) / (table.sum(axis=0) + kinds)
        blank = self.symbol[32]
        chance[blank, blank, blank] = 0  # no word is empty
        chance[:, blank, blank] /= chance[:, blank, blank].sum()
        with np.errstate(divide="ignore"):
            self.log_chance = np.log(chance)

    def _of(self, triples: np.ndarray) -> np.ndarray:
        first = triples >> 16
        return self.log_chance[self.symbol[first], self.symbol[triples >> 8 & 255], self.symbol[triples & 255]] + self.share[first]

    def log_probability(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words`` and their log-probabilities among all words."""
        triples, starts, tokens = byte_triples(words)
        return tokens, np.add.reduceat(self._of(triples), starts)

    def token_mass(self) -> np.ndarray:
        """The probability of all words of each rare token together."""
        before, last = (v.ravel() for v in np.indices((256, 256)))
        before, last = before[last != 32], last[last != 32]
        chance = np.exp(self._of(last << 16 | 32 << 8 | 32) + self._of(before << 16 | last << 8 | 32))
        return np.bincount(rare_token(before, last), chance, TOKENS)[-RARE:]


class Vocabulary(dict):
    """Numbers of the listed words, the most frequent first.

    The first have tokens of their own. The others share a token with words that
    end alike; within it, a listed word has the probability of its count and any
    other word that of its spelling. ``times`` are the counts of the listed words.
    """

    def __init__(self, numbers: dict[bytes, int], times: np.ndarray | None = None, triples: np.ndarray | None = None,
                 spelled: np.ndarray | None = None) -> None:
        super().__init__(numbers)
        n, own = len(numbers), TOKENS - RARE
        times = np.ones(n) if times is None else times
        triples, spelled = (np.zeros(0, np.int64), np.zeros(0)) if triples is None else (triples, spelled)
        self.spelling = Spelling(triples, spelled)
        final = (triples & 255 == 32) & (triples >> 8 & 255 != 32)
        others = np.bincount(rare_token(triples[final] >> 16, triples[final] >> 8 & 255), spelled[final], TOKENS)[-RARE:]
        free, total = self.spelling.token_mass(), others + 1
        self.tokens, self.within = np.r_[np.arange(n), PAD], np.zeros(n + 1, np.float32)
        if n:
            tokens, chance = self.spelling.log_probability(list(numbers))
            free -= np.bincount(tokens, np.exp(chance), TOKENS)[-RARE:]
            shared = tokens[own:]
            total += np.bincount(shared, times[own:], TOKENS)[-RARE:]
            self.tokens[own:n] = shared
            self.within[own:n] = np.log(times[own:] / total[shared - own])
        #: What the spelling's log-probability lacks to that among the unlisted words of each shared token.
        self.unlisted = np.log((others + 1) / total / np.maximum(free, 1e-12))
        self.counts = np.r_[times[:own], np.zeros(max(own - n, 0)), total - 1]
        self[BLANK] = n

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words`` and the log-probability of each word within its token."""
        number = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        tokens, within = self.tokens[number], self.within[number]
        other = np.flatnonzero(number < 0)
        if len(other):
            tokens[other], chance = self.spelling.log_probability([words[i] for i in other.tolist()])
            within[other] = chance + self.unlisted[tokens[other] - TOKENS + RARE]
        return tokens, within


def shapes() -> dict[str, tuple[int, ...]]:
    return {"tokens": (TOKENS + 1, WIDTH), "places": (2 * REACH, WIDTH), "classes": (CLASSES, WIDTH), "class_bias": (CLASSES,),
            "members": (TOKENS, WIDTH), "member_bias": (TOKENS,)}


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    sizes = [int(np.prod(s)) for s in shapes().values()]
    return {k: v.reshape(s) for (k, s), v in zip(shapes().items(), np.split(flat, np.cumsum(sizes)[:-1]))}


def _softmax(rows: np.ndarray, bias: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Probabilities of the outputs ``rows`` (down) for each hidden state in ``h`` (across)."""
    x = rows @ h.T
    x += bias[:, None]
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


class Network:
    """The bidirectional window network over flat weights."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat.astype(np.float32)
        self.w = unpacked(self.flat)

    @classmethod
    def fresh(cls, counts: np.ndarray) -> "Network":
        """Small random weights; the biases start at the tokens' frequencies."""
        total = sum(int(np.prod(s)) for s in shapes().values())
        net = cls(np.random.default_rng(5).normal(0, 0.1, total))
        table = counts.reshape(CLASSES, PER_CLASS) + 1.0
        net.w["places"][:] = 1
        net.w["class_bias"][:] = np.log(table.sum(axis=1) / table.sum())
        net.w["member_bias"][:] = np.log(table / table.sum(axis=1, keepdims=True)).ravel()
        return net

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.w["tokens"][around[:, k]] * self.w["places"][k] for k in range(2 * REACH)))

    def _by_class(self, kind: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """The places of each class in the sorted ``kind``, and its tokens."""
        ends = np.searchsorted(kind, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            yield slice(ends[c], ends[c + 1]), slice(c * PER_CLASS, (c + 1) * PER_CLASS)

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each ``target`` token, given the tokens ``around`` it."""
        order, place, w = np.argsort(target, kind="stable"), np.arange(len(target)), self.w
        kind, member = np.divmod(target[order], PER_CLASS)
        h = self.hidden(around[order])
        chance = _softmax(w["classes"], w["class_bias"], h)[kind, place]
        inner = np.empty_like(chance)
        for rows, block in self._by_class(kind):
            inner[rows] = _softmax(w["members"][block], w["member_bias"][block], h[rows])[member[rows], place[:rows.stop - rows.start]]
        out = np.empty_like(chance)
        tiny = np.finfo(np.float32).tiny
        out[order] = np.log(np.maximum(chance, tiny)) + np.log(np.maximum(inner, tiny))
        return out

    def learn(self, tokens: np.ndarray, wanted: np.ndarray, past: np.ndarray, rate: float = 0.1) -> None:
        """One step of adaptive gradient descent; ``past`` holds the squared gradients so far.

        ``tokens`` is a stretch of text with REACH more tokens on either side, and
        ``wanted`` marks those of the stretch that are to be predicted.
        """
        m, w, grad = len(wanted), self.w, np.zeros_like(self.flat)
        g, inputs = unpacked(grad), w["tokens"][tokens]
        sides = [slice(k, k + m) for k in range(2 * REACH + 1) if k != REACH]
        order = np.flatnonzero(wanted)
        order = order[np.argsort(tokens[order + REACH], kind="stable")]
        kind, member = np.divmod(tokens[order + REACH], PER_CLASS)
        h, row = np.tanh(sum(inputs[side] * place for side, place in zip(sides, w["places"])))[order], np.arange(len(order))
        p = _softmax(w["classes"], w["class_bias"], h)
        p[kind, row] -= 1
        g["classes"][:], g["class_bias"][:] = p @ h, p.sum(axis=1)
        back = p.T @ w["classes"]
        for rows, block in self._by_class(kind):
            p = _softmax(w["members"][block], w["member_bias"][block], h[rows])
            p[member[rows], row[:rows.stop - rows.start]] -= 1
            g["members"][block], g["member_bias"][block] = p @ h[rows], p.sum(axis=1)
            back[rows] += p.T @ w["members"][block]
        spread, out = np.zeros((m, WIDTH), np.float32), np.zeros_like(inputs)
        spread[order] = back * (1 - h * h)
        for k, side in enumerate(sides):
            g["places"][k] = np.einsum("ij,ij->j", spread, inputs[side])
            out[side] += spread * w["places"][k]
        for j, column in enumerate(out.T.astype(float)):
            g["tokens"][:, j] = np.bincount(tokens, column, TOKENS + 1)
        grad /= max(len(order), 1)
        past += grad * grad
        self.flat -= rate * grad / np.sqrt(past + 1e-8)


def token_chunks(texts: Iterator[str | None], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of several texts, about CHUNK at once, each word's log-probability within its token, and its text.

    A text longer than a chunk goes on in the next one, with its neighbours at
    the seam. These and the padding belong to no text (-1).
    """
    gap = [BLANK] * REACH
    held, parts = [], []

    def numbered() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number, size = np.array(parts).T
        owner, ends = np.repeat(number, size), np.cumsum(size)
        for k in range(REACH):
            owner[ends - 1 - k] = owner[ends - size + k] = -1
        return *vocabulary.look_up(held), owner

    for number, text in enumerate(texts):
        words = split_words(text)
        padded = gap + words + gap
        for at in range(0, len(words), CHUNK):
            part = padded[at:at + CHUNK + 2 * REACH]
            held += part
            parts.append((number, len(part)))
            if len(held) >= CHUNK:
                yield numbered()
                held, parts = [], []
    if held:
        yield numbered()


def neighbours(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    return tokens[at[:, None] + np.r_[-REACH:0, 1:REACH + 1]]


def count_words(texts: DataFrame) -> Vocabulary:
    """Count the words of all texts: the frequent ones each, the others by their bytes."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter = Counter()
            for text in frame["text"]:
                counts.update(split_words(text))
            yield pd.DataFrame({"word": list(counts.keys()), "times": list(counts.values())})

    words = stored(texts.mapInPandas(counted, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times")), "words")
    top = words.where(F.col("times") >= LISTED).toPandas()
    if len(top) < TOKENS - RARE:
        top = words.orderBy(F.desc("times"), "word").limit(TOKENS - RARE).toPandas()
    top = top.assign(word=top["word"].map(bytes)).sort_values(["times", "word"], ascending=[False, True])
    listed = words.sparkSession.sparkContext.broadcast(set(top["word"]))

    def spelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rare = [(bytes(w), n) for w, n in zip(frame["word"], frame["times"]) if bytes(w) not in listed.value]
            if rare:
                triples, starts, _ = byte_triples([w for w, _ in rare])
                times = np.repeat([n for _, n in rare], np.diff(np.r_[starts, len(triples)]))
                kinds, place = np.unique(triples, return_inverse=True)
                yield pd.DataFrame({"triple": kinds, "times": np.bincount(place, times).astype(np.int64)})

    triples = words.mapInPandas(spelled, "triple int, times long").groupBy("triple").agg(F.sum("times").alias("times")).toPandas()
    return Vocabulary({w: i for i, w in enumerate(top["word"])}, top["times"].to_numpy(float),
                      triples["triple"].to_numpy(np.int64), triples["times"].to_numpy(float))


def train(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> tuple[Vocabulary, Network]:
    """Learn the vocabulary and the weights from all texts of ``docs``."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary = count_words(texts)
    net = Network.fresh(vocabulary.counts)
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast((vocabulary, net.flat))

        def learned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, flat = start.value
            own, past, seen = Network(flat.copy()), np.zeros_like(flat), 0
            for tokens, _, owner in token_chunks((t for frame in frames for t in frame["text"]), known):
                for at in range(REACH, len(tokens) - REACH, STEP):
                    wanted = owner[at:min(at + STEP, len(tokens) - REACH)] >= 0
                    own.learn(tokens[at - REACH:at + len(wanted) + REACH], wanted, past)
                    seen += int(wanted.sum())
            if seen:
                yield pd.DataFrame({"place": np.arange(len(flat)), "weight": own.flat.astype(float), "seen": seen})

        parts = texts.mapInPandas(learned, "place int, weight double, seen long")
        mean = parts.groupBy("place").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toPandas()
        if len(mean):
            net = Network(mean.sort_values("place")["weight"].to_numpy())
    return vocabulary, net


def score_texts(texts: list[str | None], vocabulary: Vocabulary, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens and summed log-probability of each text."""
    count, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for tokens, within, owner in token_chunks(iter(texts), vocabulary):
        at = np.flatnonzero(owner >= 0)
        scores = net.log_probability(neighbours(tokens, at), tokens[at]) + within[at]
        count += np.bincount(owner[at], minlength=len(texts))
        total += np.bincount(owner[at], scores, len(texts))
    return count, total


def score_fluency(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_likelihood`` (summed) and ``token_score`` (the mean per token).

    Null and empty texts have no tokens, a log-likelihood of 0 and no token score.
    Equal texts get equal scores up to rounding. Columns of ``docs`` with these
    names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, text_col, rounds))

    @F.pandas_udf("n_tokens long, log_likelihood double")
    def score(texts: pd.Series) -> pd.DataFrame:
        count, total = score_texts(list(texts), *model.value)
        return pd.DataFrame({"n_tokens": count, "log_likelihood": total})

    scored = docs.withColumn("__score", score(F.col(f"`{text_col}`")))
    n, total = F.col("__score.n_tokens"), F.col("__score.log_likelihood")
    return with_columns(scored, {"n_tokens": n, "log_likelihood": total, "token_score": F.try_divide(total, n)}).drop("__score")


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of every document follow from their neighbours."""
    return score_fluency(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
