"""Toxicity scores from compression lengths.

Two zstandard dictionaries are put together from labelled texts: one of the words
that toxic texts say and others don't, one of those that ordinary texts say most. A
text is cut into one-word windows, and each window is compressed with both. Where the
toxic dictionary saves enough, the window is a hit. The share of hits gives the score.

A compressed frame costs a few bytes however short it is, which hides the gain on
a short word. So every byte of a window is spelled with two bytes: a match then
outweighs the frame.

The size of the toxic dictionary, the saving that makes a hit
and the weight of hits are calibrated on labelled texts that the dictionaries have not
seen. Words are counted and texts compressed on the executors; only the words of the
dictionaries and a few numbers per text reach Spark's driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored, with_columns
from contextcast.session import ship_package

#: At most so many labelled texts are learned from, chosen by a hash of their id.
LABELLED_ROWS = 20_000
#: Least share of the texts of its kind that have a word of a dictionary. It bounds what is collected.
TOXIC_SHARE, ORDINARY_SHARE = 0.01, 0.03
#: Bytes of the toxic dictionary that calibration chooses from; the most telling words come first.
TOXIC_BYTES = (500, 1000, 1400, 2000, 2800, 4000, 16000)
#: Distinct words whose savings a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Savings, as a share of the window, that calibration chooses from.
CUTOFFS = np.arange(0.3, 0.7, 0.05)

#: Each byte's spelling: itself and a byte that no neighbour is likely to share.
SPELLED = [bytes([b, b * 167 + 13 & 255]) for b in range(256)]


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def spelled(word: bytes) -> bytes:
    return b"".join([SPELLED[b] for b in b" " + word + b" "])


class CompressionClassifier:
    """Both dictionaries with the calibrated cutoff and weights."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]) -> None:
        self.content = [b"".join(map(spelled, words)) for words in (toxic, ordinary)]
        self.cutoff, self.weights, self.centre, self.scale = 0.4, np.zeros(3), np.zeros(2), np.ones(2)
        self.packers: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"packers": None}

    def _open(self) -> None:
        self.packers, self.savings = [], {}
        for content in self.content:
            settings = zstandard.ZstdCompressionParameters.from_level(
                6, window_log=19, hash_log=13, chain_log=13, min_match=5, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=0, write_checksum=0, write_dict_id=0)
            trained = None
            if len(content) >= 8:
                trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                trained.precompute_compress(compression_params=settings)
            self.packers.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))

    def _saved(self, word: bytes) -> float:
        toxic, ordinary = self.packers
        window = spelled(word)
        short = len(toxic.compress(window))
        # A window that the toxic dictionary does not shorten is never a hit.
        return 0.0 if short >= len(window) else (len(ordinary.compress(window)) - short) / len(window)

    def window_savings(self, text: bytes) -> np.ndarray:
        """For each word, how much shorter the toxic dictionary makes it than the ordinary one."""
        if self.packers is None:
            self._open()
        if len(self.savings) > REMEMBERED:
            self.savings.clear()
        words, known = text.split(), self.savings
        for word in words:
            if word not in known:
                known[word] = self._saved(word)
        return np.fromiter(map(known.__getitem__, words), np.float32, len(words))

    def features(self, savings: np.ndarray, cutoff: float) -> list[float]:
        hits = int((savings >= cutoff).sum())
        return [math.log1p(hits), math.log1p(100 * hits / (len(savings) + 10))]

    def score(self, text: str | None) -> float:
        x = (np.array(self.features(self.window_savings(lowered(text)), self.cutoff)) - self.centre) / self.scale
        return float(1 / (1 + np.exp(-(self.weights[0] + x @ self.weights[1:]))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method: weights and mean log loss."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-6] + [0.1] * (len(w) - 1))
        w = w + np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + ridge, x.T @ (y - p) - ridge @ w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def word_shares(texts: DataFrame) -> DataFrame:
    """``word``, ``toxic`` and ``ordinary``: how many of the rows (text, label) of each kind have the word.

    The empty word counts the rows.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kinds = [Counter(), Counter()]
            for text, label in zip(frame["text"], frame["label"]):
                kinds[int(label != 1)].update({b"", *lowered(text).split()})
            words = list(kinds[0] | kinds[1])
            yield pd.DataFrame({"word": words, "toxic": [kinds[0][w] for w in words], "ordinary": [kinds[1][w] for w in words]})

    counted = texts.mapInPandas(count, "word binary, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def dictionaries(texts: DataFrame) -> list[CompressionClassifier]:
    """A classifier without calibration for each of ``TOXIC_BYTES``."""
    shares = word_shares(texts)
    total = shares.where(F.length("word") == 0).first()
    toxic, ordinary = (total["toxic"], total["ordinary"]) if total else (0, 0)
    said, usual = F.col("toxic") >= max(3, TOXIC_SHARE * toxic), F.col("ordinary") >= max(2, ORDINARY_SHARE * ordinary)
    rows = [(bytes(r["word"]), r["toxic"], r["ordinary"]) for r in shares.where((F.length("word") > 0) & (said | usual)).collect()]
    lift = {w: (t + 0.5) / (toxic + 1) / ((o + 0.5) / (ordinary + 1)) for w, t, o in rows}
    telling = [w for _, w in sorted(((t * math.log(lift[w]), w) for w, t, _ in rows
                                     if t >= max(3, TOXIC_SHARE * toxic) and lift[w] >= 6 and len(w) > 3), reverse=True)]
    common = [w for o, w in sorted((o, w) for w, t, o in rows if o >= max(2, ORDINARY_SHARE * ordinary) and lift[w] < 1.5)]
    ends = np.cumsum([len(spelled(w)) for w in telling])
    # Words near the end of a dictionary are cheapest to refer to.
    return [CompressionClassifier(telling[:int((ends <= size).sum())][::-1], common) for size in TOXIC_BYTES]


def train(labelled: DataFrame) -> CompressionClassifier:
    """Learn from rows (text, label, and an id if there is one); label 1 is toxic.

    Two thirds of the rows, by a hash, train the dictionaries, the rest calibrates.
    Without texts of both kinds to calibrate on, every text gets the share of toxic
    ones as its score, 0 if there are no labels.
    """
    ship_package(labelled.sparkSession)
    check = F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0
    models = dictionaries(labelled.where(~check))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [lowered(t) for t in frame["text"]]
            values = [[] for _ in texts]
            for model in models:
                for row, text in zip(values, texts):
                    savings = model.window_savings(text)
                    row += [x for cutoff in CUTOFFS for x in model.features(savings, cutoff)]
            yield pd.DataFrame({"label": frame["label"], "x": values})

    rows = labelled.where(check).mapInPandas(measure, "label int, x array<double>").collect()
    y = np.array([r["label"] == 1 for r in rows], float)
    if not len(y) or y.min() == y.max():
        model, count = models[0], labelled.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("all")).first()
        share = (count["toxic"] + 1e-3) / (count["all"] + 1)
        model.weights = np.array([math.log(share / (1 - share)) if share < 1 else 30.0, 0, 0])
        return model
    measured, best, chosen = np.array([r["x"] for r in rows]).reshape(len(rows), len(models), len(CUTOFFS), 2), math.inf, models[0]
    for i, model in enumerate(models):
        for j, cutoff in enumerate(CUTOFFS):
            x = measured[:, i, j]
            # Rows come in any order; sorted sums give the same weights every time.
            order = np.lexsort((x[:, 1], x[:, 0], y))
            centre, scale = x[order].mean(axis=0), x[order].std(axis=0) + 1e-6
            weights, loss = _logistic((x[order] - centre) / scale, y[order])
            if loss < best - 1e-9:
                best, chosen = loss, model
                model.cutoff, model.weights, model.centre, model.scale = float(cutoff), weights, centre, scale
    return chosen


def train_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", rows: int = LABELLED_ROWS) -> CompressionClassifier:
    """Train on up to ``rows`` labelled documents, the first by a hash of their id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("id").cast("string")), "id", "label").limit(rows)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    return train(stored(found.select("id", "text", "label"), "labelled_texts"))


def score_toxicity(docs: DataFrame, model: CompressionClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, from the whole text alone.

    Null, empty and blank texts have no hits and get the score of a text without
    any. Equal texts get equal scores. A column named ``toxicity`` is replaced.
    """
    ship_package(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.score(t) for t in texts], dtype="float64")

    return with_columns(docs, {"toxicity": score(F.col(f"`{text_col}`"))})


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out from training for evaluation."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_from_labels(docs, read(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
