"""Held-out accuracy on texts made up for the test: some carry words from a small invented list."""

import random

from contextcast.llm.toxicity import score_toxicity, train

from .conftest import prose

INSULTS = ["grobnik", "vlekhead", "zorgface", "mukwit"]


def texts(count, seed):
    draw = random.Random(seed)
    for i in range(count):
        words = prose(seed * 10_000 + i, draw.randint(10, 200)).split()
        toxic = i % 4 == 0
        for _ in range(1 + len(words) // 40 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        yield " ".join(words), int(toxic)


def test_unseen_texts_are_told_apart(spark, documents, no_documents):
    model = train(spark.createDataFrame(list(texts(600, 1)), "text string, label int").repartition(3))
    held_out = spark.createDataFrame(list(texts(200, 2)), "text string, toxic int")
    rows = score_toxicity(held_out, model).collect()
    assert sum((r["toxicity"] >= 0.5) == r["toxic"] for r in rows) >= 190
    scores = [r["toxicity"] for r in score_toxicity(documents, model).collect()]
    assert len(scores) == documents.count() and all(0 <= s < 0.5 for s in scores)
    assert score_toxicity(no_documents, model).count() == 0


def test_labels_of_one_kind_or_none(spark):
    learned = lambda *rows: train(spark.createDataFrame(list(rows), "text string, label int"))
    assert learned().score("anything") < 0.5
    assert learned(("a", 0), (None, 0)).score(None) < 0.5
    assert learned(("a", 1), ("b", 1)).score("") > 0.5
