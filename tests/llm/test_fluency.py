"""Pseudo-likelihood: a proper distribution that learns word order."""

import itertools
import random

import numpy as np
import pytest

from contextcast.llm import fluency


def test_probabilities_sum_to_one():
    net = fluency.Network.fresh(np.arange(fluency.TOKENS, dtype=float))
    around = np.tile(np.array([[3, 900, fluency.PAD, 7]]), (fluency.TOKENS, 1))
    assert np.exp(net.log_probability(around, np.arange(fluency.TOKENS))).sum() == pytest.approx(1, abs=1e-3)


def test_ordered_text_scores_above_shuffled_text(spark, documents, no_documents):
    draw = random.Random(3)
    cycle = "one two three four five six seven eight nine ten".split()
    rows = [(" ".join((cycle * 60)[i % 10:][:400]), 1) for i in range(150)]
    rows += [(" ".join(draw.sample((cycle * 40), 400)), 0) for _ in range(10)]
    got = fluency.score_fluency(spark.createDataFrame(rows, "text string, ordered int").repartition(2), rounds=3)
    mean = dict(got.groupBy("ordered").avg("token_score").collect())
    assert mean[1] > mean[0] + 1
    odd = {r["doc_id"]: r for r in fluency.score_fluency(documents, rounds=1).collect()}
    assert odd[4]["n_tokens"] == odd[5]["n_tokens"] == 0 and odd[4]["token_score"] is None and odd[8]["n_tokens"] == 30_000
    assert odd[1]["log_likelihood"] == pytest.approx(odd[2]["log_likelihood"], rel=1e-4)
    assert fluency.score_fluency(no_documents).count() == 0


def test_a_text_may_span_chunks(monkeypatch):
    net = fluency.Network.fresh(np.ones(fluency.TOKENS))
    known = fluency.Vocabulary({b"a": 0, b"b": 1, b"c": 2})
    texts = ["a b c " * 50, None, "c", "b a " * 33]
    whole = fluency.score_texts(texts, known, net)
    monkeypatch.setattr(fluency, "CHUNK", 7)
    parts = fluency.score_texts(texts, known, net)
    assert whole[0].tolist() == parts[0].tolist() == [150, 0, 1, 66] and np.allclose(whole[1], parts[1], rtol=1e-4)


def test_every_word_has_its_own_probability(spark):
    # Made-up prose; the last two texts end in words that occur nowhere, one spelled like the others.
    draw = random.Random(8)
    parts = "ba de fi go lu men tra ver".split()
    rows = [" ".join("".join(draw.choices(parts, k=4)) + "ion" for _ in range(300)) for _ in range(20)]
    ends = ["badefigolumentraverion", "bxqzfjgwlkmhntrvveriion"]
    got = fluency.score_fluency(spark.createDataFrame([(t,) for t in rows + ends], "text string"), rounds=1)
    score = {r["text"]: r["token_score"] for r in got.collect()}
    assert score[ends[0]] > score[ends[1]] + 10


def test_word_probabilities_sum_to_one():
    triples, starts, _ = fluency.byte_triples([b"ab", b"ba", b"a", b"abba"])
    known = fluency.Vocabulary({b"ab": 0}, np.array([5.0]), triples, np.ones(len(triples)))
    assert len(starts) == 4 and known.spelling.token_mass().sum() == pytest.approx(1, abs=1e-4)
    words = [b"".join(w) for n in range(1, 13) for w in itertools.product([b"a", b"b"], repeat=n)]
    chance = np.exp(known.spelling.log_probability(words)[1]).sum()
    assert 0.5 < chance < 1


def test_a_small_corpus_is_learned_beyond_word_frequencies(spark):
    cycle = "one two three four five six seven eight nine ten".split()
    rows = [(" ".join((cycle * 41)[i % 10:][:400]),) for i in range(40)]
    vocabulary, net = fluency.train(spark.createDataFrame(rows, "text string").coalesce(1))
    count, total = fluency.score_texts([" ".join(cycle * 7)], vocabulary, net)
    assert total[0] / count[0] > np.log(1 / 10) + 1.5
