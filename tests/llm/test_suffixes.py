"""Repeated byte strings against a table of all of them, and the suffix order against a plain sort."""

import random
from collections import Counter

import numpy as np
import pytest

from contextcast.llm.suffixes import remove_repeated_bytes, sorted_suffixes

from .conftest import document_rows


def expected(rows, span):
    texts = [(place, (text or "").encode()) for place, text in rows]
    seen = Counter(t[i:i + span] for _, t in texts for i in range(len(t) - span + 1))
    out = []
    for place, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - span + 1):
            if seen[t[i:i + span]] > 1:
                gone[i:i + span] = [True] * span
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((place, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def found(df, **options):
    got = remove_repeated_bytes(df, **options).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got.collect())


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "a", "zyx"])
def test_two_stage_order_is_the_sorted_order(letters):
    draw = random.Random(1)
    text = "".join(draw.choices(letters, k=700)).encode()
    wanted = np.array([draw.random() < 0.9 if i < 600 else False for i in range(len(text))])
    order = sorted_suffixes(np.frombuffer(text, np.uint8), wanted, 50).tolist()
    assert sorted(order) == np.flatnonzero(wanted).tolist()
    heads = [text[i:i + 50] for i in order]
    assert heads == sorted(heads)


@pytest.mark.parametrize("crowded", [4000, 2])
def test_matches_brute_force_with_shared_passages(spark, crowded):
    draw = random.Random(4)
    letters = lambda n, of="abcdeé ": "".join(draw.choices(of, k=n))
    passages = [letters(draw.randint(10, 120)) for _ in range(12)] + ["ab" * 50, "a" * 90]
    rows = [(i, "".join(draw.choice([draw.choice(passages), letters(draw.randint(1, 40))]) for _ in range(draw.randint(0, 9))))
            for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for span in (30, 41):
        assert found(df, span=span, crowded=crowded) == expected(rows, span)


def test_a_text_that_repeats_only_itself(spark):
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefghijkl", k=n))
    rows = [(i, letters(20) + letters(period) * times + letters(20)) for i, (period, times) in enumerate(
        [(7, 9), (29, 3), (31, 2), (35, 2), (20, 2), (60, 2), (3, 11), (1, 31), (1, 30)])]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), span=30) == expected(rows, 30)


@pytest.mark.parametrize("crowded", [4000, 2])
def test_only_later_copies_count_as_later(spark, crowded):
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdeé ", k=n))
    passages = [letters(draw.randint(25, 90)) for _ in range(8)] + ["ab" * 40]
    rows = [(i, "".join(draw.choice([draw.choice(passages), letters(draw.randint(1, 40))]) for _ in range(draw.randint(0, 7))))
            for i in range(120)]
    rows += [(200 + i, rows[i][1]) for i in range(0, 120, 9)]
    seen, later = set(), {}
    for place, text in rows:
        data, gone = text.encode(), set()
        for i in range(len(data) - 29):
            if data[i:i + 30] in seen:
                gone.update(range(i, i + 30))
            seen.add(data[i:i + 30])
        later[place] = len(gone)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.n_later for r in remove_repeated_bytes(df, span=30, crowded=crowded).collect()}
    assert got == later


def test_odd_rows(documents, no_documents):
    assert found(documents) == expected([(r[0], r[1]) for r in document_rows()], 400)
    assert remove_repeated_bytes(no_documents).count() == 0
