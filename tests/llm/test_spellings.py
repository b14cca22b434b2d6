"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from contextcast.llm.spellings import group_spellings, one_edit

from .conftest import document_rows


def near(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    return a != b and (b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def expected(texts, letters=7, least=2, factor=10):
    found = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    counts = Counter("".join(c.lower() if c < "a" else c for c in w) for w in found)
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    rows, form = {}, {}
    for w, n in counts.items():
        around = sorted((-counts[v], v) for v in counts if near(w, v))
        form[w] = around[0][1] if around and -around[0][0] >= factor * n else None
        rows[w] = len(around)
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, rows[w], counts.get(form[w])))
    return sorted(out)


def found(df, **options):
    return sorted(tuple(r) for r in group_spellings(df, **options).collect())


def test_one_edit():
    draw = random.Random(1)
    words = ["".join(draw.choices("abé", k=draw.randint(0, 5))) for _ in range(150)]
    assert all(one_edit(a, b) == near(a, b) for a in words for b in words)


def test_matches_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abzé", k=draw.randint(3, 6))) for _ in range(300)] + ["Straße", "STRAßE", "a" * 300, "a" * 301]
    texts = [" ".join(draw.choices(words[:draw.choice([5, 40, 304])], k=60)) + draw.choice(["", "1", "ÿ"]) for _ in range(120)]
    texts += ["qqqqqa " + "qqqqaa " * 5 + "qqqaaa " * 30 + "qqaaaa " * 200 + "qaaaaa " * 1500]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    for options in ({"letters": 3, "least": 1, "factor": 2}, {"letters": 5, "least": 2, "factor": 5}):
        got = found(df, least_letters=options["letters"], least=options["least"], factor=options["factor"])
        assert got == expected(texts, **options)
    assert any(r[2] != r[1] != None for r in got)


def test_odd_rows(documents, no_documents):
    assert found(documents) == expected([r[1] for r in document_rows()])
    assert found(no_documents) == []
