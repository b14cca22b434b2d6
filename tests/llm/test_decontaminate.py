"""Benchmark passages against a search of every window."""

import random
import re
from collections import defaultdict

from contextcast.llm.decontaminate import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text, items, span=10):
    words, hit, found = WORD.findall((text or "").lower()), set(), set()
    windows = defaultdict(set)
    for item, body in items:
        own = WORD.findall((body or "").lower())
        size = min(span, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at:at + size])].add(str(item))
    for window, names in windows.items():
        for at in range(len(words) - len(window) + 1):
            if tuple(words[at:at + len(window)]) == window:
                hit.update(range(at, at + len(window)))
                found |= names
    return len(words), len(hit), sorted(found)


def test_every_window_is_found(spark, documents, no_documents):
    draw = random.Random(6)
    pick = lambda n: " ".join(draw.choices("alpha beta gamma delta one two 3 é".split(), k=n))
    items = [(i, pick(draw.choice([1, 4, 9, 10, 11, 25]))) for i in range(8, 20)] + [(20, None), (21, "--"), (9, pick(14))]
    docs = [(i, draw.choice(["", "Zeta, ", "x "]) + pick(30).title() + "; " + (draw.choice(items)[1] or "")) for i in range(60)]
    docs += [(60, None), (61, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = {i: expected(t, items) for i, t in docs}
    for block_words in (2_000_000, 40):  # one block, then several
        got = find_benchmark_text(frame, benchmark, block_words=block_words).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"]) for r in got} == want
    assert find_benchmark_text(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_text(no_documents, benchmark).count() == 0
