"""Repeated passages against a search that remembers every window."""

import random

from contextcast.llm.repeats import remove_repeats

from .conftest import document_rows


def expected(rows, span):
    seen, out = {}, {}
    for place, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - span + 1):
            window = tuple(words[at:at + span])
            if seen.setdefault(window, (place, at)) != (place, at):
                gone.update(range(at, at + span))
        out[place] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_matches_brute_force_with_shared_passages(spark):
    draw = random.Random(3)
    passages = [" ".join(draw.choices("a b c d e f g h i j k".split(), k=draw.randint(5, 30))) for _ in range(12)]
    rows = [(i, " ".join(draw.choices([*passages, *"x y z w v".split()], k=draw.randint(0, 12)))) for i in range(120)]
    for span in (8, 9):
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), span=span).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == expected(rows, span)


def test_odd_rows(documents, no_documents):
    got = remove_repeats(documents).collect()
    want = expected({(r[0], r[1] or "") for r in document_rows()}, 20)
    assert len(got) == documents.count()
    assert all((r["n_words"], r["n_removed"], r["kept_text"]) == want[r["doc_id"]] for r in got)
    assert remove_repeats(no_documents).count() == 0
