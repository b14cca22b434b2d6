"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from contextcast.llm import collocations
from contextcast.llm.collocations import chunks, count_phrases, find_collocations, owned, pair_hashes, plain, split_words

from .conftest import document_rows


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, least, top, longest=3):
    counts, out = {}, []
    for text, lang in rows:
        counter = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(longest + 1):
                counter.update(tuple(words[i:i + size]) for i in range(len(words) if not size else len(words) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in frequent.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= 50 * a for b in around):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def found(df, **options):
    return sorted(tuple(r) for r in find_collocations(df, **options).collect())


def test_matches_a_count_of_all_phrases(spark):
    draw = random.Random(5)
    vocabulary = "New york the city of Ärger É x1 in a   b c d".split(" ")
    phrases = ["new York city", "the city of", "in a", "b c d b c d"]
    rows = [("".join(draw.choice([draw.choice(vocabulary), draw.choice(phrases)]) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"])
                     for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None])) for _ in range(150)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    for least, top, longest in ((3, 2000, 3), (5, 7, 3), (4, 50, 4), (4, 50, 2)):
        assert found(df, least=least, top=top, longest=longest) == expected(rows, least, top, longest)


def test_chunks_own_every_position_once():
    draw = random.Random(6)
    for length in [*range(1, 12), 300]:
        words = [str(draw.randint(0, 40)).encode() for _ in range(length)]
        parts = [c.split(b" ") for c in chunks(words)]
        assert [w for p in parts for w in p[:owned(p)]] == words


def test_pairs_have_the_same_hash_wherever_they_stand(monkeypatch):
    draw = random.Random(7)
    text = plain("".join(draw.choices(["New", "york", "É", "x", " ", " ", "\t", ". ", "\n"], k=3000)).encode())
    whole, words = pair_hashes(text, "en"), split_words(text)
    monkeypatch.setattr(collocations, "BLOCK", 50)
    assert pair_hashes(text, "en").tolist() == whole.tolist() and len(whole) == len(words) - 1
    seen = {}
    assert all(seen.setdefault(pair, h) == h for pair, h in zip(zip(words, words[1:]), whole.tolist()) if h)
    assert len(set(seen.values())) == len(seen) > 100 and 0 in whole


def test_odd_rows(documents, no_documents):
    assert found(documents, least=2) == expected([(r[1], r[2]) for r in document_rows()], 2, 2000)
    assert found(documents.where("text is null")) == []
    assert found(no_documents) == [] and count_phrases(no_documents).count() == 0
