"""Targets against repeated resharing, and the order of the mix."""

import pytest

from contextcast.llm.mixing import mix_sources, plan_mix, source_mix

from .conftest import document_rows


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop sources at their limit and share the excess again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    got, full, left = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-9:
        free = sum(weight[s] for s in sizes if s not in full)
        got = {s: v if s in full else v + left * weight[s] / free for s, v in got.items()}
        left = 0.0
        for s in sizes:
            if got[s] >= most * sizes[s]:
                left += got[s] - most * sizes[s]
                got[s] = most * sizes[s]
                full.add(s)
    return got


def test_sources_reach_their_targets(documents, no_documents):
    sizes = {}
    for row in document_rows():
        sizes[row[3]] = sizes.get(row[3], 0) + len((row[1] or "").split())
    want, taken = targets(sizes), {}
    for row in plan_mix(documents).collect():
        source = row["doc"]["source"]
        assert row["target"] == pytest.approx(want[source]) and row["source_size"] == sizes[source]
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source] = taken.get(source, 0) + row["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert plan_mix(no_documents).count() == mix_sources(no_documents).count() == 0


def test_a_source_with_more_weight_early_comes_early(spark):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, curriculum=((3.0, 1.0), (1.0, 3.0)))
    got = [tuple(r) for r in mixed.select("source", "position", "words").collect()]
    assert [p for _, p, _ in got] == sorted(p for _, p, _ in got) and sum(w for *_, w in got) == 4000
    early = [s for s, p, _ in got if p < 0.5]
    assert early.count("a") == pytest.approx(3 * early.count("b"), rel=0.05)
    assert got == [tuple(r) for r in mix_sources(docs.repartition(7), curriculum=((3.0, 1.0), (1.0, 3.0))).select(
        "source", "position", "words").collect()]


def test_a_reading_starts_where_the_one_before_ends(spark):
    rows = [(i, "w " * (1 + i * i % 97), "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, curriculum=((1.0,),)).select("position", "words").collect()
    total, read = sum(words for _, words in got), 0
    for position, words in got:
        assert position == pytest.approx(read / total)
        read += words


def test_documents_come_in_the_order_in_which_they_are_first_read(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix(spark, str(tmp_path)).collect()
    readings = {}
    for row in mix_sources(documents).collect():
        readings.setdefault(row["doc_id"], []).append(row["position"])
    first = [row["first_position"] for row in got if row["taken"]]
    assert first == sorted(first) and all(row["first_position"] is None for row in got[len(first):])
    for row in got:
        times = readings.get(row["doc_id"], [])
        assert row["taken"] == 0 or {row["first_position"], row["last_position"]} <= set(times)
    assert sum(row["n_readings"] for row in got) == sum(map(len, readings.values()))
