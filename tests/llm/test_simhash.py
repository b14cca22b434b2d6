"""Fingerprints, BK-trees and groups against brute force."""

import random

import xxhash

from contextcast.llm.simhash import BKTree, fingerprint, near_duplicates, near_links, one_of_each, shard_links
from contextcast.llm.components import smallest_reachable


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick\tbrown fox É jumps over the quick brown fox"
    words = [w.encode() for w in text.replace("T", "t").split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_tree_finds_all_within_radius():
    draw = random.Random(1)
    values = [draw.getrandbits(8) for _ in range(150)]
    tree = BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in range(256):
        assert sorted(tree.within(v, 2)) == sorted({x for x in values if (x ^ v).bit_count() <= 2})


def test_links_connect_the_same_groups_as_all_pairs(spark):
    draw = random.Random(2)
    values = {0, 1, 7}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 6)):  # chains of small steps
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    nodes = {i: v for i, v in enumerate(sorted(values))}
    want = groups(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 2)
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in nodes.items()]
    links = near_links(spark.createDataFrame(signed, "fingerprint long, node long"))
    got = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    assert {n: got.get(n, n) for n in nodes} == want
    assert len(shard_links([(v, i) for i, v in nodes.items()], 2)) <= len(nodes)


def test_odd_rows(spark, documents, no_documents):
    found = near_duplicates(documents).collect()
    assert len(found) == documents.count()
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[1] == group[2] == 1 and group[4] == group[5] == group[6] == 4 and group[14] == 14
    kept = sorted(r["doc_id"] for r in one_of_each(documents).collect())
    assert kept == sorted(set(group.values()))
    assert near_duplicates(no_documents).count() == one_of_each(no_documents).count() == 0


def test_different_texts_with_one_id_are_judged_by_their_own_group(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "quite another text with words"), (3, "x y z"), (3, "x y z"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in one_of_each(docs).collect()), key=str) == sorted(
        [(1, "a b c d e f"), (2, "quite another text with words"), (3, "x y z"), (None, "a b c d e f")], key=str)
