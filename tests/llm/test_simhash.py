import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from bolsaflow.llm import simhash
from bolsaflow.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b", "A b\tC d É f", "x y z w v", "q " * 50])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("node_size", [50_000, 8])
def test_trie_finds_every_link(spark, node_size):
    rng = random.Random(5)
    values = {0, 1, 3, 7, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(40):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = {v - 2**64 if v >> 63 else v for v in values}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, node_size)
    found = {r.node: r.root for r in components(links).collect()}
    expected = plain_components(sorted(signed), near)
    assert {v: found.get(v, v) for v in signed} == expected


def test_long_chain_and_star_contract_to_one_root(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(149, 60), (300, 301)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n for n, root in found.items() if root == 0} == {*range(61), *range(100, 150)}
    assert found[301] == found[300] == 300 and len(found) == 113


def test_ledger_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = {1: None, 2: "", 3: long, 4: long + " tail", 5: "alone here now", 6: long.upper(), None: long, 7: " "}
    rows = [(i, t, 0) for i, t in texts.items()] + [(5, "alone here now", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = {r.id: r.component_id for r in simhash.near_copy_ledger(docs).collect()}
    assert got == {1: 1, 2: 1, 7: 1, 3: 3, 4: 3, 6: 3, None: 3, 5: 5}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 5]
    assert simhash.near_copy_ledger(docs.limit(0)).count() == 0


def test_bisection_splits_at_the_bit():
    values = np.array([0, 1, 2, 3, 2**63, 2**63 + 1], np.uint64)
    assert simhash._middle(values, np.array([0, 0]), np.array([6, 4]), 0).tolist() == [4, 4]
