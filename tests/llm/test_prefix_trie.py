import hashlib
import random

import pytest

from bolsaflow.llm import prefix_trie


def plain_trie(conversations):
    """Every node by brute force over ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(other[:-1] == node and other != () for other in members),
                    sum(other not in inner for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations():
    """Random conversations with shared beginnings, copies, and one much longer than the rest."""
    rng = random.Random(7)
    texts = ["", "yes", "nö", "a longer answer", "😀"]
    found = {conv: [(("user", "assistant")[i % 2], rng.choice(texts)) for i in range(rng.randrange(6))]
             for conv in range(150)}
    found |= {conv: [("user", "yes"), ("assistant", "nö")] for conv in range(200, 260)}
    found[300] = found[301] = [("user", "yes"), ("user", "again")] * 60
    return found


def rows_of(conversations):
    return [(conv, turn, role or None, text or None, "x") for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("subtrees", [1, 20, 10_000])
def test_trie_equals_brute_force(spark, subtrees):
    conversations = made_up_conversations()
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(conv,) for conv, turns in conversations.items() if not turns], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, subtrees)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "b", 0), (1, 5, None, None, 0), (1, 5, None, None, 0), (None, 1, "user", "a", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    expected = plain_trie({1: [("user", "b"), ("", ""), ("", "")]})
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []


def test_queue_spills_in_order():
    rng = random.Random(2)
    items = [(rng.randrange(50), rng.randrange(10), i) for i in range(3000)]
    queue = prefix_trie.SpillingQueue(held=100)
    for item in items:
        queue.push(item)
    for key in range(0, 50, 2):
        assert sorted(queue.take((key,))) == sorted(item for item in items if item[0] == key)
