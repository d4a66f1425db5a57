import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from bolsaflow.llm import packing
from bolsaflow.llm.pieces import PieceEncoder
from bolsaflow.llm.token_counts import token_count

TEXTS = ["", " ", "a", " a", "a ", "a  b", "a \n b", "a\n\nb c", "it's we'll 'tis", "x\u00a0y \u00a0z \x1cq \x85 r",
         "tail   ", "日本語 テキスト", "1234 56!!??", "<|endoftext|> x", "a <|endoftext|>b", "\t\tif x:\n\t  y",
         "é É ê", "🙂 👩‍👩‍👧 ok", "word " * 20_000, "\r\n \r\n", "a \u2003b", "end\n"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def odd_texts(count):
    rng = random.Random(3)
    parts = ["ab", "A", " ", "  ", "\n", "'s", "'", "9", "é", "\u00a0", "!", "<|endoftext|>", "\x1c", "日"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)]


def test_pieces_encode_as_whole_texts(path, library):
    texts = TEXTS + odd_texts(3000)
    encoder = PieceEncoder(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert encoder.counts(texts).tolist() == [len(ids) for ids in expected]
    assert encoder.counts([]).tolist() == []


def test_forgetting_pieces_changes_nothing(path, library, monkeypatch):
    monkeypatch.setattr("bolsaflow.llm.pieces.REMEMBERED", 5)
    monkeypatch.setattr("bolsaflow.llm.pieces.STEP_CHARS", 20)
    texts = odd_texts(200)
    assert PieceEncoder(path).counts(texts).tolist() == [
        len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counting_keeps_only_sizes_of_distinct_pretokens(path):
    encoder = PieceEncoder(path)
    assert encoder.counts(["cats, cats. cats!", "cats cats"]).tolist() == [
        len(ids) for ids in PieceEncoder(path).encode(["cats, cats. cats!", "cats cats"])]
    assert set(encoder._counted) == {"cats", " cats", ",", ".", "!"}
    assert len(encoder._ids) == 0


def test_token_count_column(spark, path, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id int, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", token_count(docs["text"], path)).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [
        len(library.encode(t, add_special_tokens=False).ids) for t in TEXTS]
    assert got[len(TEXTS)] == 0


def test_assignment_fills_every_sequence():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 900, 400), np.array([1]), np.array([2048 * 3]), np.full(50, 1025),
                    np.array([5000, 1, 1, 2047])):
        pieces = packing.assign(lengths, 2048)
        covered, filled = defaultdict(list), defaultdict(list)
        for doc, start, length, sequence, offset in pieces:
            covered[doc].append((start, length))
            filled[sequence].append((offset, length))
        for parts in (*covered.values(), *filled.values()):
            end = 0
            for start, length in sorted(parts):
                assert start == end and length > 0
                end += length
        assert [sum(n for _, n in covered[d]) for d in range(len(lengths))] == lengths.tolist()
        sizes = [sum(n for _, n in parts) for parts in filled.values()]
        assert sorted(sizes, reverse=True) == packing.capacities(int(lengths.sum()), 2048)


def test_pieces_go_to_the_cheapest_sequence_with_room():
    lengths = np.random.default_rng(5).integers(1, 1500, 600)
    room = packing.capacities(int(lengths.sum()), 2048)
    spent = [0.0] * len(room)
    for doc, start, length, sequence, _ in packing.assign(lengths, 2048):
        if start == 0:
            fits = [s for s, left in enumerate(room) if left >= lengths[doc]]
            assert (length == lengths[doc]) == bool(fits)
            assert not fits or spent[sequence] == min(spent[s] for s in fits)
        room[sequence] -= length
        spent[sequence] += packing.cost(length)


def test_costs_are_balanced():
    lengths = np.random.default_rng(7).integers(20, 1500, 3000)
    spent = Counter()
    for _, _, length, sequence, _ in packing.assign(lengths, 2048):
        spent[sequence] += packing.cost(length)
    costs = np.array([c for s, c in spent.items() if s < lengths.sum() // 2048])
    in_order = np.add.reduceat([packing.cost(n) for n in lengths], np.arange(0, 3000, 3))
    assert costs.std() / costs.mean() < 0.5 * in_order.std() / in_order.mean()


def test_packed_pieces_hold_every_token(spark, path, library):
    texts = [*TEXTS, None]
    docs = spark.createDataFrame([(str(i), t, 1) for i, t in enumerate(texts)], "name string, text string, start int")
    rows = packing.pack(docs.repartition(3), path, 1, 256, "name").collect()
    expected = {str(i): [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    seen = Counter()
    for r in rows:
        ids = expected[r.id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        seen[r.id] += r.length
    assert seen == {name: len(ids) for name, ids in expected.items()}
    assert packing.pack(docs.limit(0), path, 1, 256, "name").count() == 0
