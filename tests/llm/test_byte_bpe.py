import os
import random
import sys

import pytest

from bolsaflow.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", " ", "it's we'll they're 'tis ''s !'s \n's 's's 'rex 'r 'l", "a  b \n c\n\n", "don'tx I'veve",
         "日本語 テキスト 12٣", "🙂 👩‍👩‍👧 ok", "word " * 5000, "x" * 3000, "ab" * 700 + "!" * 900, "\x1c\x85  z", "'", "s'"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def odd_texts(count, seed=4):
    rng = random.Random(seed)
    parts = ["s", "re", "ll", "A", " ", "  ", "\n", "'", "'s", "'ve", "9", "é", " ", "!", "\t", "日", "²", "́"]
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]


def test_ids_equal_the_library(path, library):
    texts = TEXTS + odd_texts(20_000)
    found = list(byte_bpe.Encoder(path).encode(texts))
    assert [ids.tolist() for ids, _ in found] == [library.encode_ordinary(t) for t in texts]
    assert all((ends[-1] if len(ends) else 0) == len(t.encode()) for (_, ends), t in zip(found, texts))


def test_every_character_is_classed_as_the_library_does(path, library):
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["a" + "".join(chr(c) + "a1" for c in points[i:i + 5000]) for i in range(0, len(points), 5000)]
    found = byte_bpe.Encoder(path).encode(texts)
    wrong = [i for i, (t, (ids, _)) in enumerate(zip(texts, found)) if ids.tolist() != library.encode_ordinary(t)]
    assert not wrong


def test_encode_and_decode_tables(spark, path, library):
    texts = [*TEXTS, None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, row int")
    rows = byte_bpe.encode(docs, path)
    back = rows.select("doc_id", "row", "token_ids", byte_bpe.decode(rows["token_ids"], rows["token_ends"], path).alias("b"))
    for r in back.collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.b) == text.encode() and r.token_ids == library.encode_ordinary(text) and r.row == 7
    once = byte_bpe.encode(docs, path, decoded=True).collect()
    assert {r.doc_id: bytes(r.decoded) for r in once} == {i: (text or "").encode() for i, text in enumerate(texts)}
    assert byte_bpe.encode(docs.limit(0), path).count() == 0
