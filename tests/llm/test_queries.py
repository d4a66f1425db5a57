"""Whole queries over documents and pages against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from bolsaflow.llm import queries

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["small", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def documents(folder: str) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def counted(df, columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns.split()).collect()))


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    for doc, text in documents(folder):
        groups[hashlib.sha256(text.translate(ASCII_LOWER).encode()).hexdigest()].append(doc)
    expected = Counter((doc, max(group), len(group), doc == max(group), digest)
                       for digest, group in groups.items() for doc in group)
    assert counted(queries.exact_copy_ledger(spark, folder), "doc_id keep_id group_size kept text_sha256") == expected


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(ASCII_LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, folder):
    prints = [(doc, fingerprint(text)) for doc, text in documents(folder)]
    smallest = {}
    for doc, found in prints:
        smallest[found] = min(doc, smallest.get(found, doc))
    links = [(a, b) for a in smallest for b in smallest if a < b and (a ^ b).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    expected = Counter((doc, f"{found:016x}", smallest[found]) for doc, found in prints)
    assert counted(queries.near_copy_groups(spark, folder), "doc_id fingerprint component_id") == expected


def test_judged_pages(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

    def judged(url: str | None) -> tuple:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(ASCII_LOWER)
        fitting = [rule for rule in rules if ("." + host).endswith("." + rule.split("/", 1)[0])
                   and path.startswith("/" + rule.split("/", 1)[1])]
        return host, path, max(fitting, key=len, default=None)

    pages = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"]).to_pylist()
    got = queries.judged_pages(spark, folder).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(tuple(row)[:4] for row in got) == Counter((page["page_id"], *judged(page["url"])) for page in pages)
    assert all(row.verdict == rules[row.rule] if row.rule else row.verdict in ("allow", "block") for row in got)


def measured(text: str) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_ledger_and_filters_on_it(spark, folder):
    expected = Counter()
    for doc, text in documents(folder):
        found = measured(text)
        expected[doc, *found, found[0] < 20 or 100 * found[4] > 30 * found[0]] += 1
    ledger = queries.quality_ledger(spark, folder)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    assert counted(ledger, columns) == expected
    failed = Counter({row: n for row, n in expected.items() if row[-1]})
    assert counted(ledger.where("base_failed AND NOT kept AND n_words >= 0"), columns) == failed
    assert ledger.where("base_failed AND kept").count() == 0


def test_scores_name_the_held_out_documents(spark, small):
    for scores, parts, part, limit in ((queries.quality_scores, 3, 1, 0.5), (queries.toxicity_scores, 4, 2, 0.3)):
        rows = scores(spark, small).select("doc_id", "held_out", "score", "predicted").collect()
        assert Counter(row.doc_id for row in rows) == Counter(doc for doc, _ in documents(small))
        for row in rows:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == part)
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= limit)


def test_token_queries_equal_the_tokenizer(spark, folder, tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    ids = {}
    for doc, text in documents(folder):
        ids.setdefault(doc, []).append(tokenizer.encode(text, add_special_tokens=False).ids)
    expected = Counter((doc, len(found), len(found) > 512) for doc, each in ids.items() for found in each)
    assert counted(queries.token_lengths(spark, folder), "doc_id n_tokens over_limit") == expected
    pieces = queries.packed_sequences(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(len(found) + 1 for each in ids.values() for found in each)
    for piece in pieces:
        parts = [[*found, 1][piece.start:piece.start + piece.length] for found in ids[piece.doc_id]]
        assert piece.ids_crc32 in [zlib.crc32(np.array(part, "<u4").tobytes()) for part in parts]
