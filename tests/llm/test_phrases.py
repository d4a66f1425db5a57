import random
import re
from collections import Counter

import numpy as np
import pytest

from bolsaflow.llm import phrases


def plain_collocations(rows, least, share, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                seen.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = [p for p, n in seen.items() if len(p) > 1 and n >= least]
        covered = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * seen[p] >= share * seen[p[i:j]]}
        rows = []
        for p in set(candidates) - covered:
            score, cut = min((2_000_000 * seen[p] // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -seen[p], " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out += [(lang, rank, text.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts():
    """Random texts with frequent passages, odd separators and odd rows."""
    rng = random.Random(3)
    words = ["New", "york", "city", "é", " x", "Big", "big", "a", "of", "the"] + [f"w{i}" for i in range(9)]
    rows = [(lang, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  "])
                           for _ in range(rng.randrange(120))))
            for lang in ("en", "fr", None) for _ in range(60)]
    return rows + [("en", "New York city hall stands. " * 40), ("en", None), ("de", ""), ("de", None), (None, " \n. "),
                   ("und", "the big big city " * 300)]


@pytest.mark.parametrize("max_states", [phrases.MAX_STATES, 60, 0])
def test_phrases_equal_a_plain_count(spark, max_states):
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, text, 1, None) for lang, text in rows],
                                 "lang string, text string, phrase int, n string")
    for least, share, top in ((5, 80, 25), (2, 100, 2000)):
        found = phrases.collocations(docs, least, share, top, max_states)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, share, top)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []


def test_trie_holds_exactly_its_phrases():
    rng = np.random.default_rng(1)
    trie, known = phrases.Trie(500), set()
    states = np.arange(500) + 2
    for _ in range(2):
        pairs = np.unique(np.stack([rng.choice(states, 4000), np.minimum(rng.zipf(1.3, 4000), 500)], 1), axis=0)
        ids = np.arange(len(pairs)) + 1
        trie.add(pairs[:, 0], pairs[:, 1], ids)
        new = trie.step(pairs[:, 0], pairs[:, 1])
        assert (trie.ids[new] == ids).all() and len(set(new.tolist())) == len(pairs)
        known = set(map(tuple, pairs.tolist()))
        for state in rng.choice(states, 50):
            for word in range(501):
                assert (trie.step(np.array([state]), np.array([word]))[0] > 0) == ((int(state), word) in known)
        states = new


def test_any_number_of_frequent_phrases_fits_one_bitmap(spark):
    rows = [("en", f"W{i % 50} w{i} w{i + 1}. w{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    pairs = phrases.counted_by_text(docs, 2, phrases.counted_by_text(docs, 1))
    bitmap = phrases._bitmap(pairs)
    assert bitmap.nbytes * 8 == phrases.PLACES
    assert 0 < sum(int(bits).bit_count() for bits in bitmap[bitmap != 0] & (2 ** 63 - 1)) <= pairs.count()
    found = phrases.counted_by_text(docs, 3, pairs).collect()
    assert {row.phrase for row in found} == {f"w{i % 50} w{i} w{i + 1}" for i in range(3000)}
