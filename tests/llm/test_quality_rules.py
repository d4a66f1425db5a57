import random
import re
from collections import Counter

from bolsaflow.llm import quality_rules as rules

TEXTS = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40, "é É ß # $$ <b> |",
         "line one\nline two\nline one\n\n\nline one", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8", "long " * 20_000,
         "GO AWAY NOW " * 10, "### $$$ " * 15]


def plain(text):
    """The same counts with a scan over all windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(repeated),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines))}


def texts():
    rng = random.Random(8)
    return TEXTS + [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]


def test_measurements_equal_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id int, text string")
    for row in rules.ledger(docs).collect():
        expected = plain(texts()[row.id])
        assert {name: row[name] for name in expected} == expected, texts()[row.id]
        few, repeated = expected["n_words"] < 20, 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        assert bool(row.failures & rules.mask(["few_words"])) == few
        assert bool(row.failures & rules.mask(["repeated_words"])) == repeated


def test_kept_documents_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, 0), (2, "### " + "$$ %% " * 20, 0), (None, good, 0), (3, None, 0)],
                                 "doc_id int, text string, failures int")
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, None}
    found = {r.rule: (r.rejects, r.only_this_rule) for r in rules.ablation(rules.ledger(docs)).collect()}
    assert found["few_words"] == (1, 1) and found["many_symbols"][0] == 1 and found["shouting"] == (0, 0)
    assert rules.keep_good(docs.limit(0)).count() == 0
