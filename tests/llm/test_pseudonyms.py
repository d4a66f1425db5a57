"""Pseudonyms keep formats and links; all personal data here is made up for the tests."""

import datetime as dt
import re

import pytest

from bolsaflow.llm.pseudonyms import pseudonymize

KEEP = ["released 4.0.1 on page 12", "order 1234567890123456", "at 999.1.2.3", "", "on 2021-13-45",
        "build 2024.11"]
CHANGE = {
    "write to ana.lima7@mail.example.com now": r"write to [a-z]{3}\.[a-z]{4}\d@[a-z]{4}\.[a-z]{7}\.com now",
    "card 4111111111111111!": r"card \d{16}!",
    "card 4111 1111 1111 1111 123": r"card \d{4} \d{4} \d{4} \d{4} 123",
    "call +1 (017) 555-7713 4 times": r"call \+1 \(\d{3}\) \d{3}-\d{4} 4 times",
    "from 192.0.2.17.": r"from \d+\.\d+\.\d+\.\d+\.",
    "born 1984-02-29, met 31/12/1999": r"born \d{4}-\d\d-\d\d, met \d\d/\d\d/\d{4}",
    'token = "04dbebab91ab85687d33"': r'token = "[0-9a-z]{20}"',
    "ssn 123-45-6789": r"ssn \d{3}-\d\d-\d{4}",
}


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def test_formats_links_and_checks(spark):
    texts = [*KEEP, *CHANGE, "again 4111111111111111 and ana.lima7@mail.example.com", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "y")],
                                 "doc_id long, text string, found string")
    out = pseudonymize(docs, "k")
    assert out.columns == docs.columns
    rows = {r.doc_id: r.text for r in out.collect()}
    got = dict(zip(texts, (rows[i] for i in range(len(texts))), strict=True))
    assert all(got[t] == t for t in KEEP) and got[None] is None
    for text, pattern in CHANGE.items():
        assert got[text] != text and re.fullmatch(pattern, got[text]), got[text]
    card = re.search(r"\d{16}", got["card 4111111111111111!"])[0]
    assert luhn(card) and card in got[texts[-2]]
    address = got["write to ana.lima7@mail.example.com now"].split()[2]
    assert got[texts[-2]].endswith(address)
    day, other = re.findall(r"[\d/-]{10}", got["born 1984-02-29, met 31/12/1999"])
    assert dt.date.fromisoformat(day) and dt.datetime.strptime(other, "%d/%m/%Y")


def test_different_values_stay_different_and_the_key_matters(spark):
    docs = spark.createDataFrame([(i, f"10.0.{i // 256}.{i % 256} 2001-01-{i % 28 + 1:02d} a{i:03d}@b.org")
                                  for i in range(600)], "doc_id long, text string")
    one, two = ([r.text.split() for r in pseudonymize(docs, key).collect()] for key in ("k", "l"))
    assert len({r[0] for r in one}) == 600 and len({r[1] for r in one}) == 28
    assert len({r[2] for r in one}) == 600
    assert sum(a[0] == b[0] for a, b in zip(one, two, strict=True)) < 5


def test_empty_table(spark):
    assert pseudonymize(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0


def test_long_addresses_and_texts(spark):
    address = "x@" + "a." * 50_000 + "com"
    texts = [address, "y" * 300_000 + " 10.1.2.3", "to a@b.com. Then", "@" * 20_000, "a.b@c..com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonymize(docs, "k").collect()}
    assert got[0] != address and len(got[0]) == len(address) and got[0].endswith(".com")
    assert got[1] != texts[1] and re.fullmatch(r"to \w@\w\.com\. Then", got[2])
    assert got[3] == texts[3] and got[4] == texts[4]


def test_the_key_is_needed_and_stays_out_of_the_plan(spark):
    docs = spark.createDataFrame([(1, "a@b.org")], "doc_id long, text string")
    plan = pseudonymize(docs, "made-up-key")._jdf.queryExecution()
    assert "made-up-key" not in plan.toString() + plan.optimizedPlan().toJSON()
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize(docs, "")
