import math
from collections import Counter, defaultdict

import pytest

from bolsaflow.llm import url_model as model

RULES = (model.HostRule("net/", False), model.HostRule("example.net/en/", True), model.HostRule("shop.org/x", False))


@pytest.mark.parametrize(("url", "host", "path"), [
    ("HTTP://Blog.Example.NET/En/1?x=http://y/#z", "blog.example.net", "/En/1"), (None, "", ""), ("a/b", "", ""),
    ("x://h?q", "h", ""), ("x://h#f/g", "h", ""), ("://", "", ""), ("a\nb://c/d\ne?", "c", "/d\ne"), ("x:///p", "", "/p")])
def test_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(model.host_of("url"), model.path_of("url")).first()
    assert tuple(row) == (host, path)


def test_longest_rule_wins(spark):
    cases = {("a.net", "/"): "net/", ("a.net", ""): None, ("b.example.net", "/en/2"): "example.net/en/",
             ("example.net", "/en"): "net/", ("myshop.org", "/x1"): None, ("shop.org", "/x1"): "shop.org/x", ("", ""): None}
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([*cases], "host string, path string").select(
        "host", "path", model.fitting_rule(F.col("host"), F.col("path"), RULES)["text"].alias("rule")).collect()
    assert {(r.host, r.path): r.rule for r in rows} == cases


def plain_scores(texts, known):
    """The same model with dictionaries."""
    counts = {side: defaultdict(Counter) for side in (True, False)}
    def places(text):
        padded = model.START * model.ORDER + text + model.END
        return [padded[i:i + model.ORDER + 1] for i in range(len(text) + 1)]
    for text, accept in zip(texts, known):
        if accept is not None:
            for seq in places(text):
                for order in range(model.ORDER + 1):
                    counts[accept][seq[model.ORDER - order:-1]][seq[-1]] += 1
    def chance(side, seq):
        p = 1 / model.ALPHABET
        for order in range(model.ORDER + 1):
            after = counts[side][seq[model.ORDER - order:-1]]
            total = sum(after.values())
            p = (after[seq[-1]] + len(after) * p) / (total + len(after)) if total else p
        return p
    return [sum(math.log(chance(True, s) / chance(False, s)) for s in places(t)) / (len(t) + 1) for t in texts]


def test_scores_and_verdicts(spark):
    good = [f"http://a{i}.example.net/en/{i}" for i in range(12)]
    bad = [f"http://cheap-pills{i}.net/buy/{i}" for i in range(12)]
    open_ = ["http://a3.example.org/en/77", "http://cheap-pills.com/buy/5", "", None, "http://é.com/" + "x" * 4000]
    urls = good + bad + open_ + ["http://cheap-pills.com/buy/5"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id int, url string, score int")
    rows = {r.id: r for r in model.judge(pages, RULES).collect()}
    known = [True] * 12 + [False] * 12 + [None] * 6
    for i, score in enumerate(plain_scores([u or "" for u in urls], known)):
        assert rows[i].score == pytest.approx(score)
    assert all(rows[i].accept == known[i] for i in range(24))
    assert rows[24].accept and not rows[25].accept and not rows[29].accept and len(rows) == len(urls)


def test_no_rows_and_no_known_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id int, url string")
    assert model.judge(pages.limit(0), RULES).count() == 0
    assert model.judge(pages, RULES).first().accept
