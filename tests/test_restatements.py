"""Re-fetched payloads, catch-up loads and readable values on small made-up inputs."""

import datetime as dt
import json

import pytest

from bolsaflow.plans import jobs, readiness
from bolsaflow.plans.restatements import changed_tickers, readable_first_rows
from bolsaflow.sources.quote_docs import parse_quote_docs
from test_scenarios import D3, D4, DOC_SCHEMA, PAGE_SCHEMA, doc, page


def at(hour):
    return dt.datetime(2025, 1, 3, hour)


def test_only_tickers_whose_rows_differ_are_reported(spark):
    docs = spark.createDataFrame([
        (5, "a", D3, at(18), doc([("AAAA3", 1.0), ("BBBB3", 2.0), ("BBBB3", 2.0), (None, 3.0), ("GONE3", 9.0)])),
        (4, "a", D3, at(20), doc([("AAAA3", 1.0), ("BBBB3", 2.0), (None, 4.0), ("NEWS3", 7.0), ("MOVE3", 5.0)])),
        (3, "b", D3, at(18), doc([("MOVE3", 5.0)])), (2, "b", D3, at(19), doc([])),
        (1, "c", D4, at(18), "broken {"), (6, "c", D4, at(18), doc([("LATE3", 1.0)]))], DOC_SCHEMA)
    first = readable_first_rows(docs, "doc_id")
    found = {tuple(r) for r in changed_tickers(first, parse_quote_docs(docs), "stock", "close").collect()}
    assert found == {(D3, "BBBB3", "changed", 2.0, 2.0), (D3, None, "changed", 3.0, 4.0), (D3, "GONE3", "removed", 9.0, None),
                     (D3, "NEWS3", "added", None, 7.0), (D4, "LATE3", "added", None, 1.0)}


@pytest.fixture()
def landed(spark, small, scratch):
    for name in ("fund_snapshots", "quote_snapshots"):
        spark.read.parquet(f"{small}/{name}.parquet").where("_extracted_date < '2025-01-04'").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([(1, "p", D3, at(18), page(["AAAA3"])), (2, "p", D3, at(19), page(["AAAA3"], "11,00")),
                           (3, "p", D4, at(18), page(["BBBB3"]))], PAGE_SCHEMA).write.parquet(f"{scratch}/screen_pages.parquet")
    spark.createDataFrame([(1, "d", D4, at(18), doc([("AAAA3", 1.0)]))], DOC_SCHEMA).write.parquet(f"{scratch}/quote_docs.parquet")
    return scratch


def test_catch_up_keeps_a_ledger_of_both_forms(spark, landed):
    rows = sorted(map(tuple, jobs.catch_up_histories(spark, landed).collect()))
    days = {(feed, day, form) for feed, day, form, *_ in rows}
    assert {("fundamentals", D3, "snapshot"), ("fundamentals", D3, "payload"), ("quotes", D4, "payload")} <= days
    for feed in ("fundamentals", "quotes"):
        loads = sorted((r for r in rows if r[0] == feed), key=lambda r: (r[1], r[2] == "payload"))
        end = 0
        for _, _, _, landed_rows, added, first, last in loads:
            assert landed_rows == added and (first, last) == (end + 1, end + added)
            end = last


def test_restatement_reports_the_later_price(spark, landed):
    found = [tuple(r) for r in jobs.restate_refetched_days(spark, landed).collect()]
    assert found == [("fundamentals", D3, "AAAA3", "changed", 10.0, 11.0)]


def test_values_that_do_not_fit_are_counted(spark):
    names = readiness.PERCENT_COLUMNS
    fund = spark.createDataFrame([(v,) * 6 for v in ("1.117,89%", " -5% ", "12d%", "", "NaN", "5,%", None)],
                                 ", ".join(f"{name} string" for name in names))
    stocks = [{"stock": "A", "close": 1.5, "change": "1.5", "volume": 12.0, "market_cap": None}, {"volume": 1.5, "close": True}]
    docs = spark.createDataFrame([(1, "d", D3, at(18), json.dumps({"stocks": stocks}))], DOC_SCHEMA)
    pages = spark.createDataFrame([(1, "p", D3, at(18), page(["AAAA3"], "1O,00")), (2, "q", D3, at(18), page(["B"], ""))], PAGE_SCHEMA)
    trades = spark.createDataFrame([("12",), (" 7 ",), ("1x",), ("99999999999999999999",)], "usuario_id string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in readiness.load_readiness(fund, pages, docs, trades).collect()}
    assert len(found) == 6 + 20 + 4 + 1
    assert found["fund_snapshots", "roe"][:2] == (6, 4)
    assert found["screen_pages", "cotacao"] == (1, 1, "1O,00") and found["screen_pages", "roe"] == (2, 0, None)
    assert [found["quote_docs", name] for name in ("close", "change", "volume", "market_cap")] == [
        (2, 1, "true"), (1, 1, "1.5"), (2, 1, "1.5"), (0, 0, None)]
    assert found["sheet_trades", "usuario_id"][:2] == (4, 2)
