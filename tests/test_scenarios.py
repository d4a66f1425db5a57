"""Multi-run scenarios of the daily job on small hand-made inputs."""

import datetime as dt
import json

import pytest

from bolsaflow.operators.keys import KeyViolationError
from bolsaflow.plans import daily
from bolsaflow.plans.daily import Layers, merge_user_trades
from bolsaflow.sources import loads, storage

HEADERS = ["Papel", "Cota&#231;&#227;o", "P/L", "P/VP", "PSR", "Div.Yield", "P/Ativo", "P/Cap.Giro",
           "P/EBIT", "P/Ativ Circ.Liq", "EV/EBIT", "EV/EBITDA", "Mrg Ebit", "Mrg. L&#237;q.",
           "Liq. Corr.", "ROIC", "ROE", "Liq.2meses", "Patrim. L&#237;q", "D&#237;v.Brut/ Patrim.",
           "Cresc. Rec.5a"]
PAGE_SCHEMA = "page_id long, url string, snapshot_day date, fetched_at timestamp, html string"
DOC_SCHEMA = "doc_id long, url string, snapshot_day date, fetched_at timestamp, body string"
USER_SCHEMA = "id long, nome string, email string"
TRADE_SCHEMA = ("usuario_id string, _row long, tipo_ativo string, ticker string, "
                "data_movimentacao timestamp, quantidade int, tipo_acao string, tipo_negociacao string")


def screen_row(ticker, price="10,00"):
    # A ticker passing the default screen at the given price text.
    cells = [ticker, price, "5,00", "0,80", "1,00", "5,00%", "0,50", "2,00", "3,00", "-1,00", "4,00",
             "3,50", "20,00%", "10,00%", "1,50", "15,00%", "12,00%", "200.000,00", "1.000.000,00",
             "0,50", "8,00%"]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def page(tickers, price="10,00"):
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in HEADERS) + "</tr>"
    return "<html><table>" + head + "".join(screen_row(t, price) for t in tickers) + "</table></html>"


def doc(stocks):
    return json.dumps({"stocks": [{"stock": s, "name": f"{s} SA", "close": c, "change": 0.0,
                                   "volume": 100, "market_cap": 1.0, "logo": None, "sector": "X",
                                   "type": "stock"} for s, c in stocks]})


def inputs(spark, day, tickers, stocks, price="10,00", users=None, trades=None, version=0):
    at = dt.datetime.combine(day, dt.time(20, version))
    pages = spark.createDataFrame([(version, "p", day, at, page(tickers, price))], PAGE_SCHEMA)
    docs = spark.createDataFrame([(version, "d", day, at, doc(stocks))], DOC_SCHEMA)
    users = spark.createDataFrame(users or [(1, "Ana", "ana@x.test"), (2, "Bia", None)], USER_SCHEMA)
    trades = spark.createDataFrame(trades or [], TRADE_SCHEMA)
    return pages, docs, users, trades


def trade(user, row, ticker, day, qty=10, side="compra"):
    return (str(user), row, "acao", ticker, dt.datetime.combine(day, dt.time(0)), qty, "ON", side)


D3, D4, D5 = dt.date(2025, 1, 3), dt.date(2025, 1, 4), dt.date(2025, 1, 5)


def silver_quotes(spark, root):
    from bolsaflow.schemas import SILVER_QUOTES
    return loads.read_history(spark, Layers(root).silver_brapi_quote_list, SILVER_QUOTES)


def test_same_day_rerun_keeps_first_values(spark, scratch):
    # Prices and tickers are made up for the test.
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0), (None, 1.0)]))
    rerun = inputs(spark, D3, ["AAAA3"], [("AAAA3", 11.0), ("BBBB3", 5.0), (None, 2.0)], version=1)
    daily.run_daily(spark, scratch, D3, *rerun)
    rows = silver_quotes(spark, scratch).collect()
    closes = {(r["ticker"], r["close"]) for r in rows}
    assert ("AAAA3", 10.0) in closes and ("AAAA3", 11.0) not in closes
    assert ("BBBB3", 5.0) in closes
    assert sorted(r["close"] for r in rows if r["ticker"] is None) == [1.0, 2.0]
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))
    bronze = spark.read.parquet(Layers(scratch).bronze_brapi).collect()
    assert {r["close"] for r in bronze} == {11.0, 5.0, 2.0}


def test_retried_run_does_not_double(spark, scratch):
    args = inputs(spark, D3, ["AAAA3", "CCCC4"], [("AAAA3", 10.0), (None, 1.0)],
                  trades=[trade(1, 1, "AAAA3", D3)])
    daily.run_daily(spark, scratch, D3, *args, stop_after="silver")
    daily.run_daily(spark, scratch, D3, *args)
    daily.run_daily(spark, scratch, D3, *args)
    counts = {r["table_name"]: r["rows"] for r in daily.layer_counts(spark, scratch).collect()}
    assert counts["silver_brapi_quote_list"] == 2
    assert counts["silver_fundamentus_resultado"] == 2
    assert counts["fact_negociacoes"] == 1
    assert counts["dim_tempo"] == counts["silver_tempo"]


def sheet_files(spark, root):
    layers = Layers(root)
    return {table: sorted(spark.read.parquet(table).inputFiles()) for table in (
        layers.bronze_sheet_users, layers.bronze_sheet_trades, layers.silver_usuarios, layers.silver_negociacoes)}


def test_retried_run_leaves_finished_sheets_as_they_are(spark, scratch):
    args = inputs(spark, D4, ["AAAA3"], [("AAAA3", 10.0)], trades=[trade(1, 1, "AAAA3", D4)])
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0)], trades=[trade(7, 1, "AAAA3", D3)]))
    daily.run_daily(spark, scratch, D4, *args, stop_after="silver")
    finished = sheet_files(spark, scratch)
    daily.run_daily(spark, scratch, D4, *args)
    assert sheet_files(spark, scratch) == finished
    fact = spark.read.parquet(Layers(scratch).gold_fact_negociacoes).collect()
    assert sorted((r["id"], r["usuario_id"]) for r in fact) == [(1, 1), (2, 7)]


def test_retried_run_takes_changed_sheets(spark, scratch):
    # The second sheet has the same cells, but one of them has moved to another column.
    day = dt.datetime.combine(D3, dt.time(0))
    first, moved = ("1", 1, "acao", "AAAA3", day, 10, "ON", None), ("1", 1, "acao", "AAAA3", day, 10, None, "ON")
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0)], trades=[first]), stop_after="silver")
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0)], trades=[moved]))
    for table in (Layers(scratch).bronze_sheet_trades, Layers(scratch).silver_negociacoes):
        assert [(r["tipo_acao"], r["tipo_negociacao"]) for r in spark.read.parquet(table).collect()] == [(None, "ON")]


def test_table_whose_write_failed_is_built_again(spark, scratch):
    def fails():
        return spark.sql("SELECT id, raise_error('stopped') AS x FROM range(1)")
    with pytest.raises(Exception, match="stopped"):
        storage.publish_once(spark, f"{scratch}/t", "a", fails, "t")
    assert storage.made_from(spark, f"{scratch}/t") is None
    storage.publish_once(spark, f"{scratch}/t", "a", lambda: spark.range(2), "t", primary=["id"])
    storage.publish_once(spark, f"{scratch}/t", "a", fails, "t")
    assert storage.made_from(spark, f"{scratch}/t") == "a" and spark.read.parquet(f"{scratch}/t").count() == 2


def test_skipped_day_gets_no_calendar_row(spark, scratch):
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0)]))
    trades = [trade(1, 1, "AAAA3", D3), trade(1, 2, "AAAA3", D4), trade(1, 3, "AAAA3", D5)]
    daily.run_daily(spark, scratch, D5, *inputs(spark, D5, ["AAAA3"], [("AAAA3", 10.0)], trades=trades))
    tempo = {r["data"]: r["id"] for r in spark.read.parquet(Layers(scratch).silver_tempo).collect()}
    assert D4 not in tempo and tempo[D5] == tempo[D3] + 1
    fact = {r["id"]: r for r in spark.read.parquet(Layers(scratch).gold_fact_negociacoes).collect()}
    assert fact[2]["tempo_id"] is None and fact[2]["valor_total"] is None
    assert fact[1]["valor_total"] == 100.0 and fact[3]["tempo_id"] == tempo[D5]


def test_duplicate_user_id_fails_and_writes_nothing(spark, scratch):
    users = [(1, "Ana", "a@x.test"), (1, "Outra", "b@x.test")]
    with pytest.raises(KeyViolationError, match="id_repeated"):
        daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 1.0)], users=users))
    assert storage.read_or_none(spark, Layers(scratch).silver_usuarios) is None


def test_repeated_email_fails_but_null_emails_pass(spark, scratch):
    ok = [(1, "Ana", None), (2, "Bia", None), (3, "Cris", "C@x.test"), (4, "Cris", "c@x.test")]
    daily.run_daily(spark, scratch, D3, *inputs(spark, D3, ["AAAA3"], [("AAAA3", 1.0)], users=ok))
    bad = ok + [(5, "Duda", "c@x.test")]
    with pytest.raises(KeyViolationError, match="email_repeated"):
        daily.run_daily(spark, scratch, D5, *inputs(spark, D5, ["AAAA3"], [("AAAA3", 1.0)], users=bad))


def test_quote_listed_twice_fails_the_indicator_fact(spark, scratch):
    args = inputs(spark, D3, ["AAAA3"], [("AAAA3", 10.0), ("AAAA3", 10.0)])
    with pytest.raises(Exception, match="matches several rows"):
        daily.run_daily(spark, scratch, D3, *args)
    assert storage.read_or_none(spark, Layers(scratch).gold_fact_indicadores) is None


def test_merge_user_trades(spark):
    landed = spark.createDataFrame(
        [trade(1, 1, "A", D3), trade(2, 1, "B", D3), trade(3, 1, "C", D3)], TRADE_SCHEMA)
    batch = spark.createDataFrame([trade(1, 1, "A2", D5)], TRADE_SCHEMA)
    # user 2 is listed with an emptied sheet; user 3 left the users sheet
    users = spark.createDataFrame([(1, "Ana", None), (2, "Bia", None)], USER_SCHEMA)
    got = {(r["usuario_id"], r["ticker"]) for r in merge_user_trades(landed, batch, users).collect()}
    assert got == {("1", "A2"), ("3", "C")}
