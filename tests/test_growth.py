"""Reports over many trades keep what a task holds or shuffles small."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from bolsaflow.plans import gold, linked, reports, silver

MONTHS = [dt.datetime(2025, month, 20, tzinfo=dt.timezone.utc) for month in (1, 2, 3)]


@pytest.fixture()
def shuffled_joins(spark):
    """Joins are only broadcast where a query asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(spark, df):
    """The columns that each shuffle of the plan moves."""
    text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", part.split("Arguments")[0]) for part in re.split(r"\n\(\d+\) ", text) if part.startswith("Exchange")]


@pytest.fixture()
def landed_trades(spark):
    """Trades made up for the test, one with a missing type."""
    return spark.createDataFrame(
        [("1", 1, "acao", "A", MONTHS[0], 5, "ON", "compra", MONTHS[2]), ("1", 2, "acao", "A", MONTHS[1], 3, "ON", "venda", MONTHS[2]),
         ("2", 1, "fii", "B", MONTHS[0], 2, None, "venda", MONTHS[2]), ("9", 1, "acao", None, None, 1, "ON", "compra", MONTHS[2])],
        "usuario_id string, _row long, tipo_ativo string, ticker string, data_movimentacao timestamp, quantidade int, "
        "tipo_acao string, tipo_negociacao string, _extracted_date timestamp")


def test_trade_fact_moves_a_key_instead_of_types(spark, shuffled_joins, landed_trades):
    calendar = spark.createDataFrame([(1, MONTHS[0].date()), (2, MONTHS[1].date())], "id long, data date")
    indicators = spark.createDataFrame(
        [(7, "A", 1, *[2.0] * 8), (7, "A", 1, *[2.0] * 8), (8, "B", 1, *[3.0] * 8)],
        "acao_id long, ticker string, tempo_id long, " + ", ".join(f"{name} double" for name in gold.INDICATORS))
    types = gold.dim_tipo(landed_trades)
    found = gold.trade_fact(landed_trades, indicators, calendar, types)
    moved = [columns for columns in shuffled_columns(spark, found) if "quantidade" in columns]
    assert len(moved) == 2 and not [c for columns in moved for c in columns if c.startswith("tipo_")]
    trades = silver.conform_trades(landed_trades)
    plain = gold.fact_negociacoes(gold.priced_trades(trades, indicators, calendar), types)
    rows = sorted(map(str, plain.collect()))
    assert sorted(map(str, found.collect())) == rows and len(rows) == 4
    assert sorted(map(str, gold.trade_fact(trades, indicators, calendar, types).collect())) == rows


def test_linked_trades_are_moved_once(spark, shuffled_joins, landed_trades, monkeypatch):
    keys = spark.createDataFrame([(1, 10), (2, 20)], "usuario_id long, user_key long")
    versions = spark.createDataFrame([(1, "A", MONTHS[0].date()), (2, "A", MONTHS[1].date()), (3, "B", MONTHS[1].date())],
                                     "id long, ticker string, valid_from date")
    asked = landed_trades.select("ticker", F.to_date("data_movimentacao").alias("day"))
    found = linked.linked_trades(landed_trades, asked, keys, versions)
    assert len([columns for columns in shuffled_columns(spark, found) if "quantidade" in columns]) == 1
    rows = [(1, 5, 10, 1), (2, -3, 10, 2), (3, -2, 20, None), (4, 1, None, None)]
    assert sorted((r.id, r.quantidade, r.user_key, r.stock_id) for r in found.collect()) == rows
    monkeypatch.setattr(linked, "BROADCAST_MAX_ROWS", 0)
    many = linked.linked_trades(landed_trades, asked, keys, versions)
    assert sorted((r.id, r.quantidade, r.user_key, r.stock_id) for r in many.collect()) == rows


def feeds(spark, prices):
    fund = spark.createDataFrame(prices, "papel string, cotacao double, _extracted_date timestamp")
    quotes = spark.createDataFrame([("B", 3.0, MONTHS[1])], "stock string, close double, _extracted_date timestamp")
    return fund, quotes


def test_trades_are_grouped_only_where_fundamentals_repeat(spark, shuffled_joins):
    fund, quotes = feeds(spark, [("A", 10.0, MONTHS[0]), ("A", 11.0, MONTHS[0]), ("C", 1.0, MONTHS[0])])
    users = spark.createDataFrame([(1, "a@example.com")], "id long, email string")
    trades = spark.createDataFrame([("A", MONTHS[0]), ("A", MONTHS[0]), ("C", MONTHS[0]), (None, MONTHS[0])],
                                   "ticker string, data_movimentacao timestamp")
    found = reports.load_key_violations(users, trades, fund, quotes)
    assert "BroadcastHashJoin" in plan(found)
    assert [tuple(row) for row in found.collect()] == [("trade_fanout", "A|2025-01-20", 2)]


def test_trader_estimates_hold_few_sketches_at_once(spark):
    trades = spark.range(6000).selectExpr("CAST(id % 1500 AS STRING) AS usuario_id", "IF(id % 3 = 0, 'A', 'B') AS ticker")
    found = reports.approx_distinct_traders(trades)
    assert "ObjectHashAggregate" in plan(found)
    for ticker, traders, count in found.collect():
        exact = 500 if ticker == "A" else 1000
        assert abs(traders - exact) <= 0.05 * exact and count == (2000 if ticker == "A" else 4000)
