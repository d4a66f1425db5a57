"""Whole-history replay and gold export over the landed tables."""

from pyspark.sql import functions as F

from bolsaflow.plans import daily, jobs
from bolsaflow.plans.jobs import Landed
from bolsaflow.schemas import SILVER_FUNDAMENTALS, SILVER_QUOTES
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs
from bolsaflow.sources.loads import read_history


def test_replay_rebuilds_silver_and_gold(spark, small, scratch):
    src = Landed(spark, small)
    report = {r["table_name"]: r["rows"] for r in daily.replay_history(
        spark, scratch, src.fund, src.quotes, src.pages, src.docs, src.users, src.trades).collect()}
    layers = daily.Layers(scratch)
    funds = read_history(spark, layers.silver_fundamentus_resultado, SILVER_FUNDAMENTALS)
    quotes = read_history(spark, layers.silver_brapi_quote_list, SILVER_QUOTES)
    n_funds = src.fund.count() + parse_screen_pages(src.pages).count()
    n_quotes = src.quotes.count() + parse_quote_docs(src.docs).count()
    assert funds.count() == n_funds and quotes.count() == n_quotes
    for table in (funds, quotes):
        ids = sorted(r["id"] for r in table.select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
    assert report["fact_indicadores"] == n_funds
    assert report["fact_negociacoes"] == src.trades.count()
    calendar_days = src.all_days.count()
    first = src.all_days.agg(F.min("day")).first()[0]
    assert report["dim_tempo"] == (first.toordinal() - 733773 + 1) + calendar_days - 1


def test_export_matches_the_single_table_jobs(spark, small):
    report = {r["table_name"]: r["rows"] for r in jobs.export_gold(spark, small).collect()}
    assert report["dim_tipo"] == jobs.dim_tipo(spark, small).count()
    assert report["dim_acoes"] == jobs.dim_acoes(spark, small).count()
    assert report["fact_oportunidades"] == jobs.fact_oportunidades(spark, small).count()
    assert report["fact_negociacoes"] == Landed(spark, small).trades.count()
    assert report["dim_tempo"] == jobs.build_calendar(spark, small).count()
