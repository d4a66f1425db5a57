"""Streams end with the rows of the batch jobs, across restarts and replays."""

import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from bolsaflow.functions.dates import day_column
from bolsaflow.plans import calendar as cal
from bolsaflow.plans import gold, silver
from bolsaflow.plans.jobs import Landed
from bolsaflow.schemas import SILVER_FUNDAMENTALS, SILVER_QUOTES
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs
from bolsaflow.sources.loads import read_history
from bolsaflow.streaming import history, payloads, pricing


def rows(df, drop=()):
    return Counter(tuple(r[c] for c in df.columns if c not in drop) for r in df.collect())


def drip(chunks, landing, start):
    for chunk in chunks:
        chunk.write.mode("append").parquet(landing)
        start().awaitTermination()


def test_page_and_doc_streams_equal_batch_parse(spark, small, scratch):
    src = Landed(spark, small)
    for kind, table, parse in (("pages", src.pages, parse_screen_pages), ("docs", src.docs, parse_quote_docs)):
        cut = table.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
        first = table.where(F.unix_micros("fetched_at") <= cut)
        rest = table.where(F.unix_micros("fetched_at") > cut)
        base = f"{scratch}/{kind}"
        drip([first, rest], base + "/in",
             lambda: payloads.stream_payloads(spark, kind, base + "/in", base + "/out", base + "/ck"))
        assert rows(payloads.current_payload_rows(spark, kind, base + "/out")) == rows(parse(table))


@pytest.mark.parametrize("kind", ["pages", "docs"])
def test_later_fetches_replace_full_and_broken_ones(spark, scratch, kind):
    # Payloads made up for the test: a full, an empty and a deliberately broken one.
    parse = parse_screen_pages if kind == "pages" else parse_quote_docs
    full, empty, broken = {
        "pages": ("<table><tr><th>Papel<th>P/L<tr><td>AAAA3<td>1,5</table>",
                  "<table><tr><th>Papel<th>P/L</table>", "<p>Service unavailable</p>"),
        "docs": ('{"stocks": [{"stock": "AAAA3", "volume": 5}]}', '{"stocks": []}', '{"stocks": [{"stock"'),
    }[kind]
    day = dt.date(2025, 1, 2)

    def landed(*fetches):
        return spark.createDataFrame(
            [(i, url, day, dt.datetime(2025, 1, 2, 20, i), text) for i, url, text in fetches],
            payloads.payload_schema(kind))

    def start():
        return payloads.stream_payloads(spark, kind, scratch + "/in", scratch + "/out", scratch + "/ck")

    first, later = landed((1, "a", full), (2, "b", broken)), landed((3, "a", empty), (4, "b", full))
    drip([first], scratch + "/in", start)
    with pytest.raises(Exception, match="payload 2"):
        payloads.current_payload_rows(spark, kind, scratch + "/out").collect()
    drip([later], scratch + "/in", start)
    got = rows(payloads.current_payload_rows(spark, kind, scratch + "/out"))
    assert sum(got.values()) == 1 and got == rows(parse(first.union(later)))


@pytest.mark.parametrize("feed", ["quotes", "fundamentals"])
def test_feed_history_stream_equals_backfill(spark, small, scratch, feed):
    src = Landed(spark, small)
    table = src.quotes if feed == "quotes" else src.fund
    schema = SILVER_QUOTES if feed == "quotes" else SILVER_FUNDAMENTALS
    day = day_column(table, "_extracted_date")
    days = sorted(r[0] for r in table.select(day.alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    chunks = [table.where(day < F.lit(cut)), table.where(day >= F.lit(cut))]
    drip(chunks, scratch + "/in",
         lambda: history.stream_feed_history(spark, feed, scratch + "/in", scratch + "/h", scratch + "/ck"))
    got = read_history(spark, scratch + "/h", schema)
    want = silver.quotes_history(table) if feed == "quotes" else silver.fundamentals_history(table)
    assert rows(got, drop=("id",)) == rows(want, drop=("id",))
    ids = sorted(r["id"] for r in got.collect())
    assert ids == list(range(1, len(ids) + 1))
    late = got.where(F.col("extracted_date") >= F.lit(cut)).agg(F.min("id")).first()[0]
    early = got.where(F.col("extracted_date") < F.lit(cut)).agg(F.max("id")).first()[0]
    assert early < late


def test_replayed_history_batch_is_not_added_twice(spark, small, scratch):
    src = Landed(spark, small)
    batch = silver.conform_quotes(src.quotes)
    from bolsaflow.sources.loads import append_history
    for _ in range(2):
        append_history(spark, scratch + "/h", batch, SILVER_QUOTES, ["ticker", "extracted_date"],
                       "batch-0000000000", silver.number_by_day)
    assert read_history(spark, scratch + "/h", SILVER_QUOTES).count() == src.quotes.count()


def test_trade_pricing_stream_equals_trade_fact(spark, small, scratch):
    src = Landed(spark, small)
    indicators = gold.fact_indicadores(src.indicators).checkpoint()
    calendar = cal.build_calendar(spark, src.feed_days).checkpoint()
    types = src.dim_tipo
    bucket = F.pmod(F.xxhash64("usuario_id", "_row"), F.lit(2))
    drip([src.trades.where(bucket == 1), src.trades.where(bucket == 0)], scratch + "/in",
         lambda: pricing.stream_trade_pricing(spark, scratch + "/in", scratch + "/out", scratch + "/ck",
                                              indicators, calendar, types))
    got = pricing.read_priced(spark, scratch + "/out")
    want = gold.fact_negociacoes(gold.priced_trades(src.trades_silver, indicators, calendar), types)
    assert rows(got, drop=("id", "acao_id")) == rows(want, drop=("id", "acao_id"))
    assert got.select("id").distinct().count() == got.count()


def test_new_checkpoints_lose_and_double_nothing(spark, small, scratch):
    src = Landed(spark, small)
    for checkpoint in ("first", "second"):
        drip([src.docs] if checkpoint == "first" else [src.docs.limit(0)], scratch + "/docs",
             lambda: payloads.stream_payloads(spark, "docs", scratch + "/docs", scratch + "/out",
                                              f"{scratch}/docs-{checkpoint}"))
    assert rows(payloads.current_payload_rows(spark, "docs", scratch + "/out")) == rows(parse_quote_docs(src.docs))

    indicators = gold.fact_indicadores(src.indicators).checkpoint()
    calendar = cal.build_calendar(spark, src.feed_days).checkpoint()
    bucket = F.pmod(F.xxhash64("usuario_id", "_row"), F.lit(2))
    for part in (0, 1):
        drip([src.trades.where(bucket == part)], f"{scratch}/trades-{part}",
             lambda: pricing.stream_trade_pricing(spark, f"{scratch}/trades-{part}", scratch + "/priced",
                                                  f"{scratch}/trades-checkpoint-{part}", indicators, calendar,
                                                  src.dim_tipo))
    ids = sorted(row.id for row in pricing.read_priced(spark, scratch + "/priced").select("id").collect())
    assert ids == list(range(1, src.trades.count() + 1))
