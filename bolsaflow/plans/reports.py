"""Analytic reports over the landed tables and the star schema.

Every report is a function of DataFrames that returns a lazy DataFrame;
aggregations combine map-side, lookups of small bounded tables are broadcast,
and nothing is gathered on the driver except single scalars (a day, a ticker).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bolsaflow.functions.dates import day_column, is_weekend, utc_date
from bolsaflow.functions.text import parse_number, parse_percent, normalize_header
from bolsaflow.functions.trades import DEFAULT_SCREEN_RULES, is_sale, passes_screen
from bolsaflow.operators.keys import key_violations, require_keys
from bolsaflow.operators.relational import broadcast_if_small, latest_per_key
from bolsaflow.schemas import INDICATORS, PERCENT_COLUMNS
from bolsaflow.sources.html_pages import TEXT_COLUMNS, header_cells, table_rows

# ---------------------------------------------------------------- feeds


def latest_day(df: DataFrame, col: str) -> dt.date | None:
    """The latest UTC day of ``col`` (a scalar)."""
    return df.agg(F.max(day_column(df, col))).first()[0]


def fundamentals_without_quote(fund: DataFrame, quotes: DataFrame) -> DataFrame:
    """(ticker, day) pairs of the screen with no quote of that exact ticker text
    that day: how many screen rows hold the pair and whether any lacks a price."""
    f = fund.select(F.col("papel").alias("ticker"), day_column(fund, "_extracted_date").alias("day"),
                    "cotacao")
    pairs = f.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("cotacao").isNull()).alias("price_missing"))
    quoted = quotes.where(F.col("stock").isNotNull()).select(
        F.col("stock").alias("ticker"), day_column(quotes, "_extracted_date").alias("day")).distinct()
    return pairs.join(quoted, ["ticker", "day"], "left_anti").select(
        "ticker", "day", "rows", "price_missing")


def quotes_without_fundamentals(fund: DataFrame, quotes: DataFrame) -> DataFrame:
    """(ticker, day) pairs quoted but not screened that day, with the number of
    quote rows and their distinct types sorted and joined by ','."""
    q = quotes.where(F.col("stock").isNotNull()).select(
        F.col("stock").alias("ticker"), day_column(quotes, "_extracted_date").alias("day"), "type")
    pairs = q.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types"))
    screened = fund.select(F.col("papel").alias("ticker"),
                           day_column(fund, "_extracted_date").alias("day")).distinct()
    return pairs.join(screened, ["ticker", "day"], "left_anti").select("ticker", "day", "rows", "types")


def ticker_attribute_changes(quotes: DataFrame) -> DataFrame:
    """Tickers with several stock-dimension rows: how many versions, how many
    distinct names, and the first and last day the ticker was quoted."""
    q = quotes.select(F.col("stock").alias("ticker"), "name", "logo", "sector", "type",
                      day_column(quotes, "_extracted_date").alias("day")).where(F.col("ticker").isNotNull())
    versions = q.select("ticker", "name", "logo", "sector", "type").distinct().groupBy("ticker").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("name").alias("names"))
    span = q.groupBy("ticker").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return versions.where(F.col("versions") >= 2).join(span, "ticker").select(
        "ticker", F.col("versions").cast("long"), F.col("names").cast("long"), "first_day", "last_day")


def duplicate_feed_rows(fund: DataFrame, quotes: DataFrame) -> DataFrame:
    """Tickers landed more than once for one day in either feed, with the row
    count and whether all those rows are identical (NULL equal to NULL)."""
    def one(df: DataFrame, feed: str, key: str) -> DataFrame:
        keyed = df.where(F.col(key).isNotNull()).withColumn("_day", day_column(df, "_extracted_date"))
        variants = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
        return variants.groupBy(key, "_day").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_variants")
        ).where(F.col("rows") >= 2).select(
            F.lit(feed).alias("feed"), F.col(key).alias("ticker"), F.col("_day").alias("day"),
            F.col("rows").cast("long"), (F.col("_variants") == 1).alias("identical"))
    return one(fund, "fundamentals", "papel").unionByName(one(quotes, "quotes", "stock"))


def superseded_fetches(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Payloads replaced by a later fetch of the same url and day, with the id
    of the valid fetch."""
    def one(df: DataFrame, source: str, id_col: str) -> DataFrame:
        meta = df.select("url", "snapshot_day", "fetched_at", id_col)
        winners = latest_per_key(meta, ["url", "snapshot_day"], ["fetched_at"], id_col)
        return meta.join(winners, ["url", "snapshot_day"]).where(F.col(id_col) != F.col("_winner")).select(
            F.lit(source).alias("source"), F.col(id_col).alias("payload_id"), "url", "snapshot_day",
            "fetched_at", F.col("_winner").alias("replaced_by"))
    return one(pages, "pages", "page_id").unionByName(one(docs, "docs", "doc_id"))


def feed_day_coverage(fund: DataFrame, quotes: DataFrame, pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per run day: rows landed by each snapshot feed, distinct page and
    document urls, and urls fetched more than once."""
    zero = F.lit(0).cast("long")
    cols = ["fund_rows", "quote_rows", "pages", "docs", "refetched"]

    def shaped(df: DataFrame, **given) -> DataFrame:
        return df.select("day", *[given.get(c, zero).cast("long").alias(c) for c in cols])

    fr = fund.groupBy(day_column(fund, "_extracted_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    qr = quotes.groupBy(day_column(quotes, "_extracted_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    parts = [shaped(fr, fund_rows=F.col("n")), shaped(qr, quote_rows=F.col("n"))]
    for df, name in ((pages, "pages"), (docs, "docs")):
        per_url = df.groupBy(F.col("snapshot_day").alias("day"), "url").agg(F.count(F.lit(1)).alias("f"))
        per_day = per_url.groupBy("day").agg(
            F.count(F.lit(1)).alias("u"), F.sum((F.col("f") > 1).cast("long")).alias("r"))
        parts.append(shaped(per_day, **{name: F.col("u"), "refetched": F.col("r")}))
    return reduce(DataFrame.unionByName, parts).groupBy("day").agg(
        *[F.sum(c).cast("long").alias(c) for c in cols])


def missing_run_days(days: DataFrame, trades: DataFrame) -> DataFrame:
    """Days strictly between the first and last run day without a run, whether
    they are weekend days, and how many trades fall on them."""
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    if span["a"] is None:
        return days.select(F.col("day"), F.lit(False).alias("weekend"),
                           F.lit(0).cast("long").alias("trades")).limit(0)
    spark = days.sparkSession
    between = spark.range(1).select(F.explode(F.sequence(
        F.lit(span["a"]), F.lit(span["b"]))).alias("day")).where(
        (F.col("day") > F.lit(span["a"])) & (F.col("day") < F.lit(span["b"])))
    missing = between.join(days, "day", "left_anti")
    per_day = trades.groupBy(utc_date("data_movimentacao").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"))
    return missing.join(per_day, "day", "left").select(
        "day", is_weekend("day").alias("weekend"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"))


def percent_parse_audit(fund: DataFrame) -> DataFrame:
    """Every distinct percent text per column with its fraction and row count;
    unparsable text fails the job, naming the column and the text."""
    long = fund.unpivot([], list(PERCENT_COLUMNS), "column_name", "text").where(F.col("text").isNotNull())
    counted = long.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "text",
                          parse_percent("text", F.col("column_name")).alias("value"), "rows")


def approx_indicator_quantiles(fund: DataFrame, quantiles=(0.25, 0.5, 0.75),
                               accuracy: int = 10000) -> DataFrame:
    """Per run day and indicator (p_l, p_vp, ev_ebit, roic), approximate
    quartiles of the non-NULL values and their exact count. The sketch's rank
    error is at most n / accuracy."""
    f = fund.select(day_column(fund, "_extracted_date").alias("day"),
                    F.col("p_l").cast("double"), F.col("p_vp").cast("double"),
                    F.col("ev_ebit").cast("double"), parse_percent("roic", "roic").alias("roic"))
    long = f.unpivot(["day"], ["p_l", "p_vp", "ev_ebit", "roic"], "indicator", "value").where(
        F.col("value").isNotNull())
    agg = long.groupBy("day", "indicator").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("day", "indicator", "n", F.posexplode("_v").alias("_i", "value")).select(
        "day", "indicator", qs[F.col("_i")].alias("q"), "value", F.col("n").cast("long"))


# ---------------------------------------------------------------- pages


def normalize_headers(pages: DataFrame) -> DataFrame:
    """Every raw header of the pages' first tables with its derived column name
    and the number of pages that carry it."""
    cells = header_cells(pages)
    return cells.groupBy("raw_header").agg(F.countDistinct("page_id").alias("pages")).select(
        "raw_header", normalize_header("raw_header").alias("bronze_name"),
        F.col("pages").cast("long"))


def number_parse_audit(pages: DataFrame) -> DataFrame:
    """Every distinct numeric cell text of the pages with its value and count."""
    rows = table_rows(pages).select(
        F.explode(F.arrays_zip(F.transform("header", normalize_header).alias("name"),
                               F.col("cells").alias("text"))).alias("_c"))
    cells = rows.select("_c.name", "_c.text").where(
        F.col("text").isNotNull() & (F.col("text") != "") & ~F.col("name").isin(*TEXT_COLUMNS))
    counted = cells.groupBy("text").agg(F.count(F.lit(1)).alias("cells"))
    return counted.select("text", parse_number("text").alias("value"), "cells")


# ---------------------------------------------------------------- screen


def screen_hits_latest_day(indicators: DataFrame) -> DataFrame:
    """Screen hits of one day's indicator rows, with the quote's name."""
    return indicators.where(passes_screen()).select(
        "ticker", "name", *INDICATORS[:6])


def screen_hit_counts_by_day(indicators: DataFrame, rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Per fundamentals day: indicator rows, screen hits and distinct hit tickers."""
    hit = passes_screen(rules)
    return indicators.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hit.cast("long")).alias("hits"),
        F.countDistinct(F.when(hit, F.col("ticker"))).alias("hit_tickers")).select(
        "day", F.col("rows").cast("long"), F.col("hits").cast("long"),
        F.col("hit_tickers").cast("long"))


def screen_changes(indicators: DataFrame, latest: dt.date, previous: dt.date,
                   rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Tickers that pass the screen on exactly one of two days: 'entered' when
    only on ``latest``, 'left' when only on ``previous``."""
    hit = passes_screen(rules)
    per = indicators.where(F.col("day").isin(latest, previous)).groupBy("ticker").agg(
        F.coalesce(F.max(F.when(F.col("day") == F.lit(latest), hit)), F.lit(False)).alias("now"),
        F.coalesce(F.max(F.when(F.col("day") == F.lit(previous), hit)), F.lit(False)).alias("before"))
    return per.where(F.col("now") != F.col("before")).select(
        "ticker", F.when(F.col("now"), F.lit("entered")).otherwise(F.lit("left")).alias("change"))


def ticker_screen_streaks(indicators: DataFrame, calendar: DataFrame,
                          rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Per ticker, its longest run of consecutive calendar ids passing the
    screen (the earliest on ties), with its first and last day and the total
    number of passing ids.

    Runs are found with the gaps-and-islands trick; a ticker's passing ids are
    at most one per run day, so its window stays small.
    """
    passing = indicators.where(F.col("tempo_id").isNotNull() & passes_screen(rules)).select(
        "ticker", "tempo_id").distinct()
    order = Window.partitionBy("ticker").orderBy("tempo_id")
    islands = passing.withColumn("_grp", F.col("tempo_id") - F.row_number().over(order))
    runs = islands.groupBy("ticker", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("tempo_id").alias("s"), F.max("tempo_id").alias("e"))
    best = runs.groupBy("ticker").agg(
        F.max(F.struct(F.col("len"), (-F.col("s")).alias("neg_s"), F.col("e"))).alias("_b"),
        F.sum("len").alias("passes"))
    cal = F.broadcast(calendar.select("id", "data"))
    picked = best.select("ticker", F.col("_b.len").alias("longest"), (-F.col("_b.neg_s")).alias("s"),
                         F.col("_b.e").alias("e"), "passes")
    return (picked.join(cal.withColumnRenamed("id", "s").withColumnRenamed("data", "start_day"), "s", "left")
            .join(cal.withColumnRenamed("id", "e").withColumnRenamed("data", "end_day"), "e", "left")
            .select("ticker", F.col("longest").cast("long"), "start_day", "end_day",
                    F.col("passes").cast("long")))


def latest_indicators_per_ticker(indicators: DataFrame) -> DataFrame:
    """Each ticker's indicator values of its latest day; identical repeats collapse."""
    latest = indicators.groupBy("ticker").agg(F.max("day").alias("day"))
    return indicators.join(latest, ["ticker", "day"], "left_semi").select(
        "ticker", "day", *INDICATORS).distinct()


def ticker_history(indicators: DataFrame, ticker: str) -> DataFrame:
    """The full daily indicator history of one ticker."""
    return indicators.where(F.col("ticker") == F.lit(ticker)).select(
        "ticker", "day", "tempo_id", *INDICATORS)


def most_traded_ticker(trades: DataFrame) -> str | None:
    """The non-NULL ticker with the most trade rows (ties: smallest text)."""
    top = (trades.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("ticker")).first())
    return None if top is None else top["ticker"]


# ---------------------------------------------------------------- trades


def unpriced_trades(priced: DataFrame) -> DataFrame:
    """Trades that got no indicator row, with the reason."""
    return priced.where(~F.col("_priced")).select(
        "id", "usuario_id", "ticker", F.col("data_movimentacao").alias("trade_day"),
        F.when(F.col("tempo_id").isNull(), F.lit("no_calendar_day"))
        .otherwise(F.lit("no_indicator_row")).alias("reason"))


def trades_with_null_type(trades: DataFrame) -> DataFrame:
    """Trades with a NULL asset class, share class or side."""
    cond = F.col("tipo_ativo").isNull() | F.col("tipo_acao").isNull() | F.col("tipo_negociacao").isNull()
    return trades.where(cond).select("id", "tipo_ativo", "tipo_acao", "tipo_negociacao")


def trades_in_screen_hits(fact: DataFrame, rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Trade fact rows whose day's indicators pass the screen."""
    return fact.where(passes_screen(rules)).select(
        "id", "usuario_id", "ticker", "tempo_id", "quantidade", "valor_total")


def net_positions(trades: DataFrame) -> DataFrame:
    """Per user and exact ticker text: net quantity (sales negated) and rows counted."""
    t = trades.where(F.col("quantidade").isNotNull())
    signed = F.when(is_sale("tipo_negociacao"), -F.col("quantidade").cast("long")).otherwise(
        F.col("quantidade").cast("long"))
    return t.groupBy("usuario_id", "ticker").agg(
        F.sum(signed).alias("net_quantity"), F.count(F.lit(1)).alias("trades")).select(
        "usuario_id", "ticker", F.col("net_quantity").cast("long"), F.col("trades").cast("long"))


def position_values(positions: DataFrame, indicators: DataFrame) -> DataFrame:
    """Net positions valued at the ticker's latest non-NULL indicator price
    (the largest when that day's rows disagree)."""
    prices = indicators.where(F.col("cotacao").isNotNull()).groupBy("ticker").agg(
        F.max(F.struct("day", "cotacao")).alias("_p")).select(
        "ticker", F.col("_p.cotacao").alias("price"), F.col("_p.day").alias("price_day"))
    return positions.join(prices, "ticker", "left").select(
        "usuario_id", "ticker", "net_quantity", "price", "price_day",
        (F.col("net_quantity").cast("double") * F.col("price")).alias("value"))


def daily_trade_totals(priced: DataFrame) -> DataFrame:
    """Per trade day: trades, priced trades, their total value and sales."""
    return priced.groupBy(F.col("data_movimentacao").alias("trade_day")).agg(
        F.count(F.lit(1)).alias("trades"), F.count("valor_total").alias("priced"),
        F.sum("valor_total").alias("total_value"),
        F.sum(is_sale("tipo_negociacao").cast("long")).alias("sells")).select(
        "trade_day", F.col("trades").cast("long"), F.col("priced").cast("long"), "total_value",
        F.col("sells").cast("long"))


def user_trade_summary(users: DataFrame, priced: DataFrame) -> DataFrame:
    """Per listed user (matched by the sheet's user id): trades, priced trades
    and their total value. A repeated user id fails the job."""
    listed = users.where(F.col("id").isNotNull()).select(F.col("id").cast("long"), "nome", "email")
    require_keys(listed, "sheet_users", primary=["id"])
    per_user = priced.groupBy(F.col("usuario_id").alias("id")).agg(
        F.count(F.lit(1)).alias("trades"), F.count("valor_total").alias("priced"),
        F.sum("valor_total").alias("total_value"))
    return listed.join(per_user, "id", "left").select(
        "id", "nome", "email", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("priced", F.lit(0)).cast("long").alias("priced"), "total_value")


def orphan_trades(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Trade sheets whose user id is not in the users sheet: row count and
    latest extraction day."""
    per_user = trades.groupBy("usuario_id").agg(
        F.count(F.lit(1)).alias("trades"), F.max("extracted_date").alias("extracted_date"))
    ids = users.where(F.col("id").isNotNull()).select(F.col("id").cast("long").alias("usuario_id")).distinct()
    return per_user.join(ids, "usuario_id", "left_anti").select(
        "usuario_id", F.col("trades").cast("long"), "extracted_date")


def users_without_trades(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Listed users with no trade row whose user id text equals their id."""
    texts = trades.select(F.col("usuario_id").alias("_uid")).distinct()
    listed = users.where(F.col("id").isNotNull())
    return listed.join(texts, F.col("id").cast("string") == F.col("_uid"), "left_anti").select(
        "id", "nome", "email")


def approx_distinct_traders(trades: DataFrame, precision: int = 14) -> DataFrame:
    """Per ticker: an HyperLogLog estimate of distinct users (0.8 % error with 2^14 registers)
    and the exact trade count. Sketches merge map-side; those of few users are small, and a task
    sorts its rows by ticker instead of holding the sketches of all tickers at once."""
    return trades.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("usuario_id", precision)).alias("traders"),
        F.count(F.lit(1)).alias("trades")).select(
        "ticker", F.col("traders").cast("long"), F.col("trades").cast("long"))


# ---------------------------------------------------------------- keys


def load_key_violations(users: DataFrame, trades: DataFrame, fund: DataFrame,
                        quotes: DataFrame) -> DataFrame:
    """Every key violation that would fail the silver or gold load."""
    u = users.select(F.col("id").cast("long"), "email")
    user_checks = key_violations(u, primary=["id"], unique=[["email"]], prefix="users_")
    f = fund.select(F.col("papel").alias("ticker"), day_column(fund, "_extracted_date").alias("day"))
    q = quotes.where(F.col("stock").isNotNull()).select(
        F.col("stock").alias("ticker"), day_column(quotes, "_extracted_date").alias("day"))
    key = F.concat(F.col("ticker"), F.lit("|"), F.date_format("day", "yyyy-MM-dd"))
    quote_dups = q.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    indicator = quote_dups.join(f.distinct(), ["ticker", "day"], "left_semi").select(
        F.lit("indicator_fanout").alias("check_name"), key.alias("key"), F.col("rows").cast("long"))
    fund_dups = f.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    # Only trades of repeated fundamentals rows are kept, before anything is grouped.
    traded = trades.select("ticker", utc_date("data_movimentacao").alias("day")).join(
        broadcast_if_small(fund_dups.select("ticker", "day")), ["ticker", "day"], "left_semi").distinct()
    trade = fund_dups.join(traded, ["ticker", "day"], "left_semi").select(
        F.lit("trade_fanout").alias("check_name"), key.alias("key"), F.col("rows").cast("long"))
    return user_checks.unionByName(indicator).unionByName(trade)


def monthly_traded_value(priced: DataFrame) -> DataFrame:
    """Per calendar month of the trade day and asset class: trades, priced
    trades, their total value and sales."""
    return priced.groupBy(F.trunc("data_movimentacao", "month").alias("month"), "tipo_ativo").agg(
        F.count(F.lit(1)).alias("trades"), F.count("valor_total").alias("priced"),
        F.sum("valor_total").alias("total_value"),
        F.sum(is_sale("tipo_negociacao").cast("long")).alias("sells")).select(
        "month", "tipo_ativo", F.col("trades").cast("long"), F.col("priced").cast("long"),
        "total_value", F.col("sells").cast("long"))


def sector_screen_hits(indicators: DataFrame, rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Per fundamentals day and sector of the same-day quote (NULL without
    one): screened tickers, rows passing the screen and distinct hit tickers."""
    hit = passes_screen(rules)
    return indicators.groupBy("day", "sector").agg(
        F.countDistinct("ticker").alias("tickers"), F.sum(hit.cast("long")).alias("hits"),
        F.countDistinct(F.when(hit, F.col("ticker"))).alias("hit_tickers")).select(
        "day", "sector", F.col("tickers").cast("long"), F.col("hits").cast("long"),
        F.col("hit_tickers").cast("long"))


def stale_prices(fund: DataFrame, calendar: DataFrame, min_runs: int = 5) -> DataFrame:
    """Runs of at least ``min_runs`` consecutive run days on which a ticker's
    screen price did not change: ticker, cotacao, start_day, end_day, run_days.

    A day counts when all of the ticker's rows that day carry the same non-NULL
    price; consecutive means consecutive calendar ids, so skipped days do not
    break a run. Each (ticker, price) group holds at most one row per run day.
    """
    f = fund.select(F.col("papel").alias("ticker"), day_column(fund, "_extracted_date").alias("day"),
                    "cotacao")
    per_day = f.groupBy("ticker", "day").agg(
        F.min("cotacao").alias("lo"), F.max("cotacao").alias("hi"),
        F.count("cotacao").alias("priced"), F.count(F.lit(1)).alias("n"))
    steady = per_day.where((F.col("lo") == F.col("hi")) & (F.col("priced") == F.col("n"))).select(
        "ticker", "day", F.col("lo").alias("cotacao"))
    cal = F.broadcast(calendar.select(F.col("id").alias("tempo_id"), F.col("data").alias("day")))
    keyed = steady.join(cal, "day")
    order = Window.partitionBy("ticker", "cotacao").orderBy("tempo_id")
    runs = keyed.withColumn("_grp", F.col("tempo_id") - F.row_number().over(order)).groupBy(
        "ticker", "cotacao", "_grp").agg(
        F.count(F.lit(1)).alias("run_days"), F.min("day").alias("start_day"), F.max("day").alias("end_day"))
    return runs.where(F.col("run_days") >= min_runs).select(
        "ticker", "cotacao", "start_day", "end_day", F.col("run_days").cast("long"))
