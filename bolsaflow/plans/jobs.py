"""Runnable jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed tables
(``fund_snapshots.parquet``, ``quote_snapshots.parquet``, ``screen_pages.parquet``,
``quote_docs.parquet``, ``sheet_users.parquet``, ``sheet_trades.parquet``) and
returns a DataFrame. Jobs that load or publish tables write them below a new
folder in the shared state root (see ``bolsaflow.session``) and return what
they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolsaflow.functions.dates import day_column, day_filter
from bolsaflow.operators.relational import broadcast_if_small
from bolsaflow.plans import calendar as cal
from bolsaflow.plans import gold, linked, portfolios, readiness, reports, restatements, silver, stocks
from bolsaflow.schemas import (
    BRONZE_FUNDAMENTALS,
    BRONZE_QUOTES,
    DIM_TEMPO,
    FACT_INDICADORES,
    SILVER_CALENDAR,
    SILVER_FUNDAMENTALS,
    SILVER_QUOTES,
    SILVER_TRADES,
    SILVER_USERS,
    names,
)
from bolsaflow.session import job_folder
from bolsaflow.sources import loads, storage
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs


class Landed:
    """The landed tables of one input folder and the frames derived from them.

    Every property is a lazy DataFrame; nothing runs until a job asks for rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return storage.read_landed(self.spark, self.folder, name)

    @cached_property
    def fund(self) -> DataFrame:
        return self.table("fund_snapshots")

    @cached_property
    def quotes(self) -> DataFrame:
        return self.table("quote_snapshots")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("screen_pages")

    @cached_property
    def docs(self) -> DataFrame:
        return self.table("quote_docs")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("sheet_users")

    @cached_property
    def trades(self) -> DataFrame:
        return self.table("sheet_trades")

    # -- calendars: the facts use the run days of the two snapshot feeds; the
    #    calendar job also counts the payload days.
    @cached_property
    def feed_days(self) -> DataFrame:
        return cal.run_days((self.fund, "_extracted_date"), (self.quotes, "_extracted_date"))

    @cached_property
    def all_days(self) -> DataFrame:
        return cal.run_days((self.fund, "_extracted_date"), (self.quotes, "_extracted_date"),
                            (self.pages, "snapshot_day"), (self.docs, "snapshot_day"))

    @cached_property
    def feed_calendar(self) -> DataFrame:
        return cal.build_calendar(self.spark, self.feed_days)

    # -- silver
    @cached_property
    def fund_history(self) -> DataFrame:
        return silver.fundamentals_history(self.fund)

    @cached_property
    def quote_history(self) -> DataFrame:
        return silver.quotes_history(self.quotes)

    @cached_property
    def trades_silver(self) -> DataFrame:
        return silver.conform_trades(self.trades)

    # -- gold
    @cached_property
    def indicators(self) -> DataFrame:
        """Indicator rows with ids, date key and quote key."""
        return gold.indicator_rows(self.fund_history, self.quote_history, self.feed_calendar)

    @cached_property
    def indicator_values(self) -> DataFrame:
        """Indicator rows without ids, for reports that do not show them."""
        return gold.indicator_rows(silver.conform_fundamentals(self.fund),
                                   silver.conform_quotes(self.quotes), self.feed_calendar)

    @cached_property
    def dim_tipo(self) -> DataFrame:
        return gold.dim_tipo(self.trades)

    def priced(self, with_ids: bool) -> DataFrame:
        trades = self.trades_silver if with_ids else silver.type_trades(self.trades)
        indicators = self.indicators if with_ids else self.indicator_values
        return gold.priced_trades(trades, indicators, self.feed_calendar)

    def fact_negociacoes(self, indicators: DataFrame | None = None) -> DataFrame:
        """The trade fact, priced with ``indicators`` where they are stored already."""
        return gold.trade_fact(self.trades, self.indicators if indicators is None else indicators,
                               self.feed_calendar, self.dim_tipo)

    def latest_fund_day(self) -> dt.date:
        day = reports.latest_day(self.fund, "_extracted_date")
        if day is None:
            raise ValueError("no fundamentals snapshot was landed")
        return day


# ---------------------------------------------------------------- screen


def value_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows over all history that pass the seven value rules."""
    ind = Landed(spark, folder).indicators
    return gold.value_screen(gold.fact_indicadores(ind))


def screen_hits_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Which stocks pass the value screen on the latest run day, with their names."""
    src = Landed(spark, folder)
    day = src.latest_fund_day()
    fund = src.fund.where(day_filter(src.fund, "_extracted_date", day))
    quotes = src.quotes.where(day_filter(src.quotes, "_extracted_date", day))
    ind = gold.indicator_rows(silver.conform_fundamentals(fund), silver.conform_quotes(quotes),
                              quote_values=("name",))
    return reports.screen_hits_latest_day(ind)


def screen_hit_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per fundamentals run day, rows and distinct tickers passing the screen."""
    return reports.screen_hit_counts_by_day(Landed(spark, folder).indicator_values)


def screen_changes_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers that entered or left the screen on the latest fundamentals day."""
    src = Landed(spark, folder)
    latest = src.latest_fund_day()
    earlier = src.fund.where(day_column(src.fund, "_extracted_date") < F.lit(latest))
    previous = reports.latest_day(earlier, "_extracted_date")
    days = [d for d in (latest, previous) if d is not None]
    fund = src.fund.where(_any_day(src.fund, days))
    quotes = src.quotes.where(_any_day(src.quotes, days))
    ind = gold.indicator_rows(silver.conform_fundamentals(fund), silver.conform_quotes(quotes))
    return reports.screen_changes(ind, latest, previous or latest - dt.timedelta(days=1))


def _any_day(df: DataFrame, days: list[dt.date]):
    """Rows on any of ``days``, as ranges the scan can push down."""
    cond = F.lit(False)
    for d in days:
        cond = cond | day_filter(df, "_extracted_date", d)
    return cond


def ticker_screen_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's longest run of consecutive daily runs passing the screen."""
    src = Landed(spark, folder)
    return reports.ticker_screen_streaks(src.indicator_values, src.feed_calendar)


def latest_indicators_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's indicator values of its latest snapshot day."""
    return reports.latest_indicators_per_ticker(Landed(spark, folder).indicator_values)


def ticker_indicator_history(spark: SparkSession, folder: str) -> DataFrame:
    """The daily indicator history of the most traded ticker."""
    src = Landed(spark, folder)
    ticker = reports.most_traded_ticker(src.trades)
    return reports.ticker_history(src.indicator_values, ticker)


def screen_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How prices grew in the 20 run days after each day, for screened and for all stocks."""
    src = Landed(spark, folder)
    return stocks.screen_backtest(src.indicator_values, src.fund)


def stock_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's name, logo, sector and type with the days they were valid."""
    return stocks.stock_versions(Landed(spark, folder).quotes)


def approx_indicator_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day, approximate quartiles of the main screen indicators."""
    return reports.approx_indicator_quantiles(Landed(spark, folder).fund)


def fundamentals_without_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Screen rows whose ticker has no quote that day."""
    src = Landed(spark, folder)
    return reports.fundamentals_without_quote(src.fund, src.quotes)


def quotes_without_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted tickers the screen did not list that day."""
    src = Landed(spark, folder)
    return reports.quotes_without_fundamentals(src.fund, src.quotes)


def price_filled_from_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Screen rows without a price, with the same-day quote close that fills it."""
    src = Landed(spark, folder)
    fund = silver.conform_fundamentals(src.fund).where(F.col("cotacao").isNull())
    ind = gold.indicator_rows(fund, silver.conform_quotes(src.quotes))
    return ind.select("ticker", "day", F.col("cotacao").alias("close"))


def ticker_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with several stock-dimension rows."""
    return reports.ticker_attribute_changes(Landed(spark, folder).quotes)


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers landed more than once for one day in either feed."""
    src = Landed(spark, folder)
    return reports.duplicate_feed_rows(src.fund, src.quotes)


def feed_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feed landed on every run day."""
    src = Landed(spark, folder)
    return reports.feed_day_coverage(src.fund, src.quotes, src.pages, src.docs)


def missing_run_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a run between the first and last run, with their trades."""
    src = Landed(spark, folder)
    return reports.missing_run_days(src.all_days, src.trades)


def superseded_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and documents replaced by a later fetch."""
    src = Landed(spark, folder)
    return reports.superseded_fetches(src.pages, src.docs)


def percent_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How every distinct percent text converts to a fraction."""
    return reports.percent_parse_audit(Landed(spark, folder).fund)


def number_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How every distinct numeric cell text of the pages converts to a number."""
    return reports.number_parse_audit(Landed(spark, folder).pages)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw page headers and the column names derived from them."""
    return reports.normalize_headers(Landed(spark, folder).pages)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every key violation that would fail the silver or gold load."""
    src = Landed(spark, folder)
    return reports.load_key_violations(src.users, src.trades, src.fund, src.quotes)


def read_snapshot_day(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run day's landed fundamentals snapshot."""
    src = Landed(spark, folder)
    return storage.read_snapshot_day(src.fund, src.latest_fund_day())


# ---------------------------------------------------------------- trades


def unpriced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades without a price, with the reason."""
    return reports.unpriced_trades(Landed(spark, folder).priced(True))


def trades_with_null_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose type key is NULL because a type column is missing."""
    return reports.trades_with_null_type(Landed(spark, folder).trades_silver)


def trades_in_screen_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Trades made on a day when the traded stock passed the screen."""
    return reports.trades_in_screen_hits(Landed(spark, folder).fact_negociacoes())


def net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's net quantity per ticker."""
    return reports.net_positions(silver.type_trades(Landed(spark, folder).trades))


def position_values(spark: SparkSession, folder: str) -> DataFrame:
    """Net positions valued at each ticker's latest indicator price."""
    src = Landed(spark, folder)
    positions = reports.net_positions(silver.type_trades(src.trades))
    return reports.position_values(positions, src.indicator_values)


def daily_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per trade day: trades, priced trades, total value and sales."""
    return reports.daily_trade_totals(Landed(spark, folder).priced(False))


def user_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed user: trades, priced trades and total priced value."""
    src = Landed(spark, folder)
    return reports.user_trade_summary(src.users, src.priced(False))


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade sheets of users no longer listed."""
    src = Landed(spark, folder)
    return reports.orphan_trades(silver.type_trades(src.trades), src.users)


def users_without_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Listed users without any trade row."""
    src = Landed(spark, folder)
    return reports.users_without_trades(src.users, src.trades)


def clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the trade sheets: usable trades and quarantined ones, each in a folder of its
    own, written in one pass; return both."""
    src = Landed(spark, folder)
    cleaned = portfolios.clean_trades(silver.number_trades(src.trades), src.fund, src.quotes)
    path = job_folder(spark, "clean_trades")
    state = F.when(F.col("problem").isNull(), "clean").otherwise("quarantined")
    cleaned.withColumn("state", state).write.partitionBy("state").parquet(path + "/trades")
    return spark.read.schema(cleaned.schema).parquet(path + "/trades").select(*cleaned.columns)


def price_all_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Value every usable trade at its ticker's latest price up to the trade's day."""
    src = Landed(spark, folder)
    cleaned = portfolios.clean_trades(silver.number_trades(src.trades), src.fund, src.quotes)
    asked = portfolios.clean_trades(src.trades.withColumn("id", F.lit(None)), src.fund, src.quotes)
    return portfolios.price_trades(cleaned, asked.select("ticker", F.col("data_movimentacao").alias("day")),
                                   portfolios.daily_prices(src.fund, src.quotes))


def holding_cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Average price paid and result of sales per user and ticker."""
    return portfolios.cost_basis(Landed(spark, folder).priced(True))


def monthly_portfolio_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What every investor's holdings were worth at the end of each month."""
    src = Landed(spark, folder)
    return portfolios.monthly_statement(silver.type_trades(src.trades), src.fund, src.quotes)


def approx_distinct_traders_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per traded ticker."""
    return reports.approx_distinct_traders(Landed(spark, folder).trades)


# ---------------------------------------------------------------- silver loads


def conform_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the users sheet into the silver users table after its key checks."""
    users = silver.conform_users(Landed(spark, folder).users, check=False)
    path = job_folder(spark, "conform_users") + "/silver/usuarios"
    return storage.publish_table(users.select(*names(SILVER_USERS)), path, "silver usuarios",
                                 primary=["id"], unique=[["email"]])


def conform_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load all trade sheets into the silver trades table."""
    trades = Landed(spark, folder).trades_silver.select(*names(SILVER_TRADES))
    path = job_folder(spark, "conform_trades") + "/silver/negociacoes"
    return storage.publish_table(trades, path, "silver negociacoes", primary=["id"])


def backfill_fundamentals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed fundamentals day into an empty silver history."""
    src = Landed(spark, folder)
    path = job_folder(spark, "backfill_fundamentals") + "/silver/fundamentus_resultado"
    return loads.append_history(spark, path, silver.conform_fundamentals(src.fund),
                                  SILVER_FUNDAMENTALS, ["ticker", "extracted_date"], "backfill",
                                  silver.number_by_day)


def backfill_quote_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every landed quote day into an empty silver history."""
    src = Landed(spark, folder)
    path = job_folder(spark, "backfill_quotes") + "/silver/brapi_quote_list"
    return loads.append_history(spark, path, silver.conform_quotes(src.quotes), SILVER_QUOTES,
                                  ["ticker", "extracted_date"], "backfill", silver.number_by_day)


def _earliest(df: DataFrame) -> dt.date:
    return df.agg(F.min("snapshot_day")).first()[0]


def append_fundamentals_day(spark: SparkSession, folder: str) -> DataFrame:
    """Add the earliest landed page day to the backfilled fundamentals history."""
    src = Landed(spark, folder)
    path = job_folder(spark, "append_fundamentals") + "/silver/fundamentus_resultado"
    loads.append_history(spark, path, silver.conform_fundamentals(src.fund), SILVER_FUNDAMENTALS,
                           ["ticker", "extracted_date"], "backfill", silver.number_by_day)
    day = _earliest(src.pages)
    batch = silver.conform_fundamentals(parse_screen_pages(src.pages.where(F.col("snapshot_day") == day)))
    return loads.append_history(spark, path, batch, SILVER_FUNDAMENTALS, ["ticker", "extracted_date"],
                                  f"run-{day.isoformat()}", silver.number_by_day)


def append_quote_day(spark: SparkSession, folder: str) -> DataFrame:
    """Add the earliest landed document day to the backfilled quote history."""
    src = Landed(spark, folder)
    path = job_folder(spark, "append_quotes") + "/silver/brapi_quote_list"
    loads.append_history(spark, path, silver.conform_quotes(src.quotes), SILVER_QUOTES,
                           ["ticker", "extracted_date"], "backfill", silver.number_by_day)
    day = _earliest(src.docs)
    batch = silver.conform_quotes(parse_quote_docs(src.docs.where(F.col("snapshot_day") == day)))
    return loads.append_history(spark, path, batch, SILVER_QUOTES, ["ticker", "extracted_date"],
                                  f"run-{day.isoformat()}", silver.number_by_day)


#: Per feed: its history and that table's schema, how rows conform, the landed snapshots and payloads,
#: the payloads' id, and how they are parsed.
FEEDS = {
    "fundamentals": ("fundamentus_resultado", SILVER_FUNDAMENTALS, silver.conform_fundamentals, "fund_snapshots",
                     "screen_pages", "page_id", parse_screen_pages),
    "quotes": ("brapi_quote_list", SILVER_QUOTES, silver.conform_quotes, "quote_snapshots", "quote_docs", "doc_id",
               parse_quote_docs),
}


def _kept(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that payloads are parsed once."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def catch_up_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Append every landed day that the stored histories lack, snapshots before payloads of
    the same day, and return the ledger of all loads."""
    src, root, ledgers = Landed(spark, folder), job_folder(spark, "catch_up"), []
    for feed, (name, schema, conform, snapshots, payloads, _, parse) in FEEDS.items():
        path = f"{root}/silver/{name}"
        parsed = _kept(parse(src.table(payloads)), f"{root}/bronze/{name}")
        loads.append_loads(spark, path, {"snapshot": conform(src.table(snapshots)), "payload": conform(parsed)}, schema,
                           ["ticker", "extracted_date"], silver.number_by_day, refuse_changed=True)
        ledgers.append(loads.read_ledger(spark, path).select(
            F.lit(feed).alias("feed"), "day", F.col("source").alias("form"), "landed", "added", "first_id", "last_id"))
    return ledgers[0].unionByName(ledgers[1])


def restate_refetched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows of every payload's first fetch, correct them where the valid fetch
    differs, and report each corrected ticker and day."""
    src, root, found = Landed(spark, folder), job_folder(spark, "restate"), []
    for feed, (name, schema, conform, _, payloads, id_col, parse) in FEEDS.items():
        path = f"{root}/silver/{name}"
        first = _kept(restatements.readable_first_rows(src.table(payloads), id_col), f"{root}/first/{name}")
        valid = _kept(parse(src.table(payloads)), f"{root}/valid/{name}")
        ticker, price = valid.columns[0], "cotacao" if feed == "fundamentals" else "close"
        changed = _kept(restatements.changed_tickers(first, valid, ticker, price), f"{root}/changes/{name}")
        loads.append_history(spark, path, conform(first), schema, ["ticker", "extracted_date"], "payload", silver.number_by_day)
        loads.replace_rows(spark, path, conform(valid), changed.select("ticker", F.col("day").alias("extracted_date")),
                           schema, "restatement", silver.number_by_day)
        found.append(changed.select(F.lit(feed).alias("feed"), "*"))
    return found[0].unionByName(found[1])


def load_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed column, how many values its typed column could not take."""
    src = Landed(spark, folder)
    return readiness.load_readiness(src.fund, src.pages, src.docs, src.trades)


# ---------------------------------------------------------------- calendar and gold


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar as the runs would: the spine up to the first run day,
    then one appended row per later run day."""
    src = Landed(spark, folder)
    path = job_folder(spark, "build_calendar") + "/silver/tempo"
    first = src.all_days.agg(F.min("day")).first()[0]
    cal.spine(spark, first).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    cal.extension(stored, src.all_days).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*names(SILVER_CALENDAR))


def dim_tempo(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, appending only ids missing from the stored one."""
    src = Landed(spark, folder)
    root = job_folder(spark, "dim_tempo")
    calendar = cal.build_calendar(spark, src.all_days)
    path = root + "/gold/dim_tempo"
    existing = storage.read_or_none(spark, path)
    cal.dim_tempo(calendar, existing).select(*names(DIM_TEMPO)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _publish_one(spark: SparkSession, name: str, df: DataFrame, primary=("id",)) -> DataFrame:
    path = job_folder(spark, name) + f"/gold/{name}"
    return storage.publish_table(df, path, name, primary=list(primary))


def dim_acoes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stock dimension from the whole quote history."""
    quotes = silver.conform_quotes(Landed(spark, folder).quotes)
    return _publish_one(spark, "dim_acoes", gold.dim_acoes(quotes))


def dim_tipo(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trade-type dimension from all trades."""
    return _publish_one(spark, "dim_tipo", Landed(spark, folder).dim_tipo)


def dim_usuarios(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension from the users sheet."""
    return _publish_one(spark, "dim_usuarios", gold.dim_usuarios(Landed(spark, folder).users))


def fact_indicadores(spark: SparkSession, folder: str) -> DataFrame:
    """Build the indicator fact."""
    return _publish_one(spark, "fact_indicadores", gold.fact_indicadores(Landed(spark, folder).indicators))


def fact_oportunidades(spark: SparkSession, folder: str) -> DataFrame:
    """Build the value-screen fact from the written indicator fact."""
    src = Landed(spark, folder)
    written = _publish_one(spark, "fact_indicadores", gold.fact_indicadores(src.indicators))
    return _publish_one(spark, "fact_oportunidades", gold.fact_oportunidades(written))


def fact_negociacoes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trade fact, pricing trades with the written indicator fact."""
    src = Landed(spark, folder)
    written = _publish_one(spark, "fact_indicadores", gold.fact_indicadores(src.indicators))
    return _publish_one(spark, "fact_negociacoes", src.fact_negociacoes(written))


def linked_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock versions, the users and both facts with keys that lead to them; return
    every trade with its user key and the stock as it was on the trade's day."""
    src, root = Landed(spark, folder), job_folder(spark, "linked_facts") + "/gold"
    versions = storage.publish_table(linked.numbered_versions(src.quotes), f"{root}/dim_acoes_versoes",
                                     "dim_acoes_versoes", primary=["id"])
    people = storage.publish_table(gold.dim_usuarios(src.users), f"{root}/dim_usuarios", "dim_usuarios", primary=["id"])
    asked = silver.type_trades(src.trades).select("ticker", F.col("data_movimentacao").alias("day"))
    trades = linked.linked_trades(src.trades, asked, linked.user_keys(src.users, people), versions)
    indicators = linked.linked_indicators(src.fund_history, silver.conform_quotes(src.quotes), src.feed_calendar, versions)
    storage.publish_tables({"fact_negociacoes": (trades, ["id"], []), "fact_indicadores": (indicators, ["id"], [])}, root)
    stock = versions.select(F.col("id").alias("stock_id"), "name", "sector", "type")
    return spark.read.parquet(f"{root}/fact_negociacoes").join(broadcast_if_small(stock), "stock_id", "left").select(
        *trades.columns, "name", "sector", "type")


def gold_tables(src: Landed, calendar: DataFrame, indicators_written: DataFrame | None = None):
    """The seven gold tables as (frame, primary key, unique keys)."""
    ind = indicators_written if indicators_written is not None else gold.fact_indicadores(src.indicators)
    return {
        "dim_tempo": (cal.dim_tempo_rows(calendar), ["id"], []),
        "dim_acoes": (gold.dim_acoes(silver.conform_quotes(src.quotes)), ["id"], []),
        "dim_tipo": (src.dim_tipo, ["id"], []),
        "dim_usuarios": (gold.dim_usuarios(src.users), ["id"], []),
        "fact_indicadores": (ind.select(*names(FACT_INDICADORES)), ["id"], []),
        "fact_oportunidades": (gold.fact_oportunidades(ind), ["id"], []),
        "fact_negociacoes": (src.fact_negociacoes(ind), ["id"], []),
    }


def export_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven gold tables, each whole to its own folder, after all key
    checks passed; report their row counts. Three tables need the indicator fact, so it is
    built once and read from a folder of its own."""
    src = Landed(spark, folder)
    calendar = cal.build_calendar(spark, src.all_days)
    written = _publish_one(spark, "fact_indicadores", gold.fact_indicadores(src.indicators))
    return storage.publish_tables(gold_tables(src, calendar, written), job_folder(spark, "export_gold") + "/gold")


# ---------------------------------------------------------------- landing payloads


def extract_screen_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed screen pages and land the rows by run day."""
    path = job_folder(spark, "extract_screen_pages") + "/bronze/fundamentus"
    pages = Landed(spark, folder).pages
    storage.write_snapshot(parse_screen_pages(pages), path, landed=pages)
    return spark.read.parquet(path).select(*names(BRONZE_FUNDAMENTALS))


def extract_quote_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the landed quote documents and land the rows by run day."""
    path = job_folder(spark, "extract_quote_docs") + "/bronze/brapi"
    docs = Landed(spark, folder).docs
    storage.write_snapshot(parse_quote_docs(docs), path, landed=docs)
    return spark.read.parquet(path).select(*names(BRONZE_QUOTES))


# ---------------------------------------------------------------- daily runs


# An example of analyst SQL over the published layers: traded value per month
# and asset class.
MONTHLY_TRADED_VALUE_SQL = """
SELECT t.ano, t.mes, k.tipo_ativo,
       COUNT(*) AS trades, COUNT(f.valor_total) AS priced, SUM(f.valor_total) AS total_value
FROM fact_negociacoes f
JOIN dim_tempo t ON f.tempo_id = t.id
LEFT JOIN dim_tipo k ON f.tipo_id = k.id
GROUP BY t.ano, t.mes, k.tipo_ativo
"""


def _first_payload_day(src: Landed) -> dt.date:
    days = cal.run_days((src.pages, "snapshot_day"), (src.docs, "snapshot_day"))
    return days.agg(F.min("day")).first()[0]


def run_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Start from the landed snapshot history, then run the first day that
    exists only as raw payloads end to end; report the gold row counts."""
    from bolsaflow.plans import daily
    src = Landed(spark, folder)
    root = job_folder(spark, "run_daily")
    daily.bootstrap_history(spark, root, src.fund, src.quotes)
    return daily.run_daily(spark, root, _first_payload_day(src), src.pages, src.docs, src.users,
                           src.trades)


def replay_bronze_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and gold from everything landed; report the gold row counts."""
    from bolsaflow.plans import daily
    src = Landed(spark, folder)
    return daily.replay_history(spark, job_folder(spark, "replay"), src.fund, src.quotes, src.pages,
                                src.docs, src.users, src.trades)


def resume_after_failed_write(spark: SparkSession, folder: str) -> DataFrame:
    """Run a day that stops after its silver writes, run it again to the end,
    and report the row counts of every silver and gold table."""
    from bolsaflow.plans import daily
    src = Landed(spark, folder)
    root = job_folder(spark, "resume")
    daily.bootstrap_history(spark, root, src.fund, src.quotes)
    day = _first_payload_day(src)
    daily.run_daily(spark, root, day, src.pages, src.docs, src.users, src.trades, stop_after="silver")
    daily.run_daily(spark, root, day, src.pages, src.docs, src.users, src.trades)
    return daily.layer_counts(spark, root)


def query_layers_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed history, then answer analyst SQL over the layers."""
    from bolsaflow.plans import daily
    src = Landed(spark, folder)
    root = job_folder(spark, "layers_sql")
    daily.replay_history(spark, root, src.fund, src.quotes, src.pages, src.docs, src.users, src.trades)
    return daily.query_layers(spark, root, MONTHLY_TRADED_VALUE_SQL)


def validate_landed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Check every landed snapshot day of both feeds against the declared
    landed schema before it is loaded."""
    from bolsaflow.plans.quality import validate_feeds
    return validate_feeds(*(storage.read_landed_by_schema(spark, folder, name)
                            for name in ("fund_snapshots", "quote_snapshots")))


def monthly_traded_value(spark: SparkSession, folder: str) -> DataFrame:
    """Traded value per month and asset class."""
    return reports.monthly_traded_value(Landed(spark, folder).priced(False))


def sector_screen_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Screen hits per fundamentals day and quote sector."""
    src = Landed(spark, folder)
    ind = gold.indicator_rows(silver.conform_fundamentals(src.fund), silver.conform_quotes(src.quotes),
                              quote_values=("sector",))
    return reports.sector_screen_hits(ind)


def stale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose screen price stayed unchanged for five or more consecutive runs."""
    src = Landed(spark, folder)
    return reports.stale_prices(src.fund, src.feed_calendar)
