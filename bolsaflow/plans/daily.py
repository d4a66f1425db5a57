"""One day of the job end to end, replays, and ad hoc SQL over the layers.

Storage layout below a root folder::

    bronze/fundamentus        screen rows, partitioned by _extracted_date
    bronze/brapi              quote rows, partitioned by _extracted_date
    bronze/sheet_users        the users sheet of the latest run
    bronze/sheet_trades/run=D landed trades after the run of day D
    silver/tempo              calendar (append-only)
    silver/usuarios, silver/negociacoes            rebuilt whole when the sheets changed
    silver/brapi_quote_list, silver/fundamentus_resultado
                              feed histories, one folder per run that added rows
    silver/brapi_quote_list_loads, silver/fundamentus_resultado_loads
                              their ledgers, one row per landed day and form
    gold/<table>              the star schema, rebuilt whole (dim_tempo grows)

Every write of a run is keyed by the run day (history loads by a digest
of the day's landed rows), so retrying a day that stopped part way replaces
what it wrote before instead of adding to it, while a re-fetch of a loaded day
is appended insert-if-absent: stored rows keep their first values. Landed sheets and the
silver tables made from them carry a digest of what they were made from; a retry with the same
sheets leaves those that were finished as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bolsaflow.functions.dates import utc_day_start
from bolsaflow.plans import calendar as cal
from bolsaflow.plans import gold, silver
from bolsaflow.schemas import (
    DIM_TEMPO,
    GOLD_TABLES,
    SILVER_CALENDAR,
    SILVER_FUNDAMENTALS,
    SILVER_QUOTES,
    SILVER_TRADES,
    SILVER_USERS,
    names,
)
from bolsaflow.session import together
from bolsaflow.sources import loads, storage
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs

FEED_KEYS = ["ticker", "extracted_date"]

#: Forms in which a feed's day lands; on the same day the first goes first.
SNAPSHOT, PAYLOAD = "snapshot", "payload"


def merge_user_trades(landed: DataFrame, batch: DataFrame, users: DataFrame) -> DataFrame:
    """Landed trades after reading a new batch of sheets.

    Trades of every listed user are replaced whole by the batch (an emptied
    sheet removes them); trades of users no longer listed are kept.
    """
    listed = users.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("usuario_id")).distinct()
    kept = landed.join(listed, "usuario_id", "left_anti")
    fresh = batch.join(listed, "usuario_id", "left_semi")
    return kept.unionByName(fresh.select(*kept.columns))


def stamp(df: DataFrame, run_date: dt.date, col: str = "_extracted_date") -> DataFrame:
    """Rows stamped with the run's day (00:00 UTC) unless they carry the stamp
    of their own extraction already."""
    if col in df.columns:
        return df
    return df.withColumn(col, utc_day_start(run_date))


class Layers:
    """Paths of the three layers below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        layer, _, table = name.partition("_")
        if layer not in ("bronze", "silver", "gold"):
            raise AttributeError(name)
        return f"{self.root}/{layer}/{table}"


def previous_trades_run(spark: SparkSession, layers: Layers, run_date: dt.date) -> DataFrame | None:
    """Landed trades as the last run before ``run_date`` left them."""
    stored = storage.read_or_none(spark, layers.bronze_sheet_trades)
    if stored is None:
        return None
    earlier = stored.where(F.col("run") < F.lit(run_date))
    last = earlier.agg(F.max("run")).first()[0]
    if last is None:
        return None
    return earlier.where(F.col("run") == F.lit(last)).drop("run")


def landed_trades(layers: Layers, run_date: dt.date) -> str:
    """Where the run of ``run_date`` lands the trades."""
    return f"{layers.bronze_sheet_trades}/run={run_date.isoformat()}"


def land(spark: SparkSession, layers: Layers, run_date: dt.date, pages: DataFrame, docs: DataFrame,
         users: DataFrame, trades: DataFrame) -> None:
    """Parse and land the day's payloads and sheets (bronze)."""
    day_pages = pages.where(F.col("snapshot_day") == F.lit(run_date))
    day_docs = docs.where(F.col("snapshot_day") == F.lit(run_date))

    def land_sheets() -> None:
        stamped_users, batch = stamp(users, run_date), stamp(trades, run_date)
        listed = loads.content_digest(stamped_users)
        storage.publish_once(spark, layers.bronze_sheet_users, listed, lambda: stamped_users, "landed users")
        previous = previous_trades_run(spark, layers, run_date)
        given = loads.content_digest(batch)
        if previous is not None:
            given = f"{given} {listed} {loads.content_digest(previous)}"
        storage.publish_once(
            spark, landed_trades(layers, run_date), given,
            lambda: batch if previous is None else merge_user_trades(previous, batch, stamped_users), "landed trades")

    together(
        spark,
        land_sheets,
        lambda: storage.write_snapshot(parse_screen_pages(day_pages), layers.bronze_fundamentus, landed=day_pages),
        lambda: storage.write_snapshot(parse_quote_docs(day_docs), layers.bronze_brapi, landed=day_docs))


def load_sheets(spark: SparkSession, layers: Layers, run_date: dt.date) -> None:
    """Bring silver users and trades in line with the sheets as landed by the run of ``run_date``."""
    users, trades = layers.bronze_sheet_users, landed_trades(layers, run_date)
    storage.publish_once(
        spark, layers.silver_usuarios, storage.made_from(spark, users),
        lambda: silver.conform_users(spark.read.parquet(users)).select(*names(SILVER_USERS)),
        "silver usuarios", primary=["id"], unique=[["email"]])
    storage.publish_once(
        spark, layers.silver_negociacoes, storage.made_from(spark, trades),
        lambda: silver.conform_trades(spark.read.parquet(trades)).select(*names(SILVER_TRADES)),
        "silver negociacoes", primary=["id"])


def load_silver(spark: SparkSession, layers: Layers, run_date: dt.date) -> None:
    """Extend the calendar, load users and trades, append the feed histories."""
    calendar = storage.read_or_none(spark, layers.silver_tempo)
    today = spark.range(1).select(F.lit(run_date).alias("day"))
    if calendar is None:
        cal.spine(spark, run_date).write.mode("overwrite").parquet(layers.silver_tempo)
    else:
        cal.extension(calendar, today).write.mode("append").parquet(layers.silver_tempo)

    def append_day(bronze_path: str, history: str, schema: StructType,
                   conform: Callable[[DataFrame], DataFrame]) -> None:
        bronze = storage.read_or_none(spark, bronze_path)
        if bronze is None:
            return
        day = conform(bronze.where(F.col("_extracted_date") == F.lit(run_date)))
        # Retrying a run with the same landed rows changes nothing; a re-fetch
        # with other rows is a new load, appended insert-if-absent.
        loads.append_history(spark, history, day, schema, FEED_KEYS, PAYLOAD, silver.number_by_day)

    together(
        spark,
        lambda: load_sheets(spark, layers, run_date),
        lambda: append_day(layers.bronze_brapi, layers.silver_brapi_quote_list, SILVER_QUOTES,
                           silver.conform_quotes),
        lambda: append_day(layers.bronze_fundamentus, layers.silver_fundamentus_resultado, SILVER_FUNDAMENTALS,
                           silver.conform_fundamentals))


def build_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Rebuild the star from silver and publish it; dim_tempo only grows.

    The indicator fact is written before the other facts, which read it back.
    All key checks pass before any gold folder is replaced.
    """
    calendar = spark.read.parquet(layers.silver_tempo).select(*names(SILVER_CALENDAR))
    quotes = loads.read_history(spark, layers.silver_brapi_quote_list, SILVER_QUOTES)
    funds = loads.read_history(spark, layers.silver_fundamentus_resultado, SILVER_FUNDAMENTALS)
    users = spark.read.parquet(layers.silver_usuarios)
    trades = spark.read.parquet(layers.silver_negociacoes)

    indicators = gold.fact_indicadores(gold.indicator_rows(funds, quotes, calendar))
    types = gold.dim_tipo(trades)
    existing = storage.read_or_none(spark, layers.gold_dim_tempo)
    new_days = cal.dim_tempo(calendar, existing).select(*names(DIM_TEMPO))
    tables = {
        "dim_acoes": (gold.dim_acoes(quotes), ["id"], []),
        "dim_tipo": (types, ["id"], []),
        "dim_usuarios": (gold.dim_usuarios(users), ["id"], []),
        "fact_indicadores": (indicators, ["id"], []),
        "fact_oportunidades": (lambda written: gold.fact_oportunidades(written["fact_indicadores"]), ["id"], []),
        "fact_negociacoes": (lambda written: gold.trade_fact(trades, written["fact_indicadores"], calendar, types),
                             ["id"], []),
    }
    report = storage.publish_tables(tables, f"{layers.root}/gold")
    new_days.write.mode("append").parquet(layers.gold_dim_tempo)
    tempo = spark.read.parquet(layers.gold_dim_tempo).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("dim_tempo").alias("table_name"), "rows")
    return tempo.unionByName(report)


def run_daily(spark: SparkSession, root: str, run_date: dt.date, pages: DataFrame, docs: DataFrame,
              users: DataFrame, trades: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Run one day: land the day's pages, documents and sheets, load silver,
    rebuild and publish gold. Returns table_name and rows of the gold tables.

    ``stop_after`` ('land' or 'silver') ends the run after that step, as when a
    run is cut short; running the same day again completes it without losing
    or doubling rows, because every write of the run is keyed by its day.
    """
    layers = Layers(root)
    land(spark, layers, run_date, pages, docs, users, trades)
    if stop_after == "land":
        return layer_counts(spark, root)
    load_silver(spark, layers, run_date)
    if stop_after == "silver":
        return layer_counts(spark, root)
    return build_gold(spark, layers)


def bootstrap_history(spark: SparkSession, root: str, fund: DataFrame, quotes: DataFrame,
                      fund_payloads: DataFrame | None = None, quote_payloads: DataFrame | None = None) -> None:
    """Load every landed day that the silver histories lack, oldest first, and extend the
    calendar. ``fund`` and ``quotes`` are the landed snapshots themselves, so
    they are read where they lie instead of being copied; rows parsed from payloads may
    follow, of which a day's snapshot keeps out the tickers that it has.

    All days are appended in one pass, ids ordered by day, which gives the same history
    as appending them one run at a time.
    """
    layers = Layers(root)

    def load(path: str, schema: StructType, conform: Callable[[DataFrame], DataFrame], snapshots: DataFrame,
             payloads: DataFrame | None) -> None:
        batches = {SNAPSHOT: conform(snapshots)} | ({} if payloads is None else {PAYLOAD: conform(payloads)})
        loads.append_loads(spark, path, batches, schema, FEED_KEYS, silver.number_by_day)

    together(
        spark,
        lambda: load(layers.silver_fundamentus_resultado, SILVER_FUNDAMENTALS, silver.conform_fundamentals, fund,
                     fund_payloads),
        lambda: load(layers.silver_brapi_quote_list, SILVER_QUOTES, silver.conform_quotes, quotes, quote_payloads))
    sources = [df for df in (fund, quotes, fund_payloads, quote_payloads) if df is not None]
    days = cal.run_days(*((df, "_extracted_date") for df in sources))
    stored = storage.read_or_none(spark, layers.silver_tempo)
    if stored is None:
        first = days.agg(F.min("day")).first()[0]
        if first is None:
            return
        cal.spine(spark, first).write.mode("overwrite").parquet(layers.silver_tempo)
        stored = spark.read.parquet(layers.silver_tempo)
    cal.extension(stored, days).write.mode("append").parquet(layers.silver_tempo)


def replay_history(spark: SparkSession, root: str, fund: DataFrame, quotes: DataFrame,
                   pages: DataFrame, docs: DataFrame, users: DataFrame,
                   trades: DataFrame) -> DataFrame:
    """Rebuild silver and gold from scratch from everything landed, oldest
    day first, as after losing the database.

    The payload days are parsed and landed beside the snapshot history, the
    whole history (snapshots and landed payload days together) is replayed
    into silver in day order, and gold is rebuilt once: gold is replaced whole
    on every run, so only the last rebuild counts.
    """
    layers = Layers(root)
    together(
        spark,
        lambda: storage.write_snapshot(parse_screen_pages(pages), layers.bronze_fundamentus, landed=pages),
        lambda: storage.write_snapshot(parse_quote_docs(docs), layers.bronze_brapi, landed=docs))
    landed_f = spark.read.parquet(layers.bronze_fundamentus)
    landed_q = spark.read.parquet(layers.bronze_brapi)
    last = cal.run_days(*((df, "_extracted_date") for df in (fund, quotes, landed_f, landed_q))).agg(
        F.max("day")).first()[0]

    def replay_sheets() -> None:
        storage.publish_table(stamp(users, last), layers.bronze_sheet_users, "landed users")
        storage.publish_table(stamp(trades, last), landed_trades(layers, last), "landed trades")
        load_sheets(spark, layers, last)

    together(spark, replay_sheets, lambda: bootstrap_history(spark, root, fund, quotes, landed_f, landed_q))
    return build_gold(spark, layers)


def layer_tables(root: str) -> dict[str, str]:
    """View name -> path of every silver and gold table below ``root``."""
    layers = Layers(root)
    silver_tables = ("tempo", "usuarios", "negociacoes", "brapi_quote_list", "fundamentus_resultado")
    out = {f"silver_{t}": getattr(layers, f"silver_{t}") for t in silver_tables}
    out.update({t: getattr(layers, f"gold_{t}") for t in GOLD_TABLES})
    return out


def read_layer_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A written silver or gold table; of a history only the loads that count."""
    table = storage.read_or_none(spark, path)
    if table is None or "load" not in table.columns:
        return table
    table = loads.read_loaded(spark, path)
    return None if table is None else table.drop("load", "source")


def register_layers(spark: SparkSession, root: str) -> list[str]:
    """Register every written silver and gold table as a temporary view
    (silver tables prefixed ``silver_``, gold tables by name)."""
    done = []
    for view, path in layer_tables(root).items():
        df = read_layer_table(spark, path)
        if df is None:
            continue
        df.createOrReplaceTempView(view)
        done.append(view)
    return done


def query_layers(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run ad hoc SQL over the silver and gold tables; the result stays distributed."""
    register_layers(spark, root)
    return spark.sql(sql)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """table_name and rows of every silver and gold table written below ``root``."""
    parts = []
    for view, path in layer_tables(root).items():
        df = read_layer_table(spark, path)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(view).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
