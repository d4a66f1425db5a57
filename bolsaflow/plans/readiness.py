"""Which landed values a typed load could not read, counted instead of failing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolsaflow.functions.text import normalize_header, strip
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, PERCENT_COLUMNS, names
from bolsaflow.sources.html_pages import latest_fetches, table_rows

#: Digits with dots among them, then perhaps a comma and more digits; a sign may come first.
NUMBER = r"-?[0-9][0-9.]*(?:,[0-9]+)?"
WHOLE_NUMBER = r"[+-]?[0-9]+"

#: Columns of a screen page that hold numbers or percents.
PAGE_NUMBERS = tuple(name for name in names(BRONZE_FUNDAMENTALS) if name not in ("papel", "_extracted_date"))

#: Fields of a listed stock that must be JSON numbers.
QUOTE_NUMBERS = ("close", "change", "volume", "market_cap")


def counted(values: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """One row for each of ``columns`` from ``column_name, value, fits``; NULL values don't count."""
    every = values.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, columns))).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("boolean").alias("fits"))
    values = values.unionByName(every).withColumn("source", F.lit(source))
    bad = F.col("value").isNotNull() & ~F.col("fits")
    return values.groupBy("source", "column_name").agg(
        F.count("value").alias("values"), F.count_if(bad).alias("unreadable"),
        F.min(F.when(bad, F.col("value"))).alias("example"))


def _is_number(text: Column, percent: Column) -> Column:
    return F.when(percent, strip(text).rlike(f"^{NUMBER}%?$")).otherwise(strip(text).rlike(f"^{NUMBER}$"))


def snapshot_values(fund: DataFrame) -> DataFrame:
    """The percent texts of landed fundamentals."""
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in PERCENT_COLUMNS])
    return fund.select(F.inline(columns)).select(
        "column_name", "value",
        _is_number(F.col("value"), F.lit(True)).alias("fits"))


def page_values(pages: DataFrame) -> DataFrame:
    """The cells of landed screen pages whose columns are numbers or percents, empty ones aside."""
    rows = table_rows(latest_fetches(pages, "page_id"), strict=False).select("cells", F.transform("header", normalize_header).alias("names"))
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.try_element_at(
        "cells", F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int")).alias("value")) for name in PAGE_NUMBERS])
    return rows.select(F.inline(cells)).select(
        "column_name", F.nullif("value", F.lit("")).alias("value"),
        _is_number(F.col("value"), F.col("column_name").isin(*PERCENT_COLUMNS)).alias("fits"))


def quote_values(docs: DataFrame) -> DataFrame:
    """The numbers of listed stocks, read as JSON variants so that text is told from numbers."""
    stocks = latest_fetches(docs, "doc_id").select(F.explode(F.try_variant_get(
        F.try_parse_json("body"), "$.stocks", "array<variant>")).alias("stock"))
    fields = F.array(*[F.struct(F.lit(name).alias("column_name"), F.try_variant_get("stock", f"$.{name}", "variant").alias("json"))
                       for name in QUOTE_NUMBERS])
    kind = F.schema_of_variant("json")
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    value = F.when(kind != "VOID", F.try_variant_get("json", "$", "string"))
    exact = F.try_variant_get("json", "$", "decimal(38, 6)")
    whole = (F.col("column_name") != "volume") | F.coalesce(exact == F.floor(exact), F.lit(False))
    return stocks.select(F.inline(fields)).select(
        "column_name", value.alias("value"), (number & whole).alias("fits"))


def trade_values(trades: DataFrame) -> DataFrame:
    """The user ids of landed trade sheets."""
    text = strip(F.col("usuario_id"))
    return trades.select(
        F.lit("usuario_id").alias("column_name"), F.col("usuario_id").alias("value"),
        (text.rlike(f"^{WHOLE_NUMBER}$") & text.try_cast("long").isNotNull()).alias("fits"))


def load_readiness(fund: DataFrame, pages: DataFrame, docs: DataFrame, trades: DataFrame) -> DataFrame:
    """``source, column_name, values, unreadable, example`` for every landed text or JSON value to be typed."""
    found = (("fund_snapshots", snapshot_values(fund), PERCENT_COLUMNS), ("screen_pages", page_values(pages), PAGE_NUMBERS),
             ("quote_docs", quote_values(docs), QUOTE_NUMBERS), ("sheet_trades", trade_values(trades), ("usuario_id",)))
    return reduce(DataFrame.unionByName, [counted(values, source, columns) for source, values, columns in found])
