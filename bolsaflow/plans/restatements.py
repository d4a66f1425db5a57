"""Correct stored histories after pages or documents were fetched again.

A history keeps the values of a day's first fetch. Here the rows that the valid, latest
fetches give are held against those of the first ones, as multisets, and tickers whose rows
differ get the valid rows in the history, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.sources.html_pages import first_fetches, parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs

DAY = "_extracted_date"


def readable_first_rows(payloads: DataFrame, id_col: str) -> DataFrame:
    """Rows of the first fetches; one that can't be read counts as having none."""
    parse = {"page_id": parse_screen_pages, "doc_id": parse_quote_docs}[id_col]
    rows = parse(first_fetches(payloads, id_col), latest_only=False, keep_id=True, strict=False)
    broken = rows.where("_problem IS NOT NULL").select(id_col).distinct()
    return rows.join(broken, id_col, "left_anti").drop(id_col, "_problem")


def changed_tickers(first: DataFrame, valid: DataFrame, ticker: str, price: str) -> DataFrame:
    """``day, ticker, change, first_price, valid_price`` of every ticker whose rows differ.

    Equal rows are counted together first, so a row that was landed very often is one row here.
    """
    columns: Sequence[str] = valid.columns
    versions = [rows.select(*columns, F.lit(is_first).alias("_first"), F.lit(not is_first).alias("_valid"))
                for rows, is_first in ((first, True), (valid, False))]
    counts = versions[0].unionByName(versions[1]).groupBy(*columns).agg(
        F.count_if("_first").alias("_n_first"), F.count_if("_valid").alias("_n_valid"))
    tickers = counts.groupBy(F.col(DAY).alias("day"), F.col(ticker).alias("ticker")).agg(
        F.bool_or(F.col("_n_first") != F.col("_n_valid")).alias("_differs"),
        F.sum("_n_first").alias("_first"), F.sum("_n_valid").alias("_valid"),
        F.max(F.when(F.col("_n_first") > 0, F.col(price))).alias("first_price"),
        F.max(F.when(F.col("_n_valid") > 0, F.col(price))).alias("valid_price"))
    change = F.when(F.col("_first") == 0, "added").when(F.col("_valid") == 0, "removed").otherwise("changed")
    return tickers.where("_differs").select("day", "ticker", change.alias("change"), "first_price", "valid_price")
