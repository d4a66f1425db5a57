"""How listed stocks did over time: versions of their attributes, and a test of the screen."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolsaflow.functions.dates import day_column
from bolsaflow.functions.text import strip
from bolsaflow.functions.trades import DEFAULT_SCREEN_RULES, passes_screen

ATTRIBUTES = ("name", "logo", "sector", "type")


def composed(text: Column) -> Column:
    """Text in Unicode's composed form, for which Spark has no function."""
    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")
    return compose(text)


def stock_versions(quotes: DataFrame) -> DataFrame:
    """Every ticker's attributes with the days from and to which they were valid.

    Spelling variants by outer white space or composed accents are one version, a missing
    attribute keeps its former value, and days without a quote end nothing. A ticker has
    at most one row per day when its days are put in order.
    """
    rows = quotes.where("stock IS NOT NULL").select(
        F.col("stock").alias("ticker"), day_column(quotes, "_extracted_date").alias("day"),
        *(composed(strip(name)).alias(name) for name in ATTRIBUTES))
    # A flag before each attribute puts NULL last.
    order = F.struct(*(c for name in ATTRIBUTES for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    daily = rows.groupBy("ticker", "day").agg(F.min(order).alias("first"))
    by_day = Window.partitionBy("ticker").orderBy("day")
    filled = daily.select("ticker", "day", F.struct(*(
        F.last(f"first.{name}", ignorenulls=True).over(by_day).alias(name) for name in ATTRIBUTES)).alias("now"))
    starts = (filled.withColumn("before", F.lag("now").over(by_day))
              .where("before IS NULL OR NOT now <=> before"))
    return starts.select("ticker", "now.*", F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"))


def screen_backtest(indicators: DataFrame, fund: DataFrame, horizon: int = 20,
                    rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Per run day, how prices grew until ``horizon`` run days later: the mean over all
    tickers with a price and over those that passed the screen. A ticker that is gone by
    then counts with its last price."""
    # One row per run day: bounded by the calendar.
    days = fund.agg(F.array_sort(F.collect_set(day_column(fund, "_extracted_date"))).alias("days")).select(
        "days", F.posexplode("days").alias("n", "day")).select(
        "n", "day", F.get("days", F.col("n") + horizon).alias("exit_day"))
    prices = (indicators.groupBy("ticker", "day")
              .agg(F.max("cotacao").alias("price"), F.max(passes_screen(rules)).alias("hit"))
              .where("price > 0").join(F.broadcast(days), "day"))
    ahead = Window.partitionBy("ticker").orderBy("n").rangeBetween(0, horizon)
    grown = prices.withColumn("grown", F.last("price").over(ahead) / F.col("price"))
    means = grown.where("exit_day IS NOT NULL").groupBy("day").agg(
        F.count("*").alias("tickers"), F.avg("grown").alias("growth"),
        F.count(F.when(F.col("hit"), 1)).alias("hits"), F.avg(F.when(F.col("hit"), F.col("grown"))).alias("hit_growth"))
    return days.where("exit_day IS NOT NULL").join(means, "day", "left").select(
        "day", "exit_day", F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"), "growth",
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), "hit_growth")
