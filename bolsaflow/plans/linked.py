"""Facts that lead to the right user and to the stock as it was on their day.

``dim_acoes`` has a row for every spelling a ticker ever had, and ``dim_usuarios`` ranks
people by name, so neither can be joined by the keys of the plain facts. These facts carry
the id of the one stock version valid on their day, and the trades the id of their user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.functions.trades import price_fallback, signed_quantity
from bolsaflow.operators.ids import number_sorted
from bolsaflow.operators.relational import BROADCAST_MAX_ROWS, lookup_unique
from bolsaflow.operators.timelines import carried_forward
from bolsaflow.plans.gold import calendar_lookup
from bolsaflow.plans.silver import conform_trades, typed_user_id
from bolsaflow.plans.stocks import stock_versions
from bolsaflow.schemas import INDICATORS


def numbered_versions(quotes: DataFrame) -> DataFrame:
    """The stock versions with ids 1, 2, ... by ticker and first valid day."""
    return number_sorted(stock_versions(quotes), ["ticker", "valid_from"])


def with_version(facts: DataFrame, day: str, asked: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``stock_id``, the version of the row's ticker valid on its ``day``; NULL if none was.

    ``asked`` names at least every ``ticker`` and ``day`` of the facts. A version ends where the
    next one of its ticker starts, so the latest start decides. Where all versions fit into a
    task, the facts are looked up where they are; else by ticker and day.
    """
    starts = versions.select("ticker", F.col("valid_from").alias("day"), F.col("id").alias("stock_id"))
    if starts.count() <= BROADCAST_MAX_ROWS:
        listed = starts.groupBy(F.col("ticker").alias("_ticker")).agg(
            F.collect_list(F.struct("day", "stock_id")).alias("_starts"))
        begun = F.filter("_starts", lambda start: start["day"] <= F.col(day))
        return facts.join(F.broadcast(listed), F.col("ticker") == F.col("_ticker"), "left").withColumn(
            "stock_id", F.array_max(begun)["stock_id"]).drop("_ticker", "_starts")
    return lookup_unique(facts, carried_forward(asked, starts, ["stock_id"]), ["ticker", "day"], ["stock_id"],
                         "stock version lookup", left_keys=["ticker", day])


def user_keys(users: DataFrame, dim_usuarios: DataFrame) -> DataFrame:
    """``usuario_id, user_key``: for each id of the users sheet, the dimension's id of its name
    and email, the smallest if the sheet repeats the id."""
    people = dim_usuarios.select(F.col("id").alias("user_key"), F.col("nome").alias("_nome"), F.col("email").alias("_email"))
    return (users.join(people, F.col("nome").eqNullSafe(F.col("_nome")) & F.col("email").eqNullSafe(F.col("_email")))
            .groupBy(F.col("id").cast("long").alias("usuario_id")).agg(F.min("user_key").alias("user_key")))


def linked_trades(trades: DataFrame, asked: DataFrame, keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Every landed trade once, with its signed quantity, ``user_key`` and ``stock_id``. Users
    are looked up once per block of their trades."""
    def with_user(blocks: DataFrame) -> DataFrame:
        return lookup_unique(blocks.withColumn("_user", typed_user_id()), keys, ["usuario_id"], ["user_key"],
                             "user lookup", left_keys=["_user"]).drop("_user")

    return with_version(conform_trades(trades, extend=with_user), "data_movimentacao", asked, versions).select(
        "id", "usuario_id", "ticker", "data_movimentacao",
        signed_quantity("tipo_negociacao", "quantidade").alias("quantidade"), "user_key", "stock_id")


def linked_indicators(fundamentals: DataFrame, quotes: DataFrame, calendar: DataFrame,
                      versions: DataFrame) -> DataFrame:
    """Every silver fundamentals row once, with its date key, ``stock_id`` and indicators. A
    missing price is the day's largest close, so repeated quotes multiply nothing."""
    closes = quotes.groupBy("ticker", "extracted_date").agg(F.max("close").alias("close"))
    priced = lookup_unique(fundamentals, closes, ["ticker", "extracted_date"], ["close"], "close lookup").withColumn(
        "cotacao", price_fallback("cotacao", "close"))
    asked = fundamentals.select("ticker", F.col("extracted_date").alias("day"))
    return calendar_lookup(with_version(priced, "extracted_date", asked, versions), calendar, "extracted_date").select(
        "id", "tempo_id", "stock_id", "ticker", *INDICATORS)
