"""Gold layer: the star schema of dimensions and facts.

Notes for users of the tables:

* ``acao_id`` in the facts is the id of the silver quote row of that ticker and
  day, not ``dim_acoes.id``; join facts to stocks on ``ticker``.
* ``fact_negociacoes.usuario_id`` is the sheet's user id; ``dim_usuarios.id`` is
  a rank by name and matches it only by chance, so join users on silver ids.
* A trade is priced only by the screen of its exact day, with no fallback.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.functions.trades import (
    DEFAULT_SCREEN_RULES,
    passes_screen,
    price_fallback,
    screen_rules_hold,
    signed_quantity,
    trade_value,
)
from bolsaflow.operators.relational import (
    all_present,
    broadcast_if_small,
    build_dimension,
    lookup_unique,
    one_per_group,
)
from bolsaflow.plans import silver
from bolsaflow.schemas import INDICATORS, names, FACT_INDICADORES, FACT_NEGOCIACOES, FACT_OPORTUNIDADES


def calendar_lookup(df: DataFrame, calendar: DataFrame, day_col: str, id_col: str = "tempo_id") -> DataFrame:
    """Add the calendar id of ``day_col``; NULL when the day has no id.

    The calendar holds at most one row per day since 2010, a bounded size, so
    it is broadcast and the lookup never shuffles ``df``.
    """
    cal = F.broadcast(calendar.select(F.col("id").alias(id_col), F.col("data").alias("_cal_day")))
    return df.join(cal, F.col(day_col) == F.col("_cal_day"), "left").drop("_cal_day")


def indicator_rows(fundamentals: DataFrame, quotes: DataFrame, calendar: DataFrame | None = None,
                   quote_values: tuple[str, ...] = ()) -> DataFrame:
    """Every silver fundamentals row with its same-day quote and fallback price.

    Columns: the fundamentals columns (id kept when present), ``acao_id`` (the
    quote row's id, when quotes carry ids), ``tempo_id`` (when a calendar is
    given), ``day`` and the eight indicators with ``cotacao`` falling back to
    the quote's close only when NULL. A row matching two quote rows fails the
    job rather than repeating the fundamentals row.
    """
    q = quotes
    values = ["close", *quote_values]
    if "id" in q.columns:
        q = q.withColumnRenamed("id", "acao_id")
        values = ["acao_id", *values]
    q = q.select("ticker", "extracted_date", *values)
    joined = lookup_unique(fundamentals, q, ["ticker", "extracted_date"], values,
                           "fact_indicadores: quote lookup")
    out = joined.withColumn("cotacao", price_fallback("cotacao", "close")).drop("close")
    if calendar is not None:
        out = calendar_lookup(out, calendar, "extracted_date")
    return out.withColumnRenamed("extracted_date", "day")


def fact_indicadores(indicators: DataFrame) -> DataFrame:
    """The indicator fact in its published column order."""
    return indicators.select(*names(FACT_INDICADORES))


def value_screen(indicators: DataFrame, rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Indicator rows passing every screen rule; repeated rows stay repeated."""
    return indicators.where(passes_screen(rules))


def fact_oportunidades(indicators: DataFrame, rules=DEFAULT_SCREEN_RULES) -> DataFrame:
    """Screen hits over all history, one per distinct set of screened values
    (ticker and six indicators, NULL equal to NULL). id, tempo_id and acao_id
    come together from the group's passing row with the smallest id."""
    group = ["ticker", *INDICATORS[:6]]
    hits = indicators.where(screen_rules_hold(rules))
    picked = one_per_group(hits, group, ["id", "tempo_id", "acao_id"])
    return picked.select(*names(FACT_OPORTUNIDADES))


def dim_acoes(quotes: DataFrame) -> DataFrame:
    """Every distinct (ticker, name, logo, sector, type) of the quote history,
    text compared exactly, ids by sort order with NULL last."""
    return build_dimension(quotes, ["ticker", "name", "logo", "sector", "type"])


def dim_tipo(trades: DataFrame) -> DataFrame:
    """Every distinct (tipo_ativo, tipo_acao, tipo_negociacao) of the trades,
    NULL combinations included, ids by sort order with NULL last."""
    return build_dimension(trades, ["tipo_ativo", "tipo_acao", "tipo_negociacao"])


def dim_usuarios(users: DataFrame) -> DataFrame:
    """Every distinct (nome, email) of the users sheet, ranked by sort order."""
    return build_dimension(users, ["nome", "email"])


def with_prices(trades: DataFrame, indicators: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each trade with its date key and the indicator row of the same ticker and date key
    (acao_id and the eight indicators); ``_priced`` tells whether one was found.

    Trades with no date key or ticker skip the join. Repeated indicator rows that agree
    count as one; a trade matching rows that disagree fails the job.
    """
    keyed = calendar_lookup(trades, calendar, "data_movimentacao")
    carried = (["acao_id"] if "acao_id" in indicators.columns else []) + list(INDICATORS)
    ind = indicators.select("ticker", "tempo_id", *carried)
    return lookup_unique(keyed, ind, ["ticker", "tempo_id"], carried,
                         "fact_negociacoes: indicator lookup", matched="_priced", equal_rows_are_one=True)


def with_values(priced: DataFrame) -> DataFrame:
    """Trades with prices, the signed quantity and the value. The original quantity stays as
    ``quantidade_original``."""
    return priced.select(
        *[c for c in priced.columns if c != "quantidade"],
        F.col("quantidade").alias("quantidade_original"),
        signed_quantity("tipo_negociacao", "quantidade").alias("quantidade"),
        trade_value("cotacao", "quantidade").alias("valor_total"))


def priced_trades(trades: DataFrame, indicators: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each silver trade with its date key, indicators, signed quantity and value."""
    return with_values(with_prices(trades, indicators, calendar))


def fact_negociacoes(priced: DataFrame, dim_tipo_rows: DataFrame) -> DataFrame:
    """The trade fact: priced trades with the trade-type key (NULL when any of
    the three type columns is NULL)."""
    types = broadcast_if_small(dim_tipo_rows.select(
        F.col("id").alias("tipo_id"), F.col("tipo_ativo").alias("_ta"),
        F.col("tipo_acao").alias("_tc"), F.col("tipo_negociacao").alias("_tn")))
    cond = ((F.col("tipo_ativo") == F.col("_ta")) & (F.col("tipo_acao") == F.col("_tc"))
            & (F.col("tipo_negociacao") == F.col("_tn")))
    return priced.join(types, cond, "left").select(*names(FACT_NEGOCIACOES))


def trade_fact(trades: DataFrame, indicators: DataFrame, calendar: DataFrame, dim_tipo_rows: DataFrame,
               start: int = 0) -> DataFrame:
    """The trade fact from silver trades, or from landed ones, which get ids from ``start`` + 1.

    Trades are shuffled for their ids and for their prices. Meanwhile the row of ``dim_tipo``
    stands for their three type columns, so that less is moved.
    """
    columns = ("tipo_ativo", "tipo_acao", "tipo_negociacao")
    types = broadcast_if_small(dim_tipo_rows.select(F.col("id").alias("_type"), *columns))
    landed = "id" not in trades.columns
    rows = (silver.with_days(trades) if landed else trades).alias("t").join(
        types.alias("k"), reduce(lambda a, b: a & b, [F.col(f"t.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]), "left")
    short = rows.select("t.usuario_id", "t._row" if landed else "t.id", "t.ticker", "t.data_movimentacao",
                        "t.quantidade", "_type")
    if landed:
        short = silver.number_trades(short, start).withColumn("usuario_id", silver.typed_user_id()).drop("_row")
    priced = with_prices(short, indicators, calendar).join(types, "_type", "left")
    return with_values(priced).withColumn("tipo_id", F.when(all_present(columns), F.col("_type"))).select(
        *names(FACT_NEGOCIACOES))
