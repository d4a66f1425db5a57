"""Silver layer: typed users, trades and the two feed histories.

Feed histories are append-only and keyed by (ticker, day); users and trades are
rebuilt whole from the landed sheets on every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.functions.dates import day_column
from bolsaflow.functions.text import fail_unless_parsed, parse_percent
from bolsaflow.operators.ids import BLOCK_ROWS, number_in_blocks
from bolsaflow.operators.keys import require_keys
from bolsaflow.schemas import SILVER_FUNDAMENTALS, SILVER_QUOTES, names
from bolsaflow.sources.loads import TURN

# Landed fundamentals column -> silver column; the percent ones are parsed.
FUNDAMENTAL_RENAMES = (
    ("papel", "ticker"), ("cotacao", "cotacao"), ("p_l", "p_l"), ("p_vp", "p_vp"),
    ("psr", "psr"), ("divyield", "dividend_yield"), ("p_ativo", "p_ativo"),
    ("p_capgiro", "p_capital_giro"), ("p_ebit", "p_ebit"),
    ("p_ativ_circliq", "p_ativo_circ_liq"), ("ev_ebit", "ev_ebit"), ("ev_ebitda", "ev_ebitda"),
    ("mrg_ebit", "mrg_ebit"), ("mrg_liq", "mrg_liquida"), ("liq_corr", "liquidez_corr"),
    ("roic", "roic"), ("roe", "roe"), ("liq2meses", "liquidez_2_meses"),
    ("patrim_liq", "patrimonio_liquido"), ("divbrut_patrim", "div_bruta_patrim"),
    ("cresc_rec5a", "cres_rec_5a"),
)
PERCENT_SOURCES = {"divyield", "mrg_ebit", "mrg_liq", "roic", "roe", "cresc_rec5a"}


def conform_fundamentals(bronze: DataFrame) -> DataFrame:
    """Landed fundamentals to silver columns (without id): renames, percent
    text parsed to fractions (unparsable text fails), day of the snapshot."""
    cols = []
    for src, dst in FUNDAMENTAL_RENAMES:
        if src in PERCENT_SOURCES:
            cols.append(parse_percent(src, src).alias(dst))
        elif src == "papel":
            cols.append(F.col(src).cast("string").alias(dst))
        else:
            cols.append(F.col(src).cast("double").alias(dst))
    cols.append(day_column(bronze, "_extracted_date").alias("extracted_date"))
    return bronze.select(*cols)


def conform_quotes(bronze: DataFrame) -> DataFrame:
    """Landed quotes to silver columns (without id): stock becomes ticker, text
    is kept exactly, the stamp becomes the day."""
    return bronze.select(
        F.col("stock").alias("ticker"), "name", F.col("close").cast("double"),
        F.col("change").cast("double"), F.col("volume").cast("long"),
        F.col("market_cap").cast("double"), "logo", "sector", "type",
        day_column(bronze, "_extracted_date").alias("extracted_date"))


# Columns hashed to spread a day's rows over blocks: cheap raw columns, so the
# counting passes never evaluate the parsed ones.
SPREAD_COLUMNS = ("ticker", "cotacao", "close", "volume")


def number_by_day(df: DataFrame, start: int = 0, day_col: str = "extracted_date") -> DataFrame:
    """Gap-free ids from start + 1 with every row of a later day above every
    row of an earlier day; the order within a day is by row hash.

    Each day is cut into hash blocks of at most about ``BLOCK_ROWS`` rows, so
    a large day is numbered by many tasks. Where rows come from several sources, the
    earlier one's have the lower ids of a day.
    """
    cols = [c for c in df.columns if c != "id"]
    turn = [c for c in cols if c == TURN]
    spread = [c for c in SPREAD_COLUMNS if c in cols] or cols
    per_day = df.groupBy(day_col).agg(F.count(F.lit(1)).alias("_day_rows"))
    # One row per run day: bounded by the number of calendar days.
    blocks = F.greatest(F.ceil(F.col("_day_rows") / F.lit(BLOCK_ROWS)), F.lit(1))
    keyed = df.join(F.broadcast(per_day), day_col).withColumn(
        "_block", F.pmod(F.xxhash64(*spread), blocks))
    numbered = number_in_blocks(keyed, [day_col, *turn, "_block"], cols, start)
    return numbered.select("id", *cols)


def fundamentals_history(bronze: DataFrame) -> DataFrame:
    """The silver fundamentals history replayed from every landed day, oldest
    first, into an empty history: every row once, ids 1..n by day."""
    return number_by_day(conform_fundamentals(bronze)).select(*names(SILVER_FUNDAMENTALS))


def quotes_history(bronze: DataFrame) -> DataFrame:
    """The silver quote history replayed from every landed day, oldest first."""
    return number_by_day(conform_quotes(bronze)).select(*names(SILVER_QUOTES))


def conform_users(bronze: DataFrame, check: bool = True) -> DataFrame:
    """Silver users: id, nome and email exactly as given, the stamp as a day.

    The id may be neither NULL nor repeated, and a non-NULL email (exact text)
    may not repeat; a violation fails before anything is written.
    """
    users = bronze.select(F.col("id").cast("long"), "nome", "email",
                          day_column(bronze, "_extracted_date").alias("extracted_date"))
    if check:
        require_keys(users, "silver usuarios", primary=["id"], unique=[["email"]])
    return users


def typed_user_id(c: str = "usuario_id"):
    """The sheet's user id text read as a whole number; other text fails."""
    text = F.col(c)
    parsed = text.try_cast("long")
    return fail_unless_parsed(
        text, parsed, F.concat(F.lit("user id is not a whole number: '"), text, F.lit("'")))


def type_trades(bronze: DataFrame) -> DataFrame:
    """Silver trade columns without ids: the user id read as a number, days as
    UTC dates, everything else passed through unchanged."""
    return bronze.select(
        typed_user_id().alias("usuario_id"), "tipo_ativo", "ticker",
        day_column(bronze, "data_movimentacao").alias("data_movimentacao"),
        F.col("quantidade").cast("int"), "tipo_acao", "tipo_negociacao",
        day_column(bronze, "_extracted_date").alias("extracted_date"))


def number_trades(bronze: DataFrame, start: int = 0,
                  extend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Landed trades with gap-free ids in sheet order: user id as text, then sheet position.

    Ids start at ``start`` + 1 and are assigned per block of one user's sheet
    positions, so a user with a large share of all trades is numbered by many
    tasks. ``extend`` may add columns by ``usuario_id``, see ``number_in_blocks``.
    """
    blocked = bronze.withColumn("_block", F.floor(F.col("_row") / F.lit(BLOCK_ROWS)))
    order = ["_row", *(name for name in ("tipo_ativo", "ticker", "data_movimentacao", "quantidade", "tipo_acao",
                                         "tipo_negociacao", "_type") if name in bronze.columns)]
    return number_in_blocks(blocked, ["usuario_id", "_block"], order, start, extend=extend).drop("_block")


def with_days(bronze: DataFrame) -> DataFrame:
    """Landed trades with days in place of timestamps, which makes them smaller to shuffle."""
    return bronze.select(
        "usuario_id", "_row", "tipo_ativo", "ticker",
        day_column(bronze, "data_movimentacao").alias("data_movimentacao"),
        F.col("quantidade").cast("int").alias("quantidade"), "tipo_acao", "tipo_negociacao",
        day_column(bronze, "_extracted_date").alias("extracted_date"))


def conform_trades(bronze: DataFrame, start: int = 0,
                   extend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Silver trades: numbered and typed but not cleaned; repeated entries stay."""
    return number_trades(with_days(bronze), start, extend).withColumn("usuario_id", typed_user_id()).drop("_row")
