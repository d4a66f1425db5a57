"""Declared schemas of the landed (bronze), silver and gold tables.

Silver and gold column names and order are the output contract of the star
schema; ids are longs and every measure is a double.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, DT, TS = StringType(), DoubleType(), LongType(), IntegerType(), DateType(), TimestampType()

# Percent columns of the fundamentals screen: Brazilian text such as '12,50%'.
PERCENT_COLUMNS = ("divyield", "mrg_ebit", "mrg_liq", "roic", "roe", "cresc_rec5a")

# Landed fundamentals snapshot, one row per ticker per run day.
BRONZE_FUNDAMENTALS = _schema(
    ("papel", S), ("cotacao", D), ("p_l", D), ("p_vp", D), ("psr", D), ("divyield", S),
    ("p_ativo", D), ("p_capgiro", D), ("p_ebit", D), ("p_ativ_circliq", D), ("ev_ebit", D),
    ("ev_ebitda", D), ("mrg_ebit", S), ("mrg_liq", S), ("liq_corr", D), ("roic", S), ("roe", S),
    ("liq2meses", D), ("patrim_liq", D), ("divbrut_patrim", D), ("cresc_rec5a", S),
    ("_extracted_date", DT),
)
FUNDAMENTAL_NUMBER_COLUMNS = tuple(
    f.name for f in BRONZE_FUNDAMENTALS.fields
    if f.name not in PERCENT_COLUMNS + ("papel", "_extracted_date"))

# Landed quote-list snapshot, one row per listed stock per run day.
BRONZE_QUOTES = _schema(
    ("stock", S), ("name", S), ("close", D), ("change", D), ("volume", L), ("market_cap", D),
    ("logo", S), ("sector", S), ("type", S), ("_extracted_date", DT),
)

SHEET_USERS = _schema(("id", L), ("nome", S), ("email", S), ("_extracted_date", TS))
SHEET_TRADES = _schema(
    ("usuario_id", S), ("_row", L), ("tipo_ativo", S), ("ticker", S),
    ("data_movimentacao", TS), ("quantidade", I), ("tipo_acao", S), ("tipo_negociacao", S),
    ("_extracted_date", TS),
)

# Silver tables.
SILVER_CALENDAR = _schema(("id", L), ("data", DT))
SILVER_USERS = _schema(("id", L), ("nome", S), ("email", S), ("extracted_date", DT))
SILVER_TRADES = _schema(
    ("id", L), ("usuario_id", L), ("tipo_ativo", S), ("ticker", S), ("data_movimentacao", DT),
    ("quantidade", I), ("tipo_acao", S), ("tipo_negociacao", S), ("extracted_date", DT),
)
SILVER_QUOTES = _schema(
    ("id", L), ("ticker", S), ("name", S), ("close", D), ("change", D), ("volume", L),
    ("market_cap", D), ("logo", S), ("sector", S), ("type", S), ("extracted_date", DT),
)
SILVER_FUNDAMENTALS = _schema(
    ("id", L), ("ticker", S), ("cotacao", D), ("p_l", D), ("p_vp", D), ("psr", D),
    ("dividend_yield", D), ("p_ativo", D), ("p_capital_giro", D), ("p_ebit", D),
    ("p_ativo_circ_liq", D), ("ev_ebit", D), ("ev_ebitda", D), ("mrg_ebit", D),
    ("mrg_liquida", D), ("liquidez_corr", D), ("roic", D), ("roe", D), ("liquidez_2_meses", D),
    ("patrimonio_liquido", D), ("div_bruta_patrim", D), ("cres_rec_5a", D),
    ("extracted_date", DT),
)

# Gold star schema.
DIM_TEMPO = _schema(
    ("id", L), ("data", DT), ("ano", L), ("mes", L), ("dia", L), ("semana", L),
    ("trimestre", L), ("semestre", I), ("data_str", S),
)
DIM_ACOES = _schema(("id", L), ("ticker", S), ("name", S), ("logo", S), ("sector", S), ("type", S))
DIM_TIPO = _schema(("id", L), ("tipo_ativo", S), ("tipo_acao", S), ("tipo_negociacao", S))
DIM_USUARIOS = _schema(("id", L), ("nome", S), ("email", S))

# The indicators the value screen and the trade fact carry, in output order.
INDICATORS = ("cotacao", "p_vp", "dividend_yield", "ev_ebit", "roic", "p_l",
              "liquidez_2_meses", "cres_rec_5a")

FACT_INDICADORES = _schema(
    ("id", L), ("tempo_id", L), ("acao_id", L), ("ticker", S), *[(c, D) for c in INDICATORS])
FACT_OPORTUNIDADES = _schema(
    ("id", L), ("tempo_id", L), ("acao_id", L), ("ticker", S), *[(c, D) for c in INDICATORS[:6]])
FACT_NEGOCIACOES = _schema(
    ("id", L), ("usuario_id", L), ("acao_id", L), ("tempo_id", L), ("tipo_id", L),
    ("ticker", S), ("quantidade", I), ("valor_total", D), *[(c, D) for c in INDICATORS])

GOLD_TABLES = ("dim_tempo", "dim_acoes", "dim_tipo", "dim_usuarios",
               "fact_indicadores", "fact_oportunidades", "fact_negociacoes")


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
