"""Expressions of the value screen and of trade pricing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default value screen: column, comparison and threshold.
DEFAULT_SCREEN_RULES = (
    ("liquidez_2_meses", ">", 100000.0),
    ("cotacao", ">", 0.0),
    ("ev_ebit", ">", 0.0),
    ("p_vp", "<", 1.0),
    ("roic", ">", 0.1),
    ("p_l", ">", 0.0),
    ("cres_rec_5a", ">", 0.0),
)

_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def screen_rules_hold(rules=DEFAULT_SCREEN_RULES, columns: Mapping[str, Column] | None = None) -> Column:
    """The rules as a plain conjunction, which a scan of stored indicators can use to skip
    rows; NULL where a NULL keeps a rule from being decided.

    A negative p_vp passes ``p_vp < 1``; a ROIC of exactly 0.1 fails ``> 0.1``.
    ``columns`` can map a rule's column name to another expression.
    """
    cond = F.lit(True)
    for name, op, value in rules:
        col = columns[name] if columns and name in columns else F.col(name)
        cond = cond & _OPS[op](col.cast("double"), F.lit(float(value)))
    return cond


def passes_screen(rules=DEFAULT_SCREEN_RULES, columns: Mapping[str, Column] | None = None) -> Column:
    """True when every rule holds, in double precision; a NULL fails its rule."""
    return F.coalesce(screen_rules_hold(rules, columns), F.lit(False))


def price_fallback(price: Column | str, close: Column | str) -> Column:
    """The screen's price, or the quote's close only when the price is NULL; 0 stays 0."""
    return F.coalesce(F.col(price) if isinstance(price, str) else price,
                      F.col(close) if isinstance(close, str) else close)


def is_sale(side: Column | str) -> Column:
    """True only for the exact side text 'venda'; 'Venda', ' venda' and NULL are not sales."""
    s = F.col(side) if isinstance(side, str) else side
    return F.coalesce(s == F.lit("venda"), F.lit(False))


def signed_quantity(side: Column | str, qty: Column | str) -> Column:
    """The quantity, negated for a sale."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(is_sale(side), -q).otherwise(q)


def trade_value(price: Column | str, qty: Column | str) -> Column:
    """Price times the original (unsigned) quantity, so a sale has a positive value."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(qty) if isinstance(qty, str) else qty
    return p * q.cast("double")
