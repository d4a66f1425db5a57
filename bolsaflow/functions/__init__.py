"""Scalar column expressions: number parsing, headers, dates and trade pricing."""

from bolsaflow.functions.dates import (
    date_parts,
    day_column,
    format_date,
    semester,
    utc_date,
)
from bolsaflow.functions.text import (
    fold_accents,
    normalize_header,
    parse_number,
    parse_percent,
)
from bolsaflow.functions.trades import (
    DEFAULT_SCREEN_RULES,
    passes_screen,
    price_fallback,
    signed_quantity,
    trade_value,
)

__all__ = [
    "DEFAULT_SCREEN_RULES", "date_parts", "day_column", "fold_accents", "format_date",
    "normalize_header", "parse_number", "parse_percent", "passes_screen", "price_fallback",
    "semester", "signed_quantity", "trade_value", "utc_date",
]
