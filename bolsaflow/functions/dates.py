"""Calendar expressions. Days are computed from the instant, so results do not
depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

MICROS_PER_DAY = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp; the time of day is dropped."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def day_column(df: DataFrame, name: str) -> Column:
    """``name`` as a date: timestamps become their UTC day, dates pass through."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(F.col(name))
    if isinstance(dtype, TimestampType):
        return utc_date(name)
    return F.col(name).cast("date")


def utc_day_start(day: dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``, for filters Parquet can push down."""
    seconds = (day - EPOCH).days * 86_400
    return F.timestamp_seconds(F.lit(seconds))


def day_filter(df: DataFrame, name: str, day: dt.date) -> Column:
    """Rows whose ``name`` falls on ``day``, written as a range on the stored
    column so that the scan can skip row groups and partitions."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return (F.col(name) >= utc_day_start(day)) & (
            F.col(name) < utc_day_start(day + dt.timedelta(days=1)))
    return day_column(df, name) == F.lit(day)


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar year, month, day, ISO-8601 week and quarter as longs.

    The year stays the calendar year while the week is ISO, so 2010-01-01 is in
    week 53 of year 2010 and 2024-12-30 in week 1 of year 2024.
    """
    d = _col(c)
    return {
        "ano": F.year(d).cast("long"),
        "mes": F.month(d).cast("long"),
        "dia": F.dayofmonth(d).cast("long"),
        "semana": F.weekofyear(d).cast("long"),
        "trimestre": F.quarter(d).cast("long"),
    }


def semester(c: Column | str) -> Column:
    """1 for January to June, else 2."""
    return F.when(F.month(_col(c)) <= 6, F.lit(1)).otherwise(F.lit(2)).cast("int")


def format_date(c: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(c)).isin(1, 7)
