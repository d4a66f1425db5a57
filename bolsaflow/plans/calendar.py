"""The persistent calendar and the date dimension.

The first run writes every day from 2010-01-01 through the run day; each later
run appends only its own day, when it is after the last stored day. Skipped
days are never filled, so after the first run ids count runs, not days.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolsaflow.functions.dates import date_parts, day_column, format_date, semester

CALENDAR_START = dt.date(2010, 1, 1)


def run_days(*sources: tuple[DataFrame, str]) -> DataFrame:
    """Distinct run days (column ``day``) found in (frame, day or timestamp column) pairs."""
    days = [df.select(day_column(df, col).alias("day")) for df, col in sources]
    return reduce(DataFrame.unionByName, days).where(F.col("day").isNotNull()).distinct()


def spine(spark: SparkSession, through: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """The first run's calendar: every day from ``start`` through ``through``, ids 1, 2, ..."""
    n = max((through - start).days + 1, 0)
    return spark.range(n).select(
        (F.col("id") + 1).alias("id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("data"))


def later_run_rows(days: DataFrame, after: dt.date, last_id: int) -> DataFrame:
    """Calendar rows for the run days after ``after``, oldest first, ids from last_id + 1.

    Appending them together equals appending them one run at a time. The
    ordered pass runs over distinct run days only, at most one per calendar day.
    """
    order = Window.orderBy("day")
    return days.where(F.col("day") > F.lit(after)).select(
        (F.lit(last_id) + F.row_number().over(order)).cast("long").alias("id"),
        F.col("day").alias("data"))


def build_calendar(spark: SparkSession, days: DataFrame) -> DataFrame:
    """The calendar after every run day in ``days`` (column ``day``) ran, oldest first."""
    first = days.agg(F.min("day")).first()[0]
    if first is None:
        return spine(spark, CALENDAR_START - dt.timedelta(days=1))
    head = spine(spark, first)
    last_id = max((first - CALENDAR_START).days + 1, 0)
    return head.unionByName(later_run_rows(days, first, last_id))


def extension(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Rows a run (or several, oldest first) appends to a stored calendar."""
    last = stored.agg(F.max("data").alias("d"), F.max("id").alias("i")).first()
    if last["d"] is None:
        return build_calendar(stored.sparkSession, days)
    return later_run_rows(days, last["d"], int(last["i"]))


def dim_tempo_rows(calendar: DataFrame) -> DataFrame:
    """Date dimension rows: id, data, ano, mes, dia, semana (ISO week), trimestre,
    semestre and data_str."""
    parts = date_parts("data")
    return calendar.select(
        F.col("id").cast("long").alias("id"), F.col("data").cast("date").alias("data"),
        *[parts[k].alias(k) for k in ("ano", "mes", "dia", "semana", "trimestre")],
        semester("data").alias("semestre"), format_date("data").alias("data_str"))


def dim_tempo(calendar: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Date dimension rows to add: all of them, or only the ids not yet in
    ``existing``, whose stored rows are kept as they are."""
    rows = dim_tempo_rows(calendar)
    if existing is None:
        return rows
    return rows.join(existing.select("id"), "id", "left_anti")
