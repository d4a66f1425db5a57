"""Checks of landed snapshots before they are loaded.

Loads bind landed columns to silver columns by position, so a day whose
columns are missing, reordered or of another type must be stopped before it
is appended. Files of a landed folder can differ, so each is held against the
declared schema by its own columns. Content checks (NULL keys, unparsable percent text) run per day
as one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bolsaflow.functions.dates import day_column
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, BRONZE_QUOTES, PERCENT_COLUMNS

# Landed types accepted for a declared type, beside the type itself.
COMPATIBLE = {
    DateType(): (TimestampType(), TimestampNTZType()),
    LongType(): (IntegerType(),),
}


def schema_findings(actual: StructType, declared: StructType) -> list[str]:
    """Differences between landed and declared columns: missing, extra,
    out of position, or of an incompatible type."""
    found = []
    have = {f.name: f.dataType for f in actual.fields}
    want = [f.name for f in declared.fields]
    for f in declared.fields:
        if f.name not in have:
            found.append(f"missing {f.name}")
        elif have[f.name] != f.dataType and have[f.name] not in COMPATIBLE.get(f.dataType, ()):
            found.append(f"{f.name} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")
    found += [f"extra {n}" for n in have if n not in want]
    order = [n for n in actual.fieldNames() if n in want]
    if order != [n for n in want if n in have]:
        found.append("columns out of position")
    return found


def validate_landed(df: DataFrame, declared: StructType, feed: str, key: str,
                    percent_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per landed day: feed, day, rows, null_keys, bad_percents,
    schema (the schema findings, empty when none) and ok."""
    findings = "; ".join(schema_findings(df.schema, declared))
    bad = [F.when(F.col(c).isNotNull() & F.translate(F.col(c), ",.%", ".").try_cast("double").isNull(), 1)
           .otherwise(0) for c in percent_columns if c in df.columns]
    bad_sum = reduce(lambda a, b: a + b, bad) if bad else F.lit(0)
    day = day_column(df, "_extracted_date") if "_extracted_date" in df.columns else F.lit(None).cast("date")
    no_key = F.col(key).isNull() if key in df.columns else F.lit(True)
    per_day = df.select("*", day.alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(no_key.cast("long")).alias("null_keys"),
        F.sum(bad_sum).cast("long").alias("bad_percents"))
    return per_day.select(
        F.lit(feed).alias("feed"), "day", "rows", "null_keys", "bad_percents",
        F.lit(findings).alias("schema"),
        ((F.lit(findings) == "") & (F.col("bad_percents") == 0)).alias("ok"))


def validate_files(parts: Sequence[DataFrame], declared: StructType, feed: str, key: str,
                   percent_columns: tuple[str, ...] = ()) -> DataFrame:
    """``validate_landed`` over a table whose files differ in schema, given as one
    frame per schema. A day has the findings of all files that hold its rows."""
    checked = reduce(DataFrame.unionByName,
                     [validate_landed(part, declared, feed, key, percent_columns) for part in parts])
    findings = F.array_sort(F.collect_set(F.nullif("schema", F.lit(""))))
    return checked.groupBy("feed", "day").agg(
        F.sum("rows").alias("rows"), F.sum("null_keys").alias("null_keys"),
        F.sum("bad_percents").alias("bad_percents"), F.array_join(findings, "; ").alias("schema"),
        F.every("ok").alias("ok"))


def validate_feeds(fund: Sequence[DataFrame], quotes: Sequence[DataFrame]) -> DataFrame:
    """Day checks of both landed feeds. The fundamentals key (papel) must be
    present; a NULL quote ticker is allowed and only counted."""
    return validate_files(fund, BRONZE_FUNDAMENTALS, "fundamentals", "papel", PERCENT_COLUMNS).unionByName(
        validate_files(quotes, BRONZE_QUOTES, "quotes", "stock"))
