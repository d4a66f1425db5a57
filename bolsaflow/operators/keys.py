"""Primary and unique key checks, run before a table is written.

Parquet folders enforce no constraints, so every load checks its keys first
and writes nothing when one is violated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


class KeyViolationError(ValueError):
    """A primary or unique key would be violated by a load."""


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_violations(df: DataFrame, primary: Sequence[str] = (), unique: Sequence[Sequence[str]] = (),
                   prefix: str = "") -> DataFrame:
    """One row per violating key value: check_name, key (text, NULL for a NULL
    primary key) and rows (how many rows share it).

    A primary key may be neither NULL nor repeated. A unique key may be
    repeated only as NULL. Counting is a map-side combined aggregation.
    """
    parts: list[DataFrame] = []
    if primary:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in primary])
        parts.append(
            df.where(any_null).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 0)
            .select(F.lit(f"{prefix}id_null").alias("check_name"),
                    F.lit(None).cast("string").alias("key"), "rows"))
        parts.append(
            df.where(~any_null).groupBy(*primary).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(f"{prefix}id_repeated").alias("check_name"),
                    _key_text(primary).alias("key"), "rows"))
    for cols in unique:
        cols = list(cols)
        label = "_".join(cols)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(
            df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(f"{prefix}{label}_repeated").alias("check_name"),
                    _key_text(cols).alias("key"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def require_keys(df: DataFrame, name: str, primary: Sequence[str] = (),
                 unique: Sequence[Sequence[str]] = ()) -> None:
    """Raise ``KeyViolationError`` naming a few violations, if there are any.

    One aggregation per key: a NULL primary key forms its own group, so NULL
    and repeated primary keys are found by the same pass.
    """
    found = []
    if primary:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in primary])
        groups = df.groupBy(*primary).agg(F.count(F.lit(1)).alias("rows"), F.max(any_null).alias("_null"))
        found += [(("id_null" if r["_null"] else "id_repeated"), r["key"], r["rows"]) for r in
                  groups.where((F.col("rows") > 1) | F.col("_null"))
                  .select(_key_text(primary).alias("key"), "rows", "_null").limit(5).collect()]
    for cols in unique:
        cols = list(cols)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        found += [("_".join(cols) + "_repeated", r["key"], r["rows"]) for r in
                  df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1).select(_key_text(cols).alias("key"), "rows").limit(5).collect()]
    if found:
        shown = ", ".join(f"{check}({key}) x{rows}" for check, key, rows in found[:5])
        raise KeyViolationError(f"{name}: key violations: {shown}")


def _any_repeated_or_null(keys: DataFrame) -> bool:
    """Whether a whole number in ``key`` is NULL or stands twice in the same ``_table``.

    64 neighbouring numbers share a group and have one bit each, so there are far fewer groups
    than keys. Fewer bits than rows mean that a number repeats.
    """
    slot = F.shiftright("key", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63).cast("int"))
    groups = keys.select("_table", "key").repartition(slot).groupBy("_table", slot.alias("_slot")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("different"))
    wrong = F.col("_slot").isNull() | (F.col("different") < F.col("rows"))
    return groups.agg(F.coalesce(F.bool_or(wrong), F.lit(False))).first()[0]


def require_primary_keys(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Check the primary keys of several tables in one aggregation: every
    table's key, tagged with the table name, goes through a single
    shuffle instead of one per table. Whole numbers stay numbers, other keys go
    as text. Raises ``KeyViolationError``."""
    parts = []
    checked = [name for name, (_, primary) in tables.items() if primary]
    numeric = all(len(primary) == 1 and df.schema[primary[0]].dataType == LongType()
                  for df, primary in tables.values() if primary)
    for name, (df, primary) in tables.items():
        if not primary:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in primary])
        key = F.col(primary[0]) if numeric else _key_text(primary)
        parts.append(df.select(F.lit(checked.index(name)).alias("_table"), key.alias("key"),
                               any_null.alias("_null")))
    if not parts:
        return
    keys = reduce(DataFrame.unionByName, parts)
    if numeric and not _any_repeated_or_null(keys):
        return
    # Hardly a key repeats, so counting before the shuffle would only make its rows wider.
    keys = keys.repartition("key")
    found = (keys.groupBy("_table", "key", "_null").agg(F.count(F.lit(1)).alias("rows"))
             .where((F.col("rows") > 1) | F.col("_null")).limit(5).collect())
    if found:
        shown = ", ".join(f"{checked[r['_table']]}: {'id_null' if r['_null'] else 'id_repeated'}({r['key']}) x{r['rows']}"
                          for r in found)
        raise KeyViolationError(f"key violations: {shown}")
