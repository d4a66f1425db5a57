"""Relational building blocks shared by the silver and gold builders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolsaflow.operators.ids import number_sorted

# Largest row count a side may have to be broadcast after a size check.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows``
    rows; otherwise unchanged, so the join falls back to a shuffle join."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def new_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored yet. A NULL key never matches, so such
    rows always count as new; duplicates inside the batch all stay."""
    return batch.join(existing.select(*keys).where(all_present(keys)).distinct(), list(keys), "left_anti")


# Number of spreads for left rows whose key is NULL (they can never match).
NULL_KEY_SPREAD = 4096


def lookup_unique(left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str],
                  label: str, left_keys: Sequence[str] | None = None,
                  matched: str | None = None, equal_rows_are_one: bool = False) -> DataFrame:
    """Left join adding ``values`` from the one ``right`` row with equal keys.

    NULL keys never match. A left row whose key matches two or more right rows
    fails the job, so the join can never multiply rows. The right side is
    reduced to one row per key (a map-side combined hash aggregate; with one
    row per key each column's max is that row's value) before the join.
    Left rows with a NULL key get a salt in the join key, so they spread over
    many partitions instead of piling up in one.
    With ``equal_rows_are_one``, right rows that agree in all ``values`` (NULL equal to
    NULL) count as one row, and only rows that disagree fail.
    ``matched`` names an optional boolean column telling whether a row matched.
    """
    lkeys = list(left_keys or keys)
    rkeys = list(keys)
    matches = F.count(F.lit(1))
    if equal_rows_are_one:
        # The sums below are wider than the rows, so the rows are shuffled before they are summed.
        right = right.where(all_present(rkeys)).repartition(*rkeys)
        agree = [(F.count(v) == 0) | ((F.count(v) == F.count(F.lit(1))) & (F.min(v) == F.max(v))) for v in values]
        matches = F.when(reduce(lambda a, b: a & b, agree), F.lit(1)).otherwise(matches)
    agg = (right.where(all_present(rkeys)).groupBy(*rkeys)
           .agg(matches.alias("_matches"), *[F.max(v).alias(f"_v{i}") for i, v in enumerate(values)]))
    agg = agg.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rkeys)], "_matches",
                     *[f"_v{i}" for i in range(len(values))], F.lit(0).alias("_rsalt"))
    salt = F.when(all_present(lkeys), F.lit(0)).otherwise(
        1 + F.pmod(F.xxhash64(*left.columns), F.lit(NULL_KEY_SPREAD)))
    cond = reduce(lambda a, b: a & b, [F.col(lk) == F.col(f"_k{i}") for i, lk in enumerate(lkeys)])
    message = F.concat(F.lit(f"{label}: a row matches several rows for key "),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in lkeys]))
    joined = left.withColumn("_lsalt", salt).join(agg, cond & (F.col("_lsalt") == F.col("_rsalt")), "left")
    checked = joined.where(F.when(F.col("_matches") > 1, F.raise_error(message)).otherwise(F.lit(True)))
    flag = [F.col("_matches").isNotNull().alias(matched)] if matched else []
    return checked.select(*left.columns, *[F.col(f"_v{i}").alias(v) for i, v in enumerate(values)], *flag)


def build_dimension(df: DataFrame, attrs: Sequence[str], id_col: str = "id") -> DataFrame:
    """Distinct attribute rows numbered 1, 2, ... in ascending order of the
    attributes, comparing text by UTF-8 bytes, NULL after every value; NULL
    equals NULL for distinctness."""
    distinct = df.select(*attrs).distinct()
    return number_sorted(distinct, [F.col(a).asc_nulls_last() for a in attrs], id_col=id_col)


def one_per_group(df: DataFrame, group_cols: Sequence[str], pick: Sequence[str]) -> DataFrame:
    """One row per group (NULL equal to NULL), taking the ``pick`` columns
    together from the group's row with the smallest ``pick[0]``.

    A min-aggregate combines map-side, so a hot group never gathers in one task.
    """
    agg = df.groupBy(*group_cols).agg(F.min(F.struct(*pick)).alias("_pick"))
    return agg.select(*[F.col(f"_pick.{p}").alias(p) for p in pick], *group_cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    """Per key, the ``id_col`` of the row that is greatest by ``order``:
    columns keys..., ``_winner``."""
    return df.groupBy(*keys).agg(F.max(F.struct(*order, id_col)).alias("_w")).select(
        *keys, F.col(f"_w.{id_col}").alias("_winner"))
