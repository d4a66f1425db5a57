"""History tables that grow by loads, and the ledger of what was loaded.

A load is one landed day of one source. Rows are written to a folder ``load=<run>`` of the
history; then one ledger row per load, in the folder ``<history>_loads``, makes them count.
Rows without a ledger row belong to a write that stopped half-way: they are never read, and
the next run takes their place. The ledger tells by a digest whether a day was loaded before,
and the last id from it is where new ids go on, so an append reads no stored ids.

Histories are small in loads (one per day and source), so the ledger is read whole. One run at
a time may write to a history.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from bolsaflow.operators.relational import new_rows
from bolsaflow.sources.storage import empty, read_or_none

LEDGER = (StructType().add("source", StringType()).add("day", DateType()).add("digest", StringType())
          .add("landed", LongType()).add("added", LongType()).add("first_id", LongType()).add("last_id", LongType())
          .add("load", StringType()).add("replaces", BooleanType()))

#: Place of a row's source among those loaded together; earlier sources get lower ids on a day.
TURN = "_turn"

Number = Callable[[DataFrame, int], DataFrame]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per load of the history at ``path``."""
    stored = read_or_none(spark, f"{path}_loads")
    return empty(spark, LEDGER) if stored is None else stored.select(*LEDGER.names)


def read_loaded(spark: SparkSession, path: str, day_col: str = "extracted_date",
                ledger: Iterable[Row] | None = None) -> DataFrame | None:
    """The history's rows that count, as stored, or None when nothing was loaded yet."""
    ledger = read_ledger(spark, path).collect() if ledger is None else list(ledger)
    stored = read_or_none(spark, path) if ledger else None
    if stored is None:
        return None
    rows = stored.where(F.col("load").isin(sorted({entry.load for entry in ledger})))
    restated: dict[dt.date, str] = {}
    for entry in ledger:
        if entry.replaces:
            restated[entry.day] = max(entry.load, restated.get(entry.day, ""))
    for day, load in restated.items():
        rows = rows.where(~((F.col(day_col) == F.lit(day)) & (F.col("load") < load)))
    return rows


def read_history(spark: SparkSession, path: str, schema: StructType, day_col: str = "extracted_date") -> DataFrame:
    """All rows of a history table, in ``schema`` column order."""
    stored = read_loaded(spark, path, day_col)
    return empty(spark, schema) if stored is None else _typed(stored, schema)


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in schema.fields])


def fingerprint(df: DataFrame) -> str:
    """An order-independent digest of the rows of ``df``."""
    found = df.agg(*_digest(df.columns)).first()
    return _digest_text(found)


def content_digest(df: DataFrame) -> str:
    """As ``fingerprint``, but it also tells in which column a value stands when others are NULL."""
    return fingerprint(df.select("*", *[F.col(c).isNull().alias(f"_{i}_null") for i, c in enumerate(df.columns)]))


def _digest(columns: Sequence[str]):
    """Row count and sum of row hashes, which combine before a shuffle."""
    return (F.count(F.lit(1)).alias("landed"),
            F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def _digest_text(found: Row) -> str:
    return f"{found.landed}-{int(found.hashes or 0) % (1 << 64):016x}"


def append_loads(spark: SparkSession, path: str, batches: Mapping[str, DataFrame], schema: StructType,
                 keys: Sequence[str], number: Number, day_col: str = "extracted_date",
                 refuse_changed: bool = False) -> DataFrame:
    """Append the days of ``batches`` (source name to rows) that were not loaded yet.

    Insert-if-absent: a row is added unless an earlier load, or an earlier source of this call,
    has its ``keys``; a NULL key never matches and repeats within a load all stay. Stored rows
    never change. Ids go on from the last one through ``number(frame, start)``. A day that its
    source gave before with the same rows is left as it is; with other rows it is one more
    load or, with ``refuse_changed``, an error. Returns the rows that these batches added, now or before.
    """
    columns = [name for name in schema.names if name != "id"]
    turns = list(batches)
    rows = reduce(DataFrame.unionByName, [
        batch.select(*columns).withColumn(TURN, F.lit(turn)) for turn, batch in enumerate(batches.values())])
    ledger = read_ledger(spark, path).collect()
    known = {(entry.source, entry.day, entry.digest) for entry in ledger}
    landed = {(turns[found[TURN]], found[day_col], _digest_text(found)): found.landed
              for found in rows.groupBy(TURN, day_col).agg(*_digest(columns)).collect()}
    new = sorted(landed.keys() - known)
    changed = {(source, day) for source, day, _ in new} & {(source, day) for source, day, _ in known}
    if refuse_changed and changed:
        raise ValueError("days landed again with other rows: " + ", ".join(f"{source} {day}" for source, day in sorted(changed)))
    if new:
        if len(new) < len(landed):
            is_new = [(F.col(TURN) == turn) & F.col(day_col).isin([day for name, day, _ in new if name == source])
                      for turn, source in enumerate(turns)]
            rows = rows.where(reduce(lambda a, b: a | b, is_new))
        stored = read_loaded(spark, path, day_col, ledger)
        taken = None if stored is None else stored.where(F.col(day_col).isin(sorted({day for _, day, _ in new}))).select(*keys)
        fresh = []
        for turn in range(len(turns)):
            batch = rows.where(F.col(TURN) == turn) if len(turns) > 1 else rows
            fresh.append(batch if taken is None else new_rows(batch, taken, keys))
            taken = batch.select(*keys) if taken is None else taken.unionByName(batch.select(*keys))
        start = max((entry.last_id or 0 for entry in ledger), default=0)
        numbered = number(reduce(DataFrame.unionByName, fresh), start)
        source_of = F.element_at(F.array(*map(F.lit, turns)), F.col(TURN) + 1)
        _commit(spark, path, numbered.withColumn("source", source_of), schema, ledger,
                {key: landed[key] for key in new}, day_col)
        ledger = read_ledger(spark, path).collect()
    ours = [entry for entry in ledger if (entry.source, entry.day, entry.digest) in landed]
    written = read_loaded(spark, path, day_col, ours)
    if written is None:
        return empty(spark, schema)
    return _typed(written.where(F.col("source").isin(turns) & F.col(day_col).isin(sorted({entry.day for entry in ours}))), schema)


def append_history(spark: SparkSession, path: str, batch: DataFrame, schema: StructType, keys: Sequence[str],
                   source: str, number: Number, day_col: str = "extracted_date") -> DataFrame:
    """``append_loads`` for the rows of one source."""
    return append_loads(spark, path, {source: batch}, schema, keys, number, day_col)


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, replaced: DataFrame, schema: StructType,
                 source: str, number: Number, key: str = "ticker", day_col: str = "extracted_date") -> None:
    """Put ``rows`` in place of the stored rows whose day and key are in ``replaced`` (NULL equal to NULL).

    All other rows keep their values and ids. The days concerned are written whole, and one
    ledger row each makes the new version count instead of the earlier loads of the day.
    """
    ledger = read_ledger(spark, path).collect()
    days = sorted(day for day, in replaced.select(day_col).distinct().collect())
    if not days:
        return
    wanted = replaced.select(F.col(day_col).alias("_day"), F.col(key).alias("_key")).distinct()
    same = (F.col(day_col) == F.col("_day")) & F.col(key).eqNullSafe(F.col("_key"))
    fresh = rows.select(*[name for name in schema.names if name != "id"]).join(wanted, same, "left_semi")
    digests = fresh.groupBy(day_col).agg(*_digest(fresh.columns)).collect()
    landed = {(source, day, "0-" + "0" * 16): 0 for day in days} | {
        (source, found[day_col], _digest_text(found)): found.landed for found in digests}
    empty_days = set(days) - {found[day_col] for found in digests}
    landed = {load: count for load, count in landed.items() if count or load[1] in empty_days}
    if landed.keys() <= {(entry.source, entry.day, entry.digest) for entry in ledger}:
        return
    numbered = number(fresh, max((entry.last_id or 0 for entry in ledger), default=0)).withColumn("source", F.lit(source))
    stored = read_loaded(spark, path, day_col, ledger)
    kept = stored.where(F.col(day_col).isin(days)).join(wanted, same, "left_anti") if stored is not None else numbered.limit(0)
    columns = [*schema.names, "source"]
    _commit(spark, path, kept.select(*columns).unionByName(numbered.select(*columns)), schema, ledger, landed, day_col, replaces=True)


def _commit(spark: SparkSession, path: str, rows: DataFrame, schema: StructType, ledger: Sequence[Row],
            landed: Mapping[tuple[str, dt.date, str], int], day_col: str, replaces: bool = False) -> None:
    """Write the rows of a run, then the ledger rows that make them count."""
    runs = len({entry.load for entry in ledger})
    load = f"run-{runs + 1:08d}-{hashlib.sha256(repr(sorted(landed)).encode()).hexdigest()[:12]}"
    columns = [*schema.names, "source"]
    rows.select(*columns).write.mode("overwrite").partitionBy(day_col).parquet(f"{path}/load={load}")
    written = spark.read.schema(StructType([*schema.fields, StructField("source", StringType())])).parquet(f"{path}/load={load}")
    added = {(found.source, found[day_col]): found for found in written.groupBy("source", day_col).agg(
        F.count(F.lit(1)).alias("added"), F.min("id").alias("first"), F.max("id").alias("last")).collect()}
    entries = []
    for (source, day, digest), count in sorted(landed.items()):
        found = added.get((source, day))
        entries.append((source, day, digest, count, *((found.added, found.first, found.last) if found else (0, None, None)),
                        load, replaces))
    spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{path}_loads/run={load}")
