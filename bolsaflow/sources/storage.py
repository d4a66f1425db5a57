"""Reading the landed tables and writing the layers as Parquet folders.

* Snapshots are partitioned by day; a rerun replaces only the days it lands
  (dynamic partition overwrite).
* Whole tables are written beside the live ones and take their place after all key checks.
* History tables grow by loads, see ``bolsaflow.sources.loads``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bolsaflow.functions.dates import day_filter
from bolsaflow.operators.keys import require_keys, require_primary_keys

# Landed input tables, one Parquet file or folder each below an input folder.
LANDED_TABLES = ("fund_snapshots", "quote_snapshots", "screen_pages", "quote_docs",
                 "sheet_users", "sheet_trades")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landed_by_schema(spark: SparkSession, folder: str, name: str) -> list[DataFrame]:
    """One landed table as a frame for each schema that its files have.

    Spark reads a folder by the schema of one file. Here every file's own footer is
    read, by Spark, so that remote files work too; only the schemas come back.
    """
    files = [unquote(path) for path in read_landed(spark, folder, name).inputFiles()]
    with ThreadPool(16) as pool:
        schemas = pool.map(lambda path: spark.read.parquet(path).schema, files)
    alike: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(files, schemas):
        alike.setdefault(schema.json(), (schema, []))[1].append(path)
    return [spark.read.schema(schema).parquet(*paths) for schema, paths in alike.values()]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows of ``schema``, for which Spark starts no task."""
    return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields])


# ---------------------------------------------------------------- snapshots

def write_snapshot(df: DataFrame, path: str, day_col: str = "_extracted_date",
                   landed: DataFrame | None = None) -> None:
    """Land snapshot rows partitioned by day; only the days present are replaced.

    ``landed`` has the ``snapshot_day`` of every payload that was fetched. A day
    whose payloads gave no rows is replaced by an empty one, so an empty fetch
    also takes the place of what was landed before.

    The rebalance hint lets adaptive execution spread the rows over tasks by
    day, splitting a large day and merging small ones, so files stay sized.
    The days that have rows are noted while they are written, so payloads are parsed once.
    """
    noted = Observation()
    if landed is not None:
        df = df.observe(noted, F.array_join(F.collect_set(F.col(day_col).cast("string")), ",").alias("days"))
    (df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))
    if landed is None:
        return
    written = (noted.get.get("days") or "").split(",")
    days = landed.select(F.col("snapshot_day").cast("date").alias(day_col)).distinct()
    for (day,) in days.where(~F.col(day_col).cast("string").isin(written)).collect():
        empty(df.sparkSession, df.drop(day_col).schema).write.mode("overwrite").parquet(
            f"{path}/{day_col}={day.isoformat()}")


def read_snapshot_day(source: DataFrame, day: dt.date, day_col: str = "_extracted_date") -> DataFrame:
    """The rows of one run day, with ``day_col`` as a date. Asking for a day
    that was never landed fails instead of returning no rows."""
    rows = source.where(day_filter(source, day_col, day))
    if rows.limit(1).count() == 0:
        raise ValueError(f"no snapshot was landed for {day.isoformat()}")
    return rows.withColumn(day_col, F.lit(day))


# ---------------------------------------------------------------- published tables

#: Builds a table from those written before it in the same call, by name.
Derived = Callable[[Mapping[str, DataFrame]], DataFrame]


def _file_system(spark: SparkSession, path: str):
    """The path as Spark's file layer knows it, and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails if it can't be."""
    new, files = _file_system(spark, target)
    files.mkdirs(new.getParent())
    if not files.rename(_file_system(spark, source)[0], new):
        raise OSError(f"could not move {source} to {target}")


def publish_tables(tables: Mapping[str, tuple[DataFrame | Derived, Sequence[str], Sequence[Sequence[str]]]],
                   root: str, partition_by: Mapping[str, str] | None = None,
                   sources: Mapping[str, str] | None = None) -> DataFrame:
    """Put each table whole at ``<root>/<name>`` after every key check passed.

    ``tables`` maps a name to (frame, primary key, unique keys). A function in place of the
    frame gets the tables before it as they were written, so they are not built again. All
    tables are first written beside the live ones, to ``<root>_staged``, and their keys are checked there, so a frame is computed once and a failed check or a stop leaves every live table as
    it was. Then folders are renamed. The versions that were replaced stay in
    ``<root>_earlier`` until someone removes them. ``sources`` may give a digest of what a table
    was made from, which ``made_from`` finds again. Returns table_name and rows for each table.
    """
    spark = next(df for df, _, _ in tables.values() if not callable(df)).sparkSession
    run = uuid.uuid4().hex[:12]
    staged = f"{root}_staged/{run}"
    try:
        written = {}
        for name, (table, _, _) in tables.items():
            df = table(written) if callable(table) else table
            writer = df.write.option("compression", "zstd")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(f"{staged}/{name}")
            written[name] = spark.read.schema(df.schema).parquet(f"{staged}/{name}")
        require_primary_keys({name: (written[name], primary) for name, (_, primary, _) in tables.items()})
        for name, (_, _, unique) in tables.items():
            if unique:
                require_keys(written[name], name, (), unique)
        for name, digest in (sources or {}).items():
            _note_source(spark, f"{staged}/{name}", digest)
    except Exception:
        path, files = _file_system(spark, staged)
        files.delete(path, True)
        raise
    for name in tables:
        live, files = _file_system(spark, f"{root}/{name}")
        if files.exists(live):
            _move(spark, f"{root}/{name}", f"{root}_earlier/{run}/{name}")
        _move(spark, f"{staged}/{name}", f"{root}/{name}")
    counts = [spark.read.schema(df.schema).parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_table(df: DataFrame, path: str, name: str, primary: Sequence[str] = (),
                  unique: Sequence[Sequence[str]] = (), source: str | None = None) -> DataFrame:
    """Publish one table at ``path`` as ``publish_tables`` does and return it."""
    root, _, folder = path.rstrip("/").rpartition("/")
    publish_tables({folder: (df, primary, unique)}, root, sources=None if source is None else {folder: source})
    return df.sparkSession.read.parquet(path)


def _note_source(spark: SparkSession, path: str, digest: str) -> None:
    """Keep a digest in a table's folder, in a file that Spark's readers pass over."""
    note, files = _file_system(spark, f"{path}/_made_from")
    out = files.create(note)
    try:
        out.writeUTF(digest)
    finally:
        out.close()


def made_from(spark: SparkSession, path: str) -> str | None:
    """The digest of what the table at ``path`` was made from, or None when none was noted."""
    note, files = _file_system(spark, f"{path}/_made_from")
    if not files.exists(note):
        return None
    noted = files.open(note)
    try:
        return noted.readUTF()
    finally:
        noted.close()


def publish_once(spark: SparkSession, path: str, source: str | None, build: Callable[[], DataFrame], name: str,
                 primary: Sequence[str] = (), unique: Sequence[Sequence[str]] = ()) -> None:
    """Publish the table that ``build`` gives, unless the one at ``path`` was made from the same ``source``.

    The digest comes into place together with the finished table, so a write that stopped
    half-way is never taken for a finished one. Without a ``source`` the table is always built.
    """
    if source is None or made_from(spark, path) != source:
        publish_table(build(), path, name, primary, unique, source)
