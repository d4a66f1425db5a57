"""Parse screen pages or quote documents continuously as they land.

Each micro-batch writes, into folders of its own, a record of every fetch it received
(url, snapshot_day, fetched_at, payload id) and the rows parsed from them. The current
snapshot picks, per (url, snapshot_day), the latest recorded fetch and shows its rows. A
later fetch therefore replaces an earlier one whichever micro-batch brought them and even
if it has no rows, and a payload that can't be read fails the snapshot only while no later
fetch has replaced it. A stream with a new checkpoint adds to what earlier ones wrote; payloads
that it reads once more count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from bolsaflow.operators.relational import latest_per_key
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, BRONZE_QUOTES, names
from bolsaflow.sources.html_pages import parse_screen_pages
from bolsaflow.sources.quote_docs import parse_quote_docs
from bolsaflow.streaming.batches import own_folder

FETCHES = StructType([
    StructField("url", StringType()), StructField("snapshot_day", DateType()),
    StructField("fetched_at", TimestampType()), StructField("payload_id", LongType()),
])
KINDS = {
    # kind: (id column, text column, parser, snapshot schema)
    "pages": ("page_id", "html", parse_screen_pages, BRONZE_FUNDAMENTALS),
    "docs": ("doc_id", "body", parse_quote_docs, BRONZE_QUOTES),
}


def payload_schema(kind: str) -> StructType:
    """Schema of landed payload files."""
    id_col, text_col, _, _ = KINDS[kind]
    return StructType([
        StructField(id_col, LongType()), StructField("url", StringType()),
        StructField("snapshot_day", DateType()), StructField("fetched_at", TimestampType()),
        StructField(text_col, StringType()),
    ])


def write_payloads(batch: DataFrame, kind: str, output: str, batch_id: int) -> None:
    """Write a micro-batch's fetches and rows. It overwrites the batch's own folders, so a
    replayed batch changes nothing."""
    id_col, _, parse, _ = KINDS[kind]
    own = own_folder(batch, batch_id)
    batch.select("url", "snapshot_day", "fetched_at", F.col(id_col).alias("payload_id")).write.mode(
        "overwrite").parquet(f"{output}/fetches/{own}")
    rows = parse(batch, latest_only=False, keep_id=True, strict=False).withColumnRenamed(id_col, "payload_id")
    rows.write.mode("overwrite").partitionBy("_extracted_date").parquet(f"{output}/rows/{own}")


def stream_payloads(spark: SparkSession, kind: str, landing: str, output: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a stream parsing payload files landing in ``landing`` into ``output``.

    ``kind`` is 'pages' or 'docs'. Progress is kept in ``checkpoint``; with
    ``available_now`` the query processes what has landed and stops.
    """
    reader = spark.readStream.schema(payload_schema(kind))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_payloads(batch, kind, output, batch_id)

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()


def current_payload_rows(spark: SparkSession, kind: str, output: str) -> DataFrame:
    """The snapshot rows as of now: for every (url, snapshot_day), the rows of
    its latest fetch (ties: larger payload id). Fails if such a fetch can't be read."""
    schema = KINDS[kind][3]
    fetches = spark.read.schema(FETCHES).parquet(output + "/fetches")
    source = ["payload_id", "stream", "batch_id"]
    winners = latest_per_key(fetches.withColumn("source", F.struct(*source)), ["url", "snapshot_day"],
                             ["fetched_at"], "source").select("url", "_winner.*")
    parsed = StructType([StructField("payload_id", LongType()), *schema.fields, StructField("_problem", StringType())])
    rows = spark.read.schema(parsed).parquet(output + "/rows").join(winners, source)
    # The url comes from the winners alone, so the check can't run before the others are gone.
    message = F.concat("_problem", F.lit(": payload "), F.col("payload_id").cast("string"), F.lit(" of "),
                       F.coalesce("url", F.lit("no url")))
    readable = F.when(F.col("_problem").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return rows.where(readable).select(*names(schema))
