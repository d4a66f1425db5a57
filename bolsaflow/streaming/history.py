"""Append landed feed snapshots to the silver history as a stream.

Each micro-batch is appended exactly as a daily load appends: insert-if-absent
by (ticker, day), ids continuing from the stored maximum. The micro-batch's
rows are written as load ``batch-<id>``; a batch replayed after a restart
replaces its own load and sees only the other loads as stored, so it is never
added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from bolsaflow.plans import silver
from bolsaflow.schemas import BRONZE_FUNDAMENTALS, BRONZE_QUOTES, SILVER_FUNDAMENTALS, SILVER_QUOTES
from bolsaflow.sources.loads import append_history

FEEDS = {
    # feed: (landed schema, silver schema, conform function)
    "quotes": (BRONZE_QUOTES, SILVER_QUOTES, silver.conform_quotes),
    "fundamentals": (BRONZE_FUNDAMENTALS, SILVER_FUNDAMENTALS, silver.conform_fundamentals),
}


def landed_schema(feed: str) -> StructType:
    """Landed snapshot files carry the stamp as a UTC midnight timestamp."""
    base = FEEDS[feed][0]
    return StructType([f if f.name != "_extracted_date" else
                       f.__class__(f.name, TimestampType(), True) for f in base.fields])


def stream_feed_history(spark: SparkSession, feed: str, landing: str, history: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start a stream appending snapshot files landing in ``landing`` to the
    silver history at ``history``; ``feed`` is 'quotes' or 'fundamentals'.

    Files should land oldest day first, so that later days get higher ids.
    """
    _, schema, conform = FEEDS[feed]
    reader = spark.readStream.schema(landed_schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch).persist()
        try:
            append_history(spark, history, rows, schema, ["ticker", "extracted_date"],
                           f"batch-{batch_id:010d}", silver.number_by_day)
        finally:
            rows.unpersist()

    writer = source.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()
