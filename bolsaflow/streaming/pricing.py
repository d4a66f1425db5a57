"""Price trades continuously as sheet rows land, against a fixed indicator fact.

Each micro-batch is priced exactly as the trade fact prices trades (date key,
indicator row of the same ticker and date key, type key, signed quantity and
value). Ids continue from the largest id stored by other micro-batches, and
each micro-batch writes only its own folder, so restarts never lose or repeat
a trade. A stream with a new checkpoint adds to what earlier ones wrote. It prices all that lies
in its landing folder, so give it a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bolsaflow.operators.ids import high_water_mark
from bolsaflow.plans import gold
from bolsaflow.schemas import FACT_NEGOCIACOES, SHEET_TRADES, names
from bolsaflow.sources.storage import read_or_none
from bolsaflow.streaming.batches import own_folder, stream_id


def priced_trade_rows(trades: DataFrame, indicators: DataFrame, calendar: DataFrame,
                      dim_tipo_rows: DataFrame, start: int = 0) -> DataFrame:
    """Trade fact rows for a set of landed trade rows, ids from ``start`` + 1."""
    return gold.trade_fact(trades, indicators, calendar, dim_tipo_rows, start)


def stream_trade_pricing(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         indicators: DataFrame, calendar: DataFrame, dim_tipo_rows: DataFrame,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start a stream pricing trade rows landing in ``landing`` into ``output``
    (one folder per micro-batch)."""
    reader = spark.readStream.schema(SHEET_TRADES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing)

    def price_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_or_none(spark, output)
        start = 0
        if stored is not None:
            start = high_water_mark(stored.where(
                (F.col("stream") != stream_id(batch)) | (F.col("batch_id") != batch_id)))
        rows = priced_trade_rows(batch, indicators, calendar, dim_tipo_rows, start)
        rows.write.option("compression", "zstd").mode("overwrite").parquet(f"{output}/{own_folder(batch, batch_id)}")

    writer = source.writeStream.foreachBatch(price_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()


def read_priced(spark: SparkSession, output: str) -> DataFrame:
    """All trades priced so far, in the trade fact's columns."""
    return spark.read.parquet(output).select(*names(FACT_NEGOCIACOES))
