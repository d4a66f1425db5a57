"""Where a micro-batch keeps its output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stream_id(batch: DataFrame) -> str:
    """The identity of the stream that a micro-batch belongs to. It lives in the stream's
    checkpoint: restarts keep it, and a new checkpoint, which counts batches from 0 again, has
    another one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def own_folder(batch: DataFrame, batch_id: int) -> str:
    """The folder that only this micro-batch writes, and writes again when it is replayed."""
    return f"stream={stream_id(batch)}/batch_id={batch_id:010d}"
