"""Gap-free row ids without funnelling the rows through one task.

A global ``row_number()`` window runs in a single partition. Two distributed
ways are offered instead:

* ``number_in_blocks``: the caller cuts the order into contiguous blocks of
  bounded size (for trades: a user and a range of sheet positions). Block row
  counts are pre-aggregated map-side, a running sum over the block table gives
  each block its offset (itself distributed when the table is large), and
  ``row_number`` runs within each block.
* ``number_sorted``: a global sort (range-partitioned, so even a dominant key
  prefix is split when the full key is unique), materialised with a reliable
  checkpoint so partition contents are fixed, then per-partition offsets.

Both give the same ids on every evaluation for the same data, which keeps
retried tasks consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolsaflow.session import state_root

# Upper bound of rows per block in ``number_in_blocks``.
BLOCK_ROWS = 1 << 16


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_in_blocks(df: DataFrame, block_cols: Sequence[str], order_cols: Sequence[Column | str],
                     start: int = 0, id_col: str = "id",
                     extend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``id_col`` = start+1, start+2, ... in ascending (block_cols, order_cols).

    ``block_cols`` must be non-NULL and ascending in the wanted order, each
    block holding a bounded number of rows; ``order_cols`` should make the order
    total within a block (rows equal in all of them are interchangeable).
    ``extend`` may add columns to the table of blocks, one row each; every row gets those of
    its block, without a lookup of its own.
    """
    blocks = list(block_cols)
    counts = df.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_block_rows"))
    offsets = running_offsets(counts, blocks, "_block_rows", "_block_offset")
    known = offsets.columns
    if extend is not None:
        offsets = extend(offsets)
    # Ranked first, the rows are sorted once: the join finds them in the order of their blocks.
    within = Window.partitionBy(*blocks).orderBy(*_cols(order_cols))
    numbered = df.withColumn("_rank", F.row_number().over(within)).join(offsets, blocks).withColumn(
        id_col, (F.lit(start).cast("long") + F.col("_block_offset") + F.col("_rank")).cast("long"))
    return numbered.select(id_col, *[c for c in df.columns if c != id_col],
                           *[c for c in offsets.columns if c not in known])


def running_offsets(counts: DataFrame, order: Sequence[str], size_col: str,
                    offset_col: str) -> DataFrame:
    """``order`` columns and ``offset_col``: the sum of ``size_col`` over all
    earlier rows of ``counts`` in ``order``.

    The table is range-partitioned and summed per partition; the partition totals,
    one row per partition, give each partition its start.
    """
    before = Window.unboundedPreceding, Window.currentRow
    state_root(counts.sparkSession)  # makes sure a checkpoint folder is set
    ordered = counts.orderBy(*order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    totals = ordered.groupBy("_part").agg(F.sum(size_col).alias("_part_rows"))
    by_part = Window.orderBy("_part").rowsBetween(*before)
    starts = totals.select("_part", (F.sum("_part_rows").over(by_part) - F.col("_part_rows")).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(*before)
    return ordered.join(F.broadcast(starts), "_part").select(
        *order, (F.col("_start") + F.sum(size_col).over(within) - F.col(size_col)).alias(offset_col))


def number_sorted(df: DataFrame, order_cols: Sequence[Column | str], start: int = 0,
                  id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start+1, ... in the global order of ``order_cols``.

    The order should be total; ties get consecutive ids in an arbitrary order.
    """
    state_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ordered = df.orderBy(*_cols(order_cols)).checkpoint(eager=True)
    part = F.spark_partition_id().cast("long")
    tagged = ordered.select(
        "*", part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("_pos"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows"))
        .select("_part", (F.sum("_part_rows").over(running) - F.col("_part_rows")).alias("_part_offset"))
    )
    # One row per partition of the sort: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start).cast("long") + F.col("_part_offset") + F.col("_pos") + 1).cast("long"))
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def high_water_mark(df: DataFrame, col: str = "id", default: int = 0) -> int:
    """The largest value of ``col``, or ``default`` for an empty table."""
    value = df.agg(F.max(col)).first()[0]
    return default if value is None else int(value)
