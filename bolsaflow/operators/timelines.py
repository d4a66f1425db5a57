"""Values that stay valid until the next ones of their key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_forward(asked: DataFrame, dated: DataFrame, values: Sequence[str]) -> DataFrame:
    """For each distinct (``ticker``, ``day``) of ``asked``, the ``values`` of the ticker's
    latest ``dated`` row on or before that day.

    ``dated`` holds at most one row per ticker and day. Days before a ticker's first row, NULL
    tickers and NULL days give no row. Both sides are merged in day order, so no range of days
    is ever joined, and a ticker has at most two rows per calendar day in its window, however
    many rows ask for it.
    """
    known = dated.select("ticker", "day", F.struct(*values).alias("known"))
    wanted = asked.select("ticker", "day").where("ticker IS NOT NULL AND day IS NOT NULL").distinct()
    so_far = (Window.partitionBy("ticker").orderBy("day", F.col("known").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = known.unionByName(wanted, allowMissingColumns=True).withColumn(
        "latest", F.last("known", ignorenulls=True).over(so_far))
    return merged.where("known IS NULL AND latest IS NOT NULL").select("ticker", "day", "latest.*")
