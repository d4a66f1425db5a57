"""Landed trades stored in buckets of users.

A new batch of sheets replaces the trades of every listed user whole. Only the
buckets whose rows differ afterwards are written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolsaflow.plans.daily import merge_user_trades
from bolsaflow.sources.storage import empty


def _digests(trades: DataFrame, prefix: str) -> DataFrame:
    """Rows and an order-independent digest of each bucket."""
    digest = F.sum(F.xxhash64(*trades.columns).cast("decimal(38,0)"))
    return trades.groupBy("bucket").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), digest.alias(f"{prefix}_digest"))


@dataclass(frozen=True)
class TradeStore:
    """The stored trades at ``path``; ``buckets`` stays the same for all calls."""

    spark: SparkSession
    path: str
    buckets: int

    def _bucketed(self, trades: DataFrame) -> DataFrame:
        return trades.withColumn("bucket", F.pmod(F.xxhash64("usuario_id"), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame) -> None:
        (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.path))

    def create(self, trades: DataFrame) -> None:
        self._write(self._bucketed(trades))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def replace(self, batch: DataFrame, users: DataFrame) -> list[int]:
        """Merge a batch of sheets into the store; the buckets that were written."""
        stored = self.read()
        merged = merge_user_trades(stored, self._bucketed(batch), users)
        differs = ~(F.col("old_rows").eqNullSafe(F.col("new_rows"))
                    & F.col("old_digest").eqNullSafe(F.col("new_digest")))
        changed = {r["bucket"]: r["new_rows"] for r in
                   _digests(stored, "old").join(_digests(merged, "new"), "bucket", "full").where(differs).collect()}
        if changed:
            self._write(merged.where(F.col("bucket").isin(list(changed))))
        for bucket, rows in changed.items():
            if rows is None:  # all its sheets were emptied
                empty(self.spark, stored.drop("bucket").schema).write.mode("overwrite").parquet(
                    f"{self.path}/bucket={bucket}")
        return sorted(changed)
