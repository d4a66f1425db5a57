"""Shared helpers: reading a landed table and cutting a plan at a written one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsaflow.session import job_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared job folder and read back.

    Later plans start from the files, so a lost executor never repeats the work
    behind them and every reader sees the same rows.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
