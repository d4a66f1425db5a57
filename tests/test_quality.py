from pyspark.sql import functions as F

from bolsaflow.plans import jobs
from bolsaflow.plans.quality import schema_findings, validate_landed
from bolsaflow.schemas import BRONZE_QUOTES


def test_landed_feeds_pass(spark, small):
    rows = jobs.validate_landed_schema(spark, small).collect()
    assert rows and all(r["ok"] for r in rows)


def test_reordered_and_retyped_columns_are_found(spark, small):
    quotes = spark.read.parquet(f"{small}/quote_snapshots.parquet")
    moved = quotes.select("name", "stock", F.col("close").cast("string").alias("close"),
                          *[c for c in quotes.columns if c not in ("name", "stock", "close")])
    found = schema_findings(moved.schema, BRONZE_QUOTES)
    assert "columns out of position" in found and "close is string, not double" in found
    assert not any(r["ok"] for r in validate_landed(moved, BRONZE_QUOTES, "quotes", "stock").collect())


def test_only_the_day_of_a_differing_file_is_found(spark, small, scratch):
    spark.read.parquet(f"{small}/fund_snapshots.parquet").write.parquet(f"{scratch}/fund_snapshots.parquet")
    quotes = spark.read.parquet(f"{small}/quote_snapshots.parquet")
    first, second, third = [r[0] for r in quotes.select("_extracted_date").distinct().sort("_extracted_date").take(3)]
    for day, change in ((first, lambda df: df), (second, lambda df: df.withColumn("close", F.col("close").cast("string"))),
                        (third, lambda df: df.drop("stock"))):
        change(quotes.where(F.col("_extracted_date") == day)).coalesce(1).write.mode("append").parquet(
            f"{scratch}/quote_snapshots.parquet")
    rows = jobs.validate_landed_schema(spark, scratch).where("feed = 'quotes'").sort("day").collect()
    assert [r["schema"] for r in rows] == ["", "close is string, not double", "missing stock"]
    assert [r["ok"] for r in rows] == [True, False, False]
