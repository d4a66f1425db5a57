"""Flatten landed JSON quote-list documents with ``from_json`` on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from bolsaflow.sources.html_pages import latest_fetches, spread_payloads

# The nine keys taken from each stock object; volume is read as its JSON text
# so that whole numbers written as 1234.0 convert exactly.
STOCK = StructType([
    StructField("stock", StringType()), StructField("name", StringType()),
    StructField("close", DoubleType()), StructField("change", DoubleType()),
    StructField("volume", StringType()), StructField("market_cap", DoubleType()),
    StructField("logo", StringType()), StructField("sector", StringType()),
    StructField("type", StringType()),
])
# Bodies are read as the only element of an array, so that text after the JSON is noticed,
# and inside an object, for which Spark reports text that does not fit instead of failing
# while it still reads documents that a later fetch has replaced.
CHECKED = StructType([
    StructField("docs", ArrayType(StructType([StructField("stocks", ArrayType(STOCK))]))),
    StructField("_broken", StringType()),
])


def parse_quote_docs(docs: DataFrame, latest_only: bool = True, keep_id: bool = False,
                     strict: bool = True) -> DataFrame:
    """One typed row per element of each document's top-level ``stocks`` array.

    A missing key or JSON null gives NULL, other keys are ignored, strings are
    kept exactly as decoded. A body that is not JSON or lacks the array fails
    the job, as does a volume that is not a whole number; an empty array gives no rows.
    ``keep_id`` adds the doc_id of each row's document as the first column. If not
    ``strict``, nothing fails: a last column _problem tells what can't be read, on at least
    one row of each such document.
    """
    if latest_only:
        docs = latest_fetches(docs, "doc_id")
    checked = F.from_json(F.concat(F.lit('{"docs":['), "body", F.lit("]}")), CHECKED,
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    parsed = spread_payloads(docs, "doc_id").select("doc_id", "snapshot_day", checked.alias("_checked")).withColumn(
        "_doc", F.when(F.col("_checked._broken").isNull() & (F.size("_checked.docs") == 1),
                       F.get("_checked.docs", F.lit(0))))
    stocks = parsed.select(
        "doc_id", "snapshot_day", F.col("_doc.stocks").isNull().alias("_missing"),
        F.coalesce("_doc.stocks", F.array(F.lit(None).cast(STOCK))).alias("_stocks"))
    flat = stocks.select("doc_id", "snapshot_day", "_missing", F.inline("_stocks"))
    volume = F.col("volume").try_cast("decimal(38,6)")
    whole = F.when(volume == F.floor(volume), volume.cast("long"))
    problem = (F.when(F.col("_missing"), "quote document without a stocks array")
               .when(F.col("volume").isNotNull() & whole.isNull(), F.concat(
                   F.lit("volume is not a whole number: '"), F.col("volume"), F.lit("'"))))
    if strict:
        # Checked on the flattened rows: an earlier check could run before replaced documents are gone.
        message = F.concat(problem, F.lit(": document "), F.col("doc_id").cast("string"))
        flat = flat.where(F.when(problem.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return flat.select(
        *(["doc_id"] if keep_id else []), "stock", "name", "close", "change", whole.alias("volume"),
        "market_cap", "logo", "sector", "type",
        F.col("snapshot_day").cast("date").alias("_extracted_date"),
        *([] if strict else [problem.alias("_problem")]))
