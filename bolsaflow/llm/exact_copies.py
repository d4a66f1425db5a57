"""Exact duplicates of texts, with frequent texts taken out before the shuffle.

A Misra-Gries style sketch finds texts that may hold a large share of all rows.
Their exact counts are verified and the few verified winners are broadcast, so
each task resolves or removes those copies on its own. What is left holds no
text with a large share of the rows and is grouped by an ordinary shuffle.

Two texts are equal when they are identical after lower-casing A-Z only; a NULL
text counts as empty. The row with the largest id stays. Where several rows share
that id as well, exactly one of them stays; NULL ids rank below all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolsaflow.llm.tables import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Most digests that are broadcast, and counters that the sketch keeps in each task.
FREQUENT = 1_000
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 in lowercase hex of the text with A-Z lower-cased."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256)


def frequent_copies(digests: DataFrame) -> DataFrame:
    """Verified winner and size of the most frequent digests: at most ``FREQUENT`` rows.

    ``digests`` has ``digest`` and an orderable ``rank``. The sketch only proposes
    candidates; a digest that it misses is still resolved by the ordinary shuffle.
    """
    candidates = (
        digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"))
        .select(F.explode("top.item").alias("digest"))
    )
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def copy_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``."""
    digests = stored(
        docs.select(F.struct(F.col(id_col).alias("id"),
                             F.monotonically_increasing_id().alias("row")).alias("rank"),
                    text_digest(F.col(text_col)).alias("digest")),
        "text-digests")
    frequent = stored(frequent_copies(digests), "frequent-texts")
    heavy = digests.join(F.broadcast(frequent), "digest")
    same_text = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("winner", F.max("rank").over(same_text))
        .withColumn("group_size", F.count("*").over(same_text))
    )
    return heavy.unionByName(rest).select(
        F.col("rank.id").alias("id"), F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("rank.row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without exact copies, all columns kept."""
    names = docs.columns
    keyed = docs.select(F.struct(*names).alias("row"), F.col(id_col).alias("rank"),
                        text_digest(F.col(text_col)).alias("digest"))
    frequent = stored(
        frequent_copies(stored(keyed.select("digest", "rank"), "text-digests"))
        .select("digest", "winner"), "frequent-texts")
    survivors = (
        keyed.join(F.broadcast(frequent), "digest", "left")
        .where("winner IS NULL OR rank <=> winner")
        .withColumn("place", F.row_number().over(
            Window.partitionBy("digest").orderBy(F.desc_nulls_last("rank"))))
    )
    return survivors.where("place = 1").select("row.*")
