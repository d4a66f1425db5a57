"""From raw documents to packed training sequences, in stages that hand on Parquet files.

Every stage takes a session, the documents that the stage before it kept, and the folder of
landed tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolsaflow.llm import exact_copies, packing, pseudonyms, quality_rules, simhash
from bolsaflow.llm.queries import (END_TOKEN, MAX_BITS, SEQUENCE_TOKENS, SHINGLE, pseudonym_key,
                                   tokenizer_file)
from bolsaflow.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, SHINGLE, MAX_BITS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_TOKEN, SEQUENCE_TOKENS
                        ).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the landed documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
