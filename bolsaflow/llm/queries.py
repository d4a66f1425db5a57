"""The operators of this package over whole landed tables, one small result row each.

Every function takes a session and the folder that holds ``documents``, ``labels`` and
``pages`` as Parquet. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolsaflow.llm import (byte_bpe, exact_copies, packing, phrases, pseudonyms, quality_model, quality_rules,
                           simhash, toxicity, url_model)
from bolsaflow.llm.tables import read_table, stored
from bolsaflow.llm.token_counts import token_count

#: Session setting that holds the secret of the pseudonyms; set it to link several runs. Spark
#: hides settings with this word in its logs.
KEY_SETTING = "spark.bolsaflow.pseudonymSecret"

SHINGLE, MAX_BITS = 3, 2
SEQUENCE_TOKENS, END_TOKEN = 2048, 1
TOKEN_LIMIT = 512

HOST_RULES = (url_model.HostRule("net/", False), url_model.HostRule("example.net/en/", True),
              url_model.HostRule("example.com/de/", False), url_model.HostRule("org/fr/", True))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the session, or a new random one that nobody can use to reverse the result."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def exact_copy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    rows = exact_copies.copy_ledger(read_table(spark, folder, "documents"))
    return rows.withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by small differences."""
    rows = simhash.near_copy_ledger(read_table(spark, folder, "documents"), SHINGLE, MAX_BITS)
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                       "component_id")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents"), pseudonym_key(spark))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to accept by their address."""
    rows = url_model.judge(read_table(spark, folder, "pages"), HOST_RULES)
    return rows.select(F.col("id").alias("page_id"), "host", "path", "rule",
                       F.when(F.col("accept"), "allow").otherwise("block").alias("verdict"), "score")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learned from labelled ones."""
    rows = stored(quality_model.described(read_table(spark, folder, "documents"))
                  .withColumn("held_out", held_out(F.col("id"), 3, 1)), "document-statistics")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    model = quality_model.fit(rows.where("NOT held_out").join(labels.where("good IS NOT NULL"), "id"))
    return quality_model.score(rows, model).select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_TOKEN,
                        SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled ones."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    texts, toxic = toxicity.training_sample(docs, labels, "doc_id")
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), toxicity.fit(texts, toxic)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks, decoded=True)
    return rows.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether the quality rules keep it."""
    rows = quality_rules.ledger(read_table(spark, folder, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected("base").alias("base_failed"), (~quality_rules.rejected()).alias("kept"), "failures")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of all documents, and which exceed a model's limit."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of up to four words that belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))
