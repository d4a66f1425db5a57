"""Quality rules kept as a bitmask ledger.

Every rule is measured once per document. A ledger row stores the measurements and
one bit per failed rule. A policy is a set of rules whose failures reject a document,
so changing the policy, or asking what one rule costs, reads the ledger and never the
texts again.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A NULL text has no words, so it fails ``few_words``. Rows
are judged one by one: repeated rows get equal results, NULL ids are kept, and no rows
give an empty ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Words in a window whose second occurrence in a text marks them as repeated.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule and the condition on the measurements under which a document fails it."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "2 * n_capitals > word_chars"),
    Rule("echoed_words", "10 * n_echoes > 3 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)

#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines",
            "n_echoes", "n_repeat_words")


def mask(names: Sequence[str]) -> int:
    """The bits of the named rules."""
    order = [rule.name for rule in RULES]
    return sum(1 << order.index(name) for name in names)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the measurements of each document.

    Word windows are compared by 64-bit hashes. Most texts repeat no window, which a
    pass over a hash set shows; only the others sort theirs to bring equal ones together.
    Each step is a column of its own because a lambda reads the column of the step before.
    The measurements leave as a generated row: the optimizer moves a reader's filter no further
    down, where it would repeat every step inside the next one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"),
        F.filter(F.split(text, BLANKS), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))
    counted = split.select(
        "id", "n_symbols", "n_capitals",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windowed = counted.select(
        "*", F.size("hashes").alias("n_words"),
        F.size(F.filter("hashes", lambda h, at: h == F.get("hashes", at - 1))).alias("n_echoes"),
        F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
            lambda at: F.xxhash64(F.slice("hashes", at, WINDOW)))).alias("windows"))
    ordered = windowed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))))
    found = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: F.coalesce(
            (x["h"] == F.get("ordered", i - 1)["h"]) | (x["h"] == F.get("ordered", i + 1)["h"]),
            x["h"] == F.get("ordered", i - 1)["h"], x["h"] == F.get("ordered", i + 1)["h"])),
        lambda x: x["at"])))
    covered = F.aggregate(
        "places", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda acc, at: F.struct(
            at.alias("last"),
            (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")),
        lambda acc: acc["total"])
    measured = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    return measured.select("id", F.inline(F.array(F.struct(*(
        F.col(name).cast("long").alias(name) for name in MEASURES)))))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements with ``failures``, one bit per rule in the order of ``RULES``."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0))
            for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def rejected(policy: str = "v1"):
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy rejects, and what would stay without that rule.

    Ledger rows are first counted per failure mask, at most one per set of rules.
    """
    masks = (rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("m"))
             .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit"))
        for name in POLICIES[policy])))
    return (masks.select("m", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("m").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
        .alias("rejects"),
        F.sum(F.when(F.col("m") == F.col("r.bit"), F.col("n")).otherwise(0))
        .alias("only_this_rule")))


def keep_good(docs: DataFrame, text_col: str = "text", policy: str = "v1") -> DataFrame:
    """``docs`` without the documents that the policy rejects, all columns kept."""
    names = docs.columns
    whole = docs.select(F.struct(*names).alias("row"), F.col(text_col).alias("text"))
    return ledger(whole, "row", "text").where(~rejected(policy)).select("id.*")
