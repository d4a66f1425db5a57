"""Accept or reject web addresses by two character language models.

One model is counted from accepted addresses and one from rejected ones. Both are
variable-order Markov models: the chance of a character given up to ``ORDER`` characters
before it, smoothed by the next shorter context in proportion to how many different
characters followed the longer one (Witten-Bell), down to equal chances. An address scores
the difference of its two log-likelihoods per character and is accepted at or above a
threshold that is calibrated on the addresses with known verdicts, so that as large a
share of the accepted as of the rejected lies on its own side.

Known verdicts come from rules for hosts and path prefixes; the rule that fits with the
longest text wins, and only addresses without a rule are left to the models. Everything is
counted by grouping, so only distinct character sequences are joined, never a whole group.

NULL addresses and those without ``://`` have an empty host and path. They are scored like
any other text; an empty text scores by its end alone. Repeated rows are scored once each,
and an empty table gives no rows. If one side has no known address, all others are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolsaflow.llm.tables import stored

#: Characters of context, and the number of characters that are equally likely at first.
ORDER = 4
ALPHABET = 256

START, END = "\u0002", "\u0003"
BINS = 2_000


@dataclass(frozen=True)
class HostRule:
    """``accept`` or not for a host with its subdomains and a path prefix, as ``host/path``."""

    text: str
    accept: bool

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


def host_of(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found, upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """``text`` and ``accept`` of the longest rule that fits, or NULL."""
    out = F.when(F.lit(False), F.struct(F.lit("").alias("text"), F.lit(True).alias("accept")))
    for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = out.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.accept).alias("accept")))
    return out


def _sequences(text: Column) -> Column:
    """Every character with the ``ORDER`` characters before it; the text's end is one too."""
    padded = F.concat(F.lit(START * ORDER), text, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.char_length(text) + 1),
                       lambda at: F.substr(padded, at, F.lit(ORDER + 1)))


def character_scores(counts: DataFrame) -> DataFrame:
    """``seq, gain``: log-likelihood of its last character as accepted less that as rejected.

    ``counts`` has each distinct sequence with how often it occurs in accepted and rejected
    addresses (``accepted``, ``rejected``), zero included. Shorter contexts add these up.
    """
    sides = ("accepted", "rejected")
    shorter = None
    for order in range(ORDER + 1):
        seen = counts.groupBy(F.expr(f"right(seq, {order + 1})").alias("seq")).agg(
            *(F.sum(side).alias(side) for side in sides))
        contexts = seen.groupBy(F.expr(f"left(seq, {order})").alias("context")).agg(
            *(F.sum(side).alias(f"{side}_total") for side in sides),
            *(F.count(F.when(F.col(side) > 0, 1)).alias(f"{side}_kinds") for side in sides))
        rows = seen.withColumn("context", F.expr(f"left(seq, {order})")).join(contexts, "context")
        if shorter is None:
            below = {side: F.lit(1.0 / ALPHABET) for side in sides}
        else:
            rows = rows.withColumn("suffix", F.expr(f"right(seq, {order})")).join(shorter, "suffix")
            below = {side: F.col(f"{side}_below") for side in sides}
        chances = {side: F.when(
            F.col(f"{side}_total") > 0,
            (F.col(side) + F.col(f"{side}_kinds") * below[side])
            / (F.col(f"{side}_total") + F.col(f"{side}_kinds"))).otherwise(below[side]) for side in sides}
        shorter = rows.select(F.col("seq").alias("suffix"),
                              *(chances[side].alias(f"{side}_below") for side in sides))
    return shorter.select(F.col("suffix").alias("seq"),
                          (F.log("accepted_below") - F.log("rejected_below")).alias("gain"))


def threshold(scores: DataFrame) -> float:
    """Where the shares of accepted at or above and of rejected below are largest in sum.

    Between two occupied bins it is their middle, so a clear gap leaves room on both sides.
    ``scores`` has ``score`` and ``accept``; it is counted in at most ``BINS`` bins.
    """
    bins = (scores.groupBy(F.greatest(F.lit(-BINS / 2), F.least(F.lit(BINS / 2), F.floor(
        F.col("score") * 200))).cast("int").alias("bin"))
        .agg(F.count(F.when(F.col("accept"), 1)).alias("good"), F.count(F.when(~F.col("accept"), 1)).alias("bad"))
        .orderBy("bin").collect())
    good, bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not good or not bad:
        return float("-inf")
    best, at, good_below, bad_below, last = 1.0, bins[0].bin, 0, 0, bins[0].bin
    for row in bins:
        won = 1 - good_below / good + bad_below / bad
        if won > best:
            best, at = won, (last + row.bin + 1) / 2
        good_below, bad_below, last = good_below + row.good, bad_below + row.bad, row.bin
    return at / 200


def judge(pages: DataFrame, rules: Sequence[HostRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, score, accept`` for every row; ``rule`` is NULL where none fits."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = stored(
        pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                     url.alias("url"), F.monotonically_increasing_id().alias("row"))
        .withColumn("known", fitting_rule(F.col("host"), F.col("path"), rules)), "web-addresses")
    places = rows.select("row", "known.accept", F.explode(_sequences(F.col("url"))).alias("seq"))
    counts = stored(places.groupBy("seq").agg(
        F.count(F.when(F.col("accept"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accept"), 1)).alias("rejected")), "address-characters")
    gains = stored(character_scores(counts), "address-model")
    scores = places.join(gains, "seq").groupBy("row").agg(F.avg("gain").alias("score"))
    scored = stored(rows.join(scores, "row"), "address-scores")
    limit = threshold(scored.where("known IS NOT NULL").select("score", "known.accept"))
    return scored.select("id", "host", "path", F.col("known.text").alias("rule"), "score",
                         F.coalesce("known.accept", F.col("score") >= F.lit(limit)).alias("accept"))
