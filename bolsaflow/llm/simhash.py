"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A text, with A-Z lower-cased, gives one XXH64 hash (seed 42) per shingle of words; a
fingerprint bit is set if it is set in over half of the hashes. Texts shorter than a
shingle give one hash and texts without words give the fingerprint zero.

Fingerprints that differ in at most ``max_bits`` bits are found by walking a binary trie
with itself: a pair of nodes is followed down both children, bits that differ are added
up, and a pair whose sum exceeds the budget is dropped with everything below it. To share
the walk among tasks, each fingerprint enters the trie once per rotation by 1/(max_bits+1)
of its length: two fingerprints within the budget agree in the whole leading block of at
least one rotation, so they meet below the same node there. Nodes that hold very many
fingerprints are walked as several pairs of their descendants.

Equal fingerprints are one entry of the trie, and each task reports its links as stars
around the smallest member, so a large group of near copies never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolsaflow.llm.components import components
from bolsaflow.llm.tables import stored

BITS = 64
SEED = 42

#: Fingerprints below one trie node from which its walk is dealt to several tasks.
NODE_SIZE = 50_000

#: Node pairs, and shingle hashes, that one numpy step handles at most.
STEP = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of one text."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1:].tolist() or [len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), STEP >> 4):
        part = hashes[at:at + (STEP >> 4)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprints as signed 64-bit numbers."""
    @F.pandas_udf("long")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))
    return signed(text)


def smallest_linked(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``labels`` after joining the classes of ``a[i]`` and ``b[i]``; a label is a class's
    smallest member."""
    while True:
        one, two = labels[a], labels[b]
        low, high = np.minimum(one, two), np.maximum(one, two)
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_links(shards: np.ndarray, values: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each fingerprint, the place of the smallest one linked to it within its shard.

    ``values`` are sorted within each shard, shards are contiguous, and the values of a
    shard share their first ``depth`` bits. A node is a range of places.
    """
    count = len(values)
    labels = np.arange(count)
    edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True])
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    low, high = low[many], high[many]
    stack = [(depth, low, high, low, high, np.zeros(len(low), np.int8))]
    while stack:
        depth, al, ah, bl, bh, spent = stack.pop()
        if len(al) > STEP:
            half = len(al) // 2
            stack += [(depth, *(x[part] for x in (al, ah, bl, bh, spent)))
                      for part in (slice(half), slice(half, None))]
            continue
        ends = (ah - al == 1) & (bh - bl == 1)
        if ends.any():
            a, b = al[ends], bl[ends]
            near = (np.bitwise_count(values[a] ^ values[b]) <= budget) & (a != b)
            labels = smallest_linked(a[near], b[near], labels)
            al, ah, bl, bh, spent = (x[~ends] for x in (al, ah, bl, bh, spent))
        if not len(al):
            continue
        am, bm = (_middle(values, lo, hi, depth) for lo, hi in ((al, ah), (bl, bh)))
        same = al == bl
        pairs = [(al, am, bl, bm, spent), (am, ah, bm, bh, spent), (al, am, bm, bh, spent + 1)]
        other = ~same
        pairs.append((am[other], ah[other], bl[other], bm[other], spent[other] + 1))
        al, ah, bl, bh, spent = (np.concatenate(x) for x in zip(*pairs))
        go = (ah > al) & (bh > bl) & (spent <= budget) & ~((al == bl) & (ah - al == 1))
        if go.any():
            stack.append((depth + 1, *(x[go] for x in (al, ah, bl, bh, spent))))
    return labels


def _middle(values: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
    """Where the values with a set bit at ``depth`` begin in each range, by bisection."""
    bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_one = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        high = np.where(open_ & is_one, middle, high)
        low = np.where(open_ & ~is_one, middle + 1, low)
    return low


def rotated(value: Column, by: int) -> Column:
    return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


def fingerprint_links(fingerprints: DataFrame, budget: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Star links ``a, b`` that join distinct fingerprints within ``budget`` differing bits."""
    depth = BITS // (budget + 1)
    placed = fingerprints.select(F.explode(F.array(*(
        F.struct(F.lit(turn * depth).alias("turn"), rotated(F.col("fp"), turn * depth).alias("value"))
        for turn in range(budget + 1)))).alias("p")).select(
            "p.*", F.shiftrightunsigned("p.value", BITS - depth).alias("node"))
    crowded = (placed.groupBy("turn", "node").count().where(F.col("count") > node_size)
               .select("turn", "node", F.least(F.lit(16), F.ceil(F.log2(
                   F.col("count") / node_size)) + 1).cast("int").alias("levels")))
    levels = F.coalesce("levels", F.lit(0))
    below = F.expr(f"CAST(shiftrightunsigned(shiftleft(value, {depth}), 48) AS INT)")
    own = F.expr("shiftright(below, 16 - levels)")
    partners = F.filter(F.sequence(F.lit(0), F.expr("shiftleft(1, levels) - 1")),
                        lambda flip: F.bit_count(flip) <= budget)
    dealt = (
        placed.join(crowded, ["turn", "node"], "left").withColumn("levels", levels)
        .withColumn("below", below).withColumn("own", own)
        .withColumn("flip", F.explode(partners))
        .select("turn", "value", F.xxhash64(
            "turn", "node", F.least("own", F.expr("own ^ flip")), F.greatest("own", F.expr("own ^ flip"))
        ).alias("shard")))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            cut = int(np.searchsorted(rows["shard"].to_numpy(), rows["shard"].iloc[-1]))
            rest = rows.iloc[cut:]
            yield linked(rows.iloc[:cut])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})
        values = rows["value"].to_numpy(np.int64).view(np.uint64)
        shards, turns = rows["shard"].to_numpy(), rows["turn"].to_numpy(np.uint64)
        order = np.lexsort((values, shards))
        values, shards, turns = values[order], shards[order], turns[order]
        labels = trie_links(shards, values, depth, budget)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        back = (np.uint64(BITS) - turns) % np.uint64(BITS)
        plain = np.where(turns > 0, (values << back) | (values >> turns), values).view(np.int64)
        return pd.DataFrame({"a": plain[labels[moved]], "b": plain[moved]})

    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(walk, "a long, b long"))


def near_copy_ledger(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp, component_id`` per row; ``component_id`` is the smallest id that links reach.

    NULL ids rank last, so they name a group only if it has no other id. Repeated rows
    share a fingerprint and so a group. An empty table gives no rows.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint_column(F.col(text_col), shingle).alias("fp")),
                    "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(fingerprint_links(firsts.select("fp"), max_bits))
    rooted = (firsts.join(roots, firsts["fp"] == roots["node"], "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(named, "fp").select("id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns kept.

    Rows that share an id stay or go together.
    """
    kept = (near_copy_ledger(docs, shingle, max_bits, id_col, text_col)
            .where("id <=> component_id").select(F.col("id").alias("kept_id")).distinct())
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
