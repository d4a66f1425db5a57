"""The trie of conversations by their first turns, with totals of every subtree.

Every distinct beginning of a conversation is a node. A task reads whole conversations in
order of their turns, one turn at a time, and names each beginning by a digest that continues
the one before it; equal digests are then counted as one node.

Totals go from nodes to their parents by time-forward processing: nodes are sorted with the
deepest level first, each sends its totals to its parent through a priority queue, and takes
those of its children out of it when its turn comes. A queue that grows too large writes
sorted runs to an unnamed scratch file of its task. Nodes with few members form the shards:
each lies in one subtree, and one task handles a whole subtree. The totals of the subtrees'
roots go to the few nodes above them, whose number depends on ``SUBTREES`` and on the depth of
the trie but not on the number of conversations, and which one last task handles.

A NULL role or text is empty. Turns are read by ``turn``, NULL first, then by role and digest
of the text, so repeated turns count and rows in any order give the same result. Rows without
a ``conv_id`` belong to no conversation. No rows give no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.llm.tables import stored

ROOT = bytes(16)

#: A subtree with at most one part in so many of all conversations is handled by one task.
SUBTREES = 2_000

#: Messages that a queue keeps in memory.
HELD = 1_000_000

BEGINNINGS = "node binary, parent binary, conv_id long, depth long, chars long, ends boolean"
TOTALS = "node binary, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples that keeps ``held`` of them in memory and the rest in sorted runs."""

    def __init__(self, held: int = HELD):
        self._held, self._heap, self._runs, self._files = held, [], [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._held:
            file = tempfile.TemporaryFile()
            self._heap.sort()
            for start in range(0, len(self._heap), 1000):
                pickle.dump(self._heap[start:start + 1000], file)
            file.seek(0)
            self._files.append(file)
            self._heap = []
            self._advance(self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                file.close()
                return

    def _advance(self, run: Iterator[tuple]) -> None:
        for item in run:
            heapq.heappush(self._runs, (item, len(self._files), id(run), run))
            return

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove the items up to ``key`` and return those that start with it."""
        size = len(key)
        while self._heap and self._heap[0][:size] <= key:
            item = heapq.heappop(self._heap)
            if item[:size] == key:
                yield item
        while self._runs and self._runs[0][0][:size] <= key:
            item, _, _, run = heapq.heappop(self._runs)
            self._advance(run)
            if item[:size] == key:
                yield item


def totals(nodes: Iterable[tuple], held: int = HELD) -> Iterator[tuple]:
    """``node, n_children, n_leaves, saved`` for nodes sorted by falling depth, then by name.

    A node is ``(depth, node, parent, own, n_children, n_leaves, saved)``: what it saves itself,
    and what is known of its children beforehand. What a node sends to a parent that another
    task handles stays in the queue until later nodes pass it by.
    """
    queue = SpillingQueue(held)
    for depth, node, parent, own, children, leaves, saved in nodes:
        for _, _, more_leaves, more_saved in queue.take((-depth, node)):
            children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
        leaves, saved = leaves or 1, saved + own
        queue.push((1 - depth, parent, leaves, saved))
        yield node, children, leaves, saved


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for part in itertools.batched(rows, 20_000):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], names)


def _passed_up(nodes: DataFrame) -> DataFrame:
    """Totals of nodes whose tasks hold all their descendants."""
    names = TOTALS.replace(" long", "").replace(" binary", "").split(", ")
    source = nodes.sortWithinPartitions(F.desc("depth"), "node").select(
        "depth", "node", "parent", "own", "n_children", "n_leaves", "saved_tokens")
    return source.mapInArrow(lambda batches: _batches(totals(_rows(batches)), names), TOTALS)


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation's every beginning, the empty one included."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", role.alias("role"),
                        F.unhex(F.md5(text)).alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")

    def named(rows: Iterator[tuple]) -> Iterator[tuple]:
        last = None
        for conv, is_turn, _, role, digest, chars in rows:
            if last is None or last[2] != conv:
                if last:
                    yield *last, True
                last = ROOT, None, conv, 0, 0
            if is_turn:
                yield *last, False
                before = last[0]
                node = hashlib.blake2b(before + digest + role.encode(), digest_size=16).digest()
                last = node, before, conv, last[3] + 1, chars
        if last:
            yield *last, True

    names = [part.split()[0] for part in BEGINNINGS.split(", ")]
    return rows.mapInArrow(lambda batches: _batches(named(_rows(batches)), names), BEGINNINGS)


def _end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, read in order one by one."""
    ends = rows.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, members in itertools.groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256(str(next(members)[1]).encode())
            for _, conv in members:
                digest.update(f",{conv}".encode())
            yield node, digest.hexdigest()

    return ends.mapInArrow(lambda batches: _batches(digested(_rows(batches)), ["node", "ends_sha256"]),
                           "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtrees: int = SUBTREES) -> DataFrame:
    """One row per node of the trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list ids,
    so that conversations without turns count at the root. Returns ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (characters that members share with the first one, in
    the whole subtree) and ``ends_sha256`` (digest of the ids that end here, joined by commas).
    """
    rows = stored(beginnings(turns, conversations), "beginnings")
    nodes = stored(rows.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.col("chars")).alias("own")), "trie-nodes")
    most = rows.where("depth = 0").count() // subtrees
    top = nodes.where(F.col("n_convs") > most)
    # The first beginning of a conversation below the top nodes is its subtree.
    subtree_of = rows.join(top.select("node"), "node", "left_anti").groupBy("conv_id").agg(
        F.min_by("node", "depth").alias("subtree"))
    zero = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    below = nodes.where(F.col("n_convs") <= most).join(subtree_of, "conv_id").select("*", *zero)
    sums = stored(_passed_up(below.repartition("subtree")), "subtree-totals")
    roots = sums.join(nodes.select("node", "parent"), "node").join(top.select(F.col("node").alias("parent")), "parent")
    received = roots.groupBy("parent").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = top.join(received.withColumnRenamed("parent", "node"), "node", "left").na.fill(
        0, ["n_children", "n_leaves", "saved_tokens"])
    every = sums.unionByName(_passed_up(above.repartition(1)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(every, "node").join(parents, "parent", "left").join(_end_digests(rows), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
