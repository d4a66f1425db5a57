"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolsaflow.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")


def _contracted(links: DataFrame) -> DataFrame:
    """Each ``other`` of a node linked to the smallest node around that node instead.

    The smallest neighbour is a map-side combined minimum and is joined back, so a node
    with very many neighbours is spread over tasks and never gathered in one.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return (links.join(least, "node")
            .select(F.col("other").alias("b"), F.least("node", "least").alias("a"),
                    F.col("node").alias("via")))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``), root being the smallest
    node of its component. Every turn at least halves the depth of the trees that are left,
    and the loop ends when no edge changes.
    """
    current = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .where("a < b").distinct(), "graph-edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        before = state
        large = (_contracted(_both_ways(current)).where("b > via").select("a", "b")
                 .where("a < b").distinct())
        small = _contracted(large.select(F.col("b").alias("node"), F.col("a").alias("other")))
        current = stored(
            small.select("a", "b").unionByName(small.select("a", F.col("via").alias("b")))
            .where("a < b").distinct(), "graph-edges")
