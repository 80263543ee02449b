"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Two kinds of rounds alternate until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Links never
    grow in number, paths shrink to stars, and a chain of n nodes takes about
    log n rounds. Grouped minima are combined before the shuffle, so a node
    with very many neighbours is no burden on one task.
    """
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = checkpointed(_to_smallest(both, both.where("b > a")))
        edges = checkpointed(_to_smallest(edges, edges, keep=True))
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _to_smallest(neighbours: DataFrame, moved: DataFrame, keep: bool = False) -> DataFrame:
    """Link each ``b`` of ``moved`` to the smallest neighbour of its ``a`` (or ``a`` itself), instead of to ``a``."""
    least = checkpointed(neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()
