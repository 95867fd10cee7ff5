"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; root is the smallest node reachable.

    Each round first points the larger neighbours of every node at its smallest one,
    then the smaller ones, which halves paths. Links only ever move, so the table
    never grows, and a node with very many links is reduced by partial aggregates.
    Rounds are cut by checkpoints in shared storage, so a lost executor costs one
    round at most. Null nodes and self links are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("child > parent").distinct().checkpoint()
    state = None
    while (now := _digest(edges)) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        edges = _point_at_smallest(both, "parent > child")
        edges = _point_at_smallest(edges, "true").checkpoint()
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).unionByName(roots)


def _point_at_smallest(edges: DataFrame, moved: str) -> DataFrame:
    """Links from each node's neighbours (those for which ``moved`` holds) and itself to its smallest neighbour."""
    smallest = edges.groupBy("child").agg(F.min("parent").alias("smallest")).withColumn("smallest", F.least("child", "smallest"))
    near = edges.where(moved).join(smallest, "child")
    return (
        near.select(F.col("parent").alias("child"), F.col("smallest").alias("parent"))
        .unionByName(smallest.select("child", F.col("smallest").alias("parent")))
        .where("child > parent")
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())
