"""Connected components of a graph, computed with DataFrames in a logarithmic number of rounds.

Edges are rewired until every node points at the smallest node of its component. A round has two
steps: each node hands its larger neighbours to its smallest neighbour, then its smaller ones.
Long chains shrink by a constant factor each round, so there is no cap on rounds. Both steps are
an aggregate and a join, so a node with very many neighbours is never collected into one task.
Each round is cut with a reliable checkpoint in the shared checkpoint folder: a lost executor
never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import checkpoint_root


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node; ``component`` is the
    smallest node reachable, itself included. ``left`` and ``right`` are of one orderable type.

    The direction of edges doesn't matter. Repeated edges, loops and edges with a null end change
    nothing; a node without any other edge is not in the result."""
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct().checkpoint()
    state = None
    while True:
        current = _hand_over_smaller(_hand_over_larger(current)).checkpoint()
        before, state = state, current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
