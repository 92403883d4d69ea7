"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import shuffled, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.where("other > node").join(shuffled(roots), "node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    roots = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(shuffled(roots), "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.where("high > low").union(roots.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it can reach, for every node with an edge.

    `edges` has two columns of ids. Stars are contracted until nothing
    changes, which takes a number of passes logarithmic in the longest path;
    no pass holds more rows than the edges, and no component is gathered in
    one place. Edges from a node to itself and null ids are ignored; without
    edges the result is empty.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = stored(_small_star(_large_star(edges)), "edges")
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low")).distinct()
