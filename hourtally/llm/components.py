"""Connected components by alternating large-star and small-star rounds.

Each round rewrites the edges so that nodes point at smaller neighbours.  A
large-star step links every larger neighbour of a node to the smallest node
of its neighbourhood; a small-star step does so for the smaller neighbours and
the node itself.  The edges end as stars whose centre is the smallest node of
each component.  The smallest neighbour comes from an aggregation that is
combined before its shuffle and is joined back, so a node with very many
neighbours is never gathered in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.plans.workspace import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(F.struct("hi", "lo"), F.struct(F.col("lo").alias("hi"), F.col("hi").alias("lo")))).alias("e"))
    both = both.select(F.col("e.hi").alias("u"), F.col("e.lo").alias("v"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.where("v > u").join(smallest, "u")
    return linked.select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(smallest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("hi").alias("node"), F.lit(1).alias("up")), F.struct(F.col("lo").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("smaller"), F.count("*").alias("n"))
    return nodes.where("smaller > 1 or smaller = 1 and n > 1").isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``component`` is the smallest node that can be reached.  NULL ends, loops,
    repeated edges and either direction are accepted; a node without an edge to
    another one has no row.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    while not _all_stars(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
