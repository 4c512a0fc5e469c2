"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.membership import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node, the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(edges)
    linked = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of the same ordered type; direction, repeats and
    loops do not matter.  Alternates large-star and small-star steps, each of
    which keeps the number of edges and needs no node's neighbours in one place,
    until all edges form stars: a few rounds even for long chains.
    """
    a, b = edges.columns
    current = stored(edges.where(f"`{a}` <> `{b}`")
                     .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    seen = None
    while True:
        sizes = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sizes == seen or not sizes[0]:
            break
        seen = sizes
        current = stored(_small_star(_large_star(current)), "components")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
