"""Connected components of an undirected graph given as an edge DataFrame.

Alternating stars, as joins and aggregations. Every link is held as
``(node, smaller node)``. Each round

1. links every larger neighbour of a node to the smallest node of its
   neighbourhood (large star), then
2. links a node and its smaller neighbours to the smallest of them (small star).

Both steps keep components connected and shorten paths whatever the labels
are, so a chain of n nodes needs about log n rounds. The loop ends when a
round leaves the links as they were: then each component is one star around
its smallest node. Only a row count and a checksum reach the driver.

Every round is written to the shared checkpoint folder and read back. That
cuts lineage, survives lost executors, and gives the planner the true size of
the links instead of an estimate that doubles with each join.

Hub nodes are reduced by the partial ``min`` before each shuffle, and the join
back to their links is split by adaptive skew handling. No neighbourhood is
ever collected. The joins are merge joins, as a broadcast would gather all nodes
on the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import scratch_dir


def _round(links: DataFrame) -> DataFrame:
    """One large star and one small star over ``a > b`` links."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where(F.col("v") > F.col("u")).join(least.hint("merge"), "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    centre = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(centre.hint("merge"), "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centre.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node of each node's component.

    Edges with a null end are ignored; a node linked only to itself is its own component.
    """
    spark = edges.sparkSession
    root = scratch_dir(spark, "components")
    ends = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().write.parquet(f"{root}/0")
    first = spark.read.parquet(f"{root}/0")
    links = first.where(F.col("a") > F.col("b"))

    seen, n = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen, n = state, n + 1
        _round(links).write.parquet(f"{root}/{n}")
        links = spark.read.parquet(f"{root}/{n}")

    alone = first.where(F.col("a") == F.col("b"))
    return (
        links.union(links.select("b", "b"))
        .union(alone)
        .toDF("node", "component")
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
