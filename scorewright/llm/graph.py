"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.session import checkpoint_root

#: Edges to a partition. Each pass shuffles several times, and every partition leaves files behind each time.
PARTITION_EDGES = 1 << 17


def _star(edges: DataFrame, larger: bool, partitions: int) -> DataFrame:
    """Hang the neighbours of every node (all larger ones, or all smaller ones) on its smallest neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # The minima are cut off from their aggregation, so that Spark can split a hot node's part of the join.
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(partitions).checkpoint()
    joined = edges.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").coalesce(partitions).distinct().coalesce(partitions)


def components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b), the smallest node that it is connected to.

    Alternates two star operations until the edges no longer change, which takes
    a number of passes that grows with the logarithm of the longest chain. A node
    with very many neighbours is spread over tasks. Returns (id, component), and
    no row for nodes without an edge to another.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = (edges.count(), None)
    while True:
        partitions = state[0] // PARTITION_EDGES + 1
        edges = _star(_star(edges, True, partitions), False, partitions).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
