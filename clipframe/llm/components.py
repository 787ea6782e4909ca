"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clipframe.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): for every node of the links (a, b) the smallest node it is connected to,
    left out where that is the node itself.

    Every round first hangs the larger neighbours of each node, then its smaller ones, on the
    smallest neighbour, until all components are stars. Rounds grow with the logarithm of a
    component's size. Each round is written to the shared work folder, so a lost executor costs
    at most one round. Links grow with the input and are small on disk for their number, so they are merged
    and never broadcast."""
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    edges, state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                       F.least("a", "b").alias("root")))
    while state[0]:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        large = both.join(smallest.hint("merge"), "node").where("root > node") \
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(smallest.hint("merge"), "node")
        small = small.select("node", F.col("low").alias("root")) \
            .union(small.where("root <> low").select("root", "low"))
        edges, new = stored(small)
        if new == state:
            break
        state = new
    return edges
