"""Connected components of a graph of links, as a few joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.scratch import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two columns of one orderable type, an undirected link per
    row. Each round hangs every node and its larger neighbours under the
    smallest neighbour, then shortens the chains that arise; the number of
    rounds grows with the logarithm of a component's diameter. Minima are
    aggregated before the shuffle, so a node with very many links is no hot
    key. Nodes without links don't appear.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
    edges, before = written(edges.distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("low")).select("v", F.least("v", "low").alias("low"))
        # Larger neighbours of a node move under the smallest node around it.
        large = (edges.select(F.col("u").alias("node"), "v").join(least.withColumnRenamed("v", "node"), "node")
                 .select("v", F.col("low").alias("u")).distinct())
        # A node and its smaller neighbours move under the smallest of them.
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = (large.join(low, "v").where("u != low").select(F.col("u").alias("v"), F.col("low").alias("u"))
                 .unionByName(low.select("v", F.col("low").alias("u"))).distinct())
        edges = written(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u")), F.sum(F.hash("v", "u"))).first()
        if now == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
        before = now
