"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``.  Each round ties every node's
    larger neighbours to its smallest one, then the node and its smaller
    neighbours to their smallest (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).  Rounds grow with the logarithm of the number of
    nodes.  Neighbours are never gathered in one row, only their minimum.
    """
    edges = cut_lineage(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = sums
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = cut_lineage(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
