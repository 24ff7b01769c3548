"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it, for every node with an edge.

    ``edges`` has columns ``a`` and ``b``.  Each round links every node's larger
    neighbours to its smallest one and then every node to the smallest of its
    smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain, and no round has more edges than the first.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return pairs
        seen = state
        both = pairs.unionAll(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root")
        pairs = small.unionAll(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
