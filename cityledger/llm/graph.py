"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.session import cut_lineage, stored


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest b of its a, or a itself if smaller; a node with very many links is split."""
    smallest = stored(pairs.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
    return pairs.join(smallest, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links (a, b), a > b, to the smallest node it is connected with.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours and itself.
    The number of rounds grows with the logarithm of the longest chain.  Each
    round is written to the checkpoint folder, so a lost executor costs one
    round at most.  Returns (node, root); nodes without links are absent.
    """
    before, links = None, cut_lineage(links)
    while True:
        both = links.union(links.select("b", "a"))
        large = cut_lineage(_hang_on_smallest(both).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _hang_on_smallest(large)
        links = cut_lineage(small.select("a", F.col("low").alias("b"))
                            .union(small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                            .distinct())
        now = tuple(links.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
