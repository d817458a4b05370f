"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one type, a link each; direction, repeats and
    links of a node to itself don't matter, and links with a null are left out.
    Returns ``node`` and ``root``, one row per node that has a link to another.

    Each round ties every node's larger neighbours to its smallest one, then all
    of its smaller neighbours too, until nothing changes: about log(nodes) rounds.
    Both steps aggregate before they join, so no task gathers a node's neighbours.
    """
    one, two = links.columns
    links = cut(links.filter(F.col(one) != F.col(two))
                .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = _lowest(large)
        small = (large.join(low, "a").filter(F.col("b") > F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = cut(small.union(low.select("a", F.col("low").alias("b"))).distinct())
