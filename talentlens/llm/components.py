"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) that isn't its own root.

    ``root`` is the smallest node that can be reached. Each round links every
    node's larger neighbours, then its smaller ones, to the smallest neighbour,
    until the links form stars. This takes about as many rounds as the logarithm
    of the longest path, and the number of links never grows.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    state = None
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        if not now[0]:
            break
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that Spark can split the join for a node that most others link to.
        nearest = checkpointed(ways.groupBy("a").agg(F.min("b").alias("low")))
        larger = (ways.join(nearest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(nearest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(smaller.unionByName(nearest.select("a", F.col("low").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
