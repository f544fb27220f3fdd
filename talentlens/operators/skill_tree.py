"""A tree of points by distance, which can be cut at any level into coarser or finer clusters.

It is the minimum spanning tree of all points, with ties settled by the names of
the points. A link that is not in the tree of some of the points can't be in the
tree of all. So the points are dealt into blocks, and each pair of blocks gives the
tree of its own points. What is left are few links for each point, and Borůvka's
rounds pick the final ones: in each round every group of points takes its shortest
link to another group.

Points at the same place are compared with others once, through the one with the
smallest name: its links come first among equally long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.operators.common import shared
from talentlens.session import written

BLOCK_POINTS = 2048
DECIMALS = 9

_LINKS = "a string, b string, distance double"


def local_tree(names: list[str], vectors: np.ndarray, decimals: int = DECIMALS) -> list[tuple[str, str, float]]:
    """The links (a, b, distance) of the tree of a few points, added one point at a time."""
    order = sorted(range(len(names)), key=lambda i: names[i].encode())
    names, vectors, size = [names[i] for i in order], vectors[order], len(names)
    places = np.arange(size)
    away, link = np.full(size, np.inf), np.full(size, size * size)  # a link is numbered by its two places
    outside, links, last = np.ones(size, bool), [], 0
    for _ in range(size - 1):
        outside[last] = False
        distance = np.round(np.sqrt(((vectors - vectors[last]) ** 2).sum(axis=1)), decimals)
        number = np.minimum(places, last) * size + np.maximum(places, last)
        better = (distance < away) | ((distance == away) & (number < link))
        away, link = np.where(better, distance, away), np.where(better, number, link)
        nearest = np.flatnonzero(outside & (away == away[outside].min()))
        last = int(nearest[link[nearest].argmin()])
        links.append((names[link[last] // size], names[link[last] % size], float(away[last])))
    return links


def _candidate_links(points: DataFrame, block_points: int) -> DataFrame:
    """The links of the trees of all pairs of blocks; each task holds two blocks."""
    blocks = max(1, -(-points.count() // block_points))
    own = F.pmod(F.xxhash64("skill"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # With two blocks or more, every pair of different ones also covers the links inside each.
    pairs = points.select("skill", "features", own.alias("own"), other.alias("other")).where(
        F.lit(blocks == 1) | (F.col("own") != F.col("other")))

    def run(rows: pa.Table) -> pa.Table:
        links = local_tree(rows["skill"].to_pylist(), np.array(rows["features"].to_pylist(), np.float64))
        return pa.table(dict(zip("ab", ([link[i] for link in links] for i in range(2)))) | {"distance": [link[2] for link in links]},
                        schema=pa.schema([("a", pa.string()), ("b", pa.string()), ("distance", pa.float64())]))

    return pairs.groupBy(F.least("own", "other"), F.greatest("own", "other")).applyInArrow(run, _LINKS).distinct()


def _stored(df: DataFrame) -> DataFrame:
    return written(df, "skill_tree")


def spanning_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree within ``links`` (``a, b, distance``), and ``point, root`` of every point that has a link.

    Points share a root if links connect them.
    """
    links = _stored(links)
    roots = _stored(links.select(F.explode(F.array("a", "b")).alias("point")).distinct().select("point", F.col("point").alias("root")))
    tree = []
    while True:
        left, right = (roots.select(F.col("point").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
        between = links.join(left, "a").join(right, "b").where("root_a != root_b")
        ways = between.select(F.explode(F.array(F.struct(F.col("root_a").alias("root"), F.col("root_b").alias("to")),
                                                F.struct(F.col("root_b").alias("root"), F.col("root_a").alias("to")))).alias("way"),
                              "distance", "a", "b")
        shortest = _stored(ways.groupBy("way.root").agg(F.min(F.struct("distance", "a", "b", "way.to")).alias("link")))
        if shortest.isEmpty():
            found = links.limit(0) if not tree else tree[0]
            for more in tree[1:]:
                found = found.unionByName(more)
            return found, roots
        tree.append(shortest.select("link.a", "link.b", "link.distance").distinct())
        roots = _stored(roots.join(_followed(shortest.select("root", "link.to")), "root", "left").select(
            "point", F.coalesce("last", "root").alias("root")))


def _followed(steps: DataFrame) -> DataFrame:
    """``root, last``: where the steps ``root, to`` end. Only two roots that choose each other form a circle."""
    back = steps.select(F.col("root").alias("to"), F.col("to").alias("back"))
    ends = F.when((F.col("back") == F.col("root")) & (F.col("root") < F.col("to")), F.col("root")).otherwise(F.col("to"))
    steps = _stored(steps.join(back, "to", "left").select("root", ends.alias("last")))
    while True:
        ahead = steps.select(F.col("root").alias("last"), F.col("last").alias("next"))
        further = _stored(steps.join(ahead, "last", "left").select("root", F.coalesce("next", "last").alias("next"), "last"))
        if further.where("next != last").isEmpty():
            return steps
        steps = further.select("root", F.col("next").alias("last"))


def cluster_tree(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """``skill_a, skill_b, distance``: the tree of ``points`` (``skill``, unique, and ``features``).

    Of all ways to connect the points it has the least total distance. Equally
    long links are ranked by ``skill_a``, then ``skill_b``.
    """
    points = shared(points.select("skill", "features"))
    places = _stored(points.groupBy("features").agg(F.min("skill").alias("first")))
    firsts = places.select(F.col("first").alias("skill"), "features")
    tree, _ = spanning_links(_candidate_links(firsts, block_points))
    apart = points.join(places, "features").where("skill != first")
    # Different places whose distance rounds to 0 share their equally short links, so all their points take part.
    near = _stored(tree.where("distance = 0").select(F.explode(F.array("a", "b")).alias("first")).distinct())
    if not near.isEmpty():
        members = _stored(apart.join(near, "first", "left_semi").select("skill", "features"))
        tree, _ = spanning_links(_candidate_links(firsts.unionByName(members), block_points))
        apart = apart.join(near, "first", "left_anti")
    same_place = apart.select(F.col("first").alias("a"), F.col("skill").alias("b"), F.lit(0.0).alias("distance"))
    return tree.unionByName(same_place).select(F.col("a").alias("skill_a"), F.col("b").alias("skill_b"), "distance")


def cut_tree(tree: DataFrame, points: DataFrame, distance: float) -> DataFrame:
    """``skill, cluster``: the groups that links up to ``distance`` form, named after one of their skills."""
    near = tree.where(F.col("distance") <= distance).select(F.col("skill_a").alias("a"), F.col("skill_b").alias("b"), "distance")
    _, roots = spanning_links(near)
    return points.select("skill").join(roots.withColumnRenamed("point", "skill"), "skill", "left").select(
        "skill", F.coalesce("root", "skill").alias("cluster"))
