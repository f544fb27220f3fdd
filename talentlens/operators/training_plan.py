"""Choosing whom to train for which open position, with the fewest levels to learn.

A *post* is a department and skill with a number of open seats. People who could
fill a post are told apart only by the level they already have. The plan starts
with everybody taking the cheapest post that still has room. It is then improved
by chains of moves: someone takes a seat, whoever sat there moves on, and so forth,
until the last one finds an empty seat or is no longer needed.

Each round counts, for every two posts, how many people could move between them at
which difference in levels. These counts are few, however many people there are.
They form a small graph in which every better plan shows as a circle of negative
length, so a plan without one is the best there is. All people of a kind move at
once, as many as every link of the circle allows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.operators.common import attach_scalars
from talentlens.session import checkpointed

# Nodes of the graph besides the posts. People without a post wait in lots, one per department.
LEFT_OVER = -1
EMPTY_SEATS = -2
FIRST_LOT = -3

# What one more filled seat is worth in levels: more than any chain of moves can cost.
FILLED = 1_000_000

_BUCKETS = 256


@dataclass(frozen=True)
class Post:
    department: str
    skill: str
    seats: int
    min_score: int


def with_options(claims: DataFrame, posts: list[Post]) -> DataFrame:
    """``employee_id, lot, post, options``: the posts each employee could be trained for and the levels to learn.

    ``claims`` has one row per employee and skill. An employee can fill the posts
    of any department that one of their claims names, except those whose level
    they have already.
    """
    by_department = defaultdict(list)
    for number, post in enumerate(posts):
        by_department[post.department].append((number, post.skill, post.min_score))
    lots = {department: FIRST_LOT - i for i, department in enumerate(by_department)}
    facts = claims.sparkSession.createDataFrame(
        [(dict(by_department), lots)],
        "posts map<string, array<struct<number:int, skill:string, min_score:int>>>, lots map<string, int>")
    skills = sorted({post.skill for post in posts})
    people = claims.groupBy("employee_id").agg(
        F.sort_array(F.collect_set("department")).alias("departments"),
        F.map_from_entries(F.collect_list(F.when(F.col("skill").isin(skills), F.struct("skill", "proficiency_score")))).alias("own"))

    def option(post: Column) -> Column:
        levels = post["min_score"] - F.coalesce(F.col("own")[post["skill"]], F.lit(0))
        return F.struct(levels.cast("int").alias("levels"), post["number"].alias("post"))

    open_posts = F.flatten(F.array_compact(F.transform("departments", lambda d: F.col("posts")[d])))
    return attach_scalars(people, facts).select(
        "employee_id", F.get(F.array_compact(F.transform("departments", lambda d: F.col("lots")[d])), F.lit(0)).alias("lot"),
        F.lit(None).cast("int").alias("post"),
        F.filter(F.transform(open_posts, option), lambda o: o["levels"] > 0).alias("options"),
    ).where(F.size("options") > 0)


def _numbered(df: DataFrame, group: str, order: Column) -> DataFrame:
    """``df`` with a ``place`` from 1 on within each group, by ``order`` and then a hash.

    Places are counted within buckets and moved up by the size of the buckets
    before, so no task holds a whole group.
    """
    df = df.withColumn("order", order).withColumn("bucket", F.pmod(F.xxhash64("employee_id"), F.lit(_BUCKETS)))
    keys = [group, "order", "bucket"]
    before = F.sum("size").over(Window.partitionBy(group).orderBy("order", "bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).select(*keys, F.coalesce(before, F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("employee_id"))
    return df.withColumn("own", own).join(offsets, keys).withColumn("place", F.col("own") + F.col("offset")).drop(
        "order", "bucket", "own", "offset")


def _choice(people: DataFrame, rows: list[tuple], schema: str, key: str) -> DataFrame:
    """Attach a few rows, at most one per post or lot, to the people they concern."""
    return people.join(F.broadcast(people.sparkSession.createDataFrame(rows, schema)), key, "left")


def _filled(people: DataFrame) -> dict[int, int]:
    return {r["post"]: r["count"] for r in people.where("post IS NOT NULL").groupBy("post").count().collect()}


def _first_plan(people: DataFrame, posts: list[Post]) -> DataFrame:
    """Let everybody without a post take the cheapest with room until none is left."""
    while True:
        filled = _filled(people)
        room = {i: post.seats - filled.get(i, 0) for i, post in enumerate(posts) if post.seats > filled.get(i, 0)}
        offers = people.where("post IS NULL").select(F.explode("options").alias("option")).groupBy("option").count().collect()
        supply = {(r["option"]["post"], r["option"]["levels"]): r["count"] for r in offers if r["option"]["post"] in room}
        if not supply:
            return people
        # Among posts with equally few levels people spread by chance, more to those with many seats for few people.
        width = 1 + max(levels for _, levels in supply)
        places: list[tuple | None] = [None] * (width * len(posts))
        for (post, levels), people_there in supply.items():
            places[post * width + levels] = (room[post], people_there / room[post])
        facts = people.sparkSession.createDataFrame([(places,)], "places array<struct<room:int, people_a_seat:double>>")

        def wish(option: Column) -> Column:
            place = F.when(option["levels"] < width, F.get("places", option["post"] * width + option["levels"]))
            chance = (F.pmod(F.xxhash64("employee_id", option["post"]), F.lit(1 << 20)) + 0.5) / (1 << 20)
            return F.when(place.isNotNull(), F.struct(
                option["levels"].alias("asked"), (-F.log(chance) * place["people_a_seat"]).alias("turn"),
                option["post"].alias("wanted"), place["room"].alias("room")))

        best = F.when(F.col("post").isNull(), F.array_min(F.array_compact(F.transform("options", wish))))
        asked = attach_scalars(people, facts).withColumn("best", best).select(*people.columns, "best.*")
        placed = _numbered(asked.where("wanted IS NOT NULL"), "wanted", F.col("asked")).withColumn(
            "post", F.when(F.col("place") <= F.col("room"), F.col("wanted")))
        people = checkpointed(asked.where("wanted IS NULL").select(*people.columns).unionByName(placed.select(*people.columns)))


def negative_circle(edges: dict[tuple[int, int], int]) -> list[int] | None:
    """The nodes of some circle of negative length, in order, or None; ``edges`` maps (from, to) to a length."""
    away, before = dict.fromkeys({n for edge in edges for n in edge}, 0), {}
    for _ in away:
        last = None
        for (a, b), length in edges.items():
            if away[a] + length < away[b]:
                away[b], before[b], last = away[a] + length, a, b
        if last is None:
            return None
        # A circle among the links back to earlier nodes is negative; look before distances run on.
        seen, node = {}, last
        while node in before and node not in seen:
            seen[node] = len(seen)
            node = before[node]
        if node in seen:
            circle = [n for n, at in seen.items() if at >= seen[node]]
            return circle[::-1]
    return None


def _circles(moves: dict[tuple[int, int], tuple[int, int]], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """(from, to, levels, people) of all moves in negative circles that share no post or lot.

    ``moves`` maps (from, to) to the smallest difference in levels and how many
    people have it.
    """
    sources = {a for a, _ in moves}
    edges = {edge: levels for edge, (levels, _) in moves.items()}
    for node in sources:
        if node <= FIRST_LOT:
            edges[LEFT_OVER, node], edges[EMPTY_SEATS, node] = 0, -FILLED
        else:
            edges[EMPTY_SEATS, node] = 0
    edges |= {(post, EMPTY_SEATS): 0 for post in room}
    chosen = []
    while (circle := negative_circle(edges)) is not None:
        steps = list(zip(circle, circle[1:] + circle[:1]))
        people = min([moves[s][1] for s in steps if s in moves] + [room[a] for a, b in steps if b == EMPTY_SEATS])
        chosen += [(a, b, moves[a, b][0], people) for a, b in steps if (a, b) in moves]
        used = set(circle) - {LEFT_OVER, EMPTY_SEATS}
        edges = {(a, b): length for (a, b), length in edges.items() if a not in used and b not in used}
    return chosen


def _possible_moves(people: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    to = F.concat("options", F.when(F.col("post").isNotNull(), F.array(F.struct(F.lit(0).alias("levels"), F.lit(LEFT_OVER).alias("post"))))
                  .otherwise(F.array().cast("array<struct<levels:int, post:int>>")))
    counts = people.select("source", "now", F.explode(to).alias("to")).where("NOT source <=> to.post").groupBy(
        "source", F.col("to.post").alias("target"), (F.col("to.levels") - F.col("now")).alias("levels")).count()
    cheapest = counts.groupBy("source", "target").agg(F.min(F.struct("levels", "count")).alias("best")).collect()
    return {(r["source"], r["target"]): tuple(r["best"]) for r in cheapest}


def _levels_to_learn() -> Column:
    """What the employee's present post asks of them; NULL without one."""
    return F.get(F.filter("options", lambda o: o["post"] == F.col("post")), F.lit(0))["levels"]


def best_training_plan(people: DataFrame, posts: list[Post]) -> DataFrame:
    """``people`` with the ``post`` each is trained for, as :func:`with_options` gives them.

    As many seats as possible are filled, with the fewest levels to learn in all.
    """
    people = _first_plan(checkpointed(people), posts)
    levels_now = F.coalesce(_levels_to_learn(), F.lit(0))
    one_lot = False
    while True:
        # People of several departments wait in one lot at a time. Only one common lot shows all moves.
        source = F.coalesce("post", F.lit(FIRST_LOT) if one_lot else F.col("lot"))
        placed = people.withColumns({"source": source, "now": levels_now})
        filled = _filled(people)
        room = {i: post.seats - filled.get(i, 0) for i, post in enumerate(posts) if post.seats > filled.get(i, 0)}
        moves = _circles(_possible_moves(placed), room)
        if not moves:
            if one_lot:
                return people
            one_lot = True
            continue
        chosen = _choice(placed, moves, "source int, target int, change int, movers int", "source")
        fits = F.when(F.col("target") == LEFT_OVER, -F.col("now") == F.col("change")).otherwise(
            F.exists("options", lambda o: (o["post"] == F.col("target")) & (o["levels"] - F.col("now") == F.col("change"))))
        fits = F.coalesce(fits, F.lit(False))
        moved = _numbered(chosen.where(fits), "source", F.lit(0)).withColumn("post", F.when(
            F.col("place") > F.col("movers"), F.col("post")).when(F.col("target") != LEFT_OVER, F.col("target")))
        people = checkpointed(chosen.where(~fits).select(*people.columns).unionByName(moved.select(*people.columns)))


def training_plan(claims: DataFrame, posts: list[Post]) -> DataFrame:
    """``employee_id, department, skill, own_score, min_score, levels``, one row per seat that gets filled."""
    if not posts:
        return claims.sparkSession.createDataFrame(
            [], "employee_id string, department string, skill string, own_score int, min_score int, levels int")
    planned = best_training_plan(with_options(claims, posts), posts).where("post IS NOT NULL")
    facts = claims.sparkSession.createDataFrame([(i, p.department, p.skill, p.min_score) for i, p in enumerate(posts)],
                                                "post int, department string, skill string, min_score int")
    return planned.withColumn("levels", _levels_to_learn()).join(F.broadcast(facts), "post").select(
        "employee_id", "department", "skill", (F.col("min_score") - F.col("levels")).alias("own_score"), "min_score", "levels")
