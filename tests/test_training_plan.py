"""Training plans against the cheapest assignment, found one seat at a time."""

from collections import Counter
from random import Random

import pytest

from talentlens.operators.training_plan import Post, negative_circle, training_plan
from talentlens.plans import gap_reports
from talentlens.sources.tables import read_staffing_plans

SCHEMA = "employee_id string, department string, skill string, proficiency_score int"


def cheapest(claims, posts):
    """The most seats that can be filled and the fewest levels for that: add the cheapest chain of moves each time."""
    departments, own = {}, {}
    for employee, department, skill, score in claims:
        departments.setdefault(employee, set()).add(department)
        own[employee, skill] = score
    levels = {(e, i): p.min_score - own.get((e, p.skill), 0) for e in departments for i, p in enumerate(posts)
              if p.department in departments[e] and own.get((e, p.skill), 0) < p.min_score}
    held = {}
    total = 0
    while True:
        filled = Counter(held.values())
        # Shortest way from the people without a post to a post with room, over posts.
        away, before = {}, {}
        for (e, i), n in levels.items():
            if e not in held and n < away.get(i, 99):
                away[i], before[i] = n, (e, None)
        changed = True
        while changed:
            changed = False
            for (e, i), n in levels.items():
                j = held.get(e)
                if j is not None and j != i and j in away and away[j] + n - levels[e, j] < away.get(i, 99):
                    away[i], before[i], changed = away[j] + n - levels[e, j], (e, j), True
        ends = [(away[i], i) for i in away if filled[i] < posts[i].seats]
        if not ends:
            return len(held), total
        cost, i = min(ends)
        total += cost
        while i is not None:
            e, j = before[i]
            held[e], i = i, j


def check_plan(df, claims, posts):
    rows = df.collect()
    own = {(e, s): score for e, _, s, score in claims}
    works_in = {(e, d) for e, d, _, _ in claims}
    seats = {(p.department, p.skill): p for p in posts}
    assert len({r.employee_id for r in rows}) == len(rows)
    for r in rows:
        assert (r.employee_id, r.department) in works_in
        assert r.own_score == own.get((r.employee_id, r.skill), 0) < r.min_score == seats[r.department, r.skill].min_score
        assert r.levels == r.min_score - r.own_score
    assert all(n <= seats[key].seats for key, n in Counter((r.department, r.skill) for r in rows).items())
    return len(rows), sum(r.levels for r in rows)


@pytest.mark.parametrize("seed, seats", [(1, 3), (2, 8), (3, 15), (4, 40)])
def test_plans_are_the_cheapest(spark, seed, seats):
    """With many people for each seat and with too few."""
    random = Random(seed)
    skills, departments = [f"s{i}" for i in range(6)], ["a", "b", "c"]
    claims = [(f"e{i}", random.choice([home, home, home, random.choice(departments), None]), skill, random.randint(1, 4))
              for i in range(90) for home in [random.choice(departments)] for skill in random.sample(skills, random.randint(1, 4))]
    posts = [Post(d, s, random.randint(1, seats), random.randint(1, 4)) for d in departments for s in skills if random.random() < 0.7]
    df = spark.createDataFrame(claims, SCHEMA)
    assert check_plan(training_plan(df, posts), claims, posts) == cheapest(claims, posts)


def test_uploaded_gaps(spark, small_dir):
    raw = gap_reports.latest_claims(spark, small_dir)
    claims = [tuple(r) for r in raw.select("employee_id", "department", "skill", "proficiency_score").collect()]
    posts = gap_reports.open_posts(raw, read_staffing_plans(spark, small_dir))
    assert check_plan(gap_reports.gap_training_plan(spark, small_dir), claims, posts) == cheapest(claims, posts)


def test_nothing_to_fill(spark):
    claims = spark.createDataFrame([("e1", "a", "s", 4)], SCHEMA)
    assert training_plan(claims, []).count() == 0
    assert training_plan(claims, [Post("a", "s", 2, 3), Post("b", "t", 1, 1)]).count() == 0


def test_negative_circles():
    edges = {(0, 1): 2, (1, 2): -1, (2, 0): 0, (2, 3): -5}
    assert negative_circle(edges) is None
    circle = negative_circle(edges | {(3, 1): 5})
    assert sorted(circle) == [1, 2, 3] and circle[circle.index(1) - 2] == 2
