"""Teams against a plain greedy search over the same claims and requests."""

import pytest

from talentlens.operators.teams import contenders, form_teams, requested_teams
from talentlens.plans.etl import department_claims
from talentlens.sources.tables import read_skill_requests


def greedy(claims, asked):
    rows = set()
    for request in asked:
        held = {}
        for c in claims:
            if request.scope in ("all", c.department) and c.skill in request.skills:
                held.setdefault(c.employee_id, {})[c.skill] = c.proficiency_score
        wanted, pick = set(request.skills), 0
        while True:
            choices = [(-len(own), -sum(scores[s] for s in own), employee, tuple(sorted(own)))
                       for employee, scores in held.items() if (own := wanted & set(scores))]
            if not choices:
                break
            pick += 1
            *_, employee, covers = min(choices)
            rows.add((request.request_id, pick, employee, covers))
            wanted -= set(covers)
    return rows


@pytest.mark.parametrize("folder, blocks", [("odd", (10_000, 2_000)), ("sf0.001", (100, 2))])
def test_matches_a_greedy_search(spark, data_root, folder, blocks):
    claims = department_claims(spark, f"{data_root}/{folder}")
    requests = read_skill_requests(spark, f"{data_root}/{folder}")
    got = [(r.request_id, r.pick, r.employee_id, tuple(r.covers)) for r in form_teams(claims, requests, *blocks).collect()]
    expected = greedy(claims.collect(), requested_teams(requests).collect())
    assert len(expected) > 3 and set(got) == expected


def test_only_the_best_at_some_set_of_skills_take_part(spark):
    held = spark.createDataFrame(
        [("all", "a", ["X"], [3]), ("all", "b", ["X"], [3]), ("all", "c", ["Y", "X"], [1, 3]), ("all", "d", ["X", "Y"], [2, 2]),
         ("all", "e", ["X", "Y", "Z"], [1, 1, 1]), ("Ops", "b", ["X"], [3])],
        "scope string, employee_id string, skills array<string>, scores array<int>")
    for most_skills, wanted in ((3, "acdeb"), (2, "acdeb"), (1, "acdeb"), (0, "abcdeb")):
        assert sorted(r.employee_id for r in contenders(held, most_skills).collect()) == sorted(wanted)


def test_ties_and_requests_nobody_serves(spark):
    claims = spark.createDataFrame(
        [("b", "Ops", "X", 3), ("a", "Ops", "X", 3), ("c", "Ops", "Y", 1), ("d", "Lab", "X", 4), ("d", None, "Y", 1)],
        "employee_id string, department string, skill string, proficiency_score int")
    requests = spark.createDataFrame(
        [(1, ["x ", None, "X", "y", "z"], "Ops"), (2, ["x", "y"], None), (3, ["z"], "all"), (4, [], None), (5, None, None),
         (6, ["Y", "x"], "all")], "request_id long, skill_categories array<string>, department string")
    rows = {(r.request_id, r.pick, r.employee_id, tuple(r.covers)) for r in form_teams(claims, requests).collect()}
    assert rows == {(1, 1, "a", ("X",)), (1, 2, "c", ("Y",)), (2, 1, "d", ("X", "Y")), (6, 1, "d", ("X", "Y"))}
    assert form_teams(claims, requests.where("false")).count() == 0
