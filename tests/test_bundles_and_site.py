"""Turnover over many snapshots, skill bundles and the dashboard's files against plain Python versions."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path
from random import Random

from talentlens.operators import assessments, bundles, site, turnover
from talentlens.plans.exports import write_site_data


def test_turnover_over_many_dates(spark):
    rng = Random(4)
    days = [date(2020, 1, 6) + timedelta(weeks=i) for i in range(130)]
    held = {(d, e, s) for d in days for e in "abcde" for s in "xyz" if rng.random() < 0.3}
    claims = spark.createDataFrame(sorted(held) * 2, "snapshot_date date, employee_id string, skill string")
    expected = defaultdict(Counter)
    for old, new in zip(days, days[1:]):
        for e in "abcde":
            was, here = ({s for s in "xyz" if (d, e, s) in held} for d in (old, new))
            for s in was | here:
                expected[new, s].update(
                    previous_holders=s in was, holders=s in here, joined=s in here and not was, dropped=s in was - here and bool(here),
                    learned=s in here - was and bool(was), departed=s in was and not here)
    rows = turnover.skill_turnover(claims, spark.createDataFrame([(d,) for d in days], "snapshot_date date")).collect()
    assert {(r.snapshot_date, r.skill): dict(list(r.asDict().items())[2:]) for r in rows} == {k: dict(v) for k, v in expected.items()}
    assert all(r.previous_holders + r.joined + r.learned - r.dropped - r.departed == r.holders for r in rows)


def test_scores_meet_the_claim_of_their_time(spark):
    first, second = date(2025, 1, 6), date(2025, 4, 7)
    scores = spark.sql("""SELECT * FROM VALUES
        ('a', 'Ops', 5, 1, timestamp'2025-04-06 23:59:59Z'), ('a', 'Ops', 5, 1, timestamp'2025-04-06 23:59:59Z'),
        ('a', 'Ops', 4, NULL, timestamp'2025-04-07 00:00:00Z'), ('b', NULL, 2, 2, timestamp'2025-01-05 12:00:00Z')
        AS t(employee_id, department, korva_score, tesseldb_score, assessed_at)""")
    claims = spark.createDataFrame([(first, "a", "KORVA", 2), (second, "a", "TESSELDB", 3), (first, "b", "KORVA", 1)],
                                   "snapshot_date date, employee_id string, skill string, proficiency_score int")
    dates = claims.select("snapshot_date").distinct()
    compared = assessments.scores_with_claims(scores, claims, dates, {"korva_score": "Korva", "tesseldb_score": "TesselDB"})
    assert sorted((r.skill, r.score, r.snapshot_date, r.claimed_score) for r in compared.collect()) == [
        ("KORVA", 4, second, None), ("KORVA", 5, first, 2), ("TESSELDB", 1, first, None)]


def test_bundles_equal_counting_every_set(spark):
    rng = Random(7)
    for people, one_in in ((700, 100), (60, 10), (3, 100)):
        held = {f"e{i}": {f"s{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 7))} for i in range(people)}
        counts = Counter(sets for skills in held.values() for n in range(2, 8) for sets in combinations(sorted(skills), n))
        claims = spark.createDataFrame([(e, s) for e, skills in held.items() for s in skills], "employee_id string, skill string")
        rows = bundles.skill_bundles(claims, one_in).collect()
        assert len(rows) == len({tuple(r.skills) for r in rows})
        assert {tuple(r.skills): (r.holders, r.share) for r in rows} == {
            skills: (n, n / people) for skills, n in counts.items() if n * one_in >= people}
    assert bundles.skill_bundles(claims.limit(0)).collect() == []


def test_site_files_per_department(spark, tmp_path):
    claims = spark.createDataFrame(
        [("a", "Ops", "X", 4), ("a", "Ops", "Y", 1), ("b", "Ops", "Y", 2), ("b", "R/D", "X", 3), ("c", None, "Z", 2), ("d", "all", "X", 1),
         ("e", "", "X", 2)],
        "employee_id string, department string, skill string, proficiency_score int")
    clusters = spark.createDataFrame([("X", 0), ("Y", 0), ("Z", 1)], "skill string, cluster_id int")
    targets = spark.createDataFrame([("Y", "Ops", 3, 2), ("X", "Ops", 9, 1), ("W", None, 0, 1), ("X", "all", 9, 1), ("X", "Gone", 9, 1)],
                                    "skill string, department string, required long, min_score int")
    pages = write_site_data(site.site_data(claims, clusters, targets), str(tmp_path / "site"))
    files = [json.loads(f.read_text()) for f in Path(tmp_path / "site").rglob("*.json")]
    assert len(files) == 4
    expected = {
        "all": (3, 2, 5, 2.1, [{"id": 0, "name": "X", "skills": ["X", "Y"], "count": 2}, {"id": 1, "name": "Z", "skills": ["Z"], "count": 1}],
                [{"skill": "W", "required": 0, "current": 0, "gap": 0, "priority": None}]),
        "Ops": (2, 1, 2, 2.3, [{"id": 0, "name": "Y", "skills": ["Y", "X"], "count": 2}],
                [{"skill": "X", "required": 9, "current": 1, "gap": 8, "priority": "High"},
                 {"skill": "Y", "required": 3, "current": 1, "gap": 2, "priority": "Low"}]),
        "R/D": (1, 1, 1, 3.0, [{"id": 0, "name": "X", "skills": ["X"], "count": 1}], []),
        "": (1, 1, 1, 2.0, [{"id": 0, "name": "X", "skills": ["X"], "count": 1}], []),
    }
    names = ["totalSkills", "totalClusters", "totalEmployees", "avgProficiency", "clusters", "gaps"]
    assert {f.pop("department"): f for f in files} == {d: dict(zip(names, row)) for d, row in expected.items()}
    assert {r.department: r.asDict(recursive=True)["gaps"] for r in pages.collect()} == {d: row[-1] for d, row in expected.items()}
