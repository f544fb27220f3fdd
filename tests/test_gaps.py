import datetime

from talentlens.operators import gaps
from talentlens.schemas import CLAIMS_SCHEMA

T0 = datetime.datetime(2025, 1, 1)


def claims(spark, rows):
    full = [(e, "n", d, s, "X", 1, score, "f", T0) for e, d, s, score in rows]
    return spark.createDataFrame(full, CLAIMS_SCHEMA)


def targets(spark, rows):
    return spark.createDataFrame(rows, "target_id bigint, skill string, department string, required bigint, "
                                       "min_proficiency string, set_at timestamp")


def test_current_targets_latest_revision(spark):
    t = targets(spark, [
        (1, " sql ", None, 5, None, T0),
        (2, "SQL", None, 9, "advanced", T0 + datetime.timedelta(days=1)),
        (3, "SQL", None, 7, "expert", T0 + datetime.timedelta(days=1)),
        (4, "Go", " Ops ", 2, "guru", T0),
    ])
    cur = {(r.skill, r.department): r for r in gaps.current_staffing_targets(t).collect()}
    assert cur[("SQL", None)].target_id == 3 and cur[("SQL", None)].min_score == 4
    assert cur[("GO", "Ops")].min_score == 2


def test_gaps_bands_and_missing_skill(spark):
    c = claims(spark, [("e1", "Ops", "SQL", 4), ("e2", "Ops", "SQL", 2), ("e3", "Ops", "GO", 3)])
    t = targets(spark, [
        (1, "SQL", None, 7, "advanced", T0),   # current 1, gap 6 -> High
        (2, "GO", None, 5, None, T0),          # current 1, gap 4 -> Medium
        (3, "BLOCKCHAIN", None, 5, None, T0),  # nobody holds it, gap 5 -> High
        (4, "SQL", "Ops", 3, None, T0),        # department target: current 2, gap 1 -> Low
    ])
    cur = gaps.current_staffing_targets(t)
    rows = gaps.gap_priority(gaps.skill_gaps(c, cur)).collect()
    assert [(r.skill, r.current, r.gap, r.priority) for r in rows] == [
        ("SQL", 1, 6, "High"), ("BLOCKCHAIN", 0, 5, "High"), ("GO", 1, 4, "Medium")]
    dept = gaps.department_skill_gaps(c, cur).collect()
    assert [(r.department, r.skill, r.current, r.gap, r.priority) for r in dept] == [("Ops", "SQL", 2, 1, "Low")]


def test_priority_band_edges(spark):
    df = spark.createDataFrame([(g,) for g in [5, 4, 3, 2, 1, 0, -3]], "gap bigint")
    bands = [r.priority for r in gaps.gap_priority(df).collect()]
    assert bands == ["High", "Medium", "Medium", "Low", "Low", None, None]


def test_shortfall_and_requests(spark):
    c = claims(spark, [("e1", "Ops", "KORVA", 3), ("e2", "Ops", "KORVA", 3), ("e3", "Lab", "KORVA", 1),
                       ("e1", "Ops", "VECTRA ML", 2)])
    out = {r.skill: r for r in gaps.critical_skill_shortfall(c, [" korva", "Vectra ML", "vectra ml", "Zed"], 3)
           .collect()}
    assert set(out) == {"VECTRA ML", "ZED"}
    assert out["ZED"].missing and out["ZED"].holders == 0
    req = spark.createDataFrame([
        (1, T0, ["korva", "KORVA ", "zed"], None, "Ops"),
        (2, T0, ["korva"], 3, "all"),
        (3, T0, None, 3, None),
        (4, T0, ["zed"], 0, None),
    ], "request_id bigint, requested_at timestamp, skill_categories array<string>, threshold int, "
       "department string")
    got = sorted((r.request_id, r.skill, r.holders, r.threshold, r.missing)
                 for r in gaps.request_shortfall_batch(c, req).collect())
    assert got == [(1, "KORVA", 2, 3, False), (1, "ZED", 0, 3, True)]
