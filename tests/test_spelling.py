"""Misspelt skill names against a search over all pairs."""

from talentlens.operators.spelling import merge_spellings, spelling_corrections
from talentlens.plans import etl, skill_names


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def corrected(holders):
    """skill -> the end of its chain of corrections, by comparing all names."""
    fit = [s for s in holders if len(s) >= 5]
    step = {}
    for s in fit:
        near = [(-holders[t], t.encode(), t) for t in fit if holders[t] >= 10 * holders[s] and one_edit(s, t)]
        if near:
            step[s] = min(near)[2]
    ends = {}
    for s in step:
        t = step[s]
        while t in step:
            t = step[t]
        ends[s] = (t, holders[s], holders[t])
    return ends


def rows(df):
    return {r.skill: (r.correct_skill, r.holders, r.correct_holders) for r in df.collect()}


def test_made_up_names(spark):
    """Chains, ties, short names, spaces and characters beyond ASCII; the misspellings are made up."""
    holders = {"KORVA": 1000, "KORVAX": 100, "KORVAXY": 10, "KORVAXYZ": 1, "ORVA": 1, "KORV": 1, "KORWA": 5, "KORVÄ": 1,
               "KOVRA": 1, "K ORVA": 1, "KORVA ": 1, "AAAAA": 20, "AAAAB": 20, "AAAAC": 2, "AAAAAA": 2, "AAA": 1,
               "😀😀😀😀😀": 30, "😀😀😀😀x": 3, "😀😀😀😀": 1, "LONELY": 1, "L" * 1000: 1}
    claims = spark.createDataFrame([(f"e{i}", s, 1 + i % 4) for s, n in holders.items() for i in range(n)],
                                   "employee_id string, skill string, proficiency_score int")
    wanted = corrected(holders)
    assert wanted["KORVAXYZ"][0] == "KORVA" and wanted["AAAAC"][0] == "AAAAA" and "KOVRA" not in wanted
    found = spelling_corrections(claims)
    assert rows(found) == wanted

    merged = {}
    for s, n in holders.items():
        for i in range(n):
            key = (f"e{i}", wanted[s][0] if s in wanted else s)
            merged[key] = max(merged.get(key, 0), 1 + i % 4)
    got = merge_spellings(claims, found).collect()
    assert len(got) == len(merged) and {(r.employee_id, r.skill): r.proficiency_score for r in got} == merged


def test_uploaded_names(spark, mid_dir, tmp_path):
    claims = etl.clean_claims(spark, mid_dir)
    holders = {r.skill: r["count"] for r in claims.groupBy("skill").count().collect()}
    wanted = corrected(holders)
    assert wanted
    assert rows(skill_names.run_spelling_merge(claims, str(tmp_path / "merged"))) == wanted
    merged = spark.read.parquet(str(tmp_path / "merged"))
    assert merged.columns == claims.columns
    assert merged.count() == merged.select("employee_id", "skill").distinct().count()
    assert {r.skill for r in merged.select("skill").distinct().collect()} == set(holders) - set(wanted)


def test_no_claims(spark):
    assert spelling_corrections(spark.createDataFrame([], "employee_id string, skill string")).count() == 0


def test_merged_claims_are_not_sorted_before_the_shuffle(spark):
    claims = spark.createDataFrame([("e1", "KORVA", 2)], "employee_id string, skill string, proficiency_score int")
    corrections = spark.createDataFrame([("KORVAA", "KORVA")], "skill string, correct_skill string")
    plan = merge_spellings(claims, corrections.hint("broadcast"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rsplit("Exchange hashpartitioning(employee_id", 1)[1]
