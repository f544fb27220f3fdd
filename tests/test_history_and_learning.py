"""Claims history, learning paths, gap trends and mixed uploads on small tables with known results."""

from datetime import date

import pytest

from talentlens.operators import assessments, gaps, snapshots
from talentlens.plans.etl import run_upload_etl
from talentlens.plans.learning_reports import run_learning_paths

JAN, APR, JUL = date(2025, 1, 6), date(2025, 4, 7), date(2025, 7, 7)
FILES = {JAN: "raw/skills_data_20250106.csv", APR: "raw/late/skills_data_20250407.csv", JUL: "skills_data_20250707.csv"}


def uploads(spark, *claims):
    """Raw rows from (date, employee, skill, level)."""
    return spark.createDataFrame([(e, None, "Ops", s, level, None, FILES[d]) for d, e, s, level in claims],
                                 "employee_id string, name string, department string, skill string, "
                                 "proficiency string, years_experience string, source_file string")


def test_history_splits_at_pauses_and_new_levels(spark):
    raw = uploads(spark, (JAN, "a", "x", "Expert"), (JUL, "a", " X", "Expert"), (JAN, "b", "x", "Beginner"),
                  (APR, "b", "x", "Beginner"), (APR, "b", "x", "Beginner"), (JUL, "b", "x", "Advanced"))
    rows = snapshots.claims_history(snapshots.snapshot_scores(raw), snapshots.snapshot_dates(raw)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("a", "X", 4, JAN, APR), ("a", "X", 4, JUL, None), ("b", "X", 1, JAN, JUL), ("b", "X", 3, JUL, None)], key=str)


def test_recommendations_follow_learners(spark, tmp_path):
    raw = uploads(spark, *[(JAN, e, "x", None) for e in "abc"], *[(APR, e, "y", None) for e in "ab"],
                  (APR, "c", "z", None), (JUL, "d", "x", None), (JUL, "a", "y", None))
    rows = run_learning_paths(raw, str(tmp_path / "paths")).collect()
    assert sorted(map(tuple, rows)) == [("d", "Y", "X", 2), ("d", "Z", "X", 1)]
    paths = spark.read.parquet(str(tmp_path / "paths"))
    assert sorted(map(tuple, paths.collect())) == [("X", "Y", 2), ("X", "Z", 1)]


def test_latest_plan_in_force_counts(spark):
    plans = spark.createDataFrame(
        [(1, " Ops", "x", 9, None, JAN, None), (2, "Ops", "X ", 2, "expert", APR, JUL), (3, "Ops", "x", 4, "?", APR, JUL),
         (4, "Ops", "y", 1, None, JUL, JAN)],
        "plan_id long, department string, skill string, required long, min_proficiency string, valid_from date, valid_to date")
    dates = spark.createDataFrame([(d,) for d in FILES], "snapshot_date date")
    in_force = gaps.plans_in_force(plans, dates)
    assert sorted(map(tuple, in_force.collect())) == [(JAN, "Ops", "X", 9, 1), (APR, "Ops", "X", 4, 2), (JUL, "Ops", "X", 9, 1)]
    claims = snapshots.snapshot_claims(uploads(spark, (APR, "a", "x", "Beginner"), (APR, "b", "x", "Expert")))
    rows = gaps.department_gap_trend(claims, in_force).collect()
    assert sorted((r.snapshot_date, r.current, r.gap, r.priority, r.gap_change) for r in rows) == [
        (JAN, 0, 9, "High", None), (APR, 1, 3, "Medium", -6), (JUL, 0, 9, "High", 6)]


def test_requests_see_their_department(spark):
    scores = spark.createDataFrame([("a", "Ops", 4, 1, None, 2), ("b", "Ops", None, 1, None, 2), ("c", None, 1, 1, 1, 1)],
                                   "employee_id string, department string, korva_score int, tesseldb_score int, "
                                   "nimbus_cloud_score int, vectra_ml_score int")
    requests = spark.createDataFrame([(1, ["korva ", "Korva", None, "Cobol"], "Ops"), (2, ["KORVA"], "all"), (3, ["korva"], "None"),
                                      (4, None, None), (5, [], None)],
                                     "request_id long, skill_categories array<string>, department string")
    rows = assessments.requested_skill_assessments(scores, requests).collect()
    assert sorted(map(tuple, rows)) == [(1, "COBOL", 2, 0, None), (1, "KORVA", 2, 1, 4.0), (2, "KORVA", 3, 2, 2.5),
                                        (3, "KORVA", 0, 0, None)]


def test_uploads_with_mixed_headers(spark, tmp_path):
    first, second, bad = tmp_path / "1.csv", tmp_path / "2.csv", tmp_path / "3.csv"
    first.write_text('employee_id,name,department,skill,proficiency,years_experience\na,Ann,Ops,x,Expert,3\n"","N",O,x,,\n')
    second.write_text("a.b (c),source_file,years_experience,proficiency,skill,department,name,employee_id\n"
                      " Kept ,s,5,Expert,x,Ops,Ann,a\n,,1,,y,,,b\n")
    table = run_upload_etl(spark, {"one": str(first), "two": str(second)}, str(tmp_path / "out")).claims
    assert table.columns == ["employee_id", "name", "department", "skill", "proficiency", "years_experience",
                             "proficiency_score", "source_file", "a.b (c)", "source_file_"]
    assert sorted(map(tuple, table.collect())) == [("a", "Ann", "Ops", "X", "EXPERT", 5, 4, "two", " Kept ", "s"),
                                                   ("b", None, None, "Y", None, 1, 2, "two", None, None)]
    bad.write_text("employee_id,name\na,b\n")
    with pytest.raises(ValueError, match="skill"):
        run_upload_etl(spark, {"three": str(bad)}, str(tmp_path / "out"))


def test_damaged_rows_are_set_aside_whole(spark, tmp_path):
    """Uploads with two headers; the damaged rows are made up."""
    header = "employee_id,name,department,skill,proficiency,years_experience"
    texts = {
        "a": f'{header}\ne1,Ann,Ops,SQL,Expert,3\ne2,"x, ""y""\nz", Ops ,R\n,,,,,,\n"",é,Ops,"a,b",Expert,1\n',
        "b": f"{header}\ne3,Bo,Ops,SQL,Expert,3\n",
        "c": "note," + header + '\nhi,e4,Cy,Ops,"C, D",Expert,3\ne5\n',
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    out = run_upload_etl(spark, {name: str(tmp_path / f"{name}.csv") for name in texts}, str(tmp_path / "out"))
    assert sorted((r.employee_id, r.skill, r.note) for r in out.claims.collect()) == [
        ("e1", "SQL", None), ("e3", "SQL", None), ("e4", "C, D", "hi")]
    assert sorted((r.source_file, r.field_count, r.fields) for r in out.rejects.collect()) == [
        ("a", 4, ["e2", 'x, "y"\nz', " Ops ", "R"]), ("a", 7, [""] * 7), ("c", 1, ["e5"])]
    assert {r.source_file: (r.intact, r.damaged) for r in out.uploads.collect()} == {"a": (2, 2), "b": (1, 0), "c": (1, 1)}
