import datetime

import pytest

from talentlens.operators import audits, snapshots
from talentlens.plans import audit_reports, skill_reports, snapshot_reports
from talentlens.schemas import SKILL_RECORDS_SCHEMA
from talentlens.session import scratch_path

D = datetime.datetime


def records(spark, rows):
    return spark.createDataFrame(rows, SKILL_RECORDS_SCHEMA)


# Made-up uploads: two dated snapshots, a late copy of the first landing after
# the second, and an undated re-upload.
UPLOADS = [
    ("e1", "Ann", "Ops", "Go", "Beginner", "1", "raw/skills_data_20250106.csv", D(2025, 1, 6)),
    ("e1", "Ann", "Ops", "Go", "Expert", "2", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
    ("e2", "Bo", "Ops", "Go", "Advanced", "3", "raw/late/skills_data_20250106.csv", D(2025, 5, 1)),
    ("e2", "Bo", "Ops", "Go", "Beginner", "3", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
    ("e1", "Ann", "Ops", "Go", "Advanced", "9", "raw/skills_data.csv", D(2025, 4, 9)),
]


def test_manifest_marks_late_and_undated_files(spark):
    rows = {r.source_file: r for r in audits.upload_manifest(records(spark, UPLOADS)).collect()}
    assert rows["raw/late/skills_data_20250106.csv"].late is True
    assert rows["raw/late/skills_data_20250106.csv"].snapshot_date == datetime.date(2025, 1, 6)
    assert rows["raw/skills_data_20250106.csv"].late is False
    assert rows["raw/skills_data_20250407.csv"].employees == 2
    assert rows["raw/skills_data.csv"].snapshot_date is None and rows["raw/skills_data.csv"].late is False


def test_quality_report_counts_each_check(spark):
    rows = UPLOADS + [
        (None, "X", "Ops", "Go", "guru", "n/a", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
        ("e3", "Cy", "Ops", "  ", None, "", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
        ("e3", "Cy", "Ops", None, "Expert", "4", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
        ("e3", "Cy", "Ops", None, "Expert", "4", "raw/skills_data_20250407.csv", D(2025, 4, 7)),
    ]
    got = {r.check: r.rows for r in audits.record_quality_report(records(spark, rows)).collect()}
    assert got == {"null_employee_id": 1, "null_skill": 2, "blank_skill": 1, "unknown_proficiency": 2,
                   "bad_years": 2, "repeated_row": 1, "merged_claims": 3, "undated_file": 1, "late_file": 1}


def test_late_files_count_for_their_own_snapshot(spark):
    dated = snapshots.snapshot_scores(records(spark, UPLOADS))
    trend = {(r.snapshot_date, r.skill): r for r in snapshots.skill_trend(dated).collect()}
    first = trend[(datetime.date(2025, 1, 6), "GO")]
    second = trend[(datetime.date(2025, 4, 7), "GO")]
    assert (first.holders, second.holders, second.holders_change) == (2, 2, 0)
    progress = sorted((r.employee_id, r.previous_score, r.score)
                      for r in snapshots.employee_skill_progress(dated).collect())
    assert progress == [("e1", 1, 4), ("e2", 3, 1)]
    current = {r.employee_id: r for r in snapshots.upsert_current_skills(
        None, snapshots.dated_claims(records(spark, UPLOADS))).collect()}
    assert current["e1"].proficiency_score == 4 and current["e2"].proficiency_score == 1
    assert current["e2"].snapshot_date == datetime.date(2025, 4, 7)


def test_merging_snapshots_equals_a_rebuild(spark):
    """Whether a snapshot is newer, older or merged before."""
    first, second, late = (records(spark, [u]) for u in UPLOADS[:3])
    second = second.unionByName(records(spark, [UPLOADS[3]]))
    current = None
    for version, upload in enumerate((second, late, first, second)):
        path = scratch_path(spark, f"current-{version}")
        snapshot_reports.run_current_skills_upsert(spark, upload, path, current)
        current = path
    merged = sorted(spark.read.parquet(current).collect())
    assert merged == sorted(snapshots.upsert_current_skills(None, snapshots.dated_claims(records(spark, UPLOADS))).collect())
    assert merged == sorted(snapshot_reports.upsert_snapshots(
        spark, records(spark, UPLOADS), scratch_path(spark, "current")).collect())
    assert [(r.employee_id, r.proficiency_score) for r in merged] == [("e1", 4), ("e2", 1)]


def test_merging_no_dated_snapshot_gives_an_empty_table(spark):
    undated = records(spark, UPLOADS[4:])
    assert snapshot_reports.upsert_snapshots(spark, undated, scratch_path(spark, "current")).count() == 0


def test_input_profile_counts_and_shows_a_row(spark, small_dir):
    got = audit_reports.input_profile(spark, small_dir).first()
    raw = spark.read.parquet(f"{small_dir}/skill_records.parquet")
    assert got.record_count == raw.count() and got.column_names == raw.columns
    sample = raw
    for name, value in got.sample.asDict().items():
        sample = sample.where(sample[name].eqNullSafe(value))
    assert sample.count() >= 1


def test_stored_claims_are_not_moved_by_a_merge(spark, tmp_path):
    stored = snapshot_reports.upsert_snapshots(spark, records(spark, UPLOADS), str(tmp_path / "current"))
    merged = snapshots.merge_newer_claims(stored, snapshots.upsert_current_skills(None, snapshots.dated_claims(records(spark, UPLOADS))))
    plan = merged._jdf.queryExecution().explainString(merged.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    left = plan[plan.index("Join"):].split("Exchange")[0]
    assert "Bucketed: true" in left and plan.count("Exchange hashpartitioning") == 1
    assert [p.name for p in (tmp_path / "current").iterdir() if p.is_dir()] != []


def test_snapshot_rows_are_sorted_only_once_together(spark):
    """The rows of a snapshot hardly share keys, so a sort before they are brought together gains nothing."""
    claims = snapshot_reports._upload_claims(records(spark, UPLOADS[:1]), [UPLOADS[0][0]], datetime.date(2025, 1, 6))
    plan = claims._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan.split("Exchange hashpartitioning")[1]


@pytest.mark.parametrize("job", [skill_reports.headline_metrics, snapshot_reports.department_trend, audit_reports.duplicate_claims])
def test_claims_are_not_copied_for_each_count(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_repeated_rows_are_counted_without_moving_whole_rows(spark):
    """Also among rows that differ only in which columns are null."""
    rows = [("e1", None, "x", "Go"), ("e1", None, "x", "Go"), ("e1", "x", None, "Go"), ("e2", "x", None, "Go")]
    raw = spark.createDataFrame([(*r, "Expert", "3", "f", None) for r in rows], SKILL_RECORDS_SCHEMA)
    report = audits.record_quality_report(raw)
    counts = {r.check: r.rows for r in report.collect()}
    assert counts["repeated_row"] == 1 and counts["merged_claims"] == 2
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(" in plan and "named_struct(" not in plan


def test_department_trend_reads_its_claims_from_a_table(spark, small_dir):
    """A checkpoint of all claims takes several times the space."""
    plan = snapshot_reports.department_trend(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" in plan and "LogicalRDD" not in plan
