import pytest
import datetime
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talentlens.operators.cleaning import clean_scores, clean_skills
from talentlens.operators.profiles import skill_profile
from talentlens.plans import etl
from talentlens.plans.etl import run_upload_etl
from talentlens.plans.exports import export_gap_report
from talentlens.schemas import RAW_CSV_SCHEMA, SKILL_RECORDS_SCHEMA
from talentlens.session import checkpoint_root, scratch_path
from talentlens.streaming import claims_stream

T0 = datetime.datetime(2025, 1, 6, 13, 0, 10, 123456)


def test_gap_export_quotes_and_orders(spark):
    gaps = spark.createDataFrame([("A, B", 5, 1, 4, "Medium"), ('say "x"', 9, 0, 9, "High"), ("Z", 1, 3, -2, None)],
                                 "skill string, required bigint, current bigint, gap bigint, priority string")
    path = scratch_path(spark, "gap_export_test") + "/gaps.csv"
    back = export_gap_report(gaps, path)
    assert back.columns == ["Skill", "Required", "Current", "Gap", "Priority"]
    got = [tuple(r) for r in back.collect()]
    assert got == [('say "x"', 9, 0, 9, "High"), ("A, B", 5, 1, 4, "Medium"), ("Z", 1, 3, -2, None)]
    text = "".join(open(p, encoding="utf-8").read() for p in _part_files(path))
    assert text.splitlines()[0] == "Skill,Required,Current,Gap,Priority"
    assert '"A, B"' in text and '"say ""x"""' in text


def _part_files(path):
    import glob
    return sorted(glob.glob(path.replace("file:", "") + "/part-*.csv"))


levels = st.sampled_from(["Beginner", "expert ", "ADVANCED", "guru", None, "intermediate"])
years = st.sampled_from(["1", " 7 ", "3.5", "-2.9", "n/a", None, "99999999999", "0"])
claims = st.lists(st.tuples(st.sampled_from(["e1", "e2", " e1"]), st.sampled_from(["go", " GO", "Rust", None]),
                            levels, years), max_size=25)


@settings(max_examples=15, deadline=None)
@given(claims)
def test_packed_survivor_matches_full_cleaning(spark, rows):
    raw = spark.createDataFrame([(e, "n", "d", s, p, y) for e, s, p, y in rows], RAW_CSV_SCHEMA)
    full = clean_skills(raw).select("employee_id", "skill", "proficiency_score", "years_experience")
    assert sorted(clean_scores(raw).collect()) == sorted(full.collect())


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SKILL_RECORDS_SCHEMA).withColumn(
        "upload", F.col("source_file")).write.mode("overwrite").partitionBy("upload").parquet(folder)


def test_stream_merge_equals_batch_etl_across_restarts(spark):
    def rec(e, s, p, y, f, day):
        return (e, "n", "d", s, p, y, f, T0 + datetime.timedelta(days=day))
    first = [rec("e1", "go", "Beginner", "1", "f1", 0), rec("e2", "go", "Expert", "2", "f1", 0),
             rec("e1", "rust", "Advanced", "3", "f2", 1)]
    second = [rec("e1", "go", "Expert", "4", "f3", 2), rec("e2", "go", "Beginner", "9", "late_f1", 3),
              rec("e3", "sql", None, "x", "f4", 4)]
    root = scratch_path(spark, "stream_test")
    table, check = f"{root}/table", f"{root}/checkpoint"
    _land(spark, first, f"{root}/land/a")
    claims_stream.run_incremental_load(spark, f"{root}/land/*/upload=*/", table, check, max_files_per_trigger=1,
                                       compact_every=2)
    _land(spark, second, f"{root}/land/b")
    _land(spark, first[:1], f"{root}/land/resent")
    merged = claims_stream.run_incremental_load(spark, f"{root}/land/*/upload=*/", table, check,
                                                max_files_per_trigger=1, compact_every=2)
    expected = clean_skills(spark.createDataFrame(first + second, SKILL_RECORDS_SCHEMA))
    assert sorted(merged.collect()) == sorted(expected.collect())


def test_profile_refresh_equals_batch_profile(spark):
    def rec(e, s, p, y, f, day):
        return (e, "n", "d", s, p, y, f, T0 + datetime.timedelta(days=day))
    first = [rec("e1", "go", "Beginner", "1", "f1", 0), rec("e2", "go", "Expert", "2", "f1", 0),
             rec("e1", "rust", "Advanced", None, "f2", 1)]
    second = [rec("e1", "go", "Expert", "4", "f3", 2), rec("e3", "rust", "guru", "7", "f4", 3),
              rec("e2", "GO ", "Beginner", "9", "late_f1", 4)]
    root = scratch_path(spark, "profile_stream_test")
    _land(spark, first, f"{root}/land/a")
    claims_stream.run_profile_refresh(spark, f"{root}/land/*/upload=*/", f"{root}/table", f"{root}/profile",
                                      f"{root}/checkpoint", max_files_per_trigger=1, compact_every=2)
    _land(spark, second, f"{root}/land/b")
    profile = claims_stream.run_profile_refresh(spark, f"{root}/land/*/upload=*/", f"{root}/table",
                                                f"{root}/profile", f"{root}/checkpoint",
                                                max_files_per_trigger=1, compact_every=2)
    expected = skill_profile(clean_skills(spark.createDataFrame(first + second, SKILL_RECORDS_SCHEMA)))
    assert sorted(profile.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_etl_passes_further_columns_on_request(spark, tmp_path, fmt):
    from talentlens.plans.etl import run_skills_etl

    rows = [("e1", "Ada", "IT", "SQL", "Expert", "3", "Oslo"), ("e1", "Ada", "IT", "sql ", "Beginner", "9", "Rome")]
    uploads = spark.createDataFrame(rows, [*RAW_CSV_SCHEMA.fieldNames(), "site"])
    uploads.coalesce(1).write.format(fmt).option("header", True).save(str(tmp_path / "in"))
    kept = run_skills_etl(spark, str(tmp_path / "in"), str(tmp_path / "kept"), fmt, "kept_claims", keep_extra=True).table
    assert [(r.skill, r.proficiency_score, r.site) for r in kept.collect()] == [("SQL", 4, "Oslo")]
    plain = run_skills_etl(spark, str(tmp_path / "in"), str(tmp_path / "plain"), fmt, "plain_claims").table
    assert plain.count() == 1 and "site" not in plain.columns


def test_old_uploads_are_still_read(spark, small_dir, tmp_path):
    import os
    import time

    from talentlens.streaming.claims_stream import upload_stream

    rows = spark.read.parquet(f"{small_dir}/skill_records.parquet").limit(5)
    for name, days in (("new", 0), ("old", 30)):
        rows.coalesce(1).write.parquet(str(tmp_path / "uploads" / name))
        for file in (tmp_path / "uploads" / name).iterdir():
            os.utime(file, (time.time() - days * 86400,) * 2)
    query = (upload_stream(spark, f"{tmp_path}/uploads/*").writeStream.format("memory").queryName("old_uploads")
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination(120)
    assert spark.table("old_uploads").count() == 10


def test_upload_etl_leaves_only_its_outputs(spark, tmp_path, monkeypatch):
    """The parsed uploads are as large as the input, so their copy goes once all outputs are written."""
    (tmp_path / "in.csv").write_text("employee_id,name,department,skill,proficiency,years_experience\ne1,Ann,Ops,Go,Expert,3\ne2,Bo\n")
    checkpoint_root(spark)  # sets the session's own checkpoint folder
    own = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    monkeypatch.setattr(etl, "scratch_path", lambda spark, name: str(tmp_path / "scratch" / name))
    before = {*own.rglob("rdd-*")}
    result = run_upload_etl(spark, {"in": str(tmp_path / "in.csv")}, str(tmp_path / "out"))
    assert (result.claims.count(), result.rejects.count(), result.uploads.count()) == (1, 1, 1)
    assert {*own.rglob("rdd-*")} <= before and not [*(tmp_path / "scratch").glob("*")]


def test_batches_are_stored_as_cleaned_and_merged_when_read(spark, tmp_path):
    """Storing a batch moves no rows, so rows with one key stay side by side until the table is read."""
    rows = [("e1", "Ann", "Ops", skill, "Expert", years, "f", None) for skill, years in (("Go", "3"), ("go ", "5"))]
    sink = claims_stream.ClaimsSink(str(tmp_path))
    sink(spark.createDataFrame(rows, SKILL_RECORDS_SCHEMA), 0)
    assert spark.read.parquet(f"{tmp_path}/changes/batch_id=0").count() == 2
    assert [(r.skill, r.years_experience) for r in claims_stream.read_claims_table(spark, str(tmp_path)).collect()] == [("GO", 5)]


def test_compacted_table_is_read_without_a_shuffle(spark, tmp_path):
    """A compacted table has one row per key, so that reading it need not reduce it again."""
    rows = [("e1", "Ann", "Ops", skill, "Expert", years, "f", None) for skill, years in (("Go", "3"), ("go ", "5"))]
    claims_stream.ClaimsSink(str(tmp_path), compact_every=1)(spark.createDataFrame(rows, SKILL_RECORDS_SCHEMA), 0)
    scores = claims_stream.read_claim_scores(spark, str(tmp_path))
    assert [tuple(r) for r in scores.collect()] == [("e1", "GO", 4, 5)]
    table = claims_stream.read_claims_table(spark, str(tmp_path))
    assert [(r.skill, r.years_experience) for r in table.collect()] == [("GO", 5)]
    assert not any("Exchange" in df._jdf.queryExecution().executedPlan().toString() for df in (scores, table))
