"""Reports across dated snapshots, and the current-skills upsert job."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions.claims import is_dated_file, snapshot_date
from talentlens.operators import snapshots, turnover
from talentlens.operators.cleaning import prepare_claims
from talentlens.plans.etl import raw_claims
from talentlens.session import remove_folder, scratch_path, written

# Cleaned claims of dated uploads, deduplicated within each snapshot date, as
# SQL over ``skill_records``.
SNAPSHOT_CLAIMS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
           PARTITION BY snapshot_date, employee_id, skill
           ORDER BY proficiency_score DESC NULLS LAST, years_experience DESC NULLS LAST,
                    proficiency DESC NULLS LAST, department DESC NULLS LAST,
                    name DESC NULLS LAST, source_file DESC NULLS LAST,
                    loaded_at DESC NULLS LAST) AS survivor_rank
  FROM (
    SELECT employee_id, name, trim(department, ' ') AS department,
           trim(replace(upper(skill), 'ẞ', 'SS'), ' ') AS skill,
           trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ') AS proficiency,
           TRY_CAST(regexp_extract(trim(years_experience, ' '),
                    '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS years_experience,
           CASE trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ')
                WHEN 'BEGINNER' THEN 1 WHEN 'INTERMEDIATE' THEN 2
                WHEN 'ADVANCED' THEN 3 WHEN 'EXPERT' THEN 4 ELSE 2 END AS proficiency_score,
           source_file, loaded_at,
           strptime(regexp_extract(source_file, 'skills_data_([0-9]{8})', 1), '%Y%m%d')::DATE
             AS snapshot_date
    FROM skill_records
    WHERE employee_id IS NOT NULL AND skill IS NOT NULL
      AND regexp_matches(source_file, 'skills_data_[0-9]{8}')) s
) r WHERE survivor_rank = 1
"""

SKILL_TREND_SQL = f"""
WITH d AS (
  SELECT snapshot_date, skill, count(*) AS holders, avg(proficiency_score) AS avg_proficiency
  FROM ({SNAPSHOT_CLAIMS_SQL}) c GROUP BY snapshot_date, skill)
SELECT snapshot_date, skill, holders, avg_proficiency,
       holders - lag(holders) OVER w AS holders_change,
       avg_proficiency - lag(avg_proficiency) OVER w AS avg_proficiency_change
FROM d WINDOW w AS (PARTITION BY skill ORDER BY snapshot_date)
"""

EMPLOYEE_SKILL_PROGRESS_SQL = f"""
SELECT employee_id, skill, snapshot_date, previous_date, previous_score, score FROM (
  SELECT employee_id, skill, snapshot_date,
         lag(snapshot_date) OVER w AS previous_date,
         lag(proficiency_score) OVER w AS previous_score,
         proficiency_score AS score
  FROM ({SNAPSHOT_CLAIMS_SQL}) c
  WINDOW w AS (PARTITION BY employee_id, skill ORDER BY snapshot_date))
WHERE previous_date IS NOT NULL AND score <> previous_score
"""

DEPARTMENT_TREND_SQL = f"""
WITH d AS (
  SELECT snapshot_date, department, count(DISTINCT employee_id) AS headcount,
         count(DISTINCT skill) AS skills, avg(proficiency_score) AS avg_proficiency
  FROM ({SNAPSHOT_CLAIMS_SQL}) c GROUP BY snapshot_date, department)
SELECT snapshot_date, department, headcount, skills, avg_proficiency,
       headcount - lag(headcount) OVER w AS headcount_change,
       avg_proficiency - lag(avg_proficiency) OVER w AS avg_proficiency_change
FROM d WINDOW w AS (PARTITION BY department ORDER BY snapshot_date)
"""

CURRENT_SKILLS_UPSERT_SQL = f"""
SELECT employee_id, skill, name, department, proficiency, proficiency_score,
       years_experience, snapshot_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, skill ORDER BY snapshot_date DESC) AS latest
  FROM ({SNAPSHOT_CLAIMS_SQL}) c)
WHERE latest = 1
"""


SKILL_CLAIMS_HISTORY_SQL = f"""
WITH dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS position,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
  FROM (SELECT DISTINCT snapshot_date FROM ({SNAPSHOT_CLAIMS_SQL}) c)),
steps AS (
  SELECT c.*, position, following,
         coalesce(lag(position) OVER w = position - 1 AND lag(proficiency_score) OVER w = proficiency_score,
                  false) AS goes_on
  FROM ({SNAPSHOT_CLAIMS_SQL}) c JOIN dates USING (snapshot_date)
  WINDOW w AS (PARTITION BY employee_id, skill ORDER BY position)),
runs AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY employee_id, skill ORDER BY position) AS run
  FROM steps)
SELECT employee_id, skill, any_value(proficiency_score) AS proficiency_score,
       min(snapshot_date) AS valid_from, max(following) FILTER (is_last) AS valid_to
FROM (SELECT *, max(position) OVER (PARTITION BY employee_id, skill, run) = position AS is_last FROM runs)
GROUP BY employee_id, skill, run
"""

SKILL_TURNOVER_SQL = f"""
WITH claims AS (SELECT snapshot_date, employee_id, skill FROM ({SNAPSHOT_CLAIMS_SQL}) c),
people AS (SELECT DISTINCT snapshot_date, employee_id FROM claims),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
          FROM (SELECT DISTINCT snapshot_date FROM claims)),
held AS (
  SELECT snapshot_date, previous, employee_id, skill, bool_or(is_now) AS now, bool_or(NOT is_now) AS before
  FROM (SELECT d.*, employee_id, skill, true AS is_now FROM dates d JOIN claims c ON c.snapshot_date = d.snapshot_date
        UNION ALL SELECT d.*, employee_id, skill, false FROM dates d JOIN claims c ON c.snapshot_date = d.previous)
  WHERE previous IS NOT NULL GROUP BY ALL)
SELECT h.snapshot_date, skill, count(*) FILTER (before) AS previous_holders, count(*) FILTER (now) AS holders,
       count(*) FILTER (now AND p.employee_id IS NULL) AS joined,
       count(*) FILTER (now AND NOT before AND p.employee_id IS NOT NULL) AS learned,
       count(*) FILTER (before AND NOT now AND n.employee_id IS NOT NULL) AS dropped,
       count(*) FILTER (before AND n.employee_id IS NULL) AS departed
FROM held h
LEFT JOIN people n ON n.snapshot_date = h.snapshot_date AND n.employee_id = h.employee_id
LEFT JOIN people p ON p.snapshot_date = h.previous AND p.employee_id = h.employee_id
GROUP BY h.snapshot_date, skill
"""


def snapshot_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_claims(raw_claims(spark, tables_dir))


def snapshot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_scores(raw_claims(spark, tables_dir))


def skill_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders and mean proficiency per skill and snapshot, with changes."""
    return snapshots.skill_trend(snapshot_scores(spark, tables_dir))


def skill_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who joined, learned, dropped or left with each skill between snapshots."""
    raw = raw_claims(spark, tables_dir)
    claims = snapshots.dated_claims(raw.select("employee_id", "skill", "proficiency", "source_file"))
    return turnover.skill_turnover(claims, snapshots.snapshot_dates(raw))


def employee_skill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of an employee's score in a skill between consecutive snapshots."""
    scores = snapshots.snapshot_scores(raw_claims(spark, tables_dir), together=("employee_id", "skill"))
    return snapshots.employee_skill_progress(scores)


def run_claims_history(raw: DataFrame, output_path: str) -> DataFrame:
    """Write who held which skill at which level from when to when; the table as written."""
    scores = snapshots.snapshot_scores(raw, together=("employee_id", "skill"))
    snapshots.claims_history(scores, snapshots.snapshot_dates(raw)).write.mode("overwrite").parquet(output_path)
    return raw.sparkSession.read.parquet(output_path)


def skill_claims_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims history of a tables folder, written to scratch storage."""
    return run_claims_history(raw_claims(spark, tables_dir), scratch_path(spark, "skill_claims_history"))


def department_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, distinct skills and mean proficiency per department and snapshot, with changes."""
    columns = ["employee_id", "department", "skill", "proficiency", "years_experience", "source_file"]
    claims = snapshots.snapshot_claims(raw_claims(spark, tables_dir).select(*columns))
    columns = [*snapshots.SNAPSHOT_KEYS, "department", "proficiency_score"]
    # As many rows as there are claims: a table packs them far better than a checkpoint.
    return snapshots.department_trend(written(claims.select(*columns), "department_trend"))


def run_current_skills_upsert(spark: SparkSession, raw: DataFrame, output_path: str,
                              current_path: str | None = None) -> DataFrame:
    """Upsert dated snapshots into the current-skills table and write it.

    ``current_path`` names an earlier current table to merge into; without it
    the table is built from the snapshots alone. Rows are ordered by snapshot
    date, never by arrival, so late uploads cannot replace newer claims.
    """
    current = spark.read.parquet(current_path) if current_path else None
    merged = snapshots.upsert_current_skills(current, snapshots.dated_claims(raw))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _store_buckets(claims: DataFrame, path: str) -> str:
    """Write a table bucketed and sorted by its keys under ``path``; its name in the catalog."""
    name = "current_skills_" + re.sub(r"\W", "_", path)[-80:]
    buckets = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    claims.write.bucketBy(buckets, "employee_id", "skill").sortBy("employee_id", "skill").option("path", path).saveAsTable(name)
    return name


def _upload_claims(raw: DataFrame, files: list[str], day: date | None) -> DataFrame:
    """The claims of one snapshot, one row per (employee_id, skill).

    A snapshot has few rows with equal keys. Reducing them before the shuffle would
    sort all rows once more for little, so they are brought together first.
    """
    claims = prepare_claims(raw.where(F.col("source_file").isin(files))).select(
        *[c for c in snapshots.CURRENT_SKILLS_COLUMNS if c != "snapshot_date"]).repartition("employee_id", "skill")
    return snapshots.upsert_current_skills(None, claims.withColumn("snapshot_date", F.lit(day).cast("date")))


def upsert_snapshots(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Merge the dated snapshots in ``raw`` one after another into a current-skills table.

    The table is bucketed by employee and skill, so a merge moves the new snapshot
    to the stored claims and leaves these where they are. Every merge writes the
    next version to its own subfolder of ``folder`` and then removes the one
    before, so one that fails leaves the last version whole. The files of a
    snapshot are picked by name, which the Parquet scan can use to skip row groups.
    """
    uploads = (raw.where(is_dated_file("source_file")).select("source_file").distinct()
               .groupBy(snapshot_date("source_file").alias("day"))
               .agg(F.collect_list("source_file").alias("files")).orderBy("day").collect())
    current = _store_buckets(snapshots.upsert_current_skills(None, snapshots.dated_claims(raw.limit(0))), f"{folder}/version-0")
    for version, upload in enumerate(uploads, 1):
        merged = snapshots.merge_newer_claims(spark.table(current), _upload_claims(raw, upload["files"], upload["day"]))
        older, current = current, _store_buckets(merged, f"{folder}/version-{version}")
        spark.sql(f"DROP TABLE {older}")
        remove_folder(spark, f"{folder}/version-{version - 1}")
    return spark.table(current)


def current_skills_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-skills table after every dated snapshot of a tables folder is merged into it."""
    return upsert_snapshots(spark, raw_claims(spark, tables_dir), scratch_path(spark, "current_skills"))
