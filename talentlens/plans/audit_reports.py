"""Audits of the raw uploads, run before or beside the ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators import audits, quantiles
from talentlens.plans.etl import PREPARED_CLAIMS_SQL, prepared_claims, raw_claims
from talentlens.session import scratch_path

_YEARS_SQL = ("TRY_CAST(regexp_extract(trim(years_experience, ' '), "
              "'^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)")
_LABEL_SQL = "trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ')"
_SKILL_SQL = "trim(replace(upper(skill), 'ẞ', 'SS'), ' ')"

RECORD_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT
    count(*) AS total,
    count(*) FILTER (WHERE employee_id IS NULL) AS null_employee_id,
    count(*) FILTER (WHERE skill IS NULL) AS null_skill,
    count(*) FILTER (WHERE trim(skill, ' ') = '') AS blank_skill,
    count(*) FILTER (WHERE proficiency IS NULL OR {_LABEL_SQL}
                     NOT IN ('BEGINNER', 'INTERMEDIATE', 'ADVANCED', 'EXPERT')) AS unknown_proficiency,
    count(*) FILTER (WHERE {_YEARS_SQL} IS NULL) AS bad_years,
    count(*) FILTER (WHERE employee_id IS NOT NULL AND skill IS NOT NULL) AS keyed,
    count(*) FILTER (WHERE NOT regexp_matches(source_file, 'skills_data_[0-9]{{8}}')) AS undated_file,
    count(*) FILTER (WHERE starts_with(source_file, 'raw/late/')) AS late_file
  FROM skill_records),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM skill_records)),
k AS (SELECT count(*) AS n FROM (SELECT DISTINCT employee_id, {_SKILL_SQL} FROM skill_records
                                 WHERE employee_id IS NOT NULL AND skill IS NOT NULL))
SELECT * FROM (
  SELECT 'null_employee_id' AS "check", null_employee_id AS rows FROM c UNION ALL
  SELECT 'null_skill', null_skill FROM c UNION ALL
  SELECT 'blank_skill', blank_skill FROM c UNION ALL
  SELECT 'unknown_proficiency', unknown_proficiency FROM c UNION ALL
  SELECT 'bad_years', bad_years FROM c UNION ALL
  SELECT 'repeated_row', c.total - d.n FROM c, d UNION ALL
  SELECT 'merged_claims', c.keyed - k.n FROM c, k UNION ALL
  SELECT 'undated_file', undated_file FROM c UNION ALL
  SELECT 'late_file', late_file FROM c)
"""

SKILL_NAME_VARIANTS_SQL = f"""
SELECT {_SKILL_SQL} AS skill, list_sort(list(DISTINCT skill)) AS variants, count(*) AS rows
FROM skill_records WHERE employee_id IS NOT NULL AND skill IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT skill) > 1
"""

DUPLICATE_CLAIMS_SQL = f"""
SELECT employee_id, skill, count(*) AS rows, count(DISTINCT proficiency_score) AS levels,
       min(proficiency_score) AS min_score, max(proficiency_score) AS max_score,
       count(DISTINCT source_file) AS files
FROM ({PREPARED_CLAIMS_SQL}) p
GROUP BY employee_id, skill HAVING count(*) > 1
"""

UNKNOWN_PROFICIENCY_LABELS_SQL = f"""
SELECT {_LABEL_SQL} AS label, count(*) AS rows
FROM skill_records
WHERE employee_id IS NOT NULL AND skill IS NOT NULL
  AND (proficiency IS NULL OR {_LABEL_SQL} NOT IN ('BEGINNER', 'INTERMEDIATE', 'ADVANCED', 'EXPERT'))
GROUP BY 1
"""

EMPLOYEE_IDENTITY_CONFLICTS_SQL = """
SELECT employee_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(DISTINCT trim(department, ' ')) AS departments, count(*) AS rows
FROM skill_records WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(DISTINCT name) > 1
"""

UPLOAD_MANIFEST_SQL = """
WITH f AS (
  SELECT source_file,
         CASE WHEN regexp_matches(source_file, 'skills_data_[0-9]{8}')
              THEN strptime(regexp_extract(source_file, 'skills_data_([0-9]{8})', 1), '%Y%m%d')::DATE
         END AS snapshot_date,
         count(*) AS rows, count(DISTINCT employee_id) AS employees,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM skill_records GROUP BY source_file)
SELECT a.source_file, a.snapshot_date, a.rows, a.employees, a.first_loaded, a.last_loaded,
       coalesce(EXISTS (SELECT 1 FROM f b WHERE b.snapshot_date > a.snapshot_date
                        AND b.first_loaded < a.first_loaded), false) AS late
FROM f a
"""


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw rows the cleaning drops, defaults, merges or flags."""
    return audits.record_quality_report(raw_claims(spark, tables_dir))


def skill_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings merged into each cleaned skill name."""
    return audits.skill_name_variants(raw_claims(spark, tables_dir))


def duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-skill pairs on several raw rows and how their levels disagree."""
    return audits.duplicate_claims(prepared_claims(spark, tables_dir))


def unknown_proficiency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level labels outside the four known levels."""
    return audits.unknown_proficiency_labels(raw_claims(spark, tables_dir))


def employee_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids carrying more than one name."""
    return audits.employee_identity_conflicts(raw_claims(spark, tables_dir))


def upload_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed upload file with counts, load times and lateness."""
    return audits.upload_manifest(raw_claims(spark, tables_dir))


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, column names and a sample record of the raw uploads."""
    return audits.input_profile(raw_claims(spark, tables_dir))


def store_upload_summaries(raw: DataFrame, path: str) -> DataFrame:
    """Write one summary of years of experience for every upload; the summaries as stored."""
    quantiles.upload_summaries(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def upload_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of years of experience for each snapshot date, from stored summaries of the uploads."""
    stored = store_upload_summaries(raw_claims(spark, tables_dir), scratch_path(spark, "upload_summaries"))
    return quantiles.quantiles_of(stored, F.col("snapshot_date"))
