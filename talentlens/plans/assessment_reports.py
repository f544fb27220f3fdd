"""Reports over assessments and over the employee-by-skill matrix of claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.functions.claims import clean_label
from talentlens.operators import assessments, matrix, snapshots
from talentlens.plans.etl import CLEAN_CLAIMS_SQL, department_claims, raw_claims
from talentlens.plans.snapshot_reports import SNAPSHOT_CLAIMS_SQL
from talentlens.session import scratch_path
from talentlens.sources.tables import read_assessments, read_skill_requests, register_path

EMPLOYEE_SKILLS_TABLE = "employee_skills"

CURRENT_ASSESSMENTS_SQL = """
SELECT employee_id, trim(department, ' ') AS department, korva_score, tesseldb_score,
       nimbus_cloud_score, vectra_ml_score, assessed_at
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY assessed_at DESC) AS latest
      FROM employee_skill_scores)
WHERE latest = 1
"""

TRAINING_RECOMMENDATIONS_SQL = f"""
SELECT employee_id, department,
       CASE WHEN korva_score < 3 THEN 'Needs Korva Training'
            WHEN tesseldb_score < 3 THEN 'Needs TesselDB Training'
            WHEN nimbus_cloud_score < 3 THEN 'Needs Nimbus Cloud Training' END AS recommendation
FROM ({CURRENT_ASSESSMENTS_SQL}) s
WHERE korva_score < 3 OR tesseldb_score < 3 OR nimbus_cloud_score < 3
"""

EMPLOYEE_WEAK_SKILLS_SQL = f"""
SELECT employee_id, department, skill, score FROM (
  SELECT employee_id, department, 'Korva' AS skill, korva_score AS score FROM ({CURRENT_ASSESSMENTS_SQL}) s
  UNION ALL SELECT employee_id, department, 'TesselDB', tesseldb_score FROM ({CURRENT_ASSESSMENTS_SQL}) s
  UNION ALL SELECT employee_id, department, 'Nimbus Cloud', nimbus_cloud_score FROM ({CURRENT_ASSESSMENTS_SQL}) s
  UNION ALL SELECT employee_id, department, 'Vectra ML', vectra_ml_score FROM ({CURRENT_ASSESSMENTS_SQL}) s)
WHERE score < 3
"""

TRAINING_NEEDS_BY_DEPARTMENT_SQL = f"""
SELECT department, recommendation, count(*) AS employees
FROM ({TRAINING_RECOMMENDATIONS_SQL}) r GROUP BY department, recommendation
"""

DEPARTMENT_SKILL_AVERAGES_SQL = f"""
SELECT department, count(DISTINCT employee_id) AS employee_count,
       avg(korva_score) AS avg_korva, avg(tesseldb_score) AS avg_tesseldb,
       avg(nimbus_cloud_score) AS avg_nimbus_cloud
FROM ({CURRENT_ASSESSMENTS_SQL}) s GROUP BY department ORDER BY employee_count DESC
"""


def _exact_round2(col: str) -> str:
    return (f"CASE WHEN count({col}) > 0 THEN "
            f"floor((200 * sum({col}) + count({col})) / (2 * count({col}))) / 100.0 END")


DEPARTMENT_HEATMAP_SQL = f"""
SELECT department, {_exact_round2('korva_score')} AS korva, {_exact_round2('tesseldb_score')} AS tesseldb,
       {_exact_round2('nimbus_cloud_score')} AS nimbus_cloud, {_exact_round2('vectra_ml_score')} AS vectra_ml,
       count(*) AS employees
FROM ({CURRENT_ASSESSMENTS_SQL}) s GROUP BY department ORDER BY employees DESC
"""

EMPLOYEE_CLUSTER_PROFILE_SQL = f"""
SELECT cluster_id, count(*) AS employee_count, {_exact_round2('korva_score')} AS avg_korva,
       {_exact_round2('tesseldb_score')} AS avg_tesseldb,
       {_exact_round2('nimbus_cloud_score')} AS avg_nimbus_cloud
FROM (SELECT *, (coalesce(korva_score >= 3, false)::INT + coalesce(tesseldb_score >= 3, false)::INT
                 + coalesce(nimbus_cloud_score >= 3, false)::INT
                 + coalesce(vectra_ml_score >= 3, false)::INT) AS cluster_id
      FROM ({CURRENT_ASSESSMENTS_SQL}) s)
GROUP BY cluster_id ORDER BY cluster_id
"""


REQUESTED_SKILL_ASSESSMENTS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, department, trim(replace(upper(category), 'ẞ', 'SS'), ' ') AS skill
  FROM (SELECT request_id, department, unnest(skill_categories) AS category FROM skill_requests)
  WHERE category IS NOT NULL),
scored AS (
  SELECT a.request_id, a.skill, s.employee_id,
         CASE a.skill WHEN 'KORVA' THEN korva_score WHEN 'TESSELDB' THEN tesseldb_score
                      WHEN 'NIMBUS CLOUD' THEN nimbus_cloud_score WHEN 'VECTRA ML' THEN vectra_ml_score END AS score
  FROM asked a LEFT JOIN ({CURRENT_ASSESSMENTS_SQL}) s
    ON a.department IS NULL OR a.department = 'all' OR a.department = s.department)
SELECT request_id, skill, count(employee_id) AS employees, count(score) AS assessed, avg(score) AS avg_score
FROM scored GROUP BY request_id, skill
"""


CLAIMS_AGAINST_ASSESSMENTS_SQL = f"""
WITH claims AS (SELECT snapshot_date, employee_id, skill, proficiency_score FROM ({SNAPSHOT_CLAIMS_SQL}) c),
dates AS (SELECT DISTINCT snapshot_date FROM claims),
scores AS (
  SELECT employee_id, assessed_at::DATE AS day,
         unnest(['KORVA', 'TESSELDB', 'NIMBUS CLOUD', 'VECTRA ML']) AS skill,
         unnest([korva_score, tesseldb_score, nimbus_cloud_score, vectra_ml_score]) AS score
  FROM (SELECT DISTINCT * FROM employee_skill_scores))
SELECT s.skill, proficiency_score AS claimed_score, count(*) AS assessments, avg(score) AS avg_score
FROM (SELECT * FROM scores ASOF JOIN dates ON day >= snapshot_date WHERE score IS NOT NULL) s
LEFT JOIN claims USING (snapshot_date, employee_id, skill)
GROUP BY s.skill, proficiency_score
"""


def _matrix_sql(fill: str) -> str:
    def col(skill):
        return f"coalesce(max(CASE WHEN skill = '{skill}' THEN proficiency_score END), {fill})"
    return f"""
SELECT employee_id, max(department) AS department,
       {col('KORVA')} AS korva_score, {col('TESSELDB')} AS tesseldb_score,
       {col('NIMBUS CLOUD')} AS nimbus_cloud_score, {col('VECTRA ML')} AS vectra_ml_score
FROM ({CLEAN_CLAIMS_SQL}) c GROUP BY employee_id
"""


EMPLOYEE_SKILL_MATRIX_SQL = _matrix_sql("NULL")

TRAINING_RECOMMENDATIONS_FROM_CLAIMS_SQL = f"""
SELECT employee_id, department,
       CASE WHEN korva_score < 3 THEN 'Needs Korva Training'
            WHEN tesseldb_score < 3 THEN 'Needs TesselDB Training'
            WHEN nimbus_cloud_score < 3 THEN 'Needs Nimbus Cloud Training' END AS recommendation
FROM ({_matrix_sql('0')}) m
WHERE korva_score < 3 OR tesseldb_score < 3 OR nimbus_cloud_score < 3
"""


def current_assessment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lazy latest-assessment-per-employee table."""
    return assessments.current_assessments(read_assessments(spark, tables_dir))


def run_current_assessments(spark: SparkSession, assessments_path: str, output_path: str,
                            table_name: str = EMPLOYEE_SKILLS_TABLE) -> DataFrame:
    """Write the latest assessment per employee and register it as ``employee_skills``."""
    current = assessments.current_assessments(spark.read.parquet(assessments_path))
    current.write.mode("overwrite").parquet(output_path)
    return register_path(spark, table_name, output_path)


def current_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest assessment per employee, written to scratch storage and registered."""
    return run_current_assessments(spark, f"{tables_dir.rstrip('/')}/employee_skill_scores.parquet",
                                   scratch_path(spark, EMPLOYEE_SKILLS_TABLE))


def training_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees assessed below three in a critical skill, first skill named."""
    return assessments.training_recommendations(current_assessment_table(spark, tables_dir))


def employee_weak_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assessed critical skill below three, per employee."""
    return assessments.employee_weak_skills(current_assessment_table(spark, tables_dir))


def training_needs_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations counted per department and skill."""
    return assessments.training_needs_by_department(training_recommendations(spark, tables_dir))


def department_skill_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: headcount and unrounded means of three skills."""
    return assessments.department_skill_averages(current_assessment_table(spark, tables_dir))


def department_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department by skill heatmap of rounded mean scores."""
    return assessments.department_heatmap(current_assessment_table(spark, tables_dir))


def requested_skill_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored request, how its department was assessed in the skills it lists."""
    return assessments.requested_skill_assessments(current_assessment_table(spark, tables_dir),
                                                   read_skill_requests(spark, tables_dir))


def employee_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of employee groups, grouped by how many skills score at least three.

    The grouping stands in for a fitted employee clustering; any labelling with
    a ``cluster_id`` column can be passed to the operator instead.
    """
    scores = current_assessment_table(spark, tables_dir)
    labelled = scores.withColumn("cluster_id", assessments.strong_skill_count(3))
    return assessments.employee_cluster_profile(labelled)


def employee_skill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims as one row per employee with a score column per critical skill."""
    return matrix.employee_skill_matrix(department_claims(spark, tables_dir))


def training_recommendations_from_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training recommendations from claims; an unclaimed skill scores 0."""
    wide = matrix.employee_skill_matrix(department_claims(spark, tables_dir), fill=0)
    return assessments.training_recommendations(wide)


def compare_claims(raw: DataFrame, scores: DataFrame, output_path: str) -> DataFrame:
    """Write every assessed score with the level claimed at that time; returns the means per claimed level."""
    assessed = [name.upper() for name in assessments.CRITICAL_SKILLS.values()]
    claims = snapshots.snapshot_scores(raw.where(clean_label("skill").isin(assessed)))
    assessments.scores_with_claims(scores, claims, snapshots.snapshot_dates(raw)).write.mode("overwrite").parquet(output_path)
    return assessments.scores_by_claimed_level(raw.sparkSession.read.parquet(output_path))


def claims_against_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How employees who claimed a level were assessed, per skill; the compared scores go to scratch storage."""
    return compare_claims(raw_claims(spark, tables_dir), read_assessments(spark, tables_dir),
                          scratch_path(spark, "claims_against_assessments"))
