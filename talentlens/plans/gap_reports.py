"""Gap analysis: staffing targets and shortfall requests against cleaned claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.functions.claims import snapshot_date
from talentlens.operators import gaps, snapshots, teams
from talentlens.operators.cleaning import deduplicate_claims
from talentlens.operators.training_plan import Post, training_plan
from talentlens.plans.etl import CLEAN_CLAIMS_SQL, department_claims, raw_claims, scored_claims
from talentlens.plans.snapshot_reports import SNAPSHOT_CLAIMS_SQL
from talentlens.session import checkpointed
from talentlens.sources.tables import read_skill_requests, read_staffing_plans, read_staffing_targets

CURRENT_STAFFING_TARGETS_SQL = """
SELECT skill, department, target_id, required, min_proficiency,
       CASE WHEN min_proficiency IS NULL THEN 1 WHEN min_proficiency = 'BEGINNER' THEN 1
            WHEN min_proficiency = 'INTERMEDIATE' THEN 2 WHEN min_proficiency = 'ADVANCED' THEN 3
            WHEN min_proficiency = 'EXPERT' THEN 4 ELSE 2 END AS min_score,
       set_at
FROM (
  SELECT trim(replace(upper(skill), 'ẞ', 'SS'), ' ') AS skill, trim(department, ' ') AS department,
         target_id, required, trim(replace(upper(min_proficiency), 'ẞ', 'SS'), ' ') AS min_proficiency,
         set_at,
         row_number() OVER (PARTITION BY trim(replace(upper(skill), 'ẞ', 'SS'), ' '),
                                         trim(department, ' ')
                            ORDER BY set_at DESC, target_id DESC) AS latest
  FROM staffing_targets)
WHERE latest = 1
"""

SKILL_GAPS_SQL = f"""
SELECT t.skill, t.required, count(c.employee_id) AS current, t.required - count(c.employee_id) AS gap
FROM ({CURRENT_STAFFING_TARGETS_SQL}) t
LEFT JOIN ({CLEAN_CLAIMS_SQL}) c ON c.skill = t.skill AND c.proficiency_score >= t.min_score
WHERE t.department IS NULL
GROUP BY t.skill, t.required
ORDER BY gap DESC, t.skill
"""

GAP_PRIORITY_SQL = f"""
SELECT skill, required, current, gap,
       CASE WHEN gap >= 5 THEN 'High' WHEN gap >= 3 THEN 'Medium' WHEN gap >= 1 THEN 'Low' END AS priority
FROM ({SKILL_GAPS_SQL}) g
"""

DEPARTMENT_SKILL_GAPS_SQL = f"""
SELECT department, skill, required, current, gap,
       CASE WHEN gap >= 5 THEN 'High' WHEN gap >= 3 THEN 'Medium' WHEN gap >= 1 THEN 'Low' END AS priority
FROM (
  SELECT t.department, t.skill, t.required, count(c.employee_id) AS current,
         t.required - count(c.employee_id) AS gap
  FROM ({CURRENT_STAFFING_TARGETS_SQL}) t
  LEFT JOIN ({CLEAN_CLAIMS_SQL}) c
    ON c.skill = t.skill AND c.department = t.department AND c.proficiency_score >= t.min_score
  WHERE t.department IS NOT NULL
  GROUP BY t.department, t.skill, t.required)
"""

DEPARTMENT_GAP_TREND_SQL = f"""
WITH claims AS ({SNAPSHOT_CLAIMS_SQL}),
plans AS (
  SELECT plan_id, trim(department, ' ') AS department, trim(replace(upper(skill), 'ẞ', 'SS'), ' ') AS skill,
         required, valid_from, valid_to,
         CASE trim(replace(upper(coalesce(min_proficiency, 'BEGINNER')), 'ẞ', 'SS'), ' ')
              WHEN 'BEGINNER' THEN 1 WHEN 'ADVANCED' THEN 3 WHEN 'EXPERT' THEN 4 ELSE 2 END AS min_score
  FROM staffing_plans),
in_force AS (
  SELECT * FROM (
    SELECT d.snapshot_date, p.*, row_number() OVER (PARTITION BY d.snapshot_date, department, skill
                                                    ORDER BY valid_from DESC, plan_id DESC) AS latest
    FROM (SELECT DISTINCT snapshot_date FROM claims) d
    JOIN plans p ON valid_from <= snapshot_date AND (valid_to IS NULL OR snapshot_date < valid_to))
  WHERE latest = 1),
gaps AS (
  SELECT p.snapshot_date, p.department, p.skill, p.required, count(c.employee_id) AS current,
         p.required - count(c.employee_id) AS gap
  FROM in_force p LEFT JOIN claims c ON c.snapshot_date = p.snapshot_date AND c.skill = p.skill
       AND c.department = p.department AND c.proficiency_score >= p.min_score
  GROUP BY p.snapshot_date, p.department, p.skill, p.required)
SELECT *, CASE WHEN gap >= 5 THEN 'High' WHEN gap >= 3 THEN 'Medium' WHEN gap >= 1 THEN 'Low' END AS priority,
       gap - lag(gap) OVER (PARTITION BY department, skill ORDER BY snapshot_date) AS gap_change
FROM gaps
"""

_CATEGORY_VALUES = ", ".join(f"('{c}')" for c in gaps.DEFAULT_CATEGORIES)

CRITICAL_SKILL_SHORTFALL_SQL = f"""
SELECT w.skill, count(c.employee_id) AS holders, 3 AS threshold, count(c.employee_id) = 0 AS missing
FROM (SELECT DISTINCT trim(replace(upper(category), 'ẞ', 'SS'), ' ') AS skill
      FROM (VALUES {_CATEGORY_VALUES}) v(category)) w
LEFT JOIN ({CLEAN_CLAIMS_SQL}) c ON c.skill = w.skill
GROUP BY w.skill HAVING count(c.employee_id) < 3
"""

REQUEST_SHORTFALL_BATCH_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, coalesce(threshold, 3) AS threshold,
         CASE WHEN department IS NULL OR department = 'all' THEN NULL ELSE department END AS scope,
         trim(replace(upper(category), 'ẞ', 'SS'), ' ') AS skill
  FROM (SELECT request_id, threshold, department, unnest(skill_categories) AS category
        FROM skill_requests)
  WHERE category IS NOT NULL AND coalesce(threshold, 3) > 0),
claims AS ({CLEAN_CLAIMS_SQL})
SELECT a.request_id, a.skill, count(c.employee_id) AS holders, a.threshold,
       count(c.employee_id) = 0 AS missing
FROM asked a
LEFT JOIN claims c ON c.skill = a.skill AND (a.scope IS NULL OR c.department = a.scope)
GROUP BY a.request_id, a.skill, a.threshold
HAVING count(c.employee_id) < a.threshold
"""


def current_staffing_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one current target per skill and department."""
    return gaps.current_staffing_targets(read_staffing_targets(spark, tables_dir))


def skill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide required headcount against holders at the required level."""
    return gaps.skill_gaps(scored_claims(spark, tables_dir), current_staffing_targets(spark, tables_dir))


def gap_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill gaps with High, Medium and Low bands."""
    return gaps.gap_priority(skill_gaps(spark, tables_dir))


def department_skill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department targets against the department's own holders, with bands."""
    return gaps.department_skill_gaps(department_claims(spark, tables_dir),
                                      current_staffing_targets(spark, tables_dir))


def department_gap_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's gaps against its staffing plans on every snapshot date, with changes."""
    raw = raw_claims(spark, tables_dir)
    plans = checkpointed(gaps.plans_in_force(read_staffing_plans(spark, tables_dir), snapshots.snapshot_dates(raw)))
    # Only claims of planned skills are deduplicated.
    claims = snapshots.dated_claims(raw.select(
        "employee_id", "department", "skill", "proficiency", "years_experience", "source_file")).drop("source_file")
    planned = claims.join(plans.select("skill").distinct(), "skill", "left_semi")
    return gaps.department_gap_trend(deduplicate_claims(planned, keys=snapshots.SNAPSHOT_KEYS), plans)


def critical_skill_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default critical skills that fewer than three employees hold."""
    return gaps.critical_skill_shortfall(scored_claims(spark, tables_dir))


def request_shortfall_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored shortfall request answered in one job."""
    return gaps.request_shortfall_batch(department_claims(spark, tables_dir),
                                        read_skill_requests(spark, tables_dir))


def team_formation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small team for every stored request whose members together hold the requested skills."""
    return teams.form_teams(department_claims(spark, tables_dir), read_skill_requests(spark, tables_dir))


def latest_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned claims of the newest snapshot date, without names and load details."""
    raw = raw_claims(spark, tables_dir)
    last = snapshots.snapshot_dates(raw).agg(F.max("snapshot_date")).first()[0]
    columns = ["employee_id", "department", "skill", "proficiency", "years_experience", "source_file"]
    return snapshots.snapshot_claims(raw.select(*columns).where(snapshot_date("source_file") == F.lit(last)))


def open_posts(latest: DataFrame, plans: DataFrame) -> list[Post]:
    """The unfilled seats of each department and skill on the newest date, at most one entry per staffing plan."""
    in_force = checkpointed(gaps.plans_in_force(plans, latest.select("snapshot_date").distinct()))
    lacking = gaps.department_gap_trend(latest, in_force).where("gap > 0").select("department", "skill", "gap")
    rows = lacking.join(in_force.select("department", "skill", "min_score"), ["department", "skill"]).collect()
    return [Post(*row) for row in sorted(rows)]


def gap_training_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to train for which open position, so that most gaps close with the fewest levels to learn."""
    latest = checkpointed(latest_claims(spark, tables_dir))
    return training_plan(latest, open_posts(latest, read_staffing_plans(spark, tables_dir)))
