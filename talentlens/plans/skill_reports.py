"""Reports over the cleaned claims: profiles, rankings, composition and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import profiles, reports
from talentlens.operators.common import shared
from talentlens.plans.etl import (
    CLEAN_CLAIMS_SQL,
    PREPARED_CLAIMS_SQL,
    clean_claims,
    department_claims,
    prepared_claims,
    scored_claims,
)

DEFAULT_DEPARTMENT = "Platform Engineering"

SKILL_PROFILE_SQL = f"""
SELECT skill, COUNT(DISTINCT employee_id) AS employee_count,
       AVG(proficiency_score) AS avg_proficiency, AVG(years_experience) AS avg_experience
FROM ({CLEAN_CLAIMS_SQL}) claims
GROUP BY skill
"""

SKILL_PROFILE_ROWS_SQL = f"""
SELECT skill, COUNT(employee_id) AS employee_count,
       AVG(proficiency_score) AS avg_proficiency, AVG(years_experience) AS avg_experience
FROM ({PREPARED_CLAIMS_SQL}) claims
GROUP BY skill
"""

DEPARTMENT_SKILL_PROFILE_SQL = f"""
SELECT skill, COUNT(DISTINCT employee_id) AS employee_count,
       AVG(proficiency_score) AS avg_proficiency, AVG(years_experience) AS avg_experience
FROM ({CLEAN_CLAIMS_SQL}) claims
WHERE department = '{DEFAULT_DEPARTMENT}'
GROUP BY skill
"""


def skill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per skill: distinct holders, mean proficiency score and mean years."""
    return profiles.skill_profile(scored_claims(spark, tables_dir), keys_unique=True)


def skill_profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile counting claim rows, before deduplication, as training does."""
    return profiles.skill_profile_rows(prepared_claims(spark, tables_dir))


def approx_skill_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct holders per skill, for very large claim tables."""
    return profiles.approx_skill_holders(prepared_claims(spark, tables_dir).select("employee_id", "skill"))


def department_skill_profile(spark: SparkSession, tables_dir: str,
                             department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """The skill profile of one department (``'all'`` for every department)."""
    return profiles.department_skill_profile(department_claims(spark, tables_dir), department,
                                             keys_unique=True)


SEARCH_TEXT = "korva"

SKILL_DISTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_CLAIMS_SQL}),
s AS (SELECT skill, count(DISTINCT employee_id) AS holders FROM c GROUP BY skill),
r AS (SELECT skill, holders, CAST(rank() OVER (ORDER BY holders DESC) AS INTEGER) AS rank FROM s)
SELECT skill, holders, holders / (SELECT count(DISTINCT employee_id) FROM c) AS share, rank
FROM r WHERE rank <= 20
"""

TEAM_COMPOSITION_SQL = f"""
WITH c AS ({CLEAN_CLAIMS_SQL}),
h AS (SELECT department, count(DISTINCT employee_id) AS headcount FROM c GROUP BY department),
d AS (SELECT department, skill, count(DISTINCT employee_id) AS holders,
             avg(proficiency_score) AS avg_proficiency FROM c GROUP BY department, skill)
SELECT d.department, d.skill, d.holders, h.headcount, d.holders / h.headcount AS share, d.avg_proficiency
FROM d JOIN h ON d.department IS NOT DISTINCT FROM h.department
"""

PROFICIENCY_MIX_SQL = f"""
WITH c AS ({CLEAN_CLAIMS_SQL})
SELECT skill, proficiency_score, count(*) AS claims,
       count(*) / sum(count(*)) OVER (PARTITION BY skill) AS share
FROM c GROUP BY skill, proficiency_score
"""

SEARCH_SKILLS_SQL = f"""
SELECT * FROM ({CLEAN_CLAIMS_SQL}) c
WHERE contains(skill, trim(upper('{SEARCH_TEXT}'), ' '))
"""

PREVIEW_SQL = f"""
SELECT * FROM ({CLEAN_CLAIMS_SQL}) c ORDER BY employee_id, skill LIMIT 10
"""

# The stand-in labelling of skills by name length, for label-only reports.
LENGTH_LABELLED_PROFILE_SQL = f"""
SELECT *, CAST(length(skill) % 4 AS INTEGER) AS cluster_id FROM ({SKILL_PROFILE_SQL}) p
"""

HEADLINE_METRICS_SQL = f"""
WITH c AS ({CLEAN_CLAIMS_SQL})
SELECT count(DISTINCT skill) AS total_skills,
       (SELECT count(DISTINCT length(skill) % 4) FROM c) AS total_clusters,
       count(DISTINCT employee_id) AS total_employees,
       floor((20 * sum(proficiency_score) + count(proficiency_score))
             / (2 * count(proficiency_score))) / 10.0 AS avg_proficiency
FROM c
"""

CLUSTER_STATS_SQL = f"""
SELECT cluster_id, count(*) AS num_skills, sum(employee_count) AS total_employees,
       avg(avg_proficiency) AS avg_cluster_proficiency, avg(avg_experience) AS avg_cluster_experience
FROM ({LENGTH_LABELLED_PROFILE_SQL}) l GROUP BY cluster_id
"""

CLUSTER_CARDS_SQL = f"""
SELECT cluster_id AS id,
       list(skill ORDER BY employee_count DESC, skill)[1] AS name,
       list(skill ORDER BY employee_count DESC, skill)[1:4] AS skills,
       count(*) AS count
FROM ({LENGTH_LABELLED_PROFILE_SQL}) l GROUP BY cluster_id
"""

LABELLED_CLUSTERS_SQL = f"""
SELECT cluster_id AS skill_cluster_id, skill AS skill_name,
       first_value(skill) OVER (PARTITION BY cluster_id ORDER BY employee_count DESC, skill)
         AS cluster_label,
       employee_count, avg_proficiency
FROM ({LENGTH_LABELLED_PROFILE_SQL}) l
"""


def skill_distribution(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Skills ranked by holders with their workforce share; the top ``n`` ranks."""
    return reports.skill_distribution(scored_claims(spark, tables_dir), n)


def team_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders, department headcount, share and mean score per department and skill."""
    return reports.team_composition(department_claims(spark, tables_dir))


def proficiency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each skill's holders spread over the proficiency scores."""
    return reports.proficiency_mix(scored_claims(spark, tables_dir))


def search_skills(spark: SparkSession, tables_dir: str, text: str = SEARCH_TEXT,
                  exact: bool = False) -> DataFrame:
    """Cleaned claims whose skill contains (or equals) the search text."""
    return reports.search_skills(clean_claims(spark, tables_dir), text, exact)


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned claims by employee and skill."""
    return reports.preview(clean_claims(spark, tables_dir), n)


def length_labelled_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skill profile with the name-length stand-in labelling, materialised once.

    Label reports read the labelled profile more than once; it has one row
    per skill, so it is written once rather than recomputed from the claims.
    """
    return shared(reports.length_mod_labels(skill_profile(spark, tables_dir)))


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's headline numbers over the stand-in labelling."""
    claims = shared(scored_claims(spark, tables_dir).select("employee_id", "skill", "proficiency_score"))
    return reports.headline_metrics(claims, cluster_of_skill=reports.length_mod_label())


def cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster statistics of a labelled skill profile."""
    return reports.cluster_stats(length_labelled_profile(spark, tables_dir))


def cluster_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard cards of a labelled skill profile."""
    return reports.cluster_cards(length_labelled_profile(spark, tables_dir))


def labelled_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every skill with its cluster, the cluster's label, holders and mean score."""
    return reports.labelled_clusters(length_labelled_profile(spark, tables_dir))
