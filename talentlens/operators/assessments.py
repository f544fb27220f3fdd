"""Assessment reports: the latest assessment per employee and what it implies.

The current-assessment table has one row per employee, so department reports
count rows for headcount. Rounded means are computed exactly from integer sums
and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.claims import clean_label, clean_text, rounded_mean
from talentlens.operators.common import attach_scalars
from talentlens.schemas import ASSESSMENT_SCORE_COLUMNS

# Display names of the assessed critical skills, in the order of their score columns.
CRITICAL_SKILLS = {
    "korva_score": "Korva",
    "tesseldb_score": "TesselDB",
    "nimbus_cloud_score": "Nimbus Cloud",
    "vectra_ml_score": "Vectra ML",
}

# The skills the training rule checks, in priority order; the first weak one is
# named. Averages are over the same skills unless others are given.
TRAINING_SKILLS = ["korva_score", "tesseldb_score", "nimbus_cloud_score"]


def current_assessments(assessments: DataFrame) -> DataFrame:
    """Each employee's latest assessment, taken whole; department trimmed.

    Rows sharing employee and time are copies, so ``max(struct(assessed_at,
    ...))`` per employee picks the latest row without ties.
    """
    fields = ["assessed_at", "department", *ASSESSMENT_SCORE_COLUMNS]
    latest = assessments.groupBy("employee_id").agg(
        F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest"))
    return latest.select(
        "employee_id",
        clean_text("_latest.department").alias("department"),
        *[F.col(f"_latest.{c}").alias(c) for c in ASSESSMENT_SCORE_COLUMNS],
        F.col("_latest.assessed_at").alias("assessed_at"),
    )


def _recommendation(columns: list[str], threshold: int) -> tuple:
    """The first weak skill's recommendation, and whether any checked skill is weak."""
    expr = None
    weak_any = None
    for c in columns:
        weak = F.col(c) < F.lit(threshold)
        text = F.lit(f"Needs {CRITICAL_SKILLS[c]} Training")
        expr = F.when(weak, text) if expr is None else expr.when(weak, text)
        weak_any = weak if weak_any is None else weak_any | weak
    return expr, weak_any


def training_recommendations(scores: DataFrame, threshold: int = 3,
                             columns: list[str] | None = None) -> DataFrame:
    """Employees weak in a checked skill, naming the first such skill.

    A NULL score is never below the threshold.
    """
    columns = TRAINING_SKILLS if columns is None else columns
    rec, weak_any = _recommendation(columns, threshold)
    return scores.where(F.coalesce(weak_any, F.lit(False))).select(
        "employee_id", "department", rec.alias("recommendation"))


def employee_weak_skills(scores: DataFrame, threshold: int = 3) -> DataFrame:
    """One row per employee and assessed skill scored below the threshold."""
    pairs = ", ".join(f"'{name}', {col}" for col, name in CRITICAL_SKILLS.items())
    long = scores.selectExpr("employee_id", "department",
                             f"stack({len(CRITICAL_SKILLS)}, {pairs}) AS (skill, score)")
    return long.where(F.col("score") < F.lit(threshold)).select(
        "employee_id", "department", "skill", F.col("score").cast("int"))


def training_needs_by_department(recommendations: DataFrame) -> DataFrame:
    """Number of recommendations per department and recommended skill."""
    return recommendations.groupBy("department", "recommendation").agg(
        F.count(F.lit(1)).cast("long").alias("employees"))


def _skill(column: str) -> str:
    return column.removesuffix("_score")


def department_skill_averages(scores: DataFrame, columns: list[str] = TRAINING_SKILLS) -> DataFrame:
    """Per department: headcount and unrounded mean of each score column, largest first."""
    return scores.groupBy("department").agg(
        F.count_distinct("employee_id").cast("long").alias("employee_count"),
        *[F.avg(c).alias(f"avg_{_skill(c)}") for c in columns],
    ).orderBy(F.desc("employee_count"), F.asc_nulls_first("department"))


def requested_skill_assessments(scores: DataFrame, requests: DataFrame,
                                skills: dict[str, str] = CRITICAL_SKILLS) -> DataFrame:
    """How each request's department was assessed in every skill the request lists.

    ``scores`` has one row per employee, ``skills`` maps its score columns to
    skill names. Requests without a department, or for ``all``, cover everyone.
    The scores are reduced to one row per department before they meet requests.
    """
    results = F.create_map(*[part for column, name in skills.items() for part in (
        F.lit(name.upper()), F.struct(F.count(column).alias("assessed"), F.avg(column).alias("avg_score")))])
    everyone = F.grouping("department") == 1
    scopes = scores.rollup("department").agg(
        F.count(F.lit(1)).alias("employees"), results.alias("results"), everyone.alias("everyone"),
    ).where("everyone OR department <> 'all'").select(
        F.when(F.col("everyone"), "all").otherwise(F.col("department")).alias("scope"), "employees", "results")
    asked = requests.select(
        F.col("request_id").cast("long").alias("request_id"), F.coalesce("department", F.lit("all")).alias("scope"),
        F.explode(F.array_distinct(F.transform(F.array_compact("skill_categories"), clean_label))).alias("skill"))
    result = F.try_element_at("results", F.col("skill"))
    return asked.join(scopes, "scope", "left").select(
        "request_id", "skill", F.coalesce("employees", F.lit(0)).alias("employees"),
        F.coalesce(result["assessed"], F.lit(0)).alias("assessed"), result["avg_score"].alias("avg_score"))


def _rounded_avg(c: str, places: int = 2):
    return rounded_mean(F.sum(c), F.count(c), places)


def department_heatmap(scores: DataFrame, columns: list[str] = ASSESSMENT_SCORE_COLUMNS) -> DataFrame:
    """Department by skill mean scores rounded to two places, with headcount."""
    return scores.groupBy("department").agg(
        *[_rounded_avg(c).alias(_skill(c)) for c in columns],
        F.count(F.lit(1)).cast("long").alias("employees"),
    ).orderBy(F.desc("employees"), F.asc_nulls_first("department"))


def strong_skill_count(threshold: int = 3) -> F.Column:
    """How many of the four scores reach ``threshold``; a NULL score does not."""
    total = None
    for c in ASSESSMENT_SCORE_COLUMNS:
        hit = F.coalesce((F.col(c) >= threshold).cast("int"), F.lit(0))
        total = hit if total is None else total + hit
    return total.cast("int")


def employee_cluster_profile(labelled: DataFrame, columns: list[str] = TRAINING_SKILLS) -> DataFrame:
    """Per employee cluster: size and rounded mean of each score column, by cluster."""
    return labelled.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).cast("long").alias("employee_count"),
        *[_rounded_avg(c).alias(f"avg_{_skill(c)}") for c in columns],
    ).orderBy("cluster_id")


def scores_with_claims(assessments: DataFrame, snapshots: DataFrame, dates: DataFrame,
                       skills: dict[str, str] = CRITICAL_SKILLS) -> DataFrame:
    """Every assessed score with the level its employee claimed on the latest snapshot until then (UTC).

    ``snapshots`` has one claim per date, employee and skill. ``claimed_score`` is NULL
    where that snapshot has no such claim. Scores from before the first snapshot are
    left out, and repeated rows count once. The dates travel as one array.
    """
    results = F.array(*[F.struct(F.lit(name.upper()).alias("skill"), F.col(column).cast("int").alias("score"))
                        for column, name in skills.items()])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("assessed_at") / 86_400).cast("int"))
    scores = assessments.distinct().select("employee_id", "assessed_at", day.alias("day"), F.inline(results)).where("score IS NOT NULL")
    dated = attach_scalars(scores, dates.agg(F.collect_set("snapshot_date").alias("days"))).withColumn(
        "snapshot_date", F.array_max(F.filter("days", lambda date: date <= F.col("day")))).where("snapshot_date IS NOT NULL")
    claims = snapshots.select("snapshot_date", "employee_id", "skill", F.col("proficiency_score").alias("claimed_score"))
    return dated.join(claims, ["snapshot_date", "employee_id", "skill"], "left").select(
        "employee_id", "skill", "assessed_at", "score", "snapshot_date", "claimed_score")


def scores_by_claimed_level(scores: DataFrame) -> DataFrame:
    """Number and mean of the assessed scores per skill and claimed level; NULL is no claim."""
    return scores.groupBy("skill", "claimed_score").agg(
        F.count(F.lit(1)).alias("assessments"), F.avg("score").alias("avg_score"))
