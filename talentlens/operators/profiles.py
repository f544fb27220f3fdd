"""Per-skill profiles: headcount, mean proficiency and mean experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skill_profile(claims: DataFrame, keys_unique: bool = False) -> DataFrame:
    """One row per skill: distinct holders, mean score, mean years (NULLs skipped).

    With ``keys_unique`` the caller promises one row per (employee_id, skill),
    as the cleaned claims table guarantees, so holders are counted with a plain
    count. That keeps the aggregation a single hash aggregate with map-side
    combining instead of the two-level plan an exact distinct count needs.
    """
    holders = F.count("employee_id") if keys_unique else F.count_distinct("employee_id")
    return claims.groupBy("skill").agg(
        holders.cast("long").alias("employee_count"),
        F.avg("proficiency_score").alias("avg_proficiency"),
        F.avg("years_experience").alias("avg_experience"),
    )


def skill_profile_rows(claims: DataFrame) -> DataFrame:
    """The training job's profile: ``employee_count`` counts claim rows, not people."""
    return claims.where(F.col("skill").isNotNull()).groupBy("skill").agg(
        F.count("employee_id").cast("long").alias("employee_count"),
        F.avg("proficiency_score").alias("avg_proficiency"),
        F.avg("years_experience").alias("avg_experience"),
    )


def approx_skill_holders(claims: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct holders per skill, cheap on very large claim tables.

    ``claims`` need not be deduplicated. A theta sketch per skill is merged
    map-side, so the shuffle carries one bounded sketch per skill and partition.
    Up to 2^``log_size`` holders the count is exact, beyond it within about 1%.
    """
    return claims.groupBy("skill").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("employee_id", log_size)).cast("double").alias("holders_estimate"))


def filter_department(claims: DataFrame, department: str | None) -> DataFrame:
    """Restrict rows to one department; ``'all'`` or ``None`` keeps every row.

    The comparison is exact, and a NULL department never matches.
    """
    if department is None or department == "all":
        return claims
    return claims.where(F.col("department") == F.lit(department))


def department_skill_profile(claims: DataFrame, department: str | None = "all",
                             keys_unique: bool = False) -> DataFrame:
    """The skill profile of one department's claims."""
    return skill_profile(filter_department(claims, department), keys_unique=keys_unique)
