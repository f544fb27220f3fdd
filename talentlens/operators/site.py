"""What the dashboard shows for each choice of its department filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.claims import rounded_mean
from talentlens.operators.common import shared
from talentlens.operators.gaps import department_skill_gaps, gap_priority, skill_gaps
from talentlens.operators.reports import cluster_cards

# The filter's choice that shows every department.
EVERYONE = "all"


def _with_everyone(rows: DataFrame, key: str, **sums: str) -> DataFrame:
    """Sums per department and ``key``, and those over all departments as :data:`EVERYONE`."""
    totals = [F.sum(column).alias(name) for name, column in sums.items()]
    departments = rows.where(F.col("department").isNotNull() & (F.col("department") != EVERYONE))
    return departments.groupBy("department", key).agg(*totals).unionByName(
        rows.groupBy(key).agg(*totals).withColumn("department", F.lit(EVERYONE)))


def _gap_lists(claims: DataFrame, targets: DataFrame) -> DataFrame:
    """``department, gaps``: the largest gap first. Company-wide targets stand under :data:`EVERYONE`."""
    gaps = department_skill_gaps(claims, targets).where(F.col("department") != EVERYONE).unionByName(
        gap_priority(skill_gaps(claims, targets)).withColumn("department", F.lit(EVERYONE)))
    shown = F.struct("skill", "required", "current", "gap", "priority").alias("shown")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("gap")).alias("order"), "skill", shown)))
    return gaps.groupBy("department").agg(F.transform(ordered, lambda row: row["shown"]).alias("gaps"))


def site_data(claims: DataFrame, clusters: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per department and one for everyone: totals, skill clusters and gaps, named as the dashboard reads them.

    ``claims`` has one row per employee and skill and is read several times;
    ``clusters`` gives every skill its ``cluster_id``; ``targets`` are the current ones.
    Employees without a department count for everyone only.
    """
    counts = claims.groupBy("department", "skill").agg(
        F.count(F.lit(1)).alias("employee_count"), F.sum("proficiency_score").alias("score"))
    skills = shared(_with_everyone(counts, "skill", employee_count="employee_count", score="score")
                    .join(clusters.select("skill", "cluster_id"), "skill"))
    totals = skills.groupBy("department").agg(
        F.count(F.lit(1)).alias("totalSkills"), F.count_distinct("cluster_id").alias("totalClusters"),
        rounded_mean(F.sum("score"), F.sum("employee_count"), 1).alias("avgProficiency"))
    people = claims.groupBy("department", "employee_id").agg(F.count(F.lit(1)).alias("claims"))
    people = _with_everyone(people, "employee_id", claims="claims").groupBy("department").agg(
        F.count(F.lit(1)).alias("totalEmployees"))
    cards = cluster_cards(skills, by=("department",)).groupBy("department").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "skills", "count"))).alias("clusters"))
    gaps = _gap_lists(claims, targets)
    return (totals.join(people, "department").join(cards, "department").join(gaps, "department", "left")
            .withColumn("gaps", F.coalesce("gaps", F.array().cast(gaps.schema["gaps"].dataType)))
            .select("department", "totalSkills", "totalClusters", "totalEmployees", "avgProficiency", "clusters", "gaps"))
