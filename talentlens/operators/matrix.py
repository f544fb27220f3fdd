"""Long claims to a wide employee-by-skill score table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four critical skills, as cleaned skill names, in column order.
CRITICAL_SKILL_NAMES = ["KORVA", "TESSELDB", "NIMBUS CLOUD", "VECTRA ML"]


def score_column(skill: str) -> str:
    """Column name for a skill's score: ``NIMBUS CLOUD`` -> ``nimbus_cloud_score``."""
    base = re.sub(r"[^0-9a-z]+", "_", skill.lower()).strip("_")
    return f"{base}_score"


def employee_skill_matrix(claims: DataFrame, skills: list[str] | None = None,
                          fill: int | None = None) -> DataFrame:
    """One row per employee with a score column per requested skill.

    ``claims`` has one row per (employee_id, skill). Every employee in it gets a
    row, holding the skills or not; a skill the employee lacks scores ``fill``.
    ``department`` is the employee's greatest non-NULL department, when the
    claims carry departments. The pivot is
    written as conditional aggregates in one grouped pass, one shuffle on
    ``employee_id``.
    """
    skills = CRITICAL_SKILL_NAMES if skills is None else skills
    names = [score_column(s) for s in skills]
    if len(set(names)) != len(names):
        raise ValueError(f"skills {skills} give clashing score columns {names}")
    aggs = [F.max("department").alias("department")] if "department" in claims.columns else []
    for skill, name in zip(skills, names):
        value = F.max(F.when(F.col("skill") == F.lit(skill), F.col("proficiency_score")))
        if fill is not None:
            value = F.coalesce(value, F.lit(fill))
        aggs.append(value.cast("int").alias(name))
    return claims.groupBy("employee_id").agg(*aggs)
