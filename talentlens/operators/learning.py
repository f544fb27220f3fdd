"""Learning paths: which skills people went on to learn, and whom that could interest.

An employee starts a skill on the first snapshot that lists it. Only starts after
an employee's first snapshot say anything about order, so pairs are made with
those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.operators.common import attach_scalars, top_n_per_group


def claim_spans(dated_claims: DataFrame) -> DataFrame:
    """``employee_id, skill, first_date, last_date`` over all snapshots."""
    return dated_claims.where("snapshot_date IS NOT NULL").groupBy("employee_id", "skill").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"))


def learning_paths(spans: DataFrame, n: int = 3) -> DataFrame:
    """``skill, next_skill, learners``: the ``n`` skills most employees started after ``skill``.

    Ties go to the smaller name.
    """
    joined = spans.groupBy("employee_id").agg(F.min("first_date").alias("joined"))
    later = spans.join(joined, "employee_id").where("first_date > joined").select(
        "employee_id", F.col("skill").alias("next_skill"), F.col("first_date").alias("next_date"))
    pairs = (spans.join(later, "employee_id").where("next_date > first_date")
             .groupBy("skill", "next_skill").agg(F.count(F.lit(1)).alias("learners")))
    return top_n_per_group(pairs, ["skill"], [F.desc("learners"), F.asc("next_skill")], n).select(
        "skill", "next_skill", "learners")


def recommend_skills(spans: DataFrame, paths: DataFrame) -> DataFrame:
    """Skills that an employee's current ones lead to and that they never claimed.

    Current skills are those of the latest snapshot. ``because_of`` is the one
    from which most employees went on to the recommended skill, then the smaller name.
    """
    current = attach_scalars(spans, spans.agg(F.max("last_date").alias("latest"))).where("last_date = latest")
    led_to = current.select("employee_id", "skill").join(paths, "skill").select(
        "employee_id", F.col("next_skill").alias("recommended_skill"), F.col("skill").alias("because_of"), "learners")
    known = spans.select("employee_id", F.col("skill").alias("recommended_skill"))
    best = F.min(F.struct((-F.col("learners")).alias("order"), "because_of", "learners")).alias("best")
    return (led_to.join(known, ["employee_id", "recommended_skill"], "left_anti")
            .groupBy("employee_id", "recommended_skill").agg(best)
            .select("employee_id", "recommended_skill", "best.because_of", "best.learners"))
