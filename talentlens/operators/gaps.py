"""Staffing gaps: targets against the employees who hold each skill.

Holder counts are pre-aggregated from the cleaned claims to one row per
(department, skill, score) before any join, so the joins with targets and
requests never touch individual claims and a hot skill adds one row, not
millions. Because claims are unique per (employee_id, skill), holders at or
above a score are a sum of those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.functions.claims import PROFICIENCY_LEVELS, clean_label, clean_text, proficiency_score
from talentlens.operators.common import attach_scalars, shared

DEFAULT_THRESHOLD = 3

# The critical skills a shortfall check looks at when the caller names none.
DEFAULT_CATEGORIES = ["Korva", "TesselDB", "Nimbus Cloud", "Vectra ML", "Quantum Ledger Ops"]


def required_score(level: F.Column) -> F.Column:
    """The lowest score that counts for a cleaned level: 1 for none, 2 for an unknown one."""
    return F.when(level.isNull(), F.lit(1)).otherwise(proficiency_score(level, PROFICIENCY_LEVELS)).cast("int")


def current_staffing_targets(targets: DataFrame) -> DataFrame:
    """The current revision per (skill, department): latest ``set_at``, then greatest id.

    Skill and level are cleaned like claims; a NULL department means
    company-wide. ``min_score`` is 1 for no level, the level's score for a
    known level, and 2 for any other label.
    """
    cleaned = targets.withColumns({
        "skill": clean_label("skill"),
        "department": clean_text("department"),
        "min_proficiency": clean_label("min_proficiency"),
    })
    latest = cleaned.groupBy("skill", "department").agg(F.max(F.struct(
        "set_at", "target_id", "required", "min_proficiency")).alias("_rev"))
    level = F.col("_rev.min_proficiency")
    return latest.select(
        "skill", "department",
        F.col("_rev.target_id").alias("target_id"),
        F.col("_rev.required").alias("required"),
        level.alias("min_proficiency"),
        required_score(level).alias("min_score"),
        F.col("_rev.set_at").alias("set_at"),
    )


def holders_by_score(claims: DataFrame, by_department: bool = False) -> DataFrame:
    """Claims counted per (skill, score), or per (department, skill, score)."""
    keys = (["department"] if by_department else []) + ["skill", "proficiency_score"]
    return claims.groupBy(*keys).agg(F.count(F.lit(1)).alias("holders"))


def _holders_meeting(targets: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    joined = targets.join(counts, on=keys, how="left")
    meets = F.when(F.col("proficiency_score") >= F.col("min_score"), F.col("holders")).otherwise(0)
    group = keys + [c for c in ("required", "min_score") if c not in keys]
    return joined.groupBy(*group).agg(F.coalesce(F.sum(meets), F.lit(0)).cast("long").alias("current"))


def skill_gaps(claims: DataFrame, current_targets: DataFrame) -> DataFrame:
    """Company-wide targets against holders at the required level; largest gap first."""
    targets = current_targets.where(F.col("department").isNull()).select("skill", "required", "min_score")
    met = _holders_meeting(targets, holders_by_score(claims), ["skill"])
    return met.select(
        "skill", F.col("required").cast("long"), "current",
        (F.col("required") - F.col("current")).cast("long").alias("gap"),
    ).orderBy(F.desc("gap"), F.asc("skill"))


def priority_band(gap: F.Column, high: int = 5, medium: int = 3, low: int = 1) -> F.Column:
    """'High', 'Medium' or 'Low' by the size of a gap; NULL for none or a surplus."""
    return (F.when(gap >= high, F.lit("High")).when(gap >= medium, F.lit("Medium"))
            .when(gap >= low, F.lit("Low")))


def gap_priority(gaps: DataFrame, high: int = 5, medium: int = 3, low: int = 1) -> DataFrame:
    """Add a priority band to every gap row."""
    return gaps.withColumn("priority", priority_band(F.col("gap"), high, medium, low))


def department_skill_gaps(claims: DataFrame, current_targets: DataFrame,
                          high: int = 5, medium: int = 3, low: int = 1) -> DataFrame:
    """Department targets against that department's own holders, with bands."""
    targets = current_targets.where(F.col("department").isNotNull()).select(
        "department", "skill", "required", "min_score")
    met = _holders_meeting(targets, holders_by_score(claims, by_department=True), ["department", "skill"])
    gap = (F.col("required") - F.col("current")).cast("long")
    return met.select(
        "department", "skill", F.col("required").cast("long"), "current", gap.alias("gap"),
        priority_band(gap, high, medium, low).alias("priority"))


def plans_in_force(plans: DataFrame, dates: DataFrame) -> DataFrame:
    """``snapshot_date, department, skill, required, min_score``: the plan that counts on each date.

    A plan applies from ``valid_from`` up to but not including ``valid_to``. Of
    several the latest ``valid_from`` counts, then the greatest ``plan_id``. The
    dates travel as one array, as there are only as many as uploads have days.
    """
    applies = lambda day: (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    dated = attach_scalars(plans, dates.agg(F.collect_set("snapshot_date").alias("days"))).select(
        F.explode(F.filter("days", applies)).alias("snapshot_date"),
        clean_text("department").alias("department"), clean_label("skill").alias("skill"),
        "valid_from", "plan_id", "required", required_score(clean_label("min_proficiency")).alias("min_score"))
    latest = F.max(F.struct("valid_from", "plan_id", "required", "min_score")).alias("plan")
    return dated.groupBy("snapshot_date", "department", "skill").agg(latest).select(
        "snapshot_date", "department", "skill", "plan.required", "plan.min_score")


def department_gap_trend(snapshots: DataFrame, in_force: DataFrame) -> DataFrame:
    """Planned headcount against holders per snapshot date, department and skill.

    ``snapshots`` holds one claim per date, employee and skill; ``in_force`` is
    the result of :func:`plans_in_force`. ``gap_change`` compares with the date
    before on which a plan applied.
    """
    keys = ["snapshot_date", "department", "skill"]
    counts = snapshots.groupBy(*keys, "proficiency_score").agg(F.count(F.lit(1)).alias("holders"))
    gap = (F.col("required") - F.col("current")).cast("long")
    before = F.lag("gap").over(Window.partitionBy("department", "skill").orderBy("snapshot_date"))
    return _holders_meeting(in_force, counts, keys).withColumn("gap", gap).select(
        *keys, F.col("required").cast("long"), "current", "gap", priority_band(F.col("gap")).alias("priority"),
        (F.col("gap") - before).alias("gap_change"))


def _categories_frame(spark: SparkSession, categories: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("category", T.StringType(), True)])
    return spark.createDataFrame([(c,) for c in categories], schema)


def critical_skill_shortfall(claims: DataFrame, categories: list[str] | None = None,
                             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Requested skills held by fewer than ``threshold`` employees, or by nobody.

    Categories are cleaned like skill names and counted once. Only claims of
    the requested skills are counted: the filter is pushed into the scan.
    """
    categories = DEFAULT_CATEGORIES if categories is None else categories
    wanted = (_categories_frame(claims.sparkSession, categories)
              .select(clean_label("category").alias("skill")).distinct())
    names = sorted({c.strip(" ").upper() for c in categories if c is not None})
    held = claims.where(F.col("skill").isin(names)).groupBy("skill").agg(F.count(F.lit(1)).alias("holders"))
    out = wanted.join(held, "skill", "left").withColumn(
        "holders", F.coalesce(F.col("holders"), F.lit(0)).cast("long"))
    return out.where(F.col("holders") < threshold).select(
        "skill", "holders", F.lit(threshold).cast("int").alias("threshold"),
        (F.col("holders") == 0).alias("missing"))


def request_shortfall_batch(claims: DataFrame, requests: DataFrame,
                            default_threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Answer every stored shortfall request in one pass.

    Requests are exploded to one row per (request, cleaned skill). Company-wide
    requests join holder counts per skill; department requests join counts per
    (department, skill). Both count tables come from one pre-aggregation of
    the claims; a request's rows agree on threshold and scope, so a plain
    ``distinct`` removes repeated skills.
    """
    asked = requests.select(
        "request_id",
        F.coalesce(F.col("threshold"), F.lit(default_threshold)).cast("int").alias("threshold"),
        F.when(F.col("department").isNull() | (F.col("department") == "all"), F.lit(None).cast("string"))
         .otherwise(F.col("department")).alias("scope"),
        F.explode(F.col("skill_categories")).alias("category"),
    ).where(F.col("threshold") > 0).select(
        "request_id", "threshold", "scope", clean_label("category").alias("skill"),
    ).where(F.col("skill").isNotNull()).distinct()
    # One pass over the claims: holders per (department, skill), NULL department
    # included; company-wide counts are sums of those small rows.
    per_dept = shared(claims.groupBy(F.col("department").alias("scope"), "skill").agg(
        F.count(F.lit(1)).alias("holders")))
    # Counts keyed by (scope, skill): a NULL scope is the company-wide count,
    # the sum over every department (NULL department included).
    company = per_dept.groupBy("skill").agg(F.sum("holders").alias("holders")).select(
        F.lit(None).cast("string").alias("scope"), "skill", "holders")
    counts = company.unionByName(per_dept.where(F.col("scope").isNotNull()))
    joined = asked.join(counts, (asked["skill"] == counts["skill"]) & asked["scope"].eqNullSafe(counts["scope"]),
                        "left").select(asked["request_id"], asked["skill"], asked["threshold"],
                                       F.coalesce(counts["holders"], F.lit(0)).cast("long").alias("holders"))
    return joined.where(F.col("holders") < F.col("threshold")).select(
        F.col("request_id").cast("long"), "skill", "holders", "threshold",
        (F.col("holders") == 0).alias("missing"))
