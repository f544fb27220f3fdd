"""Dated snapshots: trends, individual progress and the current-skills table.

Every export is a full snapshot whose date is in its file name; late uploads of
an old snapshot keep that snapshot's date. Rows are keyed by
``(snapshot_date, employee_id, skill)`` and deduplicated within each snapshot
with the same survivor rule as the ETL, so arrival order never matters.
Windows here are partitioned by skill or by employee and skill, and hold at
most one row per snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.claims import is_dated_file, snapshot_date
from talentlens.operators.cleaning import (
    SURVIVOR_ORDER,
    deduplicate_claims,
    prepare_claims,
    survivor_scores,
)

CURRENT_SKILLS_COLUMNS = [
    "employee_id", "skill", "name", "department", "proficiency",
    "proficiency_score", "years_experience", "snapshot_date",
]


SNAPSHOT_KEYS = ("snapshot_date", "employee_id", "skill")


def _dated(raw: DataFrame) -> DataFrame:
    return raw.where(is_dated_file("source_file")).withColumn("snapshot_date", snapshot_date("source_file"))


def dated_claims(raw: DataFrame) -> DataFrame:
    """Normalised, keyed and scored claims of dated uploads, with ``snapshot_date``; not deduplicated."""
    return prepare_claims(_dated(raw))


def snapshot_claims(raw: DataFrame) -> DataFrame:
    """Cleaned claims of dated uploads, one row per (snapshot_date, employee_id, skill)."""
    return deduplicate_claims(prepare_claims(_dated(raw)), keys=SNAPSHOT_KEYS)


def snapshot_scores(raw: DataFrame, together: tuple[str, ...] = ()) -> DataFrame:
    """The survivor's score and years per (snapshot_date, employee_id, skill).

    The same values as :func:`snapshot_claims` for those columns, through the
    packed hash aggregation over five columns. Rows that agree in the columns
    ``together`` end up in one partition, so a later window over these needs no
    shuffle of its own.
    """
    cols = ["employee_id", "skill", "proficiency", "years_experience", "source_file"]
    claims = prepare_claims(_dated(raw.select(*cols)))
    return survivor_scores(claims.repartition(*together) if together else claims, keys=SNAPSHOT_KEYS)


def snapshot_dates(raw: DataFrame) -> DataFrame:
    """The dates named by uploads, one row each."""
    dates = raw.select(snapshot_date("source_file").alias("snapshot_date")).distinct()
    return dates.where(F.col("snapshot_date").isNotNull())


def claims_history(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Periods in which an employee claimed a skill at one score, from the claims of each snapshot.

    A period is a run of consecutive ``dates``. It ends on the first date after
    the run, or is open (NULL) if the run reaches the last one. ``snapshots``
    partitioned by employee and skill are not shuffled again.
    """
    calendar = Window.orderBy("snapshot_date")
    numbered = dates.select("snapshot_date", F.row_number().over(calendar).alias("position"),
                            F.lead("snapshot_date").over(calendar).alias("following"))
    # In a run, dates and rows advance together, so their difference names the run.
    run = Window.partitionBy("employee_id", "skill", "proficiency_score").orderBy("position")
    placed = snapshots.join(F.broadcast(numbered), "snapshot_date").withColumn(
        "run", F.col("position") - F.row_number().over(run))
    return placed.groupBy("employee_id", "skill", "proficiency_score", "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max(F.struct("snapshot_date", "following")).alias("last"),
    ).select("employee_id", "skill", "proficiency_score", "valid_from", F.col("last.following").alias("valid_to"))


def skill_trend(snapshots: DataFrame) -> DataFrame:
    """Holders and mean score per skill and snapshot, with the change since the last one."""
    per_date = snapshots.groupBy("snapshot_date", "skill").agg(
        F.count(F.lit(1)).cast("long").alias("holders"),
        F.avg("proficiency_score").alias("avg_proficiency"),
    )
    w = Window.partitionBy("skill").orderBy("snapshot_date")
    return per_date.select(
        "snapshot_date", "skill", "holders", "avg_proficiency",
        (F.col("holders") - F.lag("holders").over(w)).alias("holders_change"),
        (F.col("avg_proficiency") - F.lag("avg_proficiency").over(w)).alias("avg_proficiency_change"),
    )


def employee_skill_progress(snapshots: DataFrame) -> DataFrame:
    """Each change of an employee's score in a skill between consecutive claims of it."""
    w = Window.partitionBy("employee_id", "skill").orderBy("snapshot_date")
    steps = snapshots.select(
        "employee_id", "skill", "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("proficiency_score").over(w).alias("previous_score"),
        F.col("proficiency_score").alias("score"),
    )
    return steps.where(F.col("previous_date").isNotNull() & (F.col("score") != F.col("previous_score"))).select(
        "employee_id", "skill", "snapshot_date", "previous_date",
        F.col("previous_score").cast("int"), F.col("score").cast("int"))


def upsert_current_skills(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge dated claims into the current-skills table by (employee_id, skill).

    The row from the latest snapshot date wins; within one date, the ETL's
    survivor. The merge is a maximum, so it is associative, commutative and
    idempotent: folding snapshots in any order, or replaying one, gives the
    same table, and ``incoming`` need not be deduplicated per snapshot first.
    Claims absent from newer snapshots stay.
    """
    cols = [c for c in CURRENT_SKILLS_COLUMNS]
    rows = incoming.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    order = ["snapshot_date"] + [c for c in SURVIVOR_ORDER if c in cols]
    return deduplicate_claims(rows, keys=("employee_id", "skill"), order=order).select(*cols)


def merge_newer_claims(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The current-skills table after one snapshot; both have one row per (employee_id, skill).

    The rule is that of :func:`upsert_current_skills`. As a join, it leaves a stored
    table that is bucketed by the two keys where it lies.
    """
    keys = ["employee_id", "skill"]
    fields = ["snapshot_date", *(c for c in SURVIVOR_ORDER if c in CURRENT_SKILLS_COLUMNS)]
    old, new = (df.select(*keys, F.struct(*fields).alias(name)) for df, name in ((stored, "old"), (incoming, "new")))
    merged = old.join(new, keys, "full_outer").select(*keys, F.greatest("old", "new").alias("claim"))
    return merged.select(*keys, "claim.*").select(*CURRENT_SKILLS_COLUMNS)


def department_trend(snapshots: DataFrame) -> DataFrame:
    """Per department and snapshot: headcount, distinct skills and mean proficiency.

    Each row also carries the change since the department's previous snapshot
    (NULL at its first). A NULL department is a group of its own. The window
    runs over one row per (department, snapshot date). ``snapshots`` is read twice.
    """
    # Employees and skills are counted apart: counting both at once would copy every claim for each count.
    keys = ["snapshot_date", "department"]
    skills = snapshots.groupBy(*keys, "skill").agg(F.sum("proficiency_score").alias("score"), F.count("proficiency_score").alias("scored"))
    skills = skills.groupBy(*keys).agg(F.count(F.lit(1)).alias("skills"), (F.sum("score") / F.sum("scored")).alias("avg_proficiency"))
    people = snapshots.groupBy(F.col("snapshot_date").alias("date"), F.col("department").alias("team")).agg(
        F.count_distinct("employee_id").alias("headcount"))
    per_date = skills.join(people, (F.col("snapshot_date") == F.col("date")) & F.col("department").eqNullSafe(F.col("team")))
    w = Window.partitionBy("department").orderBy("snapshot_date")
    return per_date.select(
        "snapshot_date", "department", "headcount", "skills", "avg_proficiency",
        (F.col("headcount") - F.lag("headcount").over(w)).alias("headcount_change"),
        (F.col("avg_proficiency") - F.lag("avg_proficiency").over(w)).alias("avg_proficiency_change"),
    )
