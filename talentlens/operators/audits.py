"""Audits of raw uploads: what the cleaning drops, defaults, merges or flags.

These read the landed records before cleaning. Every one is a single
aggregation with map-side combining; lists that appear in results (spellings,
names) are sets per key whose size is bounded by the distinct values of that
key, never by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.functions.claims import (
    PROFICIENCY_LEVELS,
    clean_label,
    clean_text,
    is_dated_file,
    snapshot_date,
    years_as_int,
)
from talentlens.operators.common import shared

QUALITY_CHECKS = [
    "null_employee_id", "null_skill", "blank_skill", "unknown_proficiency", "bad_years",
    "repeated_row", "merged_claims", "undated_file", "late_file",
]

LATE_PREFIX = "raw/late/"


def record_quality_report(raw: DataFrame, levels: dict[str, int] | None = None) -> DataFrame:
    """One row per check with the number of raw rows it matches.

    All nine counts come from one scan: seven are conditional counts, and the
    two that need distinct counts (repeated rows, merged claims) share the
    same aggregation. Whole rows are told apart by 128 bits of hashes, which are
    far shorter than the rows.
    """
    levels = PROFICIENCY_LEVELS if levels is None else levels
    known = clean_label("proficiency").isin(list(levels))
    keyed = F.col("employee_id").isNotNull() & F.col("skill").isNotNull()
    # A hash passes over nulls, so it also takes in which columns are null.
    columns = [F.col(c) for c in raw.columns]
    row = [F.xxhash64(F.lit(half), *columns, *[c.isNull() for c in columns]) for half in (0, 1)]
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("employee_id").isNull()).alias("null_employee_id"),
        F.count_if(F.col("skill").isNull()).alias("null_skill"),
        F.count_if(clean_text("skill") == "").alias("blank_skill"),
        F.count_if(F.col("proficiency").isNull() | ~known).alias("unknown_proficiency"),
        F.count_if(years_as_int("years_experience").isNull()).alias("bad_years"),
        F.count_distinct(*row).alias("_distinct_rows"),
        F.count_if(keyed).alias("_keyed"),
        F.count_distinct(F.col("employee_id"), clean_label("skill")).alias("_claims"),
        F.count_if(~is_dated_file("source_file")).alias("undated_file"),
        F.count_if(F.col("source_file").startswith(LATE_PREFIX)).alias("late_file"),
    )
    counts = counts.withColumns({
        "repeated_row": F.col("_rows") - F.col("_distinct_rows"),
        "merged_claims": F.col("_keyed") - F.col("_claims"),
    })
    stacked = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    return counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check, rows)")


def skill_name_variants(raw: DataFrame) -> DataFrame:
    """Cleaned skills reached from more than one raw spelling, with the spellings."""
    keyed = raw.where(F.col("employee_id").isNotNull() & F.col("skill").isNotNull())
    out = keyed.groupBy(clean_label("skill").alias("skill")).agg(
        F.sort_array(F.collect_set("skill")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.size("variants") > 1).select("skill", "variants", F.col("rows").cast("long"))


def duplicate_claims(prepared: DataFrame) -> DataFrame:
    """Keys seen on more than one scored row, and how their levels disagree.

    ``prepared`` is normalised and scored but not deduplicated. Levels are counted
    as the bits of a mask, so that all counts fit a hash aggregation.
    """
    out = prepared.groupBy("employee_id", "skill").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, proficiency_score)"))).alias("levels"),
        F.min("proficiency_score").alias("min_score"),
        F.max("proficiency_score").alias("max_score"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.where(F.col("rows") > 1).select(
        "employee_id", "skill", F.col("rows").cast("long"), F.col("levels").cast("long"),
        F.col("min_score").cast("int"), F.col("max_score").cast("int"), F.col("files").cast("long"))


def unknown_proficiency_labels(raw: DataFrame, levels: dict[str, int] | None = None) -> DataFrame:
    """Cleaned level labels outside the known levels, NULL and empty included."""
    levels = PROFICIENCY_LEVELS if levels is None else levels
    keyed = raw.where(F.col("employee_id").isNotNull() & F.col("skill").isNotNull())
    label = clean_label("proficiency")
    return (keyed.select(label.alias("label"))
            .where(F.col("label").isNull() | ~F.col("label").isin(list(levels)))
            .groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def employee_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Employee ids (compared exactly) that carry more than one distinct name."""
    ids = raw.where(F.col("employee_id").isNotNull())
    out = ids.groupBy("employee_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.size(F.collect_set(clean_text("department"))).alias("departments"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.size("names") > 1).select(
        "employee_id", "names", F.col("departments").cast("long"), F.col("rows").cast("long"))


def upload_manifest(raw: DataFrame) -> DataFrame:
    """One row per upload file: snapshot date, rows, employees, load times, lateness.

    A file is late when a file of a later snapshot date was first loaded before
    it. The per-file table is materialised once, and the comparison runs over
    one row per snapshot date: a running minimum of first load times over the
    later dates.
    """
    files = shared(raw.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("employee_id").cast("long").alias("employees"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    ).withColumn("snapshot_date", snapshot_date("source_file")))
    dates = files.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
        F.min("first_loaded").alias("_date_first"))
    later = Window.orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.select("snapshot_date", F.min("_date_first").over(later).alias("_later_first"))
    out = files.join(dates, "snapshot_date", "left")
    late = F.coalesce(F.col("_later_first") < F.col("first_loaded"), F.lit(False))
    return out.select("source_file", "snapshot_date", "rows", "employees", "first_loaded",
                      "last_loaded", late.alias("late"))


def input_profile(raw: DataFrame) -> DataFrame:
    """Row count, column names in table order, and one actual row as a sample.

    The sample is the smallest row as a struct, so it is an actual row and the
    same on every run.
    """
    cols = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).cast("long").alias("record_count"),
        F.min(F.struct(*[F.col(c) for c in cols])).alias("sample"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    return counts.select("record_count", names.alias("column_names"), "sample")
