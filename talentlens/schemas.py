"""Declared schemas of the datasets the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns of a raw skills export, all kept as typed text.
RAW_CSV_COLUMNS = ["employee_id", "name", "department", "skill", "proficiency", "years_experience"]

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CSV_COLUMNS])

# Landed uploads: the raw columns plus where and when each line arrived.
SKILL_RECORDS_SCHEMA = T.StructType(
    RAW_CSV_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Cleaned claims: one typed row per (employee_id, skill).
CLAIMS_COLUMNS = [
    "employee_id", "name", "department", "skill", "proficiency",
    "years_experience", "proficiency_score", "source_file", "loaded_at",
]

CLAIMS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("skill", T.StringType(), True),
    T.StructField("proficiency", T.StringType(), True),
    T.StructField("years_experience", T.IntegerType(), True),
    T.StructField("proficiency_score", T.IntegerType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

SKILL_PROFILE_SCHEMA = T.StructType([
    T.StructField("skill", T.StringType(), True),
    T.StructField("employee_count", T.LongType(), True),
    T.StructField("avg_proficiency", T.DoubleType(), True),
    T.StructField("avg_experience", T.DoubleType(), True),
])

PROFILE_FEATURES = ["employee_count", "avg_proficiency", "avg_experience"]

ASSESSMENT_SCORE_COLUMNS = ["korva_score", "tesseldb_score", "nimbus_cloud_score", "vectra_ml_score"]


def require_columns(df, columns, what: str = "input") -> None:
    """Fail early, by name, when a dataset lacks a column a step needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {df.columns}")
