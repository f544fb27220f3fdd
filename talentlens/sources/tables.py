"""Reading the landed tables and registering results as named tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: ``skill_records`` (raw claims as uploaded),
``employee_skill_scores`` (assessments), ``staffing_targets``,
``staffing_plans`` and ``skill_requests``. Readers return lazy DataFrames; selections and filters
applied afterwards reach the Parquet scan as pruned columns and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SKILL_RECORDS = "skill_records"
ASSESSMENTS = "employee_skill_scores"
STAFFING_TARGETS = "staffing_targets"
STAFFING_PLANS = "staffing_plans"
SKILL_REQUESTS = "skill_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_skill_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SKILL_RECORDS)


def read_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ASSESSMENTS)


def read_staffing_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFFING_TARGETS)


def read_staffing_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFFING_PLANS)


def read_skill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SKILL_REQUESTS)


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` for SQL, and return the table as read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_path(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Expose files written at ``path`` as the named table ``name``.

    The schema comes from the files themselves, as a catalog crawler would
    discover it.
    """
    df = spark.read.format(fmt).load(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)
