"""Named tables for SQL: the landed tables and the cleaned views reports query.

``register_tables`` exposes a tables folder to ``spark.sql``: the four landed
tables under their own names, ``skills_data`` (the cleaned claims) and
``employee_skills`` (the latest assessment per employee). Views are lazy, so
registering reads nothing; each query plans against the Parquet files and
Catalyst pushes its filters and column choices into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.plans.assessment_reports import EMPLOYEE_SKILLS_TABLE, current_assessment_table
from talentlens.plans.etl import CLAIMS_TABLE, clean_claims
from talentlens.sources.tables import (
    ASSESSMENTS,
    SKILL_RECORDS,
    SKILL_REQUESTS,
    STAFFING_TARGETS,
    read_table,
    register_table,
)

LANDED_TABLES = [SKILL_RECORDS, ASSESSMENTS, STAFFING_TARGETS, SKILL_REQUESTS]


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the landed tables and the cleaned views of a tables folder; their names."""
    for name in LANDED_TABLES:
        register_table(read_table(spark, tables_dir, name), name)
    register_table(clean_claims(spark, tables_dir), CLAIMS_TABLE)
    register_table(current_assessment_table(spark, tables_dir), EMPLOYEE_SKILLS_TABLE)
    return LANDED_TABLES + [CLAIMS_TABLE, EMPLOYEE_SKILLS_TABLE]


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the registered tables, with named parameters bound safely.

    ``args`` values are passed as SQL parameters (``:name`` in the text), never
    spliced into the text.
    """
    return spark.sql(text, args=args) if args else spark.sql(text)
