"""File outputs: the dashboard's data, the gap report download, cleaned CSV copies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.operators import gaps, reports, site
from talentlens.plans.etl import clean_claims, department_claims, scored_claims
from talentlens.plans.gap_reports import GAP_PRIORITY_SQL, current_staffing_targets
from talentlens.plans.skill_model import run_skill_clustering
from talentlens.schemas import CLAIMS_SCHEMA
from talentlens.session import checkpointed, scratch_path, written
from talentlens.sources.csv_files import read_csv, read_json, write_csv, write_json

GAP_EXPORT_HEADER = ["Skill", "Required", "Current", "Gap", "Priority"]

GAP_EXPORT_SCHEMA = T.StructType([
    T.StructField("Skill", T.StringType()), T.StructField("Required", T.LongType()),
    T.StructField("Current", T.LongType()), T.StructField("Gap", T.LongType()),
    T.StructField("Priority", T.StringType()),
])

GAP_REPORT_EXPORT_SQL = f"""
SELECT skill AS "Skill", required AS "Required", current AS "Current", gap AS "Gap", priority AS "Priority"
FROM ({GAP_PRIORITY_SQL}) g
"""

HEADLINE_SCHEMA = T.StructType([
    T.StructField("total_skills", T.LongType()), T.StructField("total_clusters", T.LongType()),
    T.StructField("total_employees", T.LongType()), T.StructField("avg_proficiency", T.DoubleType()),
])


def export_gap_report(prioritised: DataFrame, path: str) -> DataFrame:
    """Write the prioritised gap table as one headed CSV file and read it back.

    Rows are ordered by gap descending, then skill; fields holding commas,
    quotes or line breaks are quoted.
    """
    table = (prioritised.orderBy(F.desc("gap"), F.asc("skill"))
             .select(*[F.col(c).alias(h) for c, h in zip(["skill", "required", "current", "gap", "priority"],
                                                         GAP_EXPORT_HEADER)]))
    write_csv(table, path, single_file=True)
    return read_csv(table.sparkSession, path, GAP_EXPORT_SCHEMA)


def gap_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prioritised skill gap table, exported as CSV and read back."""
    prioritised = gaps.gap_priority(gaps.skill_gaps(scored_claims(spark, tables_dir),
                                                    current_staffing_targets(spark, tables_dir)))
    return export_gap_report(prioritised, scratch_path(spark, "gap_report") + "/skill_gaps.csv")


def cleaned_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned claims written as headed CSV and read back with the declared schema."""
    path = scratch_path(spark, "skills_data_csv")
    write_csv(clean_claims(spark, tables_dir), path, compressed=True)
    return read_csv(spark, path, CLAIMS_SCHEMA)


@dataclass
class DashboardData:
    headline: DataFrame
    cards: DataFrame
    gaps: DataFrame


def refresh_dashboard(spark: SparkSession, claims: DataFrame, targets: DataFrame,
                      output_dir: str) -> DashboardData:
    """Cluster skills, then write the headline metrics, cluster cards and gap table.

    Outputs under ``output_dir``: ``headline.json``, ``clusters.json`` (cards)
    and ``gaps.csv``; each is read back and returned. The claims feed three
    outputs, so they are written once to the shared checkpoint folder.
    """
    claims = checkpointed(claims)
    run = run_skill_clustering(spark, claims, f"{output_dir}/results")
    headline = reports.headline_metrics(claims, run.clusters)
    write_json(headline, f"{output_dir}/headline.json")
    cards = reports.cluster_cards(run.clusters)
    write_json(cards, f"{output_dir}/clusters.json")
    prioritised = gaps.gap_priority(gaps.skill_gaps(claims, gaps.current_staffing_targets(targets)))
    gap_table = export_gap_report(prioritised, f"{output_dir}/gaps.csv")
    return DashboardData(
        read_json(spark, f"{output_dir}/headline.json", HEADLINE_SCHEMA),
        read_json(spark, f"{output_dir}/clusters.json", "id int, name string, skills array<string>, count bigint"),
        gap_table,
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dashboard's data from a tables folder; returns the headline row."""
    claims = scored_claims(spark, tables_dir)
    targets = spark.read.parquet(f"{tables_dir.rstrip('/')}/staffing_targets.parquet")
    return refresh_dashboard(spark, claims, targets, scratch_path(spark, "dashboard")).headline


def write_site_data(pages: DataFrame, path: str) -> DataFrame:
    """Write one JSON file per row of ``pages``, each in a folder named for its department, and read them back."""
    (pages.withColumn("page", F.col("department")).repartition("page")
     .write.mode("overwrite").partitionBy("page").option("ignoreNullFields", "false").json(path))
    return pages.sparkSession.read.schema(pages.schema).option("recursiveFileLookup", "true").json(path)


def dashboard_site_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's data files for a tables folder, one per department and one for all, in scratch storage."""
    folder = scratch_path(spark, "dashboard_site")
    # Read several times, a few columns each, which a table allows and a checkpoint doesn't.
    claims = written(department_claims(spark, tables_dir).drop("proficiency"), "dashboard_claims")
    clusters = run_skill_clustering(spark, claims, f"{folder}/clustering").clusters
    return write_site_data(site.site_data(claims, clusters, current_staffing_targets(spark, tables_dir)), f"{folder}/site")
