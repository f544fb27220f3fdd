"""The skills ETL: raw uploads to the cleaned claims table.

``clean_claims`` is the lazy cleaned table every claims report reads.
``run_skills_etl`` is the batch job: read all uploads with an all-string schema,
clean, write Parquet (replacing earlier output), register the table as
``skills_data`` and report the row count, counted while writing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentlens.operators.cleaning import clean_scores, clean_skills, prepare_claims
from talentlens.schemas import CLAIMS_COLUMNS, SKILL_RECORDS_SCHEMA
from talentlens.session import remove_folder, scratch_path
from talentlens.sources.csv_files import read_mixed_csv
from talentlens.sources.tables import register_path, table_path

CLAIMS_TABLE = "skills_data"

# The cleaned claims as SQL over the raw table ``skill_records``. Upper-casing
# maps the capital sharp s to SS, as full Unicode case mapping does.
CLEAN_CLAIMS_SQL = """
SELECT employee_id, name, department, skill, proficiency, years_experience,
       proficiency_score, source_file, loaded_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY employee_id, skill
           ORDER BY proficiency_score DESC NULLS LAST, years_experience DESC NULLS LAST,
                    proficiency DESC NULLS LAST, department DESC NULLS LAST,
                    name DESC NULLS LAST, source_file DESC NULLS LAST,
                    loaded_at DESC NULLS LAST) AS survivor_rank
  FROM (
    SELECT employee_id, name, department, skill, proficiency,
           TRY_CAST(regexp_extract(trim(years_raw, ' '),
                    '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS years_experience,
           CASE proficiency WHEN 'BEGINNER' THEN 1 WHEN 'INTERMEDIATE' THEN 2
                            WHEN 'ADVANCED' THEN 3 WHEN 'EXPERT' THEN 4 ELSE 2 END
             AS proficiency_score,
           source_file, loaded_at
    FROM (
      SELECT employee_id, name, trim(department, ' ') AS department,
             trim(replace(upper(skill), 'ẞ', 'SS'), ' ') AS skill,
             trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ') AS proficiency,
             years_experience AS years_raw, source_file, loaded_at
      FROM skill_records
      WHERE employee_id IS NOT NULL AND skill IS NOT NULL
    ) normalized
  ) scored
) ranked
WHERE survivor_rank = 1
"""

# Scored claims before deduplication, as SQL over ``skill_records``.
PREPARED_CLAIMS_SQL = """
SELECT employee_id, name, trim(department, ' ') AS department,
       trim(replace(upper(skill), 'ẞ', 'SS'), ' ') AS skill,
       trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ') AS proficiency,
       TRY_CAST(regexp_extract(trim(years_experience, ' '),
                '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS years_experience,
       CASE trim(replace(upper(proficiency), 'ẞ', 'SS'), ' ')
            WHEN 'BEGINNER' THEN 1 WHEN 'INTERMEDIATE' THEN 2
            WHEN 'ADVANCED' THEN 3 WHEN 'EXPERT' THEN 4 ELSE 2 END AS proficiency_score,
       source_file, loaded_at
FROM skill_records
WHERE employee_id IS NOT NULL AND skill IS NOT NULL
"""

SKILLS_ETL_SQL = CLEAN_CLAIMS_SQL


def raw_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed skill records, every file."""
    return spark.read.parquet(table_path(tables_dir, "skill_records"))


def clean_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned claims of a tables folder: one row per (employee_id, skill)."""
    return clean_skills(raw_claims(spark, tables_dir))


def scored_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned claims' keys, score and years only: ``(employee_id, skill, score, years)``.

    Reports that need nothing else read this instead of the full table: it
    reads four columns and deduplicates with a hash aggregation.
    """
    return clean_scores(raw_claims(spark, tables_dir))


def department_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned claims without names and load details, for reports by department.

    The surviving claim is the same: these columns rank before the ones left out.
    """
    return clean_skills(raw_claims(spark, tables_dir).select(
        "employee_id", "department", "skill", "proficiency", "years_experience"))


def prepared_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised, keyed and scored claims, before deduplication."""
    return prepare_claims(raw_claims(spark, tables_dir))


def read_uploads(spark: SparkSession, input_path: str, fmt: str = "parquet", keep_extra: bool = False) -> DataFrame:
    """Read every upload under ``input_path`` with the all-string raw schema.

    ``fmt`` is ``parquet`` for landed tables or ``csv`` for headed CSV exports;
    for CSV the file path of each row becomes ``source_file`` and nothing is
    trimmed or inferred. Columns beyond the schema are read with ``keep_extra``.
    """
    if fmt == "csv":
        from talentlens.sources.csv_files import read_raw_csv
        return read_raw_csv(spark, input_path, with_source=True, keep_extra=keep_extra)
    df = spark.read.parquet(input_path)
    casts = [F.col(f.name).cast(f.dataType).alias(f.name)
             for f in SKILL_RECORDS_SCHEMA.fields if f.name in df.columns]
    extra = [F.col(c) for c in df.columns if keep_extra and c not in SKILL_RECORDS_SCHEMA.fieldNames()]
    return df.select(*casts, *extra)


@dataclass
class EtlResult:
    output_path: str
    rows_written: int
    table: DataFrame


def run_skills_etl(spark: SparkSession, input_path: str, output_path: str,
                   fmt: str = "parquet", table_name: str = CLAIMS_TABLE,
                   keep_extra: bool = False) -> EtlResult:
    """Clean every upload under ``input_path`` and replace ``output_path`` with it.

    One plan and one action: the row count is observed while writing, so the
    plan runs once. ``keep_extra`` passes further columns of the uploads through.
    """
    cleaned = clean_skills(read_uploads(spark, input_path, fmt, keep_extra), keep_extra=keep_extra)
    seen = Observation("skills_etl")
    cleaned.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(output_path)
    rows = int(seen.get["rows"])
    table = register_path(spark, table_name, output_path)
    return EtlResult(output_path, rows, table)


@dataclass
class UploadResult:
    claims: DataFrame
    rejects: DataFrame  # source_file, field_count, fields
    uploads: DataFrame  # source_file, intact, damaged


def run_upload_etl(spark: SparkSession, uploads: dict[str, str], folder: str) -> UploadResult:
    """Clean CSV uploads (name to path) by their column names and set damaged rows aside.

    Rows with fewer or more fields than their upload's header are not cleaned but
    stored with all their fields. Under ``folder`` it writes ``claims`` with all
    further columns, ``rejects``, and ``uploads`` with the intact and damaged rows
    of each. The further columns come unchanged from the surviving row. One whose
    name the cleaned table uses itself gets underscores after it.
    """
    raw, further = read_mixed_csv(spark, uploads)
    # Parsed once for the three outputs. Parquet packs repeated texts, so that the copy is far smaller than the uploads.
    parsed = scratch_path(spark, "parsed_uploads")
    raw.write.parquet(parsed)
    raw = spark.read.parquet(parsed)
    damaged = F.col("damaged").isNotNull()
    outputs = {
        "claims": _with_further_columns(clean_skills(
            raw.where(~damaged).drop("damaged"), keep_extra=True, reduce_first=True), further),
        "rejects": raw.where(damaged).select("source_file", F.size("damaged").alias("field_count"), F.col("damaged").alias("fields")),
        "uploads": raw.groupBy("source_file").agg(F.count_if(~damaged).alias("intact"), F.count_if(damaged).alias("damaged")),
    }
    for name, table in outputs.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    remove_folder(spark, parsed)
    return UploadResult(**{name: spark.read.parquet(f"{folder}/{name}") for name in outputs})


def _with_further_columns(cleaned: DataFrame, further: list[str]) -> DataFrame:
    own = [c for c in CLAIMS_COLUMNS if c in cleaned.columns]
    used, extra = set(CLAIMS_COLUMNS), []
    for i, name in enumerate(further):
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        extra.append(F.col("extra")[i].alias(name))
    return cleaned.select(*own, *extra)


def skills_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL over a tables folder's uploads into fresh scratch storage.

    Returns the registered ``skills_data`` table as written.
    """
    out = scratch_path(spark, "skills_data")
    return run_skills_etl(spark, table_path(tables_dir, "skill_records"), out).table
