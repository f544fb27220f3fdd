"""Incremental loading of upload files into the cleaned claims table.

New upload files are discovered by Structured Streaming's file source, each
processed exactly once (the source records them in the checkpoint). Every
micro-batch is cleaned as in the ETL and merged by (employee_id, skill):

* The batch's cleaned rows are written to ``<table>/changes/batch_id=<n>``,
  replacing that folder, so a batch replayed after a failure rewrites the same
  rows instead of adding more. They need no shuffle, as rows with one key are
  merged when the table is compacted or read.
* Every ``compact_every`` batches the merged table is also written as a base,
  ``<table>/base/upto=<n>``; reading the table takes the newest base and the
  changes after it.
* The merged table keeps, per key, the greatest row under the ETL's survivor
  order. A maximum does not depend on the order or grouping of its inputs and
  ignores repeats, so the table equals the batch ETL over all files whatever
  the arrival order, batch sizes, late files, re-sent files or restarts.

``SkillProfileSink`` additionally rebuilds, after each batch, the profile of
the skills the batch touched and records it under the batch id; the current
profile is each skill's most recent record. The rebuild reads only keys,
scores and years of the touched skills' claims and reduces them with a hash
aggregation: the survivor's (score, years) is the greatest pair of its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlens.operators.cleaning import deduplicate_claims, prepare_claims, survivor_scores
from talentlens.operators.profiles import skill_profile
from talentlens.schemas import CLAIMS_COLUMNS, CLAIMS_SCHEMA, SKILL_RECORDS_SCHEMA

CHANGES = "changes"
BASE = "base"
UPDATES = "updates"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _list_values(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Integer values of ``prefix=<n>`` folders directly under ``path``."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    values = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "=") and \
                _exists(spark, f"{path}/{name}/_SUCCESS"):
            values.append(int(name.split("=", 1)[1]))
    return sorted(values)


def _table_parts(spark: SparkSession, table_dir: str, upto: int | None,
                 columns: list[str]) -> tuple[DataFrame | None, bool]:
    """Rows of the newest base and the later change sets, unreduced, with ``columns`` only.

    Also tells whether they have one row per key already, as a base without later changes does.
    """
    bases = [b for b in _list_values(spark, f"{table_dir}/{BASE}", "upto") if upto is None or b <= upto]
    base_id = bases[-1] if bases else -1
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{table_dir}/{BASE}/upto={base_id}").select(*columns))
    changes = [c for c in _list_values(spark, f"{table_dir}/{CHANGES}", "batch_id")
               if c > base_id and (upto is None or c <= upto)]
    if changes:
        paths = [f"{table_dir}/{CHANGES}/batch_id={c}" for c in changes]
        parts.append(spark.read.parquet(*paths).select(*columns))
    if not parts:
        return None, True
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged, not changes


def read_claims_table(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The merged claims table: newest base plus later changes, reduced by survivor.

    With ``upto``, only batches up to and including that id are read, which is
    the table as it stood after that batch.
    """
    merged, keys_unique = _table_parts(spark, table_dir, upto, CLAIMS_COLUMNS)
    if merged is None:
        return spark.createDataFrame([], CLAIMS_SCHEMA)
    return merged if keys_unique else deduplicate_claims(merged)


def read_claim_scores(spark: SparkSession, table_dir: str, upto: int | None = None,
                      skills: DataFrame | None = None) -> DataFrame:
    """The merged table's ``(employee_id, skill, proficiency_score, years_experience)``.

    Only those four columns are read, optionally only for ``skills``, and the
    survivor's (score, years) is the greatest pair per key, so the reduction
    is a hash aggregation rather than a sort of whole rows.
    """
    cols = ["employee_id", "skill", "proficiency_score", "years_experience"]
    merged, keys_unique = _table_parts(spark, table_dir, upto, cols)
    if merged is None:
        return spark.createDataFrame([], "employee_id string, skill string, proficiency_score int, "
                                         "years_experience int")
    if skills is not None:
        merged = merged.join(skills, "skill", "left_semi")
    return merged if keys_unique else survivor_scores(merged)


@dataclass
class ClaimsSink:
    """``foreachBatch`` handler that merges cleaned batches into a claims table."""

    table_dir: str
    compact_every: int = 10

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = prepare_claims(batch).select(*CLAIMS_COLUMNS)
        cleaned.write.mode("overwrite").parquet(f"{self.table_dir}/{CHANGES}/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            merged = read_claims_table(spark, self.table_dir, upto=batch_id)
            merged.write.mode("overwrite").parquet(f"{self.table_dir}/{BASE}/upto={batch_id}")


@dataclass
class SkillProfileSink(ClaimsSink):
    """Merges claims like :class:`ClaimsSink`, then refreshes touched skills' profiles."""

    profile_dir: str = ""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        touched = spark.read.parquet(f"{self.table_dir}/{CHANGES}/batch_id={batch_id}").select("skill").distinct()
        scores = read_claim_scores(spark, self.table_dir, upto=batch_id, skills=touched)
        fresh = skill_profile(scores, keys_unique=True)
        fresh.write.mode("overwrite").parquet(f"{self.profile_dir}/{UPDATES}/batch_id={batch_id}")


def read_profile_table(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The current skill profile: each skill's most recently rebuilt row."""
    batches = _list_values(spark, f"{profile_dir}/{UPDATES}", "batch_id")
    if not batches:
        return spark.createDataFrame([], "skill string, employee_count bigint, avg_proficiency double, "
                                         "avg_experience double")
    paths = [f"{profile_dir}/{UPDATES}/batch_id={b}" for b in batches]
    rows = spark.read.option("basePath", f"{profile_dir}/{UPDATES}").parquet(*paths)
    latest = rows.groupBy("skill").agg(F.max(F.struct("batch_id", "employee_count", "avg_proficiency",
                                                      "avg_experience")).alias("_r"))
    return latest.select("skill", "_r.employee_count", "_r.avg_proficiency", "_r.avg_experience")


def upload_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed upload files (Parquet, skill-record schema) as a stream, oldest first.

    Files are read however old they are. By default Spark passes over those a
    week older than the newest, which would lose late uploads.
    """
    reader = spark.readStream.schema(SKILL_RECORDS_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_glob)


def start_claims_load(uploads: DataFrame, sink: ClaimsSink, checkpoint_dir: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start merging an upload stream into a claims table; resumes from the checkpoint.

    Without ``processing_time`` the query processes every file available now,
    in batches, and stops; with it, the query keeps polling for new files.
    """
    writer = uploads.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_incremental_load(spark: SparkSession, landing_glob: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """Merge every upload landed so far into the claims table and return the table.

    Safe to call again after more files land, or after a stop: the checkpoint
    makes it pick up exactly the files not yet processed.
    """
    query = start_claims_load(upload_stream(spark, landing_glob, max_files_per_trigger),
                              ClaimsSink(table_dir, compact_every), checkpoint_dir)
    query.awaitTermination()
    return read_claims_table(spark, table_dir)


def run_profile_refresh(spark: SparkSession, landing_glob: str, table_dir: str, profile_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        compact_every: int = 10) -> DataFrame:
    """Merge landed uploads and refresh the profile of every touched skill; the profile."""
    sink = SkillProfileSink(table_dir, compact_every, profile_dir)
    query = start_claims_load(upload_stream(spark, landing_glob, max_files_per_trigger), sink, checkpoint_dir)
    query.awaitTermination()
    return read_profile_table(spark, profile_dir)
