"""Reading documents and dropping rows of them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.session import checkpointed

def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read, with a null text as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def file_position(docs: DataFrame) -> Column | None:
    """A lasting key of each row of ``docs`` as read from Parquet files: its file and its place there.

    None for other tables. Not for rows that were joined or repeated after reading.
    """
    try:
        file = docs.metadataColumn("_metadata")
        key = F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))
        docs.select(key)
    except AnalysisException:
        return None
    return key


def with_row_keys(docs: DataFrame, key: Column | None = None) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, and its name, which no other column has.

    The column holds ``key``, which must stay the same whenever ``docs`` is read
    again. Without one the rows are numbered in a written copy.
    """
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    if key is not None:
        return docs.withColumn(name, key), name
    return checkpointed(docs.withColumn(name, F.monotonically_increasing_id())), name


def without_rows(keyed: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``keyed`` without the rows whose ``key`` is in ``dropped``, and without that column.

    The keys are the hashed side of the join, so the texts are moved once and
    never sorted.
    """
    return keyed.join(dropped.select(key).hint("shuffle_hash"), key, "left_anti").drop(key)
