"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.llm.corpus import file_position
from talentlens.llm.decontamination import drop_contaminated
from talentlens.llm.exact_dedup import drop_exact_duplicates
from talentlens.llm.packing import pack_pieces, token_pieces
from talentlens.llm.quality import keep_good_documents
from talentlens.llm.simhash import drop_near_duplicates
from talentlens.llm.tokens import tokenizer_path
from talentlens.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good_documents(docs, tables_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs, file_position(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, row_key=file_position(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece with its sequence and offset."""
    return pack_pieces(token_pieces(docs, tokenizer_path()))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
