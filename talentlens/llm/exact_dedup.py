"""Exact duplicates found by comparing lists of chunk identifiers.

A text is cut where its own content says so: at the first sentence or line end
after 1,000 characters. Equal texts therefore have equal chunks, and so do the
unchanged parts of edited ones. A chunk's identifier is its 64-bit hash. All
chunks that share a hash are verified by their SHA-256; different ones are
numbered apart, which happens about a hundred times in 100 TB. Two texts are
equal when their ordered identifiers are. Only digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents, with_row_keys, without_rows
from talentlens.session import checkpointed

# A chunk ends at a sentence or line end, or after 20,000 characters without one.
CHUNK = r"(?s).{1000,20000}?(?:[.!?]\s|\n)|.{1,20000}"


def chunk_digests(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, position, hash, digest`` of each document's chunks.

    ``row`` numbers the rows of ``docs``; written, it stays as it is. An empty text has one row whose ``position``, ``hash`` and ``digest`` say
    that there is no chunk.
    """
    cut = id_and_text(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.unhex(F.sha2("text", 256)).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    return (cut.select("row", "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("position", "chunk"))
            .select("row", "doc_id", "text_sha256", "position", F.xxhash64("chunk").alias("hash"),
                    F.unhex(F.sha2("chunk", 256)).alias("digest")))


def recipes(chunks: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, recipe``: each row's chunk identifiers in order."""
    clashes = checkpointed(chunks.groupBy("hash").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
                           .where(F.size("digests") > 1))
    number = F.coalesce(F.array_position("digests", F.col("digest")), F.lit(1))
    return (chunks.join(clashes, "hash", "left")
            .groupBy("row", "doc_id", "text_sha256")
            .agg(F.sort_array(F.collect_set(F.struct("position", "hash", number.alias("number")))).alias("recipe")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Of equal texts the one with the largest ``doc_id`` is kept. Null and empty
    texts are equal. Documents without an id lose to any that has one. A repeated
    row counts like any other.
    """
    listed = checkpointed(recipes(checkpointed(chunk_digests(docs))))
    # Written first, the groups meet the documents in a join that Spark can split where one text has many copies.
    groups = checkpointed(listed.groupBy("recipe")
                          .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("copies"))
                          .where("copies > 1"))
    keep_id = F.coalesce("last_id", "doc_id")
    return listed.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, row_key: Column | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    It is the one with the largest ``doc_id``. Rows without an id, or with the
    same one, are told apart by ``row_key`` (see :func:`with_row_keys`).
    """
    keyed, key = with_row_keys(docs, row_key)
    rows = keyed.select(F.struct("doc_id", key).alias("doc_id"), "text")
    copies = exact_duplicates(rows).where(~F.col("kept"))
    return without_rows(keyed, copies.select(f"doc_id.{key}"), key)


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_duplicates(read_documents(spark, tables_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
