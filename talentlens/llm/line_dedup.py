"""Removing lines that many documents share, with an index of line hashes.

The index is a set of runs, each sorted by hash and held on a level. The hashes
have 128 bits, so that different lines never meet by chance, however many there
are. A batch of documents is joined with the runs: lines that no run holds are new, and the
batch is their holder. The batch then becomes a run of its own. Once a level has
``fanout`` runs they are merged into one run of the next level, so a new batch
meets few runs however many came before it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import file_position, read_documents, with_row_keys
from talentlens.session import checkpointed, remove_folder, scratch_path

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
SAMPLED_IDS = 1000
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space around it and with A-Z lower-cased."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(
        F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))


def line_hashes(docs: DataFrame, min_chars: int = MIN_LINE_CHARS, row_key: str | None = None) -> DataFrame:
    """``doc_id, hashes``: for each line its key's 128-bit hash, or null if it is short; also the column ``row_key``."""
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))

    text = F.coalesce("text", F.lit(""))
    return docs.select(*([row_key] if row_key else []), "doc_id", F.transform(F.split(text, "\n"), hashed).alias("hashes"))


class LineRuns:
    """The runs of one index: ``hash, n_documents, holder``.

    Only the run that first held a line says who its ``holder`` is.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame) -> str:
        self._written += 1
        path = f"{self.folder}/run-{self._written}"
        run.sortWithinPartitions("hash").write.parquet(path)
        return path

    def rows(self) -> DataFrame | None:
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, hashes: DataFrame) -> None:
        """Index one more batch of :func:`line_hashes`. Lines that no run holds are new, and the batch is their holder."""
        own = (hashes.select("doc_id", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash"))
               .groupBy("hash").agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("holder")))
        if (known := self.rows()) is not None:
            own = checkpointed(own)
            new = own.join(known, "hash", "left_anti")
            seen = own.join(known, "hash", "left_semi")
            own = new.unionByName(seen.withColumn("holder", F.lit(None).cast(own.schema["holder"].dataType)))
        self.levels[0].append(self._write(own))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(merged(self.spark.read.parquet(*level))))
                self._remove(level)

    def clear(self) -> None:
        """Remove all runs."""
        for level in self.levels:
            self._remove(level)

    def _remove(self, level: list[str]) -> None:
        for path in level:
            remove_folder(self.spark, path)
        level.clear()


def merged(rows: DataFrame) -> DataFrame:
    """One row per line; its only holder is that of the run that had it first."""
    return rows.groupBy("hash").agg(F.sum("n_documents").alias("n_documents"), F.first("holder", ignorenulls=True).alias("holder"))


def newest_first(hashes: DataFrame, batches: int = BATCHES) -> list[DataFrame]:
    """Batches of about equal size by falling ``doc_id``; rows without an id come last.

    They are cut at ids from a sample of bounded size. Where they are cut changes no result.
    """
    ids = hashes.select("doc_id").where("doc_id IS NOT NULL")
    sample = sorted(row[0] for row in ids.orderBy(F.xxhash64("doc_id")).limit(SAMPLED_IDS).collect())
    cuts = sorted({sample[len(sample) * i // batches] for i in range(1, batches)}, reverse=True) if sample else []
    doc_id = F.col("doc_id")
    lower = [doc_id >= F.lit(cut) for cut in cuts] + [F.lit(True)]
    upper = [F.lit(True)] + [doc_id.isNull() | (doc_id < F.lit(cut)) for cut in cuts]
    return [hashes.where(low & high) for low, high in zip(lower, upper)]


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS,
                      row_key: Column | None = None) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` with the shared lines taken out.

    A line of ``min_chars`` or more that ``min_documents`` or more documents hold
    stays only in the one with the largest ``doc_id``, which loses none of its
    repeats. A null or empty text is one empty line. Documents without an id
    count as holders and keep their lines. Each row counts as a document, also
    one that repeats an id; ``row_key`` tells them apart (see
    :func:`talentlens.llm.corpus.with_row_keys`).
    """
    spark = docs.sparkSession
    keyed, key = with_row_keys(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), row_key)
    hashes = checkpointed(line_hashes(keyed, min_chars, key))
    runs = LineRuns(spark, scratch_path(spark, "line-runs"))
    for batch in newest_first(hashes):
        runs.add(batch)
    # Written first, so that Spark can split the join below where a third of all documents hold one line.
    shared = checkpointed(merged(runs.rows()).where(F.col("n_documents") >= min_documents).select("hash", "holder"))
    runs.clear()
    dropped = (hashes.select(key, "doc_id", F.posexplode("hashes").alias("position", "hash"))
               .where(F.col("hash").isNotNull()).join(shared, "hash").where(F.col("doc_id") != F.col("holder"))
               .groupBy(key).agg(F.sort_array(F.collect_set("position")).alias("dropped")))

    # The lines between two dropped ones are a slice; the texts are joined unsorted.
    joined = (keyed.join(dropped.hint("shuffle_hash"), key, "left")
              .select("doc_id", "text", F.split("text", "\n").alias("lines"), "dropped")
              .withColumn("n_lines", F.size("lines").cast("long")))
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    kept = joined.withColumn("edges", edges).withColumn("kept", F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("dropped") + 1),
        lambda i: F.slice("lines", F.element_at("edges", i) + 2,
                          F.element_at("edges", i + 1) - F.element_at("edges", i) - 1))))
    return kept.select("doc_id", "n_lines", F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))
                       .cast("long").alias("n_dropped"),
                       F.when(F.col("dropped").isNull(), F.col("text"))
                       .otherwise(F.array_join("kept", "\n")).alias("text"))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    docs = read_documents(spark, tables_dir)
    cleaned = drop_shared_lines(docs, row_key=file_position(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SHARED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.holder AS dropped FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
