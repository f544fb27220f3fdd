"""Packing documents into training sequences by the sum-of-squares rule.

Every document becomes its token ids and an end mark. Documents longer than a
sequence are cut into full pieces and a rest. A piece goes where the sum of
N(g)² over all gaps g becomes smallest, N(g) being the number of open sequences
with g free places. This keeps gaps of many sizes open, so later pieces find
one that fits.

Spark deals the pieces out by a hash of their document. Each task packs its
share from the longest piece to the shortest as the rows stream by, so it holds
only the list of its open sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import id_and_text, read_documents
from talentlens.llm.tokens import tokenizer_path, word_encoder

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids``.

    ``ids`` holds unsigned 32-bit little-endian token ids, ``start`` counts the
    document's ids before the piece. An empty or null text is its end mark
    alone. Repeated rows give repeated pieces.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return id_and_text(docs).withColumn("text", F.col("text").cast("binary")).mapInPandas(cut, schema)


class OpenSequences:
    """The open sequences of one task, by the free places they have."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # 2 N(g) + 1, what one more sequence with gap g adds to the sum of
        # squares. A full sequence (gap 0) adds nothing.
        self._growth = np.ones(capacity + 1, np.int64)
        self._growth[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence a piece goes to, and its offset there."""
        free = self.capacity
        taken = self._growth[length:free]
        change = np.where(taken > 1, self._growth[:free - length] - taken + 2, np.iinfo(np.int64).max)
        rest = int(change.argmin()) if len(change) else 0
        if len(change) and change[rest] <= self._growth[free - length]:
            gap = rest + length
            sequence = self._by_gap[gap].pop()
            self._growth[gap] -= 2
        else:
            gap, rest = free, free - length
            sequence = self.opened
            self.opened += 1
        if rest:
            self._by_gap[rest].append(sequence)
            self._growth[rest] += 2
        return sequence, free - gap


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, no sequence over ``capacity``.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns
    pass through. The result depends on the rows of a partition and not on their
    arrival, so a task that runs again places its pieces as before.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(capacity)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # The start keeps the pieces of one long document apart.
    return (pieces.repartition(F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInPandas(pack, f"{columns}, sequence_id long, offset long"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = token_pieces(read_documents(spark, tables_dir), tokenizer_path(tokenizer_folder))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
