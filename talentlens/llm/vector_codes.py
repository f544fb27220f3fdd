"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Parts and entries go through an integer Walsh-Hadamard transform, filled up with
zeros to a power of two. It multiplies every squared distance by its size, so
nearest entries stay nearest. The rows of the transform are ordered by sequency,
their number of sign changes. Squared differences are added up in this order, and
an entry is dropped as soon as its sum passes the whole distance to another
one. All of it is integer arithmetic and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.vectors import DIMENSIONS, is_complete, lists, matrix, read_embeddings, summed, whole_numbers
from talentlens.session import checkpointed

PARTS = 4
ENTRIES = 256
ROUNDS = 4

_STEP = 4  # places of the transform that are compared before entries are dropped
_BATCH = 2048


def walsh(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for ``width`` places or the next power of two, by rising sequency."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


def transformed(numbers: np.ndarray) -> np.ndarray:
    """The transform of the last axis, filled up with zeros."""
    width = numbers.shape[-1]
    return numbers @ walsh(width)[:, :width].T


def restored(spectra: np.ndarray, width: int) -> np.ndarray:
    """What :func:`transformed` was given, from any sum of its results."""
    size = spectra.shape[-1]
    return spectra @ walsh(size)[:, :width] // size


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first on a tie, and the squared distance; all transformed."""
    away = sum((parts[:, i, None] - entries[:, i]) ** 2 for i in range(min(_STEP, parts.shape[1])))
    limit = ((parts - entries[away.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(away <= limit[:, None])
    away = away[part, entry]
    for at in range(_STEP, parts.shape[1], _STEP):
        away += ((parts[part, at:at + _STEP] - entries[entry, at:at + _STEP]) ** 2).sum(axis=1)
        left = away <= limit[part]
        part, entry, away = part[left], entry[left], away[left]
    least = np.minimum.reduceat(away, np.flatnonzero(np.diff(part, prepend=-1))) if len(part) else away
    best = np.flatnonzero(away == least[part])
    best = best[np.diff(part[best], prepend=-1) > 0]
    return entry[best], least // parts.shape[1]


def encoded(spectra: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all parts, and their squared distances."""
    codes, away = np.empty(spectra.shape[:2], np.int64), np.empty(spectra.shape[:2], np.int64)
    for at in range(0, len(spectra), _BATCH):
        for i, entries in enumerate(codebooks):
            codes[at:at + _BATCH, i], away[at:at + _BATCH, i] = nearest_entries(spectra[at:at + _BATCH, i], entries)
    return codes, away


def compress_vectors(vectors: DataFrame, columns: tuple[str, ...] = ("vec_id",), parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS,
                     dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """The given ``columns`` of every vector with its ``codes`` and ``error``, and the codebooks.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(1024 x). Vectors that are null, of another length than ``dimensions`` or
    hold a null or non-finite component are left out. They are cut into ``parts``
    equal parts. Each part's codebook starts from the vectors with the smallest
    ids, fewer than ``entries`` if there are no more. In each round an entry moves
    to the floor of its parts' mean; an unused one stays. ``error`` is the squared
    distance between a vector and what its codes stand for. The codebooks have the
    axes part, entry and place.
    """
    if dimensions % parts:
        raise ValueError(f"{dimensions} dimensions can't be cut into {parts} equal parts")
    width, size = dimensions // parts, len(walsh(dimensions // parts))
    kept = vectors.where(is_complete(F.col("embedding"), dimensions)).select(*columns, F.col("embedding"))
    own = ", ".join(f"`{name}` {kept.schema[name].dataType.simpleString()}" for name in columns)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(matrix(batch["embedding"], dimensions)).reshape(-1, parts, width)
            spectra = transformed(numbers).reshape(-1, parts * size)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists(spectra)], [*columns, "spectra"])

    table = checkpointed(kept.mapInArrow(convert, f"{own}, spectra array<long>"))
    first = table.orderBy(F.asc_nulls_last("vec_id"), "spectra").limit(entries).select("spectra").collect()
    codebooks = np.array([row["spectra"] for row in first], np.int64).reshape(-1, parts, size).swapaxes(0, 1)

    def partial_sums(codebooks: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
            for batch in batches:
                spectra = matrix(batch["spectra"], parts * size).reshape(-1, parts, size)
                codes, _ = encoded(spectra, codebooks)
                for i in range(parts):
                    count[i] += np.bincount(codes[:, i], minlength=count.shape[1])
                    np.add.at(total[i], codes[:, i], spectra[:, i])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]),
                 lists(total[part, entry])], ["part", "entry", "size", "total"])

        return run

    for _ in range(rounds if len(first) else 0):
        sums = table.mapInArrow(partial_sums(codebooks), "part int, entry int, size long, total array<long>")
        moved = codebooks.copy()
        for row in summed(sums, ["part", "entry"], size).collect():
            mean = restored(np.array(row["total"]), width) // row["size"]
            moved[row["part"], row["entry"]] = transformed(mean)
        codebooks = moved

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, away = encoded(matrix(batch["spectra"], parts * size).reshape(-1, parts, size), codebooks)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists(codes.astype(np.int32)), pa.array(away.sum(axis=1))],
                                             [*columns, "codes", "error"])

    return table.mapInArrow(encode, f"{own}, codes array<int>, error long"), restored(codebooks, width)


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the errors added up over its label."""
    found, codebooks = compress_vectors(read_embeddings(spark, tables_dir), ("vec_id", "label"))
    # Written first, so that Spark can split the join below where many vectors share a label.
    found = checkpointed(found)
    by_label = found.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.concat(*[F.lower(F.lpad(F.hex(F.col("codes")[i]), 2, "0")) for i in range(PARTS)])
    return found.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
