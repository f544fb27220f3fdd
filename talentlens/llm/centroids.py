"""K-Means over integer vectors, with distances from bit planes.

The 64 components of a vector are integers in two's complement. Bit plane i holds
bit i of every component in one 64-bit word. The inner product of two vectors is
then the sum of 2^i * 2^j * popcount(plane i of one AND plane j of the other),
where the highest plane counts negative. Distances and means are exact, so the
clusters don't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.vectors import DIMENSIONS, STEPS, is_complete, lists, matrix, read_embeddings, summed, whole_numbers
from talentlens.session import checkpointed

CLUSTERS = 8
ROUNDS = 10
SEED = 3


def place_values(planes: int) -> np.ndarray:
    values = 1 << np.arange(planes, dtype=np.int64)
    values[-1] *= -1
    return values


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of each row of 64 integers, from the lowest bit to the sign."""
    bits = (numbers[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The componentwise sum of the vectors with these planes."""
    bits = np.unpackbits(planes.view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return place_values(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``planes`` with those of ``other``, or with one vector."""
    values = place_values(planes.shape[1])
    common = np.bitwise_count(planes[:, :, None] & other[..., None, :])
    return common.reshape(len(planes), -1) @ np.outer(values, values).ravel()


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid, the smaller on a tie, and the squared distance."""
    centres = to_planes(centroids, planes.shape[1])
    away = np.stack([(c @ c) - 2 * products(planes, own) for c, own in zip(centroids, centres)], axis=1)
    cluster = away.argmin(axis=1)
    return cluster, away[np.arange(len(planes)), cluster] + products(planes, planes)


def plane_table(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, planes`` of all vectors that have 64 components, none null or non-finite, and how many planes."""
    kept = vectors.select("vec_id", "embedding").where(is_complete(F.col("embedding")))
    low, high = kept.agg(F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    ends = whole_numbers(np.array([[low or 0, high or 0]]))[0].tolist()
    planes = max(n.bit_length() if n >= 0 else (~n).bit_length() for n in ends) + 1

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = to_planes(whole_numbers(matrix(batch["embedding"], DIMENSIONS)), planes)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists(words.view(np.int64))], ["vec_id", "planes"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return checkpointed(kept.mapInArrow(convert, f"vec_id {kind}, planes array<long>")), planes


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(1024 x). Vectors that are null, don't have 64 components or hold a null
    or non-finite one are left out. The centroids start as the vectors whose ids
    hash lowest, fewer than ``clusters`` if there are no more. In each round they
    move to the floor of their vectors' mean; one without vectors stays.
    Distances are squared, and ties go to the smaller number.
    """
    table, planes = plane_table(vectors)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.orderBy(F.asc_nulls_last(by_hash), "planes").limit(clusters).collect()
    words = np.array([row["planes"] for row in first], np.int64).reshape(-1, planes).view(np.uint64)
    centroids = np.array([plane_sums(row[None]) for row in words]).reshape(-1, DIMENSIONS)

    def partial_sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
            for batch in batches:
                own = matrix(batch["planes"], planes).view(np.uint64)
                cluster, _ = nearest(own, centroids)
                size += np.bincount(cluster, minlength=len(size))
                for i in np.unique(cluster):
                    total[i] += plane_sums(own[cluster == i])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(size), dtype=np.int32)), pa.array(size), lists(total)],
                                             ["cluster", "size", "total"])

        return run

    for _ in range(rounds if len(centroids) else 0):
        sums = table.mapInArrow(partial_sums(centroids), "cluster int, size long, total array<long>")
        moved = centroids.copy()
        for row in summed(sums, ["cluster"], DIMENSIONS).where("size > 0").collect():
            moved[row["cluster"]] = np.array(row["total"]) // row["size"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, away = nearest(matrix(batch["planes"], planes).view(np.uint64), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(away)],
                                             ["vec_id", "cluster", "distance"])

    kind = table.schema["vec_id"].dataType.simpleString()
    return table.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and how well each cluster fits."""
    found, centroids = cluster_vectors(read_embeddings(spark, tables_dir))
    found = checkpointed(found)
    fit = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(i, inertia, sum(fit.values()), sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
         for i, inertia in fit.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
