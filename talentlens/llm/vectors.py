"""Embedding vectors as matrices: which rows count, and their integer form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 64

# Integers per unit of a component.
STEPS = 1024

# Components this large make squared distances outgrow 64 bits.
TOO_LARGE = 1 << 26


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def is_complete(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has ``dimensions`` components, none of them null, NaN or infinite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, finite), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The lists of an Arrow column, each of length ``dimensions``, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def whole_numbers(rows: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Each component x as the integer floor(``steps`` * x)."""
    scaled = np.floor(rows.astype(np.float64) * steps)
    if len(scaled) and np.abs(scaled).max() >= TOO_LARGE:
        raise ValueError(f"components of {TOO_LARGE // steps} or more are too large for exact 64-bit distances")
    return scaled.astype(np.int64)


def summed(partial: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Add up ``size`` and the ``width`` places of ``total`` over the partial results of all tasks."""
    places = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    return partial.groupBy(*keys).agg(F.sum("size").alias("size"), places.alias("total"))
