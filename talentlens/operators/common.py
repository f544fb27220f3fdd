"""Small building blocks the operators share.

They exist to keep plans scalable: one-row aggregates are attached with a
broadcast (a single row has a proven size bound), top-n per group is computed
in two salted stages so no task holds a whole hot group, and dense rankings
run over distinct values rather than over every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.session import checkpointed

_SCALAR_KEY = "_scalar_key"


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (e.g. a global aggregate) to every row."""
    left = df.withColumn(_SCALAR_KEY, F.lit(0))
    right = one_row.withColumn(_SCALAR_KEY, F.lit(0))
    return left.join(F.broadcast(right), _SCALAR_KEY).drop(_SCALAR_KEY)


def shared(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches of a plan read.

    Spark re-evaluates a sub-plan for every branch that uses it; when that
    sub-plan scans and deduplicates the claims, doing it twice doubles the most
    expensive stage. The intermediate (an aggregate, far smaller than the
    claims) is written once to the checkpoint folder and read back by every
    branch, which also cuts the lineage.
    """
    return checkpointed(df)


def top_n_per_group(df: DataFrame, group_cols, order_cols: list[Column], n: int,
                    salt_buckets: int = 32, salt_col: str | Column | None = None,
                    position_col: str = "_pos") -> DataFrame:
    """The first ``n`` rows of each group by ``order_cols``, with their positions.

    Stage one ranks within (group, salt bucket), so a hot group is spread over
    ``salt_buckets`` tasks; stage two ranks the at most ``n * salt_buckets``
    survivors of each group. The result equals a plain per-group row number
    filtered to ``<= n`` provided ``order_cols`` is a total order.
    """
    group_cols = list(group_cols)
    salt_src = F.col(salt_col) if isinstance(salt_col, str) else salt_col
    if salt_src is None:
        salt_src = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_src, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    stage1 = salted.withColumn("_p1", F.row_number().over(w1)).where(F.col("_p1") <= n)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (stage1.withColumn(position_col, F.row_number().over(w2))
            .where(F.col(position_col) <= n).drop("_salt", "_p1"))


def rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
              max_rank: int | None = None) -> DataFrame:
    """Competition rank by ``value_col`` descending: 1 + rows with a greater value.

    The window runs over the distinct values only. With ``max_rank`` the rows
    ranked beyond it are dropped; the values that can reach it are found by a
    distributed top-``max_rank``, so at most ``max_rank`` distinct values enter
    the window.
    """
    values = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_ties"))
    if max_rank is not None:
        cut = df.select(value_col).orderBy(F.desc(value_col)).limit(max_rank).agg(
            F.min(value_col).alias("_cut"))
        values = attach_scalars(values, cut).where(F.col(value_col) >= F.col("_cut")).drop("_cut")
    before = F.sum("_ties").over(Window.orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1))
    ranks = values.select(value_col, (F.coalesce(before, F.lit(0)) + 1).cast("int").alias(rank_col))
    out = df.join(ranks, value_col)
    if max_rank is not None:
        out = out.where(F.col(rank_col) <= max_rank)
    return out
