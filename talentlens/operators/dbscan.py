"""Density clustering (DBSCAN) of skills in standardized feature space.

Copies of a vector are first collapsed into one weighted point. Points are
placed in grid cells whose side is a multiple of ``eps`` (chosen from the
data so that tasks are neither tiny nor overloaded): two points within
``eps`` lie in the same or adjacent cells. Each cell is split into
sub-blocks of bounded size, so a dense cell cannot overload a task. Neighbourhood questions are answered per
pair of adjacent blocks: one cogroup task holds a query block and a
reference block and, with NumPy, returns for every query point a single value
(the summed weight of references within ``eps``, or the smallest label among
them). Point pairs are never materialised as rows.

A skill is *core* when at least ``min_samples`` skills (itself included) lie
within ``eps``. Connected groups of cores form clusters (Ester et al., 1996),
found by label propagation with pointer jumping. Clusters are numbered in
order of their smallest core skill; a non-core skill near a core joins the
lowest-numbered such cluster, and every other skill is noise, ``-1``.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from talentlens.session import checkpointed

DEFAULT_BLOCK_SIZE = 2048

_NEAR_SCHEMA = "pid long, value double"


def _offsets(dim: int) -> Column:
    combos = list(itertools.product((-1, 0, 1), repeat=dim))
    return F.array(*[F.array(*[F.lit(v).cast("long") for v in combo]) for combo in combos])


# Super-cell sides tried, in units of eps.
_COARSENING = [1 << i for i in range(0, 16)]


def _coarsen(side: int):
    return lambda v: F.floor(v / F.lit(side)).cast("long")


def _choose_coarsening(points: DataFrame, target_blocks: int) -> int:
    """The finest super-cell side (in cells) that yields at most ``target_blocks`` super-cells.

    One aggregation counts occupied super-cells at every candidate side. Any
    side is correct, since neighbours within ``eps`` always lie in the same or
    adjacent super-cells; the side only trades the number of cogroup tasks
    against their size, and dense super-cells are split into sub-blocks anyway.
    """
    levels = F.array(*[F.struct(F.lit(c).alias("side"), F.transform("cell", _coarsen(c)).alias("sc"))
                       for c in _COARSENING])
    counts = {r["side"]: r["n"] for r in points.select(F.explode(levels).alias("x")).groupBy("x.side").agg(
        F.count_distinct("x.sc").alias("n")).collect()}
    for side in _COARSENING:
        if counts.get(side, 0) <= target_blocks:
            return side
    return _COARSENING[-1]


def _block_pairs(blocks: DataFrame, dim: int) -> DataFrame:
    """Pairs ``(qblock, rblock)`` of blocks in the same or adjacent cells."""
    probe = blocks.select(F.col("block").alias("qblock"), F.explode(_offsets(dim)).alias("off"), "cell").select(
        "qblock", F.zip_with("cell", "off", lambda c, o: c + o).alias("cell"))
    return probe.join(blocks.select(F.col("block").alias("rblock"), "cell"), "cell").select("qblock", "rblock")


def _within(xa: np.ndarray, xb: np.ndarray, limit: float, chunk_elems: int = 4_000_000):
    """Yield ``(start, near)`` row chunks of the boolean matrix ``|xa_i - xb_j|^2 <= limit``."""
    step = max(1, chunk_elems // max(1, xb.shape[0] * xb.shape[1]))
    for start in range(0, len(xa), step):
        diff = xa[start:start + step, None, :] - xb[None, :, :]
        yield start, np.einsum("qrd,qrd->qr", diff, diff) <= limit


def _local_components(x: np.ndarray, labels: np.ndarray, limit: float) -> np.ndarray:
    """Smallest label over each connected component of the eps-graph on ``x``."""
    near = np.zeros((len(x), len(x)), dtype=bool)
    for start, block in _within(x, x, limit):
        near[start:start + len(block)] = block
    current = labels.copy()
    rows = max(1, 2_000_000 // max(1, len(x)))
    while True:
        spread = np.empty(len(x))
        for start in range(0, len(x), rows):
            spread[start:start + rows] = np.where(near[start:start + rows], current[None, :], np.inf).min(axis=1)
        updated = np.minimum(current, spread)
        if np.array_equal(updated, current):
            return current
        current = updated


def _near_kernel(eps: float, reduce: str):
    """Per query point, reduce reference values within ``eps``.

    ``sum`` adds them; ``min`` takes the smallest; ``component`` propagates
    labels to a fixed point over the eps-graph of all query and reference
    points in the task, and returns each query's smallest label in its local
    component.
    """
    limit = eps * eps

    def kernel(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({"pid": pd.Series([], dtype="int64"), "value": pd.Series([], dtype="float64")})
        xq = np.stack(queries["features"].to_numpy()).astype(np.float64)
        xr = np.stack(refs["ref_features"].to_numpy()).astype(np.float64)
        values = refs["ref_value"].to_numpy(dtype=np.float64)
        if reduce == "component":
            own = queries["value"].to_numpy(dtype=np.float64)
            merged = _local_components(np.concatenate([xq, xr]), np.concatenate([own, values]), limit)
            out = merged[:len(xq)]
        else:
            out = np.empty(len(xq))
            for start, near in _within(xq, xr, limit):
                if reduce == "sum":
                    out[start:start + len(near)] = near @ values
                else:
                    out[start:start + len(near)] = np.where(near, values[None, :], np.inf).min(axis=1)
        result = pd.DataFrame({"pid": queries["pid"].to_numpy(dtype=np.int64), "value": out})
        return result[np.isfinite(result["value"])]
    return kernel


def _near(queries: DataFrame, refs: DataFrame, pairs: DataFrame, eps: float, reduce: str) -> DataFrame:
    """``(pid, value)``: per query point, ``value`` reduced over refs within ``eps``.

    ``queries`` has ``pid, features, block`` (and ``value`` for ``component``);
    ``refs`` has ``features, value, block``. Each (query block, reference
    block) pair is one cogroup group; the per-group results of a point combine
    by sum for ``sum`` and by minimum otherwise.
    """
    extra = ["value"] if "value" in queries.columns else []
    q = queries.join(pairs.withColumnRenamed("qblock", "block"), "block").select(
        "pid", "features", *extra, F.col("block").alias("qblock"), "rblock")
    r = refs.join(pairs.withColumnRenamed("rblock", "block"), "block").select(
        F.col("features").alias("ref_features"), F.col("value").alias("ref_value"), "qblock",
        F.col("block").alias("rblock"))
    partial = q.groupBy("qblock", "rblock").cogroup(r.groupBy("qblock", "rblock")).applyInPandas(
        _near_kernel(eps, reduce), _NEAR_SCHEMA)
    agg = F.sum("value") if reduce == "sum" else F.min("value")
    return partial.groupBy("pid").agg(agg.alias("value"))


def _propagate(cores: DataFrame, pairs: DataFrame, eps: float) -> DataFrame:
    """``(pid, label)``: every core labelled with the smallest pid of its component.

    Each round, every (query block, reference block) task propagates labels
    to a fixed point over its two blocks' cores, so a label crosses a whole
    block pair per round; then each core also takes the label of its label
    (pointer jumping). Labels are checkpointed every round, and the number of
    changes is observed while writing.
    """
    labels = checkpointed(cores.select("pid", F.col("pid").alias("label")))
    while True:
        labelled = cores.join(labels, "pid").select(
            "pid", "features", F.col("label").cast("double").alias("value"), "block")
        nearest = _near(labelled, labelled.drop("pid"), pairs, eps, "component")
        hop = labels.join(nearest, "pid", "left").select(
            "pid", F.least(F.col("label"), F.coalesce(F.col("value").cast("long"), F.col("label"))).alias("hop"))
        jumped = hop.join(hop.select(F.col("pid").alias("hop"), F.col("hop").alias("hop2")), "hop", "left")
        new = jumped.select("pid", F.least("hop", F.coalesce("hop2", "hop")).alias("label"))
        compared = new.join(labels.select("pid", F.col("label").alias("old")), "pid")
        changes = Observation("label_changes")
        step = compared.observe(changes, F.count_if(F.col("label") != F.col("old")).alias("n"))
        labels = checkpointed(step.select("pid", "label"))
        if not changes.get["n"]:
            return labels


def dbscan(df: DataFrame, eps: float = 0.5, min_samples: int = 5, key: str = "skill",
           features_col: str = "features", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rows ``(key, cluster_id, is_core)``: the density cluster of every row, -1 for noise."""
    # Sums merged in another order can differ in the last digit, and the vectors
    # are joined on below, so they are computed once.
    df = checkpointed(df.select(key, features_col))
    # Node ids come from monotonically_increasing_id, fixed by the checkpoint;
    # they stay below 2**53, so labels carried as doubles by the kernel are exact.
    points = (df.groupBy(F.col(features_col).alias("features"))
              .agg(F.count(F.lit(1)).alias("w"), F.min(key).alias("rep"))
              .withColumn("pid", F.monotonically_increasing_id())
              .withColumn("cell", F.transform("features", lambda v: F.floor(v / F.lit(eps)).cast("long"))))
    points = checkpointed(points)
    first = points.select("features").take(1)
    if not first:
        return df.select(key, F.lit(-1).alias("cluster_id"), F.lit(False).alias("is_core"))
    dim = len(first[0][0])
    n_points = points.count()
    target = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-n_points // block_size))
    side = _choose_coarsening(points, target)
    points = points.withColumn("cell", F.transform("cell", _coarsen(side)))
    sizes = points.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "subs", F.ceil(F.col("n") / F.lit(block_size)).cast("long"))
    placed = points.join(sizes.select("cell", "subs"), "cell").withColumn(
        "block", F.struct("cell", F.pmod(F.xxhash64("pid"), F.col("subs")).alias("sub")))
    placed = checkpointed(placed.select("pid", "features", "w", "rep", "cell", "block"))
    blocks = placed.select("block", "cell").distinct()
    pairs = checkpointed(_block_pairs(blocks, dim))
    density = _near(placed.select("pid", "features", "block"),
                    placed.select("features", F.col("w").cast("double").alias("value"), "block"),
                    pairs, eps, "sum")
    flags = placed.join(density, "pid").withColumn("core", F.col("value") >= min_samples)
    flags = checkpointed(flags.select("pid", "features", "block", "rep", "core"))
    cores = flags.where("core").select("pid", "features", "block", "rep")
    labels = _propagate(cores.select("pid", "features", "block"), pairs, eps)
    names = labels.join(cores.select("pid", "rep"), "pid").groupBy("label").agg(F.min("rep").alias("name"))
    numbering = names.withColumn(
        "cluster_id", (F.dense_rank().over(Window.orderBy("name")) - 1).cast("int")).select("label", "cluster_id")
    core_cluster = labels.join(numbering, "label").select("pid", "cluster_id")
    core_refs = cores.join(core_cluster, "pid").select(
        "features", F.col("cluster_id").cast("double").alias("value"), "block")
    border = _near(flags.where(~F.col("core")).select("pid", "features", "block"), core_refs, pairs, eps, "min")
    assigned = (flags.join(core_cluster, "pid", "left").join(border, "pid", "left")
                .select("features", "core",
                        F.coalesce(F.col("cluster_id"), F.col("value").cast("int"), F.lit(-1)).alias("cid")))
    out = df.select(key, F.col(features_col).alias("features")).join(assigned, "features")
    return out.select(key, F.col("cid").cast("int").alias("cluster_id"), F.col("core").alias("is_core"))
