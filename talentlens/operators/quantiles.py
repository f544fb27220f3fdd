"""Distribution of years of experience over any group of uploads, from one stored summary per upload.

A summary is a KLL sketch: a fixed number of values, each standing for one or more
values of the upload. Sketches of several uploads merge into one for all of them
without reading the uploads again. With the default size the share of values below
an answer is off by less than 0.002 with 99% confidence, for a single upload or
many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.functions.claims import snapshot_date, years_as_int

SKETCH_SIZE = 2000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def upload_summaries(raw: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``source_file, snapshot_date, sketch``: the summary of every upload's years of experience.

    Years that are missing or no number don't count. An upload without any has a
    NULL sketch.
    """
    years = years_as_int("years_experience").cast("long")
    sketch = F.kll_sketch_agg_bigint(years, size)
    return raw.groupBy("source_file").agg(F.when(F.count(years) > 0, sketch).alias("sketch")).select(
        "source_file", snapshot_date("source_file").alias("snapshot_date"), "sketch")


def quantiles_of(summaries: DataFrame, group: Column, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """One row per ``group`` of uploads and quantile: ``quantile, value_count, years``.

    ``years`` is one of the group's values. A group without values has no rows.
    """
    merged = summaries.where("sketch IS NOT NULL").groupBy(group).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    ranks = F.array(*map(F.lit, quantiles))
    answers = F.arrays_zip(ranks.alias("quantile"), F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("years"))
    return merged.withColumn("answer", F.explode(answers)).select(
        *[c for c in merged.columns if c != "sketch"], "answer.quantile",
        F.kll_sketch_get_n_bigint("sketch").alias("value_count"), F.col("answer.years").cast("int").alias("years"))
