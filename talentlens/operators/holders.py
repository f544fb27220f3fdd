"""Skills that largely the same people hold.

Every skill gets a MinHash signature of its holders. Two skills agree in one place
of it with a probability equal to their similarity (shared holders over all
holders of either). The places are grouped in bands, and skills that agree in a whole
band are compared exactly. With 24 bands of two places, a pair of similarity 0.5 is
missed once in a thousand times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.operators.common import shared

BANDS = 24
PLACES = 2


def _candidates(claims: DataFrame, min_similarity: float, bands: int, places: int) -> DataFrame:
    """``skill_a, holders_a, skill_b, holders_b`` of skills that agree in a band and have similar numbers of holders."""
    def band(i: int):
        hashes = [F.min(F.xxhash64("employee_id", F.lit(i * places + j))) for j in range(places)]
        return F.xxhash64(F.lit(i), *hashes)

    signed = shared(claims.groupBy("skill").agg(F.count(F.lit(1)).alias("holders"),
                                                F.array(*map(band, range(bands))).alias("bands")))
    a, b = (signed.select(F.col("skill").alias(f"skill_{x}"), F.col("holders").alias(f"holders_{x}"),
                          F.explode("bands").alias("band")) for x in "ab")
    fewer, more = F.least("holders_a", "holders_b"), F.greatest("holders_a", "holders_b")
    return a.join(b, "band").where((F.col("skill_a") < F.col("skill_b")) & (fewer >= more * min_similarity)).drop(
        "band").distinct()


def similar_skills(claims: DataFrame, min_similarity: float = 0.5, bands: int = BANDS, places: int = PLACES) -> DataFrame:
    """``skill_a, skill_b, shared, similarity`` of skills whose similarity is at least ``min_similarity``.

    ``claims`` has one row per employee and skill. Counts are exact; a pair can
    only be missing, the likelier the lower ``min_similarity`` is.
    """
    claims = shared(claims.select("employee_id", "skill"))
    pairs = shared(_candidates(claims, min_similarity, bands, places))
    # The holders of the rarer skill are looked up among those of the other.
    rarer_first = F.col("holders_a") <= F.col("holders_b")
    lookups = pairs.withColumn("skill", F.when(rarer_first, F.col("skill_a")).otherwise(F.col("skill_b"))).withColumn(
        "other", F.when(rarer_first, F.col("skill_b")).otherwise(F.col("skill_a")))
    both = lookups.join(claims, "skill").join(claims.withColumnRenamed("skill", "other"), ["employee_id", "other"])
    counted = both.groupBy("skill_a", "skill_b", "holders_a", "holders_b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.withColumn("similarity", F.col("shared") / (F.col("holders_a") + F.col("holders_b") - F.col("shared"))).where(
        F.col("similarity") >= min_similarity).select("skill_a", "skill_b", "shared", "similarity")
