"""Sets of skills that many employees hold together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.operators.common import shared


def skill_bundles(claims: DataFrame, one_in: int = 100) -> DataFrame:
    """``skills, holders, share`` of all sets of two or more skills that one in ``one_in`` employees hold.

    ``claims`` has one row per employee and skill. Skills too rare for any set are
    left out first. Only so many can remain that an employee's skills always fit one row.
    """
    claims = shared(claims.select("employee_id", "skill"))
    employees = claims.select("employee_id").distinct().count()
    enough = -(-employees // one_in)
    common = claims.groupBy("skill").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= enough)
    held = shared(claims.join(common, "skill", "left_semi").groupBy("employee_id").agg(F.collect_list("skill").alias("items")))
    # The search takes a share of its rows and rounds their number up; half a row less gives exactly ``enough``.
    search = FPGrowth(minSupport=max(enough - 0.5, 0) / max(held.count(), 1))
    return search.fit(held).freqItemsets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("skills"), F.col("freq").alias("holders"), (F.col("freq") / employees).alias("share"))
