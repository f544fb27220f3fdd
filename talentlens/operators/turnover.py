"""Why a skill has more or fewer holders than on the snapshot before.

The dates on which an employee claims a skill become bits of one number, so all
their claims of it shrink to one row before the first shuffle. Employees with the
same dates are then counted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dates in one number. They take the bits from 1 on; bit 0 repeats the last date of the number before.
DATES = 62


def skill_turnover(claims: DataFrame, dates: DataFrame) -> DataFrame:
    """Holders per skill and date against the date before, with those who came and went.

    ``joined`` and ``departed`` claimed no skill at all on the other date; ``learned``
    and ``dropped`` did. ``claims`` needs ``snapshot_date, employee_id, skill`` and may
    repeat rows. ``dates`` has one row per snapshot; the first has nothing to compare with.
    """
    calendar = F.broadcast(dates.select(
        "snapshot_date", (F.row_number().over(Window.orderBy("snapshot_date")) - 1).alias("position")))
    numbers = F.array_distinct(F.array(*[F.floor((F.col("position") + i) / DATES) for i in (0, 1)]))
    placed = claims.join(calendar, "snapshot_date").select("employee_id", "skill", "position", F.explode(numbers).alias("number"))
    bit = F.expr(f"shiftleft(1L, CAST(position - number * {DATES} + 1 AS INT))")
    held = placed.groupBy("employee_id", "skill", "number").agg(F.bit_or(bit).alias("held"))
    present = held.groupBy("employee_id", "number").agg(F.bit_or("held").alias("present"))
    alike = held.join(present, ["employee_id", "number"]).groupBy("skill", "number", "held", "present").agg(
        F.count(F.lit(1)).alias("people"))

    changes = alike.select("*", F.expr(
        f"explode(filter(sequence(1, {DATES}), i -> getbit(held, i) + getbit(held, i - 1) > 0)) AS i")).select(
        "skill", "people", (F.col("number") * DATES + F.col("i") - 1).alias("position"),
        *[F.expr(f"getbit({bits}, {i}) = 1").alias(name) for name, bits, i in (
            ("now", "held", "i"), ("before", "held", "i - 1"), ("here", "present", "i"), ("was_here", "present", "i - 1"))])

    def people(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("people")).otherwise(0))

    return changes.where("position > 0").groupBy("position", "skill").agg(
        people("before").alias("previous_holders"), people("now").alias("holders"),
        people("now AND NOT was_here").alias("joined"), people("now AND NOT before AND was_here").alias("learned"),
        people("before AND NOT now AND here").alias("dropped"), people("before AND NOT here").alias("departed"),
    ).join(calendar, "position").select(
        "snapshot_date", "skill", "previous_holders", "holders", "joined", "learned", "dropped", "departed")
