"""Column expressions for cleaning skill claims.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push nothing through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four proficiency levels in rising order and their scores.
PROFICIENCY_LEVELS = {"BEGINNER": 1, "INTERMEDIATE": 2, "ADVANCED": 3, "EXPERT": 4}

# Score of a missing, empty or unknown level: the middle, intermediate.
DEFAULT_SCORE = 2

# Years as typed: optional sign, ASCII digits, then an optional fraction. The
# integer part (group 1) is the value, which truncates toward zero.
YEARS_PATTERN = r"\A([+-]?[0-9]+)([.][0-9]*)?\z"

# Snapshot date carried in an upload's file name, e.g. skills_data_20250407.csv.
SNAPSHOT_PATTERN = r"skills_data_([0-9]{8})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean_label(c: str | Column) -> Column:
    """Upper-case with full Unicode rules (``ß`` becomes ``SS``), then trim spaces."""
    return F.trim(F.upper(_col(c)))


def proficiency_score(label: str | Column, levels: dict[str, int] | None = None,
                      default: int = DEFAULT_SCORE) -> Column:
    """Score a cleaned level label; anything else, NULL included, gets ``default``."""
    levels = PROFICIENCY_LEVELS if levels is None else levels
    label = _col(label)
    expr = None
    for name, score in levels.items():
        expr = (F.when(label == name, F.lit(score)) if expr is None
                else expr.when(label == name, F.lit(score)))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def years_as_int(c: str | Column) -> Column:
    """Integer part of the typed years, or NULL when it is junk or overflows an int."""
    digits = F.regexp_extract(clean_text(c), YEARS_PATTERN, 1)
    return digits.try_cast("int")


def snapshot_date(source_file: str | Column) -> Column:
    """Date named in an upload's file name; NULL for an undated file."""
    text = F.regexp_extract(_col(source_file), SNAPSHOT_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyyMMdd"))


def is_dated_file(source_file: str | Column) -> Column:
    return _col(source_file).rlike(SNAPSHOT_PATTERN)


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, exactly.

    Rounding a double average can go the wrong way when the exact mean ends in 5
    (``1.005`` is stored as ``1.00499...``). Here the rounding happens in integer
    arithmetic on the sum and count, and only the result becomes a double.
    NULL when ``count`` is 0.
    """
    scale = 10 ** places
    t = total.cast("long")
    n = count.cast("long")
    # floor((2 * scale * |t| + n) / (2 * n)) is |t| / n rounded half up at `places`
    # decimals. Both operands are integers far below 2**53, so the floor of their
    # double quotient is exact.
    halves = F.abs(t) * F.lit(2 * scale) + n
    steps = F.signum(t) * F.floor(halves / (n * 2))
    return F.when(n > 0, steps / F.lit(float(scale)))


