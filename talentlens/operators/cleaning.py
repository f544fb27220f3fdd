"""Cleaning raw skill claims into one typed row per employee and skill.

``clean_skills`` is the whole ETL: normalise text, drop rows without a key,
score the level, parse the years, and keep one survivor per key. Every step is
a projection or filter except the deduplication, which is the one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.functions.claims import (
    DEFAULT_SCORE,
    clean_label,
    clean_text,
    proficiency_score,
    years_as_int,
)
from talentlens.schemas import CLAIMS_COLUMNS, require_columns

CLAIM_KEYS = ("employee_id", "skill")

# Order in which a surviving row is chosen among rows with one key: the greatest
# of these wins, NULL lowest. Columns the table lacks are skipped.
SURVIVOR_ORDER = (
    "proficiency_score", "years_experience", "proficiency", "department",
    "name", "source_file", "loaded_at",
)


def normalize_claims(raw: DataFrame) -> DataFrame:
    """Upper-case and trim skill and proficiency; trim department.

    ``employee_id`` and ``name`` stay exactly as typed.
    """
    require_columns(raw, ["employee_id", "skill"], "skill claims")
    updates = {"skill": clean_label("skill")}
    if "proficiency" in raw.columns:
        updates["proficiency"] = clean_label("proficiency")
    if "department" in raw.columns:
        updates["department"] = clean_text("department")
    return raw.withColumns(updates)


def drop_null_keys(df: DataFrame, keys=CLAIM_KEYS) -> DataFrame:
    """Drop rows whose key columns are NULL; an all-space skill is ``''`` and stays."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def score_claims(df: DataFrame, levels: dict[str, int] | None = None,
                 default: int = DEFAULT_SCORE) -> DataFrame:
    """Add ``proficiency_score`` from the cleaned level and parse years to an int."""
    updates = {"proficiency_score": proficiency_score("proficiency", levels, default)}
    if "years_experience" in df.columns:
        updates["years_experience"] = years_as_int("years_experience")
    return df.withColumns(updates)


def prepare_claims(raw: DataFrame, levels: dict[str, int] | None = None) -> DataFrame:
    """Drop NULL keys, normalise and score, without deduplicating.

    Trimming and upper-casing keep NULLs NULL, so the key filter runs first,
    on the raw columns, where it is pushed into the scan.
    """
    return raw.transform(drop_null_keys).transform(normalize_claims).transform(
        lambda d: score_claims(d, levels))


def deduplicate_claims(df: DataFrame, keys=CLAIM_KEYS, order=SURVIVOR_ORDER) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, NULL lowest, then the rest.

    The survivor is chosen with ``max(struct(...))`` grouped by the key, so the
    choice is deterministic and partial aggregation runs before the shuffle;
    repeated lines collapse on the map side.
    """
    keys = list(keys)
    ranked = [c for c in order if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    fields = ranked + rest
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in fields]
    return out.select(*cols).select(*[c for c in df.columns])


# Bit layout of a packed (score, years) pair: the score above bit 33, then the
# years shifted to be positive, with 0 standing for NULL years.
_YEARS_BITS = 33
_YEARS_OFFSET = (1 << 31) + 1


def survivor_scores(prepared: DataFrame, keys=CLAIM_KEYS) -> DataFrame:
    """The survivor's ``proficiency_score`` and ``years_experience`` for every key.

    The survivor order starts with (score, years), so the survivor's pair is
    the greatest pair of the key. Packed into one long, that is a plain
    ``max`` in a hash aggregation over four columns, instead of a sort-based
    aggregation of whole rows; reports that need no other survivor column use
    this path.
    """
    years = F.col("years_experience").cast("long")
    packed = (F.col("proficiency_score").cast("long") * F.lit(1 << _YEARS_BITS)
              + F.coalesce(years + F.lit(_YEARS_OFFSET), F.lit(0)))
    best = prepared.groupBy(*keys).agg(F.max(packed).alias("_packed"))
    low = F.pmod(F.col("_packed"), F.lit(1 << _YEARS_BITS))
    return best.select(
        *keys,
        F.floor(F.col("_packed") / F.lit(1 << _YEARS_BITS)).cast("int").alias("proficiency_score"),
        F.when(low > 0, low - F.lit(_YEARS_OFFSET)).cast("int").alias("years_experience"),
    )


def clean_scores(raw: DataFrame, levels: dict[str, int] | None = None) -> DataFrame:
    """Cleaned claims reduced to ``(employee_id, skill, proficiency_score, years_experience)``.

    Equal to those four columns of :func:`clean_skills`, computed without
    carrying names, departments or load metadata through the shuffle.
    """
    cols = [c for c in ("employee_id", "skill", "proficiency", "years_experience") if c in raw.columns]
    return survivor_scores(prepare_claims(raw.select(*cols), levels))


def clean_skills(raw: DataFrame, levels: dict[str, int] | None = None,
                 keep_extra: bool = False, reduce_first: bool = False) -> DataFrame:
    """The whole ETL over raw claims: one cleaned row per (employee_id, skill).

    Output columns follow the cleaned-claims schema; columns beyond it are kept
    only with ``keep_extra``. Cleaning its own output again changes nothing.

    Rows are brought together by key before any are sorted. A part of an upload
    can hold many millions of packed rows, and one task would have to sort them all.
    ``reduce_first`` sorts and reduces each part before the shuffle all the same,
    which moves fewer rows but takes more memory.
    """
    df = prepare_claims(raw, levels)
    if not keep_extra:
        df = df.select(*[c for c in CLAIMS_COLUMNS if c in df.columns])
    return deduplicate_claims(df if reduce_first else df.repartition(*CLAIM_KEYS))
