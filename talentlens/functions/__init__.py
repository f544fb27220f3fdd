"""Column expressions shared by the operators: cleaning, scoring and parsing."""

from talentlens.functions.claims import (
    DEFAULT_SCORE,
    PROFICIENCY_LEVELS,
    clean_label,
    clean_text,
    is_dated_file,
    proficiency_score,
    rounded_mean,
    snapshot_date,
    years_as_int,
)

__all__ = [
    "DEFAULT_SCORE",
    "PROFICIENCY_LEVELS",
    "clean_label",
    "clean_text",
    "is_dated_file",
    "proficiency_score",
    "rounded_mean",
    "snapshot_date",
    "years_as_int",
]
