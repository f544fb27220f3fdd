"""Misspelt skill names and the common names they stand for.

Two names are one edit apart in just three cases: they become equal when each
loses the character at one same place, or when only the first or only the second
loses one. Indexed by what is left after losing a character, such names meet in an
ordinary join. Of the names under one key only the most common one can correct
the others, so the index keeps that one, and no two names of a group are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.operators.cleaning import CLAIM_KEYS, deduplicate_claims
from talentlens.operators.common import attach_scalars, shared

MIN_LENGTH = 5
MIN_RATIO = 10


def _shortened(name: Column, same_place: bool) -> Column:
    """``name`` without each of its characters in turn, marked with the place if it must agree."""
    def without(at: Column) -> Column:
        rest = F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1))
        return F.concat(at.cast("string"), F.lit(":"), rest) if same_place else F.concat(F.lit("-"), rest)

    return F.transform(F.sequence(F.lit(1), F.char_length(name)), without)


def _whole(name: Column) -> Column:
    return F.array(F.concat(F.lit("+"), name))


def _offered_keys(name: Column) -> Column:
    return F.concat(_shortened(name, True), _shortened(name, False), _whole(name))


def _sought_keys(name: Column) -> Column:
    """The keys under which a name finds those one edit away: "-" keys offer a longer name, "+" keys a shorter one."""
    return F.concat(_shortened(name, True), F.array(F.concat(F.lit("-"), name)),
                    F.transform(_shortened(name, False), lambda key: F.concat(F.lit("+"), F.substr(key, F.lit(2)))))


def spelling_corrections(claims: DataFrame, min_length: int = MIN_LENGTH, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``skill, correct_skill, holders, correct_holders`` of every misspelt skill in cleaned claims.

    A name corrects another if both have at least ``min_length`` characters, it
    has at least ``min_ratio`` times the holders, and one inserted, deleted or
    replaced character turns one into the other. Where the correct name is
    misspelt itself, its own correction counts.
    """
    names = shared(claims.groupBy("skill").agg(F.count(F.lit(1)).alias("holders")))
    fit = names.where(F.char_length("skill") >= min_length)
    common = fit.where(F.col("holders") >= min_ratio)
    most_common = F.min(F.struct((-F.col("holders")).alias("fewest"), "skill")).alias("best")  # ties in binary order
    index = common.select("skill", "holders", F.explode(_offered_keys(F.col("skill"))).alias("key")).groupBy("key").agg(most_common)
    # Names that are too long or too common to have a correction need no keys.
    bounds = common.agg(F.max(F.char_length("skill")).alias("longest"), F.max("holders").alias("most"))
    rare = attach_scalars(fit, bounds).where((F.char_length("skill") <= F.col("longest") + 1)
                                             & (F.col("holders") * min_ratio <= F.col("most")))
    sought = rare.select(F.col("skill").alias("misspelt"), F.col("holders").alias("own"),
                         F.explode(_sought_keys(F.col("skill"))).alias("key"))
    found = (sought.join(index, "key").where(-F.col("best.fewest") >= F.col("own") * min_ratio)
             .groupBy("misspelt", "own").agg(F.min("best").alias("best"))
             .select(F.col("misspelt").alias("skill"), F.col("best.skill").alias("correct_skill"),
                     F.col("own").alias("holders"), (-F.col("best.fewest")).alias("correct_holders")))
    return _end_of_chains(shared(found))


def _end_of_chains(found: DataFrame) -> DataFrame:
    """Follow corrections to names that have none; each round doubles the steps taken."""
    while True:
        following = found.select(F.col("skill").alias("correct_skill"), F.col("correct_skill").alias("next_skill"),
                                 F.col("correct_holders").alias("next_holders"))
        if found.join(following, "correct_skill", "left_semi").isEmpty():
            return found
        found = shared(found.join(following, "correct_skill", "left").select(
            "skill", F.coalesce("next_skill", "correct_skill").alias("correct_skill"), "holders",
            F.coalesce("next_holders", "correct_holders").alias("correct_holders")))


def merge_spellings(claims: DataFrame, corrections: DataFrame) -> DataFrame:
    """Cleaned claims under the corrected names, still one row per employee and skill.

    Few rows share a key, so they are brought together before any are sorted.
    """
    renamed = claims.join(corrections.select("skill", "correct_skill"), "skill", "left").withColumn(
        "skill", F.coalesce("correct_skill", "skill"))
    return deduplicate_claims(renamed.select(*claims.columns).repartition(*CLAIM_KEYS))
