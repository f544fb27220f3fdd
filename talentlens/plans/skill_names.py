"""Skills that belong together: different names of one skill, and skills held by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlens.operators import bundles, holders, spelling
from talentlens.plans.etl import clean_claims, scored_claims
from talentlens.session import scratch_path, written


def run_spelling_merge(claims: DataFrame, output_path: str) -> DataFrame:
    """Write cleaned claims with misspelt skill names corrected; returns the corrections."""
    # Stored as tables: claims take far less room than in a checkpoint, and a short
    # list of corrections is known to be short, so that the claims are not shuffled to join it.
    claims = written(claims, "claims_to_merge")
    corrections = written(spelling.spelling_corrections(claims), "spelling_corrections")
    spelling.merge_spellings(claims, corrections).write.mode("overwrite").parquet(output_path)
    return corrections


def misspelt_skill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt skills of a tables folder with their common spelling; the merged claims go to scratch storage."""
    return run_spelling_merge(clean_claims(spark, tables_dir), scratch_path(spark, "merged_claims"))


def skills_with_same_holders(spark: SparkSession, tables_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of skills that largely the same people hold, which may be two names of one skill."""
    return holders.similar_skills(scored_claims(spark, tables_dir), min_similarity)


def skill_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sets of skills that at least one in a hundred employees hold together."""
    return bundles.skill_bundles(scored_claims(spark, tables_dir))
