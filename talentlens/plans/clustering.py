"""Clustering analyses over skill profiles and employee scores.

The skill profile has one row per skill; K-Means works on its distinct
standardized vectors, so its cost follows the number of distinct profiles,
not the number of claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.operators import dbscan as dbscan_ops
from talentlens.operators import features as feature_ops
from talentlens.operators import kmeans as km
from talentlens.operators import matrix, reports, skill_tree
from talentlens.operators import silhouette as sil
from talentlens.operators.common import shared
from talentlens.plans.assessment_reports import current_assessment_table
from talentlens.plans.etl import prepared_claims, scored_claims
from talentlens.plans.skill_model import choose_k
from talentlens.plans.skill_reports import skill_profile
from talentlens.schemas import ASSESSMENT_SCORE_COLUMNS, PROFILE_FEATURES

SELECT_K_RANGE = range(3, 8)
ELBOW_K_RANGE = range(3, 10)
DEFAULT_K = 5


def skill_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skill profile with its standardized ``features`` vector.

    The profile (one row per skill) is materialised once; the scaler
    statistics and the scaling both read it.
    """
    profile = shared(skill_profile(spark, tables_dir))
    return feature_ops.apply_scaler(profile, feature_ops.scaler_statistics(profile))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per skill: z-scores of headcount, mean proficiency and mean experience."""
    return feature_ops.standardize_features(skill_profile(spark, tables_dir))


def tfidf_skill_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of the words of skill names over the 50 most frequent terms."""
    return feature_ops.tfidf_skill_names(prepared_claims(spark, tables_dir).select("skill"))


def _length_labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_mod_labels(skill_features(spark, tables_dir))


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the stand-in skill labelling."""
    return sil.silhouette_score(_length_labelled_features(spark, tables_dir), "cluster_id")


def silhouette_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the stand-in labelling with squared Euclidean distance."""
    return sil.silhouette_score(_length_labelled_features(spark, tables_dir), "cluster_id",
                                metric="sqeuclidean")


def silhouette_estimate(spark: SparkSession, tables_dir: str, sample_size: int = 500) -> DataFrame:
    """Estimated Euclidean silhouette of the stand-in labelling from a subset of skills."""
    return sil.silhouette_estimate(_length_labelled_features(spark, tables_dir), "cluster_id",
                                   sample_size=sample_size)


def fit_skill_models(features: DataFrame, ks, restarts: int = km.DEFAULT_RESTARTS,
                     seed: int = km.DEFAULT_SEED) -> dict[int, km.KMeansModel]:
    """Best-of-restarts K-Means for every feasible ``k`` over distinct skill vectors."""
    points = km.materialize(km.weighted_points(features))
    return km.fit_kmeans(points, ks, restarts=restarts, seed=seed)


def distinct_vector_count(features: DataFrame, features_col: str = "features") -> int:
    return features.select(features_col).distinct().count()


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The skill profile with a K-Means ``cluster_id`` (k = 5, best of 10 starts)."""
    feats = skill_features(spark, tables_dir)
    model = fit_skill_models(feats, [k])[k]
    return km.assign_clusters(feats, model).select("skill", *PROFILE_FEATURES, "cluster_id")


def select_k(spark: SparkSession, tables_dir: str, ks=SELECT_K_RANGE) -> DataFrame:
    """Silhouette and inertia of K-Means for each k in 3..7 below the distinct vectors.

    The best is the highest silhouette, ties to the smaller k; all candidate
    fits share their Lloyd passes and their silhouettes one blocked pass.
    """
    feats = skill_features(spark, tables_dir).select("features")
    n = distinct_vector_count(feats)
    chosen = choose_k(feats, [k for k in ks if k < n])
    rows = [(k, chosen.scores[k], float(chosen.models[k].inertia), k == chosen.k) for k in sorted(chosen.scores)]
    return spark.createDataFrame(rows, "k int, silhouette double, inertia double, is_best boolean")


def cluster_centers(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Standardized centre of every cluster of the k = 5 partition, one row per feature."""
    feats = skill_features(spark, tables_dir)
    model = fit_skill_models(feats, [k])[k]
    rows = [(j, name, float(v)) for j, c in enumerate(model.centers) for name, v in zip(PROFILE_FEATURES, c)]
    schema = "cluster_id int, feature string, center double"
    return spark.createDataFrame(rows, schema)


def elbow_rows(inertias: dict[int, float]) -> list[tuple]:
    """Mark the k with the largest second difference of inertia, ties to the smaller k."""
    ks = sorted(inertias)
    bends = {k: inertias[k - 1] - 2 * inertias[k] + inertias[k + 1]
             for k in ks if k - 1 in inertias and k + 1 in inertias}
    elbow = max(bends, key=lambda k: (bends[k], -k)) if bends else None
    return [(k, float(inertias[k]), k == elbow) for k in ks]


def elbow_curve(spark: SparkSession, tables_dir: str, ks=ELBOW_K_RANGE) -> DataFrame:
    """Inertia of K-Means for each feasible k in 3..9 with the elbow marked."""
    feats = skill_features(spark, tables_dir)
    n = distinct_vector_count(feats)
    feasible = [k for k in ks if k <= n]
    models = fit_skill_models(feats, feasible) if feasible else {}
    rows = elbow_rows({k: m.inertia for k, m in models.items()})
    return spark.createDataFrame(rows, "k int, inertia double, is_elbow boolean")


def dbscan_skills(spark: SparkSession, tables_dir: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Density clusters of skills in standardized space; noise is -1."""
    return dbscan_ops.dbscan(standardize_features(spark, tables_dir), eps, min_samples)


def skill_cluster_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tree of skills by their standardized profiles; ``skill_tree.cut_tree`` cuts it into clusters."""
    return skill_tree.cluster_tree(standardize_features(spark, tables_dir))


def text_features(profile: DataFrame, size: int = feature_ops.DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """Per skill: the name's TF-IDF vector followed by the standardized numeric features."""
    numeric = feature_ops.standardize_features(profile)
    vocab = feature_ops.tfidf_vocabulary(profile.select("skill"), size)
    vectors = feature_ops.tfidf_vectors(profile.select("skill"), vocab, size)
    return vectors.join(numeric, "skill").select(
        "skill", F.concat("tfidf_vector", "features").alias("features"))


def cluster_skills_text(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """K-Means of skills on name TF-IDF joined with standardized numeric features."""
    feats = km.materialize(text_features(shared(skill_profile(spark, tables_dir))))
    model = fit_skill_models(feats, [k])[k]
    return km.assign_clusters(feats, model).select("skill", "cluster_id")


def _cluster_score_table(scores: DataFrame, id_col: str, k: int, out_col: str) -> DataFrame:
    feats = scores.withColumn("features", F.array(*[F.col(c).cast("double") for c in ASSESSMENT_SCORE_COLUMNS]))
    feats = km.materialize(feats)
    model = fit_skill_models(feats, [k])[k]
    return km.assign_clusters(feats, model, out_col=out_col).select(
        id_col, *ASSESSMENT_SCORE_COLUMNS, F.col(out_col).cast("int"))


def cluster_employees(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """K-Means (k = 2) of employees on their claimed critical-skill scores (0 if unclaimed)."""
    wide = matrix.employee_skill_matrix(scored_claims(spark, tables_dir), fill=0)
    return _cluster_score_table(wide, "employee_id", k, "cluster")


def cluster_assessed_employees(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """K-Means (k = 2) of employees on their latest assessment scores, NULL read as 0."""
    scores = current_assessment_table(spark, tables_dir).fillna(0, subset=ASSESSMENT_SCORE_COLUMNS)
    return _cluster_score_table(scores, "employee_id", k, "cluster")

