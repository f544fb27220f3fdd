"""Laws of the clustering jobs over the smallest tables: partitions are stable and complete."""

import numpy as np

from talentlens.plans import clustering, exports, skill_reports
from talentlens.schemas import PROFILE_FEATURES


def nearest_own_mean(points, labels):
    means = {c: np.mean([points[s] for s in labels if labels[s] == c], axis=0) for c in set(labels.values())}
    for s, c in labels.items():
        own = np.linalg.norm(points[s] - means[c])
        assert own <= min(np.linalg.norm(points[s] - m) for m in means.values()) + 1e-9
    return len(means)


def test_kmeans_assign_laws(spark, small_dir):
    feats = {r.skill: np.asarray(r.features) for r in clustering.standardize_features(spark, small_dir).collect()}
    labels = {r.skill: r.cluster_id for r in clustering.kmeans_assign(spark, small_dir).collect()}
    assert set(labels) == set(feats)
    assert nearest_own_mean(feats, labels) == 5


def test_select_k_and_elbow(spark, small_dir):
    rows = clustering.select_k(spark, small_dir).collect()
    assert {r.k for r in rows} <= set(range(3, 8)) and sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.silhouette, -r.k))
    assert best.is_best and all(-1 <= r.silhouette <= 1 for r in rows)
    elbow = sorted(clustering.elbow_curve(spark, small_dir).collect(), key=lambda r: r.k)
    assert sum(r.is_elbow for r in elbow) == 1
    assert all(a.inertia >= b.inertia - 1e-6 for a, b in zip(elbow, elbow[1:]))


def test_employee_clusters(spark, small_dir):
    for job in (clustering.cluster_employees, clustering.cluster_assessed_employees):
        rows = job(spark, small_dir).collect()
        pts = {r.employee_id: np.asarray([r.korva_score, r.tesseldb_score, r.nimbus_cloud_score,
                                          r.vectra_ml_score], float) for r in rows}
        assert nearest_own_mean(pts, {r.employee_id: r.cluster for r in rows}) == 2


def test_cluster_centers_are_the_means_of_their_skills(spark, small_dir):
    feats = {r.skill: np.asarray(r.features) for r in clustering.standardize_features(spark, small_dir).collect()}
    labels = {r.skill: r.cluster_id for r in clustering.kmeans_assign(spark, small_dir).collect()}
    centers = {(r.cluster_id, r.feature): r.center for r in clustering.cluster_centers(spark, small_dir).collect()}
    assert len(centers) == 5 * len(PROFILE_FEATURES)
    for c in range(5):
        mean = np.mean([feats[s] for s in labels if labels[s] == c], axis=0)
        assert np.allclose([centers[c, name] for name in PROFILE_FEATURES], mean, atol=1e-9)


def test_text_clusters_laws(spark, small_dir):
    profile = skill_reports.skill_profile(spark, small_dir)
    feats = {r.skill: np.asarray(r.features) for r in clustering.text_features(profile).collect()}
    labels = {r.skill: r.cluster_id for r in clustering.cluster_skills_text(spark, small_dir).collect()}
    assert set(labels) == set(feats)
    assert nearest_own_mean(feats, labels) == 5


def test_dashboard_headline_matches_the_claims(spark, small_dir):
    row = exports.dashboard_refresh(spark, small_dir).first()
    profile = skill_reports.skill_profile(spark, small_dir).collect()
    assert row.total_skills == len(profile) and 3 <= row.total_clusters <= 7
    assert row.total_employees == skill_reports.headline_metrics(spark, small_dir).first().total_employees
