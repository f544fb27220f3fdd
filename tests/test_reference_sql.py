"""Every report with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from helpers import assert_matches_sql, duck_views
from talentlens.plans import (
    assessment_reports as A,
    audit_reports as Q,
    etl as E,
    exports as X,
    gap_reports as G,
    learning_reports as L,
    skill_reports as S,
    snapshot_reports as N,
)

CASES = [
    (E.clean_claims, E.SKILLS_ETL_SQL),
    (S.skill_profile, S.SKILL_PROFILE_SQL),
    (S.skill_profile_rows, S.SKILL_PROFILE_ROWS_SQL),
    (S.department_skill_profile, S.DEPARTMENT_SKILL_PROFILE_SQL),
    (S.skill_distribution, S.SKILL_DISTRIBUTION_SQL),
    (S.team_composition, S.TEAM_COMPOSITION_SQL),
    (S.proficiency_mix, S.PROFICIENCY_MIX_SQL),
    (S.search_skills, S.SEARCH_SKILLS_SQL),
    (S.preview, S.PREVIEW_SQL),
    (S.headline_metrics, S.HEADLINE_METRICS_SQL),
    (S.cluster_stats, S.CLUSTER_STATS_SQL),
    (S.cluster_cards, S.CLUSTER_CARDS_SQL),
    (S.labelled_clusters, S.LABELLED_CLUSTERS_SQL),
    (Q.record_quality_report, Q.RECORD_QUALITY_REPORT_SQL),
    (Q.skill_name_variants, Q.SKILL_NAME_VARIANTS_SQL),
    (Q.duplicate_claims, Q.DUPLICATE_CLAIMS_SQL),
    (Q.unknown_proficiency_labels, Q.UNKNOWN_PROFICIENCY_LABELS_SQL),
    (Q.employee_identity_conflicts, Q.EMPLOYEE_IDENTITY_CONFLICTS_SQL),
    (Q.upload_manifest, Q.UPLOAD_MANIFEST_SQL),
    (N.skill_trend, N.SKILL_TREND_SQL),
    (N.employee_skill_progress, N.EMPLOYEE_SKILL_PROGRESS_SQL),
    (N.current_skills_upsert, N.CURRENT_SKILLS_UPSERT_SQL),
    (N.department_trend, N.DEPARTMENT_TREND_SQL),
    (N.skill_claims_history, N.SKILL_CLAIMS_HISTORY_SQL),
    (N.skill_turnover, N.SKILL_TURNOVER_SQL),
    (L.learning_path_recommendations, L.LEARNING_PATH_RECOMMENDATIONS_SQL),
    (A.current_assessments, A.CURRENT_ASSESSMENTS_SQL),
    (A.training_recommendations, A.TRAINING_RECOMMENDATIONS_SQL),
    (A.employee_weak_skills, A.EMPLOYEE_WEAK_SKILLS_SQL),
    (A.training_needs_by_department, A.TRAINING_NEEDS_BY_DEPARTMENT_SQL),
    (A.department_skill_averages, A.DEPARTMENT_SKILL_AVERAGES_SQL),
    (A.department_heatmap, A.DEPARTMENT_HEATMAP_SQL),
    (A.employee_cluster_profile, A.EMPLOYEE_CLUSTER_PROFILE_SQL),
    (A.requested_skill_assessments, A.REQUESTED_SKILL_ASSESSMENTS_SQL),
    (A.claims_against_assessments, A.CLAIMS_AGAINST_ASSESSMENTS_SQL),
    (A.employee_skill_matrix, A.EMPLOYEE_SKILL_MATRIX_SQL),
    (A.training_recommendations_from_claims, A.TRAINING_RECOMMENDATIONS_FROM_CLAIMS_SQL),
    (G.current_staffing_targets, G.CURRENT_STAFFING_TARGETS_SQL),
    (G.skill_gaps, G.SKILL_GAPS_SQL),
    (G.gap_priority, G.GAP_PRIORITY_SQL),
    (G.department_skill_gaps, G.DEPARTMENT_SKILL_GAPS_SQL),
    (G.department_gap_trend, G.DEPARTMENT_GAP_TREND_SQL),
    (G.critical_skill_shortfall, G.CRITICAL_SKILL_SHORTFALL_SQL),
    (G.request_shortfall_batch, G.REQUEST_SHORTFALL_BATCH_SQL),
    (X.gap_report_export, X.GAP_REPORT_EXPORT_SQL),
    (X.cleaned_csv_roundtrip, E.SKILLS_ETL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, job, sql):
    assert_matches_sql(job(spark, small_dir), duck_small, sql)


def test_sorted_reports_keep_their_order(spark, small_dir, duck_small):
    assert_matches_sql(G.skill_gaps(spark, small_dir), duck_small, G.SKILL_GAPS_SQL, ordered=True)
    assert_matches_sql(S.preview(spark, small_dir), duck_small, S.PREVIEW_SQL, ordered=True)


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys change nothing in the main reports."""
    odd = f"{data_root}/odd"
    con = duck_views(odd)
    for job, sql in [(E.clean_claims, E.SKILLS_ETL_SQL), (S.skill_profile, S.SKILL_PROFILE_SQL),
                     (Q.record_quality_report, Q.RECORD_QUALITY_REPORT_SQL),
                     (A.current_assessments, A.CURRENT_ASSESSMENTS_SQL),
                     (G.request_shortfall_batch, G.REQUEST_SHORTFALL_BATCH_SQL),
                     (G.department_gap_trend, G.DEPARTMENT_GAP_TREND_SQL),
                     (N.skill_claims_history, N.SKILL_CLAIMS_HISTORY_SQL),
                     (N.skill_turnover, N.SKILL_TURNOVER_SQL),
                     (A.claims_against_assessments, A.CLAIMS_AGAINST_ASSESSMENTS_SQL),
                     (A.requested_skill_assessments, A.REQUESTED_SKILL_ASSESSMENTS_SQL),
                     (L.learning_path_recommendations, L.LEARNING_PATH_RECOMMENDATIONS_SQL)]:
        assert_matches_sql(job(spark, odd), con, sql)


def test_approx_holders_within_five_percent(spark, mid_dir):
    exact = {r.skill: r.employee_count for r in S.skill_profile(spark, mid_dir).collect()}
    approx = {r.skill: r.holders_estimate for r in S.approx_skill_holders(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    assert max(abs(approx[s] - exact[s]) / exact[s] for s in exact) <= 0.05
