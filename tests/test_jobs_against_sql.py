"""Tests that every deterministic job returns the same rows as its DuckDB reference query."""

import pytest

from ledgerlift.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    risk,
    risk_sql,
    samples,
    samples_sql,
    scoring,
    scoring_sql,
    study,
    study_sql,
    updates,
    updates_sql,
)
from ledgerlift.streaming import jobs as streams
from ledgerlift.streaming import jobs_sql as streams_sql
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    study.risk_report_from_csv: study_sql.RISK_REPORT_FROM_CSV,
    study.write_risk_report: study_sql.RISK_REPORT,
    ingest.load_applications_csv: ingest_sql.LOADED_APPLICATIONS,
    ingest.load_ledger_csv: ingest_sql.LOADED_LEDGER,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.csv_column_profile: ingest_sql.COLUMN_PROFILE,
    profiles.input_profile: profiles_sql.INPUT_PROFILE,
    profiles.label_distribution: profiles_sql.LABEL_DISTRIBUTION,
    profiles.missing_by_column: profiles_sql.MISSING_BY_COLUMN,
    profiles.input_validation_report: profiles_sql.INPUT_VALIDATION_REPORT,
    profiles.modelling_table_summary: profiles_sql.MODELLING_TABLE_SUMMARY,
    features.ledger_late_flags: features_sql.LEDGER_LATE_FLAGS,
    features.loan_repayment_summary: features_sql.LOAN_REPAYMENT_SUMMARY,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.customer_features_as_of: features_sql.CUSTOMER_FEATURES_AS_OF,
    features.applications_with_features: features_sql.APPLICATIONS_WITH_FEATURES,
    features.propensity_scores: features_sql.PROPENSITY_SCORES,
    features.clean_applications: features_sql.CLEAN_APPLICATIONS,
    features.modelling_table: features_sql.MODELLING_TABLE,
    features.feature_set_vectors: features_sql.FEATURE_SET_VECTORS,
    features.fitted_statistics: features_sql.FITTED_STATISTICS,
    risk.default_rate_by_loan_count: risk_sql.DEFAULT_RATE_BY_LOAN_COUNT,
    risk.default_rate_by_history: risk_sql.DEFAULT_RATE_BY_HISTORY,
    risk.default_rate_by_segment: risk_sql.DEFAULT_RATE_BY_SEGMENT,
    risk.default_rate_by_feature_decile: risk_sql.DEFAULT_RATE_BY_FEATURE_DECILE,
    risk.monthly_delinquency_trend: risk_sql.MONTHLY_DELINQUENCY_TREND,
    risk.feature_information_value: risk_sql.FEATURE_INFORMATION_VALUE,
    risk.delinquency_roll_rates: risk_sql.DELINQUENCY_ROLL_RATES,
    risk.vintage_delinquency_curves: risk_sql.VINTAGE_DELINQUENCY_CURVES,
    risk.label_correlations: risk_sql.LABEL_CORRELATIONS,
    risk.feature_correlation_matrix: risk_sql.FEATURE_CORRELATION_MATRIX,
    risk.single_feature_auc: risk_sql.SINGLE_FEATURE_AUC,
    samples.split_summary: samples_sql.SPLIT_SUMMARY,
    samples.balanced_class_weights: samples_sql.BALANCED_CLASS_WEIGHTS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVE_POINTS,
    evaluation.metrics_by_branch: evaluation_sql.METRICS_BY_BRANCH,
    evaluation.challenger_auc_lift: evaluation_sql.CHALLENGER_AUC_LIFT,
    scoring.prepare_new_applications: scoring_sql.PREPARED_NEW_APPLICATIONS,
    scoring.new_applicant_feature_shift: scoring_sql.NEW_APPLICANT_FEATURE_SHIFT,
    scoring.new_applicant_stability_index: scoring_sql.NEW_APPLICANT_STABILITY_INDEX,
    updates.ledger_upsert: updates_sql.MERGED_LEDGER,
    updates.customer_features_refresh: updates_sql.REFRESHED_CUSTOMER_FEATURES,
    updates.propensity_score_changes: updates_sql.PROPENSITY_SCORE_CHANGES,
    updates.point_in_time_request_features: updates_sql.FEATURES_AS_KNOWN_AT_SUBMISSION,
    streams.stream_customer_features: features_sql.CUSTOMER_FEATURES,
    streams.stream_latest_ledger_updates: updates_sql.LATEST_LEDGER_UPDATES,
    streams.stream_daily_lateness: streams_sql.DAILY_LATENESS,
    streams.stream_default_rate_by_loan_count: streams_sql.DEFAULT_RATE_FOR_ALL_LOAN_COUNTS,
}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))


@pytest.mark.parametrize(
    "job",
    [
        features.feature_set_vectors,
        features.fitted_statistics,
        risk.default_rate_by_feature_decile,
        risk.label_correlations,
        risk.feature_correlation_matrix,
        risk.single_feature_auc,
        scoring.prepare_new_applications,
        scoring.new_applicant_feature_shift,
    ],
)
def test_job_matches_reference_sql_with_all_null_features(spark, barren_dir, job):
    assert_same_rows(job(spark, barren_dir), run_sql(SQL_BY_JOB[job], barren_dir))


@pytest.mark.parametrize(
    "job",
    [
        study.risk_report_from_csv,
        risk.monthly_delinquency_trend,
        scoring.prepare_new_applications,
        updates.ledger_upsert,
        updates.customer_features_refresh,
        updates.point_in_time_request_features,
        streams.stream_daily_lateness,
    ],
)
def test_job_matches_reference_sql_with_skewed_keys(spark, skewed_dir, job):
    assert_same_rows(job(spark, skewed_dir), run_sql(SQL_BY_JOB[job], skewed_dir))
