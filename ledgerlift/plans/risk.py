"""Exploratory analysis jobs that identify default risk factors without training a model."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.operators import correlation, default_rates, delinquency
from ledgerlift.operators.ledger_features import (
    attach_features,
    ledger_customers,
    loan_counts,
)
from ledgerlift.operators.metrics import roc_auc, build_scored_rows
from ledgerlift.operators.propensity import score_applicants
from ledgerlift.plans.stages import build_prepared_table, read_study_inputs
from ledgerlift.runtime import run_concurrently
from ledgerlift.schema import ENHANCED_FEATURES
from ledgerlift.sources.tables import read_table, read_tables, create_literal_table


def default_rate_by_loan_count(
    spark: SparkSession, data_dir: str, min_size: int = default_rates.MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the default rate by the applicant's number of previous loans."""
    applications, ledger = read_study_inputs(spark, data_dir)
    with_loan_counts = attach_features(
        applications, loan_counts(ledger), unique_customers=True
    )
    return default_rates.default_rate_by_loan_count(with_loan_counts, min_size)


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rates of applicants with and without ledger history."""
    applications, ledger = read_study_inputs(spark, data_dir)
    with_history_flag = attach_features(
        applications, ledger_customers(ledger), unique_customers=True
    )
    return default_rates.default_rate_by_history(with_history_flag)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates with and without ledger history, by contract type and income type."""
    applications, ledger = read_tables(spark, data_dir, "applications", "pos_ledger")
    segment_columns = ["contract_type", "income_type"]
    scored, _ = score_applicants(
        applications.select("sk_id_curr", "target", *segment_columns), ledger
    )
    group_keys = [*segment_columns, "has_pos_history"]
    rates = default_rates.default_rate_by(
        scored.dropna(subset=["target", *segment_columns]),
        group_keys,
        "avg(propensity_score) AS mean_propensity_score",
    )
    return rates.select(
        *group_keys, "sample_size", "default_rate_pct", "mean_propensity_score"
    )


def default_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate in each exact decile of every model feature."""
    return default_rates.default_rate_by_decile(
        build_prepared_table(spark, data_dir), ENHANCED_FEATURES
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information value, which also captures non-monotonic risk."""
    return default_rates.information_value(
        build_prepared_table(spark, data_dir), ENHANCED_FEATURES
    )


def monthly_delinquency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly delinquency by eventual outcome to show how early defaulters diverge."""
    applications, ledger = read_study_inputs(spark, data_dir)
    return delinquency.delinquency_by_month_and_outcome(ledger, applications)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition rates between delinquency buckets."""
    return delinquency.roll_rates(read_table(spark, data_dir, "pos_ledger"))


def vintage_delinquency_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vintage's share of loans over 30 days past due within 3 to 24 months on book."""
    return delinquency.vintage_curves(read_table(spark, data_dir, "pos_ledger"))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 model features by their correlation with the default label."""
    table = build_prepared_table(spark, data_dir)
    return correlation.label_correlations(table, ENHANCED_FEATURES).drop("sample_size")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between model features to identify redundant ones."""
    return correlation.correlation_matrix(
        build_prepared_table(spark, data_dir), ENHANCED_FEATURES
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC. Below 0.5, higher values indicate lower risk."""
    table = build_prepared_table(spark, data_dir).filter(IS_LABELLED)
    scored = build_scored_rows(table, ENHANCED_FEATURES, name_column="feature")
    labelled_count, aucs = run_concurrently(
        spark, table.count, lambda: roc_auc(scored, ["feature"])
    )
    sample_sizes = [(name, labelled_count) for name in ENHANCED_FEATURES]
    features = create_literal_table(
        spark, sample_sizes, "feature string, sample_size bigint"
    )
    return features.join(aucs.select("feature", "auc"), "feature", "left")
