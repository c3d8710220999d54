"""Feature engineering jobs, from record-level ledger flags to the modelling table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.operators import ledger_features
from ledgerlift.operators.cleaning import Cleaner, nan_as_null
from ledgerlift.operators.preparation import build_modelling_table, feature_vectors
from ledgerlift.operators.propensity import score_applicants
from ledgerlift.operators.scaling import Standardizer
from ledgerlift.plans.stages import build_prepared_table, read_study_inputs
from ledgerlift.schema import APPLICATION_COLUMNS, ENHANCED_FEATURES
from ledgerlift.sources.publishing import job_folder, publish
from ledgerlift.sources.tables import read_table, read_tables


def ledger_late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each monthly ledger record as late or on time."""
    ledger = read_table(spark, data_dir, "pos_ledger")
    return ledger_features.with_late_flag(
        ledger.select("sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd")
    )


def loan_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment quality and recency per customer and loan."""
    return ledger_features.loan_summary(read_table(spark, data_dir, "pos_ledger"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the ledger up to twelve frequency, payment quality and recency features per customer."""
    return ledger_features.customer_features(read_table(spark, data_dir, "pos_ledger"))


def customer_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the features as of 6, 12, 24 and 36 months ago, for backtests without leakage."""
    return ledger_features.customer_features_as_of(
        read_table(spark, data_dir, "pos_ledger")
    )


def applications_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ledger features and the history flag to the raw applications."""
    applications, ledger = read_tables(spark, data_dir, "applications", "pos_ledger")
    return ledger_features.attach_features(
        nan_as_null(applications),
        ledger_features.customer_features(ledger),
        unique_customers=True,
    )


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's instalment purchase propensity score and its four components."""
    applications, ledger = read_tables(spark, data_dir, "applications", "pos_ledger")
    scored, scaler = score_applicants(applications.select("sk_id_curr"), ledger)
    return scored.selectExpr(
        "sk_id_curr",
        f"{scaler.scaled('pos_loan_count')} AS scaled_loan_count",
        f"{scaler.scaled('pos_loans_per_year')} AS scaled_loans_per_year",
        f"{scaler.scaled('sk_dpd_mean')} AS scaled_dpd_mean",
        f"{scaler.scaled('pos_months_since_last')} AS scaled_months_since_last",
        "propensity_score",
    )


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and not-employed sentinels in baseline features with exact medians."""
    applications = read_table(spark, data_dir, "applications").select(
        *APPLICATION_COLUMNS
    )
    return Cleaner.fit(applications).apply(applications)


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the baseline features with approximate medians, which need fewer passes."""
    applications = read_table(spark, data_dir, "applications").select(
        *APPLICATION_COLUMNS
    )
    return Cleaner.fit_approximately(applications).apply(applications)


def modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the cleaned applications with ledger features, history flag and score."""
    outputs = {"modelling_table": build_prepared_table(spark, data_dir)}
    return publish(outputs, job_folder(spark, output_dir, "modelling_table"))[
        "modelling_table"
    ]


def feature_set_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the baseline and enhanced feature sets into ordered arrays for model training."""
    return feature_vectors(build_prepared_table(spark, data_dir))


def fitted_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all fitted preprocessing statistics, so new data can be transformed consistently."""
    applications, ledger = read_study_inputs(spark, data_dir)
    modelling_df, preparation = build_modelling_table(
        applications, ledger_features.customer_features(ledger), unique_customers=True
    )
    standardizer = Standardizer.fit(modelling_df.filter(IS_LABELLED), ENHANCED_FEATURES)
    outputs = {"statistics": preparation.to_table(spark, standardizer)}
    return publish(outputs, job_folder(spark, output_dir, "fitted_statistics"))[
        "statistics"
    ]
