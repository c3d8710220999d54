"""Jobs that profile and validate the tables before modelling."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import profiling
from ledgerlift.operators.propensity import score_applicants
from ledgerlift.operators.reshape import union_tagged
from ledgerlift.operators.validation import validation_report
from ledgerlift.plans.stages import build_prepared_table
from ledgerlift.schema import ENHANCED_FEATURES
from ledgerlift.sources.tables import read_table, read_tables

_INPUT_TABLES = ("applications", "pos_ledger")


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both inputs in one row: size, default rate, ledger coverage and missing values."""
    return profiling.input_profile(*read_tables(spark, data_dir, *_INPUT_TABLES))


def approx_ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ledger's distinct customers and loans, and its coverage, without a shuffle."""
    return profiling.approximate_coverage(*read_tables(spark, data_dir, *_INPUT_TABLES))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the default label."""
    return profiling.label_distribution(read_table(spark, data_dir, "applications"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of both inputs."""
    missing_counts = map(
        profiling.missing_by_column, read_tables(spark, data_dir, *_INPUT_TABLES)
    )
    return union_tagged(dict(zip(_INPUT_TABLES, missing_counts)), "table_name")


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality rule for labels, features, keys and months."""
    return validation_report(*read_tables(spark, data_dir, *_INPUT_TABLES))


def modelling_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the joined table: shape, ledger history coverage and propensity score range."""
    applications, ledger = read_tables(spark, data_dir, *_INPUT_TABLES)
    scored, _ = score_applicants(applications.select("sk_id_curr"), ledger)
    return profiling.joined_table_summary(scored, applications.columns)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles describing the spread and tails of each model feature."""
    return profiling.approximate_quantiles(
        build_prepared_table(spark, data_dir), ENHANCED_FEATURES
    )
