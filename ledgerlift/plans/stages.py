"""Upstream pipeline stages shared by multiple jobs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators.cleaning import Cleaner
from ledgerlift.operators.ledger_features import customer_features
from ledgerlift.operators.preparation import Preparation, build_modelling_table
from ledgerlift.operators.splitting import SplitAssignment, stratified_split
from ledgerlift.runtime import run_concurrently, materialize
from ledgerlift.schema import APPLICATION_COLUMNS
from ledgerlift.sources.tables import read_tables

FitAssignment = Callable[[DataFrame], SplitAssignment]


class ScoringHistory(NamedTuple):
    """Historical data and fitted preprocessing needed to score new applications."""

    table: DataFrame
    preparation: Preparation
    customer_features: DataFrame


def read_study_inputs(spark: SparkSession, data_dir: str) -> Sequence[DataFrame]:
    """Read the applications, projected to the modelling columns, and the ledger."""
    applications, ledger = read_tables(spark, data_dir, "applications", "pos_ledger")
    return applications.select(*APPLICATION_COLUMNS), ledger


def build_prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table for all applications, including unlabelled ones."""
    return _prepare_table(*read_study_inputs(spark, data_dir))


def build_assigned_table(
    spark: SparkSession, data_dir: str, fit_assignment: FitAssignment = stratified_split
) -> DataFrame:
    """Return the labelled rows of the modelling table with their split or fold assignment."""
    _, assigned = build_prepared_and_assigned_tables(spark, data_dir, fit_assignment)
    return assigned


def build_prepared_and_assigned_tables(
    spark: SparkSession, data_dir: str, fit_assignment: FitAssignment = stratified_split
) -> tuple[DataFrame, DataFrame]:
    """Build both the prepared and the assigned table, aggregating the ledger only once."""
    applications, ledger = read_study_inputs(spark, data_dir)
    table, assignment = run_concurrently(
        spark,
        lambda: _prepare_table(applications, ledger),
        lambda: fit_assignment(applications),
    )
    return table, assignment.apply(table)


def fit_scoring_history(spark: SparkSession, data_dir: str) -> ScoringHistory:
    """Return the modelling table, its fitted statistics and features for all ledger customers."""
    applications, ledger = read_study_inputs(spark, data_dir)
    features, cleaner = run_concurrently(
        spark,
        lambda: materialize(customer_features(ledger)),
        lambda: Cleaner.fit(applications),
    )
    table, preparation = build_modelling_table(
        applications, features, unique_customers=True, cleaner=cleaner
    )
    return ScoringHistory(table, preparation, features)


def _prepare_table(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    table, _ = build_modelling_table(
        applications, customer_features(ledger), unique_customers=True
    )
    return table
