"""Jobs that split, weight and scale the labelled applications for training."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import splitting
from ledgerlift.operators.ledger_features import customer_features
from ledgerlift.operators.preparation import build_modelling_table
from ledgerlift.operators.scaling import Standardizer
from ledgerlift.plans.stages import build_assigned_table, read_study_inputs
from ledgerlift.schema import BASELINE_FEATURES, ENHANCED_FEATURES
from ledgerlift.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applications 80/20, deterministically and with exact class proportions."""
    labels = _read_labels(spark, data_dir)
    return splitting.stratified_split(labels).apply(labels)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and default rate of the train and test sets to verify the split."""
    return splitting.split_summary(stratified_split(spark, data_dir))


def stable_holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applications roughly 80/20, keeping each assignment stable as the table grows."""
    return splitting.stable_holdout(_read_labels(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled applications so that both classes have the same total weight."""
    return splitting.with_class_weights(_read_labels(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 20 model features to z-scores using training set statistics only."""
    table = build_assigned_table(spark, data_dir)
    standardizer = Standardizer.fit(table.filter(splitting.IS_TRAIN), ENHANCED_FEATURES)
    return standardizer.apply(table).select(
        "sk_id_curr", "target", "split", *ENHANCED_FEATURES
    )


def train_fitted_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table, fitting medians and bounds on training rows to avoid leakage."""
    applications, ledger = read_study_inputs(spark, data_dir)
    assigned = splitting.stratified_split(applications).apply(applications)
    table, _ = build_modelling_table(
        assigned.select("sk_id_curr", "target", "split", *BASELINE_FEATURES),
        customer_features(ledger),
        fit_on=splitting.IS_TRAIN,
        unique_customers=True,
    )
    return table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications").select("sk_id_curr", "target")
