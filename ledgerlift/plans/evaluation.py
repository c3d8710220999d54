"""Jobs that evaluate credit bureau risk scores against observed outcomes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import metrics, roc
from ledgerlift.operators.ledger_features import attach_features, ledger_customers
from ledgerlift.operators.metrics import CONFUSION_CELLS, CLASS_COUNTS, RATE_METRICS
from ledgerlift.operators.reshape import fill_missing_groups
from ledgerlift.schema import BUREAU_SCORES
from ledgerlift.sources.tables import read_table, read_tables, create_literal_table

_SCORE_GROUP_KEYS = ["score_name"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's confusion matrix, accuracy, precision, recall and F1 at a 0.5 cutoff."""
    confusion_df = metrics.confusion_matrix(
        _read_scored_rows(spark, data_dir), _SCORE_GROUP_KEYS
    )
    metrics_df = metrics.with_classification_metrics(
        _fill_missing_scores(confusion_df, CONFUSION_CELLS)
    )
    return metrics_df.select(
        *_SCORE_GROUP_KEYS, "sample_size", *CONFUSION_CELLS, *RATE_METRICS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact area under the ROC curve."""
    return _fill_missing_scores(
        metrics.roc_auc(_read_scored_rows(spark, data_dir), _SCORE_GROUP_KEYS),
        CLASS_COUNTS,
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's AUC to within 0.002, without shuffling the scores."""
    applications = read_table(spark, data_dir, "applications")
    return _fill_missing_scores(
        roc.approximate_auc(applications, BUREAU_SCORES), CLASS_COUNTS
    )


def auc_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's AUC with a confidence interval, to distinguish real lift from noise."""
    return _fill_missing_scores(
        roc.auc_with_error(_read_scored_rows(spark, data_dir), _SCORE_GROUP_KEYS),
        CLASS_COUNTS,
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's ROC curve at every cutoff, for choosing a decline threshold."""
    return roc.roc_curve(_read_scored_rows(spark, data_dir), _SCORE_GROUP_KEYS)


def metrics_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five metrics per score and branch, to show where a score underperforms."""
    group_keys = [*_SCORE_GROUP_KEYS, "branch_id"]
    scored = _read_scored_rows(spark, data_dir, keep=["branch_id"]).filter(
        "branch_id IS NOT NULL"
    )
    return metrics.evaluate_scores(scored, group_keys).select(
        *group_keys, "sample_size", *CONFUSION_CELLS, *RATE_METRICS, "auc"
    )


def challenger_auc_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each challenger's AUC lift over the first score, with and without ledger history."""
    applications, ledger = read_tables(spark, data_dir, "applications", "pos_ledger")
    incumbent, *challengers = BUREAU_SCORES
    flagged = attach_features(
        applications, ledger_customers(ledger), unique_customers=True
    )
    lift = metrics.challenger_lift(flagged, incumbent, challengers, ["has_pos_history"])
    groups = create_literal_table(
        spark, product(challengers, (0, 1)), "challenger string, has_pos_history int"
    )
    return fill_missing_groups(lift.drop("positives"), groups, ["sample_size"])


def _read_scored_rows(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    return metrics.build_scored_rows(
        read_table(spark, data_dir, "applications"), BUREAU_SCORES, keep
    )


def _fill_missing_scores(result: DataFrame, counts: Sequence[str]) -> DataFrame:
    score_names = create_literal_table(
        result.sparkSession, zip(BUREAU_SCORES), "score_name string"
    )
    return fill_missing_groups(result, score_names, counts)
