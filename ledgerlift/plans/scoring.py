"""Feature preparation, drift monitoring and scoring jobs for new, unlabelled applications."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.models.explanation import compute_reason_codes
from ledgerlift.models.scorer import Scorer
from ledgerlift.models.tree_training import fit_trees, random_forest
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators.drift import feature_shift, population_stability
from ledgerlift.operators.preparation import deduplicate_requests
from ledgerlift.plans.stages import fit_scoring_history
from ledgerlift.runtime import materialize, scratch_scope
from ledgerlift.schema import ENHANCED_FEATURES
from ledgerlift.sources.publishing import job_folder, publish
from ledgerlift.sources.tables import read_table


def prepare_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20 model features for each request using statistics fitted on past applications."""
    requests = _read_requests(spark, data_dir)
    history = fit_scoring_history(spark, data_dir)
    return history.preparation.prepare(requests, history.customer_features)


def new_applicant_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and new applications."""
    requests = _read_requests(spark, data_dir)
    history = fit_scoring_history(spark, data_dir)
    prepared = materialize(
        history.preparation.prepare(requests, history.customer_features)
    )
    return feature_shift(history.table.filter(IS_LABELLED), prepared, ENHANCED_FEATURES)


def new_applicant_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI), a common retraining trigger."""
    requests = _read_requests(spark, data_dir)
    history = fit_scoring_history(spark, data_dir)
    prepared = history.preparation.prepare(requests, history.customer_features)
    return population_stability(
        history.table.filter(IS_LABELLED), prepared, ENHANCED_FEATURES
    )


@scratch_scope()
def score_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the enhanced random forest, then reload it and score every request."""
    requests = _read_requests(spark, data_dir)
    history = fit_scoring_history(spark, data_dir)
    folder = job_folder(spark, output_dir, "score_new_applications")
    forest = _fit_final_forest(history.table)
    Scorer(forest, history.preparation, history.customer_features).save(
        f"{folder}/scorer"
    )
    scores = Scorer.load(spark, f"{folder}/scorer").score(requests)
    return publish({"scores": scores}, folder)["scores"]


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked feature contributions to each request's random forest score."""
    requests = _read_requests(spark, data_dir)
    history = fit_scoring_history(spark, data_dir)
    prepared = history.preparation.prepare(requests, history.customer_features)
    return compute_reason_codes(
        prepared, _fit_final_forest(history.table), ["request_id"]
    )


def _fit_final_forest(table: DataFrame) -> TreeEnsemble:
    return fit_trees(table, {"final": random_forest(ENHANCED_FEATURES)})["final"]


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_requests(read_table(spark, data_dir, "new_applications"))
