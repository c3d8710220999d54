"""Jobs that train, compare and publish models."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.models import comparison
from ledgerlift.models.base import score_with_models, with_prediction
from ledgerlift.models.explanation import permutation_importance
from ledgerlift.models.logistic import LogisticSpec, fit_logistic
from ledgerlift.models.scorer import Scorer
from ledgerlift.models.selection import select_model
from ledgerlift.models.tree_training import (
    TreeSpec,
    decision_tree,
    fit_trees,
    random_forest,
)
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators import reports
from ledgerlift.operators.approvals import compute_swap_sets
from ledgerlift.operators.metrics import calibration
from ledgerlift.operators.reshape import union_tagged
from ledgerlift.operators.roc import paired_auc_gain
from ledgerlift.operators.splitting import (
    IS_TEST,
    IS_TRAIN,
    count_classes,
    stratified_folds,
    stratified_split,
)
from ledgerlift.plans.stages import (
    build_assigned_table,
    fit_scoring_history,
    build_prepared_table,
)
from ledgerlift.runtime import materialize, scratch_scope
from ledgerlift.schema import ENHANCED_FEATURES, FEATURE_SETS
from ledgerlift.sources.publishing import job_folder

_NODE_COLUMNS = (
    "node_id",
    "depth",
    "feature",
    "threshold",
    "row_count",
    "default_count",
    "score",
)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three classifiers with and without ledger features and compare their test metrics."""
    return reports.metrics_report(_compare_models(spark, data_dir))


def model_auc_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test AUC lift from adding ledger features."""
    return reports.lift_report(_compare_models(spark, data_dir))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled application with a logistic regression per feature set."""
    return _score_applications(spark, data_dir, "Logistic")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled application with a decision tree per feature set."""
    return _score_applications(spark, data_dir, "DecisionTree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled application with a random forest per feature set."""
    return _score_applications(spark, data_dir, "RandomForest")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty features by importance in the enhanced forest fitted on the training set."""
    forest = _fit_enhanced_forest(build_assigned_table(spark, data_dir))
    return reports.importance_report(forest.importances(spark))


def permutation_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in the enhanced forest's test AUC when each one is permuted."""
    df = build_assigned_table(spark, data_dir)
    importances = permutation_importance(df.filter(IS_TEST), _fit_enhanced_forest(df))
    return reports.with_family_and_rank(importances)


@scratch_scope()
def select_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune all three classifiers by cross-validation, then refit, test and save the best model."""
    history = fit_scoring_history(spark, data_dir)
    df = stratified_split(history.table).apply(history.table)
    best_model, report = select_model(df, ENHANCED_FEATURES)
    scorer = Scorer(best_model, history.preparation, history.customer_features)
    scorer.save(job_folder(spark, output_dir, "select_best_model"), candidates=report)
    return report


def approval_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report swap sets and savings of the enhanced vs. baseline forest at equal approval rates."""
    df = build_assigned_table(spark, data_dir)
    models = comparison.fit_models(df, ["RandomForest"])
    scores = [
        model.score().alias(feature_set) for (_, feature_set), model in models.items()
    ]
    scored_df = df.filter(IS_TEST).select("sk_id_curr", "target", "amt_credit", *scores)
    return compute_swap_sets(materialize(scored_df), "baseline", "enhanced")


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift from each ledger feature group by adding one group at a time."""
    return comparison.run_ablation(build_assigned_table(spark, data_dir))


def cross_validated_auc(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation to check that the AUC lift holds across splits."""
    df = build_assigned_table(
        spark, data_dir, lambda input_df: stratified_folds(input_df, folds=folds)
    )
    return comparison.cross_validate_lift(df, folds)


def auc_lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the statistical significance of the logistic model's AUC lift from ledger features."""
    df = build_assigned_table(spark, data_dir)
    models = comparison.fit_models(df, ["Logistic"])
    scores = {feature_set: model.score() for (_, feature_set), model in models.items()}
    return paired_auc_gain(
        df.filter(IS_TEST).withColumns(scores), "baseline", "enhanced"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate enhanced logistic scores to default probabilities and evaluate on the test set."""
    df = build_assigned_table(spark, data_dir)
    model = fit_logistic(df, {"enhanced": LogisticSpec(ENHANCED_FEATURES, IS_TRAIN)})[
        "enhanced"
    ]
    repaid_count, default_count = count_classes(df.filter(IS_TRAIN))
    scored_df = df.filter(IS_TEST).withColumn("score", model.score())
    return calibration(scored_df, default_count / (repaid_count + default_count))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final logistic models on all labelled applications and return their coefficients."""
    specs = {name: LogisticSpec(features) for name, features in FEATURE_SETS.items()}
    models = fit_logistic(build_prepared_table(spark, data_dir), specs)
    coefficients = {name: model.to_table(spark) for name, model in models.items()}
    return union_tagged(coefficients, "feature_set").drop("converged")


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final decision tree on all labelled applications and return its nodes."""
    return _fit_final_model_nodes(
        spark, data_dir, decision_tree(ENHANCED_FEATURES)
    ).select(*_NODE_COLUMNS)


def random_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final forest on all labelled applications and return the nodes of its 100 trees.

    To score externally, traverse each tree from node 1, moving from node i to 2i if the feature is
    at most the threshold and to 2i + 1 otherwise. The final score is the mean of the leaf scores.
    """
    nodes = _fit_final_model_nodes(spark, data_dir, random_forest(ENHANCED_FEATURES))
    return nodes.select("tree_no", *_NODE_COLUMNS)


def _compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    df = build_assigned_table(spark, data_dir)
    return comparison.evaluate_on_test_set(df, comparison.fit_models(df))


def _fit_enhanced_forest(df: DataFrame) -> TreeEnsemble:
    return fit_trees(df.filter(IS_TRAIN), {"forest": random_forest(ENHANCED_FEATURES)})[
        "forest"
    ]


def _score_applications(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    df = build_assigned_table(spark, data_dir)
    models = comparison.fit_models(df, [model])
    scored_df = score_with_models(
        df, models, comparison.FIT_KEY, ["sk_id_curr", "target", "split"]
    )
    return with_prediction(
        scored_df.select("sk_id_curr", "feature_set", "target", "split", "score")
    )


def _fit_final_model_nodes(
    spark: SparkSession, data_dir: str, spec: TreeSpec
) -> DataFrame:
    return fit_trees(build_prepared_table(spark, data_dir), {"final": spec})[
        "final"
    ].to_table(spark)
