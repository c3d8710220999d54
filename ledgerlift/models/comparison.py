"""Experiments that measure how much ledger features improve model performance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerlift.functions.numeric import percent
from ledgerlift.models.base import Classifier, score_with_models
from ledgerlift.models.logistic import LogisticSpec, fit_logistic
from ledgerlift.models.tree_training import TREE_MODELS, fit_trees
from ledgerlift.operators.metrics import auc_lift, evaluate_scores
from ledgerlift.operators.reshape import melt, fill_missing_groups
from ledgerlift.operators.splitting import CUSTOMER_ID, IS_TEST, IS_TRAIN
from ledgerlift.runtime import run_concurrently
from ledgerlift.schema import (
    BASELINE_FEATURES,
    ENHANCED_FEATURES,
    FEATURE_SETS,
    FREQUENCY_FEATURES,
    MODELS,
    PAYMENT_QUALITY_FEATURES,
    RECENCY_FEATURES,
)
from ledgerlift.sources.tables import create_literal_table

FeatureSets = Mapping[str, Sequence[str]]

# Baseline features only, baseline plus each ledger feature group, and all features combined.
ABLATION_VARIANTS = {
    "baseline": BASELINE_FEATURES,
    "frequency": BASELINE_FEATURES + FREQUENCY_FEATURES,
    "payment_quality": BASELINE_FEATURES + PAYMENT_QUALITY_FEATURES,
    "recency": BASELINE_FEATURES + RECENCY_FEATURES,
    "propensity": (*BASELINE_FEATURES, "propensity_score"),
    "enhanced": ENHANCED_FEATURES,
}

FIT_KEY = ("model", "feature_set")


def fit_models(
    df: DataFrame,
    models: Sequence[str] = MODELS,
    feature_sets: FeatureSets = FEATURE_SETS,
    row_id: Sequence[str] = CUSTOMER_ID,
) -> dict[tuple[str, str], Classifier]:
    """Fit each model on each feature set, using the training split and balanced class weights.

    Logistic models standardize features with training set statistics; trees need no scaling.
    """
    logistic_specs, tree_specs = {}, {}
    for model in models:
        for name, features in feature_sets.items():
            if model == "Logistic":
                logistic_specs[model, name] = LogisticSpec(features)
            else:
                tree_specs[model, name] = TREE_MODELS[model](features)
    train_df = df.filter(IS_TRAIN)
    logistic_models, tree_models = run_concurrently(
        df.sparkSession,
        lambda: fit_logistic(train_df, logistic_specs) if logistic_specs else {},
        lambda: fit_trees(train_df, tree_specs, row_id) if tree_specs else {},
    )
    return logistic_models | tree_models


def evaluate_on_test_set(
    df: DataFrame, models: Mapping[tuple, Classifier], key_cols: Sequence[str] = FIT_KEY
) -> DataFrame:
    """Return the ``evaluate_scores`` metrics for each fitted model on the same test set."""
    return evaluate_scores(
        score_with_models(df.filter(IS_TEST), models, key_cols, ["target"]), key_cols
    )


def run_ablation(df: DataFrame, variants: FeatureSets = ABLATION_VARIANTS) -> DataFrame:
    """Fit a logistic model per variant and return its test AUC and lift over ``baseline``."""
    specs = {
        (name,): LogisticSpec(features, IS_TRAIN) for name, features in variants.items()
    }
    metrics_df = evaluate_on_test_set(df, fit_logistic(df, specs), ["variant"])
    feature_counts_df = create_literal_table(
        df.sparkSession,
        ((name, len(features)) for name, features in variants.items()),
        "variant string, feature_count int",
    )
    return (
        feature_counts_df.join(metrics_df, "variant")
        .selectExpr(
            "*", "max(IF(variant = 'baseline', auc, NULL)) OVER () AS baseline_auc"
        )
        .selectExpr(
            *feature_counts_df.columns,
            "positives AS test_defaults",
            "auc",
            f"{percent('auc - baseline_auc', 'baseline_auc')} AS lift_pct",
        )
    )


def cross_validate_lift(df: DataFrame, num_folds: int) -> DataFrame:
    """Return the AUC lift for each ``fold``, using logistic models fitted on the other folds."""
    fold_ids = range(1, num_folds + 1)
    specs = {
        (name, fold): LogisticSpec(features, f"fold != {fold}")
        for name, features in FEATURE_SETS.items()
        for fold in fold_ids
    }
    models = fit_logistic(df, specs)
    out_of_fold_exprs = {
        name: "CASE fold {} END".format(
            " ".join(
                f"WHEN {fold} THEN {models[name, fold].score_sql()}"
                for fold in fold_ids
            )
        )
        for name in FEATURE_SETS
    }
    scored_df = melt(df, ["fold", "target"], out_of_fold_exprs, "feature_set", "score")
    metrics_df = evaluate_scores(scored_df, ["fold", "feature_set"])
    folds_df = create_literal_table(
        df.sparkSession, ((fold,) for fold in fold_ids), "fold int"
    )
    lift_df = fill_missing_groups(
        auc_lift(metrics_df, ["fold"]), folds_df, ["sample_size", "positives"]
    )
    return lift_df.selectExpr(
        "fold",
        "sample_size AS test_rows",
        "positives AS test_defaults",
        "baseline_auc",
        "enhanced_auc",
        "lift_pct",
    )
