"""Model selection and hyperparameter tuning by cross-validation on the training set."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from ledgerlift.models.base import Classifier, score_with_models
from ledgerlift.models.logistic import LogisticSpec, fit_logistic
from ledgerlift.models.tree_training import TREE_MODELS, fit_trees
from ledgerlift.operators.metrics import roc_auc
from ledgerlift.operators.reshape import union_all
from ledgerlift.operators.splitting import (
    CUSTOMER_ID,
    IS_TEST,
    IS_TRAIN,
    count_classes,
    stratified_folds,
)
from ledgerlift.runtime import run_concurrently, materialize
from ledgerlift.sources.tables import create_literal_table

PENALTIES = (1, 100, 10_000)
DEPTHS = (4, 7, 10)

_REPORT_SCHEMA = """model string, setting int, train_rows bigint, train_defaults bigint,
                     fold_aucs array<double>, mean_auc double, selected boolean, test_auc double"""


def select_model(
    df: DataFrame,
    features: Sequence[str],
    penalties: Sequence[int] = PENALTIES,
    depths: Sequence[int] = DEPTHS,
    folds: int = 3,
) -> tuple[Classifier, DataFrame]:
    """Return the best model, refitted on the full training split, and a per-candidate report.

    Candidates are logistic models for each of ``penalties``, then decision trees and random forests
    for each of ``depths``. The highest mean AUC across folds is selected, with ties going to the
    earliest candidate. The test set is used only after selection, to evaluate the best model.
    """
    train = df.filter(IS_TRAIN)
    repaid, defaults = count_classes(train)
    if min(repaid, defaults) < folds:
        raise ValueError(
            f"each of the {folds} folds must hold both classes, "
            f"but {repaid} train rows have target 0 and {defaults} have target 1"
        )
    folds_df = stratified_folds(train, folds=folds).apply(train)
    # Materialize so the passes below do not each recompute cleaning, splitting and fold assignment.
    train = materialize(
        folds_df.select(*dict.fromkeys([*CUSTOMER_ID, "target", "fold", *features]))
    )
    cv_aucs = _cross_validate_candidates(train, features, penalties, depths, folds)
    candidates = [("Logistic", penalty) for penalty in penalties]
    candidates += [
        (model_name, depth) for model_name in TREE_MODELS for depth in depths
    ]
    fold_aucs = {
        key: [cv_aucs[*key, fold + 1] for fold in range(folds)] for key in candidates
    }
    model_name, hyperparam = best_key = max(
        candidates, key=lambda key: fmean(fold_aucs[key])
    )

    if model_name == "Logistic":
        best_model = fit_logistic(
            train, {best_key: LogisticSpec(features, penalty=hyperparam)}
        )[best_key]
    else:
        best_model = fit_trees(
            train, {best_key: TREE_MODELS[model_name](features)}, max_depth=hyperparam
        )[best_key]
    test_aucs = {
        best_key: roc_auc(df.filter(IS_TEST).withColumn("score", best_model.score()))
        .first()
        .auc
    }
    report_rows = (
        (
            *key,
            repaid + defaults,
            defaults,
            aucs,
            fmean(aucs),
            key == best_key,
            test_aucs.get(key),
        )
        for key, aucs in fold_aucs.items()
    )
    return best_model, create_literal_table(
        df.sparkSession, report_rows, _REPORT_SCHEMA
    )


def _cross_validate_candidates(
    train: DataFrame,
    features: Sequence[str],
    penalties: Sequence[int],
    depths: Sequence[int],
    folds: int,
) -> dict[tuple[str, int, int], float]:
    """Return the out-of-fold AUC keyed by model name, hyperparameter value and fold.

    All logistic fits share their passes over the data. Trees are fitted once per fold at the
    maximum depth and truncated to get the shallower candidates.
    """
    fold_ids = range(1, folds + 1)
    logistic_specs = {
        ("Logistic", penalty, fold): LogisticSpec(features, f"fold != {fold}", penalty)
        for penalty in penalties
        for fold in fold_ids
    }

    def fit_trees_excluding_fold(fold: int) -> dict[tuple, Classifier]:
        specs = {name: make_spec(features) for name, make_spec in TREE_MODELS.items()}
        deepest = fit_trees(
            train.filter(f"fold != {fold}"), specs, max_depth=max(depths)
        )
        return {
            (m, depth, fold): deepest[m].cut_to_depth(depth)
            for m in specs
            for depth in depths
        }

    fit_results = run_concurrently(
        train.sparkSession,
        lambda: fit_logistic(train, logistic_specs),
        *(partial(fit_trees_excluding_fold, fold) for fold in fold_ids),
    )
    models = {key: model for result in fit_results for key, model in result.items()}
    # Every score is grouped and sorted along with its key, so use a compact integer surrogate key.
    model_keys = list(models)

    def score_held_out_fold(fold: int) -> DataFrame:
        fold_models = {
            (idx,): models[key] for idx, key in enumerate(model_keys) if key[-1] == fold
        }
        return score_with_models(
            train.filter(f"fold = {fold}"), fold_models, ["fit_no"], ["target"]
        )

    auc_df = roc_auc(union_all(map(score_held_out_fold, fold_ids)), ["fit_no"])
    return {model_keys[row.fit_no]: row.auc for row in auc_df.collect()}
