"""Tests for model selection, score explanations and approval swap sets."""

import numpy as np
import pytest

from ledgerlift.models.explanation import (
    permutation_importance,
    compute_reason_codes,
    permute_features,
)
from ledgerlift.models.logistic import LogisticSpec, fit_logistic
from ledgerlift.models.scorer import Scorer
from ledgerlift.models.selection import select_model
from ledgerlift.models.tree_training import decision_tree, random_forest
from ledgerlift.operators.approvals import compute_swap_sets
from ledgerlift.operators.splitting import stratified_folds
from ledgerlift.plans import scoring, training
from ledgerlift.plans.stages import build_assigned_table
from ledgerlift.schema import ENHANCED_FEATURES
from tests import brute_force
from tests.test_trees import fit_single_model, make_training_df


@pytest.fixture(scope="module")
def rows(spark):
    target = "pmod(hash(id), 30) < id % 11 + id % 5"
    return make_training_df(
        spark, 2000, target, a="id % 11", b="id % 5", noise="hash(id, 1)", flat="1"
    )


@pytest.fixture(scope="module")
def forest(rows):
    return fit_single_model(
        rows, random_forest(["a", "b", "noise", "flat"], trees=6), max_depth=4
    )


def test_truncated_forest_matches_forest_trained_at_lower_depth(rows, forest):
    shallow_forest = fit_single_model(
        rows, random_forest(forest.features, trees=6), max_depth=2
    )
    assert forest.cut_to_depth(2).nodes.equals(shallow_forest.nodes)


def test_strongly_regularized_fit_satisfies_optimality_condition(rows):
    model = fit_logistic(rows, {"only": LogisticSpec(["a", "b"], penalty=100)})["only"]
    pdf = rows.toPandas()
    values = pdf[["a", "b"]].to_numpy()
    labels = pdf.target.to_numpy()
    design = brute_force.standardized_design_matrix(values, values)
    residuals = (
        1 / (1 + np.exp(-design @ [model.intercept, *model.coefficients])) - labels
    )
    gradient = design.T @ (brute_force.balanced_sample_weights(labels) * residuals)
    np.testing.assert_allclose(
        gradient, -100 * np.array([0, *model.coefficients]), atol=1e-5
    )


def test_model_with_best_mean_auc_is_refitted_evaluated_and_saved(
    spark, awkward_dir, tmp_path
):
    report = training.select_best_model(spark, awkward_dir, str(tmp_path)).toPandas()
    assert report.setting.tolist() == [1, 100, 10_000, 4, 7, 10, 4, 7, 10]
    np.testing.assert_allclose(report.mean_auc, report.fold_aucs.map(np.mean))
    best_idx = report.mean_auc.idxmax()
    assert (
        [*report.index[report.selected]]
        == [*report.test_auc.dropna().index]
        == [best_idx]
    )

    assigned_df = build_assigned_table(spark, awkward_dir)
    saved_model = Scorer.load(spark, f"{tmp_path}/select_best_model").model
    labels, scores = zip(
        *assigned_df.where("split = 'test'")
        .select("target", saved_model.score())
        .collect()
    )
    assert report.test_auc[best_idx] == pytest.approx(
        brute_force.pairwise_auc(labels, scores)
    )

    train_df = assigned_df.where("split = 'train'")
    pdf = stratified_folds(train_df, folds=3).apply(train_df).toPandas()
    values = pdf[list(ENHANCED_FEATURES)].to_numpy(float)
    labels = pdf.target.to_numpy()
    assert set(zip(report.train_rows, report.train_defaults)) == {
        (len(labels), labels.sum())
    }
    for fold, auc in enumerate(report.fold_aucs[0], 1):
        held_out = pdf.fold == fold
        scores = brute_force.logistic_scores(
            values[~held_out], labels[~held_out], values[held_out]
        )
        assert auc == pytest.approx(
            brute_force.pairwise_auc(labels[held_out], scores), abs=0.005
        )


def test_selection_requires_both_classes_in_every_fold(spark):
    df = make_training_df(spark, 50, "id < 2", x="id").selectExpr(
        "*", "'train' AS split"
    )
    with pytest.raises(ValueError, match="each of the 3 folds must hold both classes"):
        select_model(df, ["x"])


def test_contributions_match_decision_path_score_deltas(spark, rows, forest):
    pdf = rows.toPandas()
    expected = {name: np.zeros(len(pdf)) for name in forest.features}
    for _, nodes in forest.to_table(spark).toPandas().groupby("tree_no"):
        nodes_by_id = nodes.set_index("node_id")
        for node_id, node_rows in brute_force.rows_by_node(nodes, pdf).items():
            if node_id > 1:
                score_delta = (
                    nodes_by_id.score[node_id] - nodes_by_id.score[node_id // 2]
                )
                expected[nodes_by_id.feature[node_id // 2]][node_rows] += (
                    score_delta / 6
                )
    reasons = compute_reason_codes(rows, forest, ["sk_id_curr"]).toPandas()
    actual = reasons.pivot(index="sk_id_curr", columns="feature", values="contribution")
    for name, contributions in expected.items():
        np.testing.assert_allclose(actual[name], contributions, atol=1e-12)


def test_reason_codes_sum_to_score_and_are_ranked(spark, awkward_dir):
    reasons = scoring.score_reason_codes(spark, awkward_dir).toPandas()
    assert reasons.request_id.nunique() == 80
    for _, group in reasons.groupby("request_id"):
        np.testing.assert_allclose(
            group.base_score + group.contribution.sum(), group.score
        )
        ranked = group.sort_values(["contribution", "feature"], ascending=[False, True])
        assert ranked.reason_rank.tolist() == list(range(1, 21))


def test_permute_features_shuffles_only_one_feature_across_all_rows(spark):
    df = make_training_df(spark, 1000, "id % 2", x="id", y="id")
    variants = permute_features(df, ["x", "y"], 2, ["sk_id_curr"], seed=1).toPandas()
    groups = dict(list(variants.groupby(["slot", "shuffle"])))
    assert sorted(groups) == [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2)]
    assert all(sorted(g.x) == sorted(g.y) == list(range(1000)) for g in groups.values())
    assert (groups[0, 0].x == groups[0, 0].y).all()
    first, second = (groups[0, shuffle].sort_values("y") for shuffle in (1, 2))
    assert (first.target == first.y % 2).all()
    assert np.abs(np.corrcoef([first.y, first.x, second.x]) - np.eye(3)).max() < 0.1


def test_permutation_importance_identifies_predictive_features(rows, forest):
    result = permutation_importance(rows, forest).toPandas().set_index("feature")
    labels, scores = zip(*rows.select("target", forest.score()).collect())
    assert result.auc.tolist() == pytest.approx(
        [brute_force.pairwise_auc(labels, scores)] * 4
    )
    assert result.importance.a > result.importance.b > result.importance.flat == 0
    np.testing.assert_allclose(
        result.importance + result.shuffled_aucs.map(np.mean), result.auc
    )


def test_permutation_importance_is_null_without_both_classes(rows):
    tree = fit_single_model(rows, decision_tree(["a"]), max_depth=1)
    (result,) = permutation_importance(rows.where("target = 0"), tree).collect()
    assert result[2:] == (0, None, None, None)


def test_permutation_and_approval_jobs_use_all_test_rows(spark, awkward_dir):
    test_count = (
        build_assigned_table(spark, awkward_dir).where("split = 'test'").count()
    )
    importances = training.permutation_feature_importance(spark, awkward_dir).toPandas()
    assert sorted(importances.importance_rank) == list(range(1, 21))
    swap_sets = training.approval_swap_sets(spark, awkward_dir).toPandas()
    assert {*importances.test_rows, *swap_sets.test_rows} == {test_count}
    assert (swap_sets.approved == test_count * swap_sets.approval_pct // 100).all()


@pytest.mark.parametrize("count", [1, 333])
def test_swap_sets_match_full_sort_with_id_tiebreak(spark, count):
    scored_df = make_training_df(
        spark, count, "id % 3 = 0", amt_credit="id", old="id % 4", new="hash(id) % 9"
    )
    pdf = scored_df.toPandas()
    for row in compute_swap_sets(scored_df, "old", "new").collect():
        approved_count = count * row.approval_pct // 100
        old_ids, new_ids = (
            set(pdf.sort_values([score_col, "sk_id_curr"]).sk_id_curr[:approved_count])
            for score_col in ("old", "new")
        )
        old_defaults, new_defaults = (
            {n for n in ids if n % 3 == 0} for ids in (old_ids, new_ids)
        )
        assert row[1:] == (
            *(
                count,
                approved_count,
                len(old_defaults),
                len(new_defaults),
                sum(old_defaults),
                sum(new_defaults),
            ),
            *(
                len(new_ids - old_ids),
                len(new_defaults - old_defaults),
                len(old_defaults - new_defaults),
            ),
        )
