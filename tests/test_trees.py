"""Trees and forests respect their constraints and match an exact greedy reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from ledgerlift.models import split_search, tree_training
from ledgerlift.models.binning import Buckets, find_bin_edges, edges_from_buckets
from ledgerlift.models.tree_training import decision_tree, fit_trees, random_forest
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators.splitting import with_class_weights
from ledgerlift.plans import training
from ledgerlift.plans.stages import build_assigned_table, build_prepared_table
from ledgerlift.schema import BASELINE_FEATURES, ENHANCED_FEATURES, FEATURE_SETS
from tests import brute_force


def make_reference_inputs(pdf, features):
    values = pdf[list(features)].to_numpy(float)
    is_train = pdf.split == "train"
    return values[is_train], pdf.target[is_train].to_numpy(), values[~is_train]


@pytest.fixture(scope="module")
def exact_forests(split_frame):
    return {
        name: brute_force.fit_greedy_forest(
            *make_reference_inputs(split_frame, features)
        )
        for name, features in FEATURE_SETS.items()
    }


def assert_tree_constraints(nodes):
    nodes = nodes.set_index("node_id")
    splits = nodes.dropna(subset="feature")
    assert nodes.depth.max() <= 10
    assert (nodes.depth == np.log2(nodes.index).astype(int)).all()
    assert len(nodes) == 2 * len(splits) + 1
    assert (nodes.row_count > 0).all()
    assert (splits.row_count >= 100).all()
    assert splits.default_count.between(1, splits.row_count - 1).all()
    for counts in (nodes.row_count, nodes.default_count):
        child_totals = (
            counts[2 * splits.index].to_numpy()
            + counts[2 * splits.index + 1].to_numpy()
        )
        assert (child_totals == counts[splits.index]).all()


def test_tree_nodes_match_training_data_and_approximate_reference_gain(
    spark, large_dir
):
    nodes = training.decision_tree_nodes(spark, large_dir).toPandas()
    pdf = (
        build_prepared_table(spark, large_dir)
        .where("target IN (0, 1)")
        .toArrow()
        .to_pandas()
    )
    labels = pdf.target.to_numpy()
    weights = brute_force.balanced_sample_weights(labels)
    assert_tree_constraints(nodes)

    indices_by_node = brute_force.rows_by_node(nodes, pdf)
    impurity_decrease = brute_force.weighted_gini(weights.sum(), weights @ labels)
    for node in nodes.itertuples():
        indices = indices_by_node[node.node_id]
        assert (node.row_count, node.default_count) == (
            len(indices),
            labels[indices].sum(),
        )
        assert node.score == pytest.approx(
            np.average(labels[indices], weights=weights[indices])
        )
        if node.feature is None:
            impurity_decrease -= brute_force.weighted_gini(
                weights[indices].sum(), weights[indices] @ labels[indices]
            )
    values = pdf[list(ENHANCED_FEATURES)].to_numpy(float)
    _, reference_gains = brute_force.fit_greedy_tree(
        values, labels, weights, values[:0]
    )
    assert impurity_decrease >= 0.9 * reference_gains.sum()


def test_tree_scores_equal_weighted_default_rate_of_train_rows(
    spark, study_dir, split_frame
):
    scores_pdf = training.decision_tree_scores(spark, study_dir).toPandas()
    assert (scores_pdf.prediction == (scores_pdf.score > 0.5)).all()
    for name, group in scores_pdf.groupby("feature_set"):
        train = group[group.split == "train"]
        test = group[group.split == "test"]
        train = train.assign(
            weight=brute_force.balanced_sample_weights(train.target.to_numpy())
        )
        for score, leaf in train.groupby("score"):
            assert score == pytest.approx(np.average(leaf.target, weights=leaf.weight))
        x_train, y_train, x_test = make_reference_inputs(
            split_frame, FEATURE_SETS[name]
        )
        reference_scores, _ = brute_force.fit_greedy_tree(
            x_train, y_train, brute_force.balanced_sample_weights(y_train), x_test
        )
        reference_auc = brute_force.pairwise_auc(
            split_frame.target[split_frame.split == "test"], reference_scores
        )
        auc = brute_force.pairwise_auc(test.target, test.score)
        assert auc == pytest.approx(reference_auc, abs=1 / np.sqrt(test.target.sum()))


def test_forest_scores_match_reference(spark, study_dir, exact_forests):
    scores_pdf = (
        training.random_forest_scores(spark, study_dir)
        .toPandas()
        .sort_values("sk_id_curr")
    )
    assert scores_pdf.score.between(0, 1).all()
    for name, (expected, _) in exact_forests.items():
        actual = scores_pdf.score[
            (scores_pdf.feature_set == name) & (scores_pdf.split == "test")
        ]
        assert np.corrcoef(actual, expected)[0, 1] > 0.9
        assert np.abs(actual - expected).mean() < 0.04


@pytest.mark.parametrize("study_dir", ["medium_dir"], indirect=True)
def test_feature_importances_match_reference(spark, study_dir, exact_forests):
    result = (
        training.forest_feature_importance(spark, study_dir)
        .toPandas()
        .set_index("feature")
    )
    importances = result.importance[list(ENHANCED_FEATURES)]
    np.testing.assert_allclose(importances, exact_forests["enhanced"][1], atol=0.03)
    assert result.importance_pct.sum() == pytest.approx(100)
    assert result.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert set(result.index[result.family == "traditional"]) == set(BASELINE_FEATURES)


@pytest.mark.parametrize("study_dir", ["awkward_dir"], indirect=True)
def test_importances_on_edge_case_data_converge_to_reference(
    spark, split_table, split_frame
):
    """This dataset allows only one or two splits per tree, so 100 trees would be mostly noise."""
    spec = random_forest(ENHANCED_FEATURES, trees=2000)
    actual = (
        fit_single_model(split_table.where("split = 'train'"), spec)
        .importances(spark)
        .collect()
    )
    _, expected = brute_force.fit_greedy_forest(
        *make_reference_inputs(split_frame, spec.features), spec.trees
    )
    np.testing.assert_allclose([row.importance for row in actual], expected, atol=0.03)


def test_forest_has_100_distinct_bootstrapped_trees(spark, awkward_dir):
    nodes = training.random_forest_nodes(spark, awkward_dir).toPandas()
    labelled_count = (
        build_prepared_table(spark, awkward_dir).where("target IN (0, 1)").count()
    )
    assert sorted(set(nodes.tree_no)) == list(range(1, 101))
    for _, tree in nodes.groupby("tree_no"):
        assert_tree_constraints(tree)
    roots = nodes[nodes.node_id == 1]
    assert roots.row_count.mean() == pytest.approx(labelled_count, rel=0.03)
    assert roots.row_count.std() == pytest.approx(np.sqrt(labelled_count), rel=0.3)
    assert roots.feature.nunique() > 5
    assert "cnt_fam_members" not in set(nodes.feature)


def make_training_df(spark, rows: int, target: str, **feature_exprs: str):
    columns = (f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    return spark.range(rows).selectExpr(
        "id AS sk_id_curr", f"int({target}) AS target", *columns
    )


def fit_single_model(rows, spec, **fit_kwargs):
    return fit_trees(rows, {"only": spec}, **fit_kwargs)["only"]


def test_sibling_leaves_with_same_prediction_keep_distinct_scores(spark):
    df = make_training_df(
        spark, 600, "id % 200 < array(2, 20, 180)[int(id / 200)]", x="id DIV 200"
    )
    tree = fit_single_model(df, decision_tree(["x"]))
    low, middle, high = sorted(
        score for (score,) in df.select(tree.score()).distinct().collect()
    )
    assert low < middle < 0.5 < high


@pytest.mark.parametrize(("rows", "expected"), [(99, [99]), (100, [100, 3, 97])])
def test_min_split_rows_applies_to_parent_and_allows_small_leaves(
    spark, rows, expected
):
    tree = fit_single_model(
        make_training_df(spark, rows, "id < 3", x="id"), decision_tree(["x"])
    )
    assert tree.nodes["row_count"].to_pylist() == expected


def test_tree_matches_spark_ml_with_equivalent_settings(spark):
    target = "abs(hash(id)) % 40 < id % 7 + (id % 5) * (id % 3)"
    df = make_training_df(spark, 3000, target, a="id % 7", b="id % 5", c="id % 3")
    tree = fit_single_model(
        df, decision_tree(["a", "b", "c"]), max_depth=4, min_split_rows=2
    )
    weighted_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(with_class_weights(df))
    # On a 0/1 label, variance is half the Gini impurity and a leaf's mean is its score.
    regressor = DecisionTreeRegressor(
        labelCol="target", weightCol="class_weight", maxDepth=4
    )
    scores = (
        regressor.fit(weighted_df)
        .transform(weighted_df)
        .select("prediction", tree.score())
        .collect()
    )
    np.testing.assert_allclose(*zip(*scores))


def compute_balanced_edges(values):
    distinct, counts = np.unique(values, return_counts=True)
    return edges_from_buckets(Buckets(distinct, distinct, counts, 0 * counts))


def test_tree_isolates_30_late_payers_in_a_million_rows(spark, tmp_path):
    baseline_exprs = dict.fromkeys(BASELINE_FEATURES, "1")
    applications_df = make_training_df(
        spark, 1_000_000, "id < 30 OR id % 11 = 0", **baseline_exprs
    )
    applications_df.write.parquet(f"{tmp_path}/applications.parquet")
    spark.range(30).selectExpr(
        "id sk_id_prev",
        "id sk_id_curr",
        "-1L months_balance",
        "900L sk_dpd",
        "0L sk_dpd_def",
    ).write.parquet(f"{tmp_path}/pos_ledger.parquet")
    nodes_df = training.decision_tree_nodes(spark, str(tmp_path))
    assert (30, 30) in nodes_df.select("row_count", "default_count").collect()


def test_tree_isolates_group_smaller_than_a_bin_on_continuous_feature(spark):
    df = make_training_df(
        spark, 100_000, "id < 20 OR id % 11 = 0", x="IF(id < 20, 900, id / 1000)"
    )
    tree = fit_single_model(df, decision_tree(["x"]), max_depth=1)
    assert tree.nodes["row_count"].to_pylist() == [100_000, 99_980, 20]


def test_bin_edges_separate_dense_and_nearly_equal_values(spark):
    features = (
        "array(1e15 + id, IF(id % 2 = 0, 1, 1.0000000000000002D), IF(id < 9, -0D, 0D))"
    )
    df = spark.range(6400).selectExpr(f"{features} AS features", "0 AS target")
    dense_edges, adjacent_float_edges, signed_zero_edges = find_bin_edges(
        df, max_bins=64
    )
    bin_sizes = np.bincount(np.searchsorted(dense_edges, 1e15 + np.arange(6400)))
    assert len(bin_sizes) == 64 and bin_sizes.max() <= 125
    assert (
        adjacent_float_edges[:2].tolist() == [1, np.inf]
        and signed_zero_edges[0] == np.inf
    )


def test_forest_matches_reference_scores_and_importances_on_large_data(
    spark, large_dir
):
    split_df = build_assigned_table(spark, large_dir)
    forest = fit_single_model(
        split_df.where("split = 'train'"), random_forest(ENHANCED_FEATURES)
    )
    pdf = split_df.withColumn("score", forest.score()).toArrow().to_pandas()
    x_train, y_train, x_test = make_reference_inputs(pdf, ENHANCED_FEATURES)
    reference_scores, reference_importances = brute_force.fit_greedy_forest(
        x_train, y_train, x_test
    )
    assert len(y_train) > 30_000
    assert np.corrcoef(pdf.score[pdf.split == "test"], reference_scores)[0, 1] > 0.95
    importances = [row.importance for row in forest.importances(spark).collect()]
    np.testing.assert_allclose(importances, reference_importances, atol=0.025)


def test_frequent_value_leaves_remaining_bins_for_rare_values():
    low_cardinality_edges = compute_balanced_edges(
        np.concatenate([np.zeros(20_000), [1, 2, 900]])
    )
    assert low_cardinality_edges[:4].tolist() == [0.5, 1.5, 451, np.inf]
    high_cardinality_edges = compute_balanced_edges(
        np.concatenate([np.zeros(20_000), np.arange(1, 2551)])
    )
    assert high_cardinality_edges[:-1].tolist() == [
        0.5 + 10 * step for step in range(255)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(1, 600), st.lists(st.integers(1, 500), min_size=1))
def test_bins_fit_in_a_byte_and_low_cardinality_values_get_distinct_bins(
    num_distinct, repeats
):
    values = np.repeat(
        np.arange(num_distinct, dtype=float), np.resize(repeats, num_distinct)
    )
    bins = np.searchsorted(compute_balanced_edges(values), values)
    assert bins.max() < 256
    assert len(set(bins)) >= min(num_distinct, 255)


def test_constant_and_null_features_produce_single_leaf_tree(spark):
    df = make_training_df(spark, 200, "id % 4 = 0", flat="1", blank="NULL")
    tree = fit_single_model(df, decision_tree(["flat", "blank"]))
    assert [score for (score,) in df.select(tree.score()).distinct().collect()] == [0.5]
    assert dict(tree.importances(spark).collect()) == {"flat": 0, "blank": 0}


def test_forest_trained_on_two_rows_produces_scores(spark):
    df = make_training_df(spark, 2, "id", x="id")
    scores = df.select(fit_single_model(df, random_forest(["x"])).score()).collect()
    assert all(0.3 < score < 0.7 for (score,) in scores)


def test_forest_is_independent_of_partitioning_and_other_specs_and_round_trips(
    spark, monkeypatch
):
    df = make_training_df(
        spark, 9000, "hash(id) % 9 > id % 11", a="id % 11", b="hash(id, 1)", c="id"
    )
    spec = random_forest(["a", "b"], trees=5)
    standalone = fit_single_model(df.coalesce(1), spec, max_depth=3)
    monkeypatch.setattr(split_search, "_NODES_PER_HISTOGRAM", 3)
    monkeypatch.setattr(tree_training, "_MAX_BLOCK_ROWS", 3000)
    specs = {"other": decision_tree(["c", "b"]), "forest": spec}
    jointly_fitted = fit_trees(df.repartition(5, "b"), specs, max_depth=3)["forest"]
    assert standalone.nodes.equals(jointly_fitted.nodes)
    assert not standalone.nodes.equals(
        fit_single_model(df, spec, max_depth=3, seed=1).nodes
    )
    loaded = TreeEnsemble.from_table(
        standalone.to_table(spark).repartition(3), standalone.features
    )
    assert df.where(loaded.score() != standalone.score()).isEmpty()


def test_cache_eviction_between_passes_does_not_change_model(spark, monkeypatch):
    df = make_training_df(
        spark, 9000, "hash(id) % 9 > id % 11", a="id % 11", b="hash(id, 1)"
    )
    spec = random_forest(["a", "b"], trees=5)
    expected = fit_single_model(df, spec, max_depth=3)
    original_run = split_search.SplitSearch.run

    def run_then_clear_cache(self, *args):
        result = original_run(self, *args)
        spark.catalog.clearCache()
        return result

    monkeypatch.setattr(split_search.SplitSearch, "run", run_then_clear_cache)
    assert fit_single_model(df, spec, max_depth=3).nodes.equals(expected.nodes)


def test_fit_requires_both_classes(spark):
    df = make_training_df(spark, 2, "nullif(id, 0)", x="id")
    with pytest.raises(ValueError, match="both classes"):
        fit_single_model(df, decision_tree(["x"]))
