"""Tests for logistic regression convergence and the evaluation jobs built on it."""

import logging

import numpy as np
import pytest

from ledgerlift.models.logistic import LogisticModel, LogisticSpec, fit_logistic
from ledgerlift.operators.splitting import stratified_folds
from ledgerlift.plans import training
from ledgerlift.schema import (
    BASELINE_FEATURES,
    ENHANCED_FEATURES,
    FEATURE_SETS,
    RECENCY_FEATURES,
)
from ledgerlift.sources.tables import create_literal_table
from tests import brute_force


def reference_scores(pdf, is_train, features):
    values = pdf[list(features)].to_numpy(float)
    return brute_force.logistic_scores(
        values[is_train], pdf.target[is_train].to_numpy(), values
    )


def reference_auc(pdf, is_train, features):
    scores = reference_scores(pdf, is_train, features)
    return brute_force.pairwise_auc(pdf.target[~is_train], scores[~is_train])


def test_coefficients_minimise_the_objective(spark, study_dir, split_frame):
    coefficients = training.logistic_coefficients(spark, study_dir).toPandas()
    assert len(coefficients) == 8 + 21
    labels = split_frame.target.to_numpy()
    for name, features in FEATURE_SETS.items():
        terms = coefficients[coefficients.feature_set == name].set_index("term")
        values = split_frame[list(features)].to_numpy(float)
        np.testing.assert_allclose(terms.center[list(features)], values.mean(axis=0))
        stddevs = [stddev or 1 for stddev in values.std(axis=0)]
        np.testing.assert_allclose(terms.scale[list(features)], stddevs)
        design = brute_force.standardized_design_matrix(values, values)
        actual = terms.coefficient[["intercept", *features]].to_numpy()
        optimum = brute_force.logistic_minimiser(design, labels)
        assert brute_force.logistic_objective(design, labels, actual) == pytest.approx(
            brute_force.logistic_objective(design, labels, optimum), rel=1e-9
        )


def test_scores_match_reference_fit_on_train_rows(spark, study_dir, split_frame):
    scored = (
        training.logistic_scores(spark, study_dir).toPandas().sort_values("sk_id_curr")
    )
    assert (scored.prediction == (scored.score > 0.5)).all()
    for name, features in FEATURE_SETS.items():
        rows = scored[scored.feature_set == name]
        assert rows.split.tolist() == split_frame.split.tolist()
        expected = reference_scores(split_frame, split_frame.split == "train", features)
        np.testing.assert_allclose(rows.score, expected, atol=1e-6)


def test_ablation_adds_one_group_at_a_time(spark, study_dir, split_frame):
    result = (
        training.feature_group_ablation(spark, study_dir)
        .toPandas()
        .set_index("variant")
    )
    assert result.feature_count.to_dict() == {
        "baseline": 7,
        "frequency": 10,
        "payment_quality": 14,
        "recency": 9,
        "propensity": 8,
        "enhanced": 20,
    }
    expected = reference_auc(
        split_frame, split_frame.split == "train", BASELINE_FEATURES + RECENCY_FEATURES
    )
    assert result.auc["recency"] == pytest.approx(expected, abs=1e-4)
    np.testing.assert_allclose(
        result.lift_pct, 100 * (result.auc / result.auc["baseline"] - 1)
    )


def test_cross_validation_holds_out_each_fold(spark, study_dir, split_table):
    pdf = stratified_folds(split_table).apply(split_table).toPandas()
    result = training.cross_validated_auc(spark, study_dir).collect()
    assert sorted(row.fold for row in result) == [1, 2, 3, 4, 5]
    for row in result:
        held_out = pdf.fold == row.fold
        assert (row.test_rows, row.test_defaults) == (
            held_out.sum(),
            pdf.target[held_out].sum(),
        )
        for name, features in FEATURE_SETS.items():
            expected = reference_auc(pdf, ~held_out, features)
            assert row[f"{name}_auc"] == pytest.approx(expected, abs=1e-4)


def test_auc_lift_significance_matches_pairwise_reference(
    spark, study_dir, split_frame
):
    is_train = split_frame.split == "train"
    labels = split_frame.target[~is_train].to_numpy()
    scores = (
        reference_scores(split_frame, is_train, f)[~is_train]
        for f in FEATURE_SETS.values()
    )
    gain, std_error = brute_force.paired_gain(labels, *scores)
    result = training.auc_lift_significance(spark, study_dir).first()
    assert (result.auc_gain, result.std_error) == pytest.approx(
        (gain, std_error), abs=1e-4
    )
    assert result.significant == (abs(gain) > 1.96 * std_error)


def test_calibration_corrects_for_class_weighting(spark, study_dir, split_frame):
    is_train = split_frame.split == "train"
    scores = reference_scores(split_frame, is_train, ENHANCED_FEATURES)[~is_train]
    base_rate = split_frame.target[is_train].mean()
    odds = scores / (1 - scores) * base_rate / (1 - base_rate)
    bands = training.score_calibration(spark, study_dir).collect()
    assert sum(band.sample_size for band in bands) == len(scores)
    for band in bands:
        in_band = np.floor(10 * scores) + 1 == band.score_band
        expected = (odds / (1 + odds))[in_band].mean(), split_frame.target[~is_train][
            in_band
        ].mean()
        actual = band.predicted_rate_pct / 100, band.default_rate_pct / 100
        assert actual == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Build separable data with an outlier, constant and all-null columns, and invalid labels."""
    rows = [(int(n >= 30), n, 1e9 if n == 3 else n % 7, 5, None) for n in range(36)]
    rows += [(None, 0, 0, 0, None), (2, 0, 0, 0, None)]
    return create_literal_table(
        spark, rows, "target int, x double, wild double, flat double, blank double"
    )


def test_fit_converges_on_edge_case_features_and_model_round_trips(spark, odd_rows):
    model = fit_logistic(
        odd_rows, {"all": LogisticSpec(["x", "wild", "flat", "blank"])}
    )["all"]
    pdf = odd_rows.where("target IN (0, 1)").toPandas()
    values = pdf[["x", "wild"]].to_numpy()
    optimum = brute_force.logistic_minimiser(
        brute_force.standardized_design_matrix(values, values), pdf.target.to_numpy()
    )
    assert model.converged
    assert (model.intercept, *model.coefficients) == pytest.approx(
        [*optimum, 0, 0], abs=1e-6
    )
    assert model.scales[2:] == (1.0, None)
    assert odd_rows.where(model.score().isNull()).isEmpty()
    assert LogisticModel.from_table(model.to_table(spark), model.features) == model


def test_fit_warns_when_not_converged_within_max_iterations(odd_rows, caplog):
    with caplog.at_level(logging.WARNING):
        models = fit_logistic(
            odd_rows, {"hasty": LogisticSpec(["x"])}, max_iterations=2
        )
    assert not models["hasty"].converged
    assert "hasty did not converge" in caplog.text


@pytest.mark.parametrize("train_rows", ["target = 0", "false"])
def test_fit_requires_both_classes(odd_rows, train_rows):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(odd_rows, {"one": LogisticSpec(["x"], train_rows)})


def test_fit_fails_fast_on_non_finite_features(odd_rows):
    non_finite_df = odd_rows.selectExpr("target", "IF(x = 5, double('inf'), x) AS x")
    with pytest.raises(ValueError, match="must be finite"):
        fit_logistic(non_finite_df, {"raw": LogisticSpec(["x"])})


def test_score_is_valid_probability_for_extreme_inputs(spark):
    model = LogisticModel(("a", "b"), (0.0, 0.0), (1e-3, 1e-3), (2.0, -1.0), 0.0, True)
    df = create_literal_table(
        spark, [(1e308, 1e308), (-1e308, -1e308), (1.0, 2.0)], "a double, b double"
    )
    assert [score for (score,) in df.select(model.score()).collect()] == [1.0, 0.0, 0.5]
