"""Tests for metrics against worked examples, brute-force pairwise AUC and bootstrap resampling."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerlift.operators import metrics, roc
from ledgerlift.operators.default_rates import default_rate_by_loan_count
from ledgerlift.operators.reports import default_curve_report
from ledgerlift.plans import evaluation, evaluation_sql, profiles
from ledgerlift.sources.tables import read_table, create_literal_table
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql

EXAMPLE_ROWS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.6),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (0, 0.3),
    (1, 0.1),
]


def make_scores_df(spark, rows):
    return create_literal_table(spark, rows, "target int, score double")


def test_metrics_match_worked_example(spark):
    result = metrics.evaluate_scores(make_scores_df(spark, EXAMPLE_ROWS)).select(
        *metrics.CONFUSION_CELLS, *metrics.RATE_METRICS, "auc"
    )
    assert result.first() == pytest.approx(
        (3, 1, 2, 2, 5 / 8, 2 / 3, 1 / 2, 4 / 7, 9.5 / 16)
    )


def test_metrics_with_single_class_and_no_predicted_defaults(spark):
    row = metrics.evaluate_scores(make_scores_df(spark, [(0, 0.1), (0, 0.5)])).first()
    assert (row.accuracy, row.precision, row.recall, row.f1, row.auc) == (
        1,
        0,
        0,
        0,
        None,
    )


def test_auc_and_roc_curve_match_pairwise_auc_for_skewed_groups(spark):
    rng = np.random.default_rng(3)
    groups = rng.choice(["huge", "huge", "huge", "small", None], 1500)
    labels = rng.integers(2, size=1500)
    scores = rng.choice([-0.0, 0.0, 1e-300, -1e300, 1.0], 1500) * rng.integers(
        1, 99 + 30 * labels
    )
    df = spark.createDataFrame(
        pa.table({"team": groups, "target": labels, "score": scores})
    )
    aucs = {row.team: row.auc for row in metrics.roc_auc(df, ["team"]).collect()}
    points = roc.roc_curve(df, ["team"]).orderBy("point_no").collect()
    for team in ("huge", "small", None):
        expected = brute_force.pairwise_auc(
            labels[groups == team], scores[groups == team]
        )
        curve = [(0, 0)] + [
            (p.recall, p.false_positive_rate) for p in points if p.team == team
        ]
        assert aucs[team] == pytest.approx(expected)
        assert np.trapezoid(*zip(*curve)) == pytest.approx(expected)


def test_auc_treats_positive_and_negative_zero_as_tied(spark):
    df = make_scores_df(spark, [(1, 0.0), (0, -0.0)])
    assert (
        metrics.roc_auc(df).first().auc
        == roc.approximate_auc(df, ["score"]).first().auc
        == 0.5
    )


def test_standard_error_matches_bootstrap_resampling(spark, awkward_dir):
    result = evaluation.auc_bootstrap_error(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.select(range(4)), run_sql(evaluation_sql.ROC_AUC, awkward_dir)
    )
    scored = run_sql(evaluation_sql.SCORED_ROWS, awkward_dir).to_pandas()
    rng = np.random.default_rng(5)
    for row in result.to_pylist():
        group = scored[scored.score_name == row["score_name"]]
        outcomes = brute_force.pair_outcomes(
            group.target.to_numpy(), group.score.to_numpy()
        )
        default_weights, repaid_weights = (
            rng.multinomial(n, [1 / n] * n, 20_000) / n for n in outcomes.shape
        )
        bootstrap_aucs = ((default_weights @ outcomes) * repaid_weights).sum(axis=1)
        assert row["std_error"] == pytest.approx(bootstrap_aucs.std(), rel=0.02)
        assert row["ci_high"] - row["ci_low"] == pytest.approx(
            2 * 1.96 * row["std_error"]
        )


def test_confidence_interval_for_perfect_score_and_single_class(spark):
    rows = [
        ("perfect", 1, 0.9),
        ("perfect", 0, 0.1),
        ("ones", 1, 0.2),
        ("zeros", 0, 0.2),
    ]
    df = create_literal_table(spark, rows, "name string, target int, score double")
    assert sorted(roc.auc_with_error(df, ["name"]).collect()) == [
        ("ones", 1, 0, None, None, None, None),
        ("perfect", 1, 1, 1, 0, 1, 1),
        ("zeros", 0, 1, None, None, None, None),
    ]


def test_paired_gain_with_heavy_ties(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(2, size=400)
    old, new = (
        rng.integers(5 + strength * labels).astype(float) for strength in (1, 9)
    )
    df = spark.createDataFrame(pa.table({"target": labels, "old": old, "new": new}))
    row = roc.paired_auc_gain(df, "old", "new").first()
    assert (row.auc_gain, row.std_error) == pytest.approx(
        brute_force.paired_gain(labels, old, new)
    )
    assert row.old_auc == pytest.approx(brute_force.pairwise_auc(labels, old))
    assert row.significant


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_approximate_auc_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(evaluation_sql.ROC_AUC, data_dir).sort_by("score_name").to_pylist()
    estimates = (
        evaluation.approx_roc_auc(spark, data_dir).orderBy("score_name").collect()
    )
    assert [row.asDict() for row in estimates] == [
        pytest.approx(row, abs=0.002) for row in exact
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_approximate_coverage_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_df = read_table(spark, data_dir, "pos_ledger").selectExpr(
        "count(*)", "count(DISTINCT sk_id_curr)", "count(DISTINCT sk_id_prev)"
    )
    application_count, *estimates, coverage = profiles.approx_ledger_coverage(
        spark, data_dir
    ).first()
    assert estimates == pytest.approx(list(exact_df.first()), rel=0.02)
    assert coverage == pytest.approx(
        100 * estimates[1] / application_count if application_count else None
    )


def test_default_curve_keeps_lowest_loan_counts_meeting_min_sample_size(spark):
    df = spark.range(1300).selectExpr(
        "id DIV 100 AS pos_loan_count", "IF(id = 150, NULL, int(id % 4 = 0)) AS target"
    )
    curve = default_rate_by_loan_count(df).collect()
    assert curve == [(count, 25, 100) for count in (0, *range(2, 11))]
    assert default_curve_report(df).collect() == curve[:8]
