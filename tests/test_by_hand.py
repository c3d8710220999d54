"""Tests with hand-computed results, independent of the jobs' SQL and any reference implementation."""

from datetime import datetime
from math import inf, log, sqrt

import pytest

from ledgerlift.operators.correlation import correlation_matrix, label_correlations
from ledgerlift.operators.default_rates import information_value
from ledgerlift.operators.drift import population_stability
from ledgerlift.plans import evaluation, features, profiles, risk, updates
from ledgerlift.schema import BASELINE_FEATURES
from ledgerlift.sources.tables import create_literal_table
from tests.awkward_data import write_tables


def ledger(*records):
    columns = ("sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd")
    return [dict(zip(columns, record)) for record in records]


def test_information_value(spark):
    # With additive smoothing of 0.5 per cell, defaults split 0.3 : 0.7 and repaid loans 0.75 : 0.25.
    rows = [(0, 1)] + [(0, 0)] * 4 + [(1, 1)] * 3 + [(1, 0)]
    (actual,) = information_value(
        create_literal_table(spark, rows, "x int, target int"), ["x"]
    ).collect()
    assert actual == ("x", 2, pytest.approx(0.45 * log(7)))


def test_population_stability_index(spark):
    # With the same smoothing, baseline rows split 0.5 : 0.5 and current rows 0.9 : 0.1.
    baseline_df, current_df = (
        create_literal_table(spark, zip(x), "x int")
        for x in ([1, 1, 5, 5], [0, 1, 1, 1])
    )
    (actual,) = population_stability(baseline_df, current_df, ["x"]).collect()
    assert actual == ("x", 2, pytest.approx(0.4 * log(9)))


def test_roll_rates(spark, tmp_path):
    worsening_loan = [(1, 1, -4, 0), (1, 1, -3, None), (1, 1, -2, 30), (1, 1, -1, 31)]
    loan_with_duplicate_and_gap = [
        (2, 1, -9, 0),
        (2, 1, -9, 91),
        (2, 1, -8, 0),
        (2, 1, -6, 0),
    ]
    data_dir = write_tables(
        tmp_path, pos_ledger=ledger(*worsening_loan, *loan_with_duplicate_and_gap)
    )
    assert sorted(risk.delinquency_roll_rates(spark, data_dir).collect()) == [
        ("1-30", "31-60", 1, 100),
        ("31-60", "no_record", 1, 100),
        ("91+", "current", 1, 100),
        ("current", "1-30", 1, 25),
        ("current", "current", 1, 25),
        ("current", "no_record", 2, 50),
    ]


def test_vintage_curves(spark, tmp_path):
    delinquent_at_six_months = [(1, 1, -12, 0), (1, 1, -6, 31)]
    never_over_30_dpd = [(2, 1, -7, 30)]
    unseasoned = [(3, 1, -3, 99)]
    older_delinquent = [(4, 1, -13, 45)]
    records = ledger(
        *delinquent_at_six_months, *never_over_30_dpd, *unseasoned, *older_delinquent
    )
    curves_df = risk.vintage_delinquency_curves(
        spark, write_tables(tmp_path, pos_ledger=records)
    )
    assert sorted(curves_df.collect()) == [
        (-2, 3, 1, 1, 100),
        (-2, 6, 1, 1, 100),
        (-2, 12, 1, 1, 100),
        (-1, 3, 2, 0, 0),
        (-1, 6, 2, 1, 50),
    ]


def test_validation_report(spark, tmp_path):
    valid_features = dict.fromkeys(BASELINE_FEATURES, 1.0)
    applications = [
        {"sk_id_curr": 1, "target": 0, **valid_features},
        {"sk_id_curr": 2, "target": 2, **valid_features, "days_employed": 365243.0},
        {"sk_id_curr": 3, **valid_features, "amt_credit": inf},
    ]
    records = ledger(
        (1, 1, -1), (1, 1, -1), (1, 9, -2), (2, None, 1), (None, 1, 0), (None, 9, 0)
    )
    data_dir = write_tables(tmp_path, applications=applications, pos_ledger=records)
    report = profiles.input_validation_report(spark, data_dir).collect()
    assert {row.rule_name: (row.failing_rows, row.checked_rows) for row in report} == {
        "bad_label": (2, 3),
        "unusable_feature": (1, 3),
        "employment_marker": (1, 3),
        "null_loan": (2, 6),
        "null_customer": (1, 6),
        "future_month": (1, 6),
        "repeated_loan_month": (1, 6),
        "shared_loan": (3, 6),
        "no_application": (2, 6),
    }


def test_loan_summary(spark, tmp_path):
    loan_records = [(1, 7, -70, 0), (1, 7, -2, 9), (1, 7, -2, 3), (1, 7, None, None)]
    data_dir = write_tables(
        tmp_path, pos_ledger=ledger(*loan_records, (1, 8, -1, None), (None, 7, -1, 5))
    )
    assert sorted(features.loan_repayment_summary(spark, data_dir).collect()) == [
        (7, 1, 4, 2, -70, -2, 4.0, 9, 12, 50.0),
        (8, 1, 1, 1, -1, -1, 0.0, 0, 0, 100.0),
    ]


def test_challenger_lift(spark, tmp_path):
    # Of the four positive-negative pairs with both scores, a ranks two correctly,
    # and b ranks three correctly and ties one.
    scores = [
        (1, 0.9, 0.8),
        (1, 0.1, 0.5),
        (0, 0.4, 0.5),
        (0, 0.6, 0.2),
        (0, 0.0, None),
    ]
    applications = [
        {"sk_id_curr": n, "target": target, "bureau_score_a": a, "bureau_score_b": b}
        for n, (target, a, b) in enumerate(scores)
    ]
    lift_df = evaluation.challenger_auc_lift(
        spark, write_tables(tmp_path, applications=applications)
    )
    (row,) = lift_df.filter("sample_size > 0").collect()
    assert (row.challenger, row.has_pos_history, row.sample_size) == (
        "bureau_score_b",
        0,
        4,
    )
    assert (row.incumbent_auc, row.challenger_auc, row.lift_pct) == (0.5, 0.875, 75)


def test_correlation_matrix(spark):
    values = [(1, 1, 6, 5), (2, 3, 4, 5), (3, 2, 2, 5)]
    df = create_literal_table(spark, values, "a int, b int, c int, d int")
    actual = {a + b: r for a, b, r in correlation_matrix(df, df.columns).collect()}
    expected = {"ab": 0.5, "ac": -1, "bc": -0.5, "ad": None, "bd": None, "cd": None}
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("outlier", [1e20, 1e200, 1.7e308])
def test_extreme_outlier_correlates_like_indicator_variable(spark, outlier):
    rows = zip([outlier, 1.0, 2.0, 3.0, 4.0, 5.0], [1, 1, 0, 0, 0, 0])
    (actual,) = label_correlations(
        create_literal_table(spark, rows, "x double, target int"), ["x"]
    ).collect()
    assert actual.correlation == pytest.approx(sqrt(0.4))


def test_point_in_time_features_as_of_each_submission(spark, tmp_path):
    def to_datetime(day):
        return datetime(2025, 3, day) if day else None

    def make_update(update_id, record, posted, received):
        timestamps = {
            "posted_at": to_datetime(posted),
            "received_at": to_datetime(received),
        }
        return {"update_id": update_id, **ledger(record)[0], **timestamps}

    data_dir = write_tables(
        tmp_path,
        pos_ledger=ledger((1, 7, -2, 90), (2, 7, -1, 10)),
        ledger_updates=[
            make_update(1, (1, 7, -2, 20), posted=2, received=3),
            make_update(2, (1, 7, -2, 500), posted=1, received=5),
            make_update(3, (1, 8, -2, 20), posted=6, received=7),
            make_update(4, (2, None, -1, 0), posted=None, received=9),
        ],
        new_applications=[
            {"request_id": n, "sk_id_curr": 7, "submitted_at": to_datetime(n)}
            for n in (0, 2, 3, 6, 8, 9)
        ],
    )
    features_df = updates.point_in_time_request_features(spark, data_dir).sort(
        "request_id"
    )
    assert features_df.select(
        "pos_loan_count", "sk_dpd_max", "has_pos_history"
    ).collect() == [
        (2, 90, 1),
        (2, 90, 1),
        (2, 20, 1),
        (2, 20, 1),
        (1, 10, 1),
        (0, 0, 0),
    ]
