"""Tests for ledger features, the propensity score, cleaning and scaling."""

from math import inf, nan

import numpy as np
import pytest

from ledgerlift.operators.cleaning import Cleaner
from ledgerlift.operators.ledger_features import (
    customer_features,
    customer_features_as_of,
)
from ledgerlift.operators.preparation import Preparation, build_modelling_table
from ledgerlift.operators.scaling import MinMaxScaler, Moments, Standardizer
from ledgerlift.plans import features, profiles, samples
from ledgerlift.plans.features_sql import MODELLING_TABLE
from ledgerlift.schema import (
    BASELINE_FEATURES,
    ENHANCED_FEATURES,
    LEDGER_COLUMNS,
    LEDGER_FEATURES,
    NOT_EMPLOYED_SENTINEL,
    to_ddl,
)
from ledgerlift.sources.tables import read_table, create_literal_table
from tests.comparing import run_sql

LEDGER_ROWS = [
    (10, 1, -1, 0, 0),
    (10, 1, -2, 6, 2),
    (11, 1, -2, 0, 0),
    (11, 1, -3, None, None),
    (20, 2, -12, 10, 4),
    (20, 2, -13, 30, 0),
    (30, 3, None, None, None),
    (90, 9, -5, 99, 99),
    (91, None, -4, 1, 1),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return create_literal_table(spark, LEDGER_ROWS, to_ddl(LEDGER_COLUMNS))


def make_applications_df(spark, values):
    """Build one application per value, copied into ``value`` and every baseline feature."""
    df = create_literal_table(
        spark, enumerate(values, 1), "sk_id_curr bigint, value double"
    )
    return df.selectExpr("*", *(f"value AS {name}" for name in BASELINE_FEATURES))


def test_features_history_flag_and_propensity_score_on_small_ledger(spark, ledger):
    modelling_df, preparation = build_modelling_table(
        make_applications_df(spark, [0.0] * 4), customer_features(ledger)
    )
    columns = (*LEDGER_FEATURES, "has_pos_history", "propensity_score")
    np.testing.assert_allclose(
        modelling_df.orderBy("sk_id_curr").select(*columns).collect(),
        [
            (2, 4, 5.982054, 2, 6, 6, 0.666667, 2, 2, 75, 1, 3, 1, 0.514530),
            (1, 2, 5.964215, 20, 30, 40, 2, 4, 4, 0, 12, 13, 1, 0.451193),
            (1, 0, 1000, 0, 0, 0, 0, 0, 0, 100, 0, 0, 1, 0.55),
            (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.2),
        ],
        atol=1e-6,
    )
    assert Preparation.from_table(preparation.to_table(spark)) == preparation


def test_backfilled_features_use_only_strictly_earlier_months(ledger):
    (row,) = customer_features_as_of(ledger, [12]).collect()
    assert (row.sk_id_curr, row.sk_dpd_sum, row.pos_months_since_last) == (2, 30, 1)


@pytest.mark.parametrize(
    ("column", "raw", "cleaned"),
    [
        (
            "amt_annuity",
            [1, 2, 3, 10, None, inf, -inf, nan],
            [1, 2, 3, 10, 2.5, 2.5, 2.5, 2.5],
        ),
        (
            "days_employed",
            [-100, -300, -1000, NOT_EMPLOYED_SENTINEL, NOT_EMPLOYED_SENTINEL, None],
            [-100, -300, -1000, -200, -200, -100],
        ),
        (
            "days_employed",
            [-5, NOT_EMPLOYED_SENTINEL, NOT_EMPLOYED_SENTINEL, None],
            [-5, -5, -5, -5],
        ),
        ("days_employed", [NOT_EMPLOYED_SENTINEL, None], [None, None]),
        (
            "days_employed",
            [-9, -1, NOT_EMPLOYED_SENTINEL, None, None, None],
            [-9, -1, -1, -1, -1, -1],
        ),
        ("days_employed", [-1, NOT_EMPLOYED_SENTINEL, None], [-1, 91310, 182621]),
        ("amt_credit", [nan, None], [None, None]),
        ("value", [1, inf, -inf, nan], [1, None, None, None]),
    ],
)
def test_cleaning(spark, column, raw, cleaned):
    applications_df = make_applications_df(spark, raw)
    result = Cleaner.fit(applications_df).apply(applications_df).orderBy("sk_id_curr")
    assert [row[column] for row in result.collect()] == cleaned


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_median_imputation_is_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw = read_table(spark, data_dir, "applications").toArrow().sort_by("sk_id_curr")
    cleaned = (
        features.approx_median_imputation(spark, data_dir)
        .toArrow()
        .sort_by("sk_id_curr")
    )

    def assert_filled_with_median(imputed_values, values):
        (fill_value,) = set(imputed_values)
        assert (
            min((values <= fill_value).mean(), (values >= fill_value).mean()) >= 0.499
        )

    for name in BASELINE_FEATURES:
        before = raw[name].to_numpy()
        after = cleaned[name].to_numpy()
        is_missing = ~np.isfinite(before)
        is_sentinel = (before == NOT_EMPLOYED_SENTINEL) & (name == "days_employed")
        assert (before == after)[~is_missing & ~is_sentinel].all()
        assert_filled_with_median(after[is_missing], before[~is_missing])
        if is_sentinel.any():
            assert_filled_with_median(after[is_sentinel], after[~is_sentinel])


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = run_sql(MODELLING_TABLE, data_dir)
    quantiles = profiles.approx_feature_quantiles(spark, data_dir).collect()
    assert len({(row.feature, row.percentile) for row in quantiles}) == 140
    for feature, percentile, estimate in quantiles:
        values = table[feature].to_numpy()
        assert 100 * (values < estimate).mean() <= percentile + 0.1
        assert 100 * (values <= estimate).mean() >= percentile - 0.1


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    quantiles = profiles.approx_feature_quantiles(spark, empty_dir).collect()
    assert [row.value for row in quantiles] == [None] * 140


def test_moments_of_regular_constant_all_null_and_extreme_columns(spark):
    rows = [(x, 0.1, None, x * 1e300) for x in (1.0, 2.0, 3.0, 10.0)]
    df = create_literal_table(
        spark, rows, "x double, flat double, blank double, huge double"
    ).repartition(3)
    moments = Standardizer.fit(df, df.columns).moments
    assert moments["x"] == pytest.approx((4, 4, 3.535534))
    assert moments["huge"] == pytest.approx((4, 4e300, 3.535534e300))
    assert moments["flat"] == (4, 0.1, 0) and moments["flat"].scale == 1
    assert moments["blank"] == Moments()


def test_min_max_scaling_does_not_clip_and_only_shifts_constant_columns(spark):
    scaler = MinMaxScaler({"a": (2.0, 6.0), "b": (3.0, 3.0), "c": (None, None)})
    df = create_literal_table(spark, [(10, 10, 10)], "a bigint, b bigint, c bigint")
    assert df.selectExpr(*map(scaler.scaled, "abc")).first() == (2, 7, None)


def test_z_scores_use_only_train_statistics(spark, study_dir, split_frame):
    result = (
        samples.standardized_features(spark, study_dir)
        .toPandas()
        .sort_values("sk_id_curr")
    )
    values = split_frame[list(ENHANCED_FEATURES)]
    train_values = values[split_frame.split == "train"]
    expected = (values - train_values.mean()) / train_values.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(result[list(ENHANCED_FEATURES)], expected, atol=1e-9)


def test_train_fitted_table_matches_table_built_from_train_rows_only(
    spark, awkward_dir
):
    train_fitted_df = samples.train_fitted_modelling_table(spark, awkward_dir)
    split_df = samples.stratified_split(spark, awkward_dir)
    assert sorted(train_fitted_df.select(*split_df.columns).collect()) == sorted(
        split_df.collect()
    )
    train_df = read_table(spark, awkward_dir, "applications").join(
        split_df.where("split = 'train'").drop("target"), "sk_id_curr"
    )
    ledger_df = read_table(spark, awkward_dir, "pos_ledger")
    train_only_df, _ = build_modelling_table(train_df, customer_features(ledger_df))
    expected = train_only_df.select(*train_fitted_df.columns).collect()
    assert sorted(train_fitted_df.where("split = 'train'").collect()) == sorted(
        expected
    )
