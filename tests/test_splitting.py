"""Tests that splits and folds have exact per-class sizes and depend only on row ID and seed."""

from collections import Counter
from math import sqrt

import pytest

from ledgerlift.operators import splitting
from ledgerlift.plans import samples
from tests.comparing import assert_same_rows, run_sql


def applications(spark, num_labelled: int, num_defaults: int, unlabelled: int = 0):
    target = f"CASE WHEN id < {num_defaults} THEN 1 WHEN id < {num_labelled} THEN 0 WHEN id % 2 = 0 THEN 7 END"
    return spark.range(num_labelled + unlabelled).selectExpr(
        "id AS sk_id_curr", f"{target} AS target"
    )


def get_test_split_ids(assigned_df) -> set[int]:
    return {row.sk_id_curr for row in assigned_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("class_rows", "train"),
    [
        ((94, 9), [75, 7]),
        ((2, 2), [2, 1]),
        ((15, 0), [12, 0]),
        ((0, 1), [0, 0]),
        ((0, 0), [0, 0]),
    ],
)
def test_allocate_train_counts(class_rows, train):
    assert splitting.allocate_train_counts(class_rows, 0.2) == train


def test_split_has_exact_class_sizes_and_counts_excluded_rows(spark):
    df = applications(spark, 103, 9, unlabelled=6)
    split = splitting.stratified_split(df)
    assert split.set_aside == 6
    counts = Counter((row.split, row.target) for row in split.apply(df).collect())
    assert counts == {
        ("train", 0): 75,
        ("train", 1): 7,
        ("test", 0): 19,
        ("test", 1): 2,
    }


def test_split_is_uniform_over_ids_and_deterministic_per_seed(spark):
    df = applications(spark, 50_000, 4_000)
    shuffled_df = df.repartition(3).sortWithinPartitions("target")
    test_ids = get_test_split_ids(splitting.stratified_split(df).apply(df))
    assert len(test_ids) == 10_000
    assert test_ids == get_test_split_ids(
        splitting.stratified_split(shuffled_df).apply(shuffled_df)
    )
    assert sum(i % 2 for i in test_ids) == pytest.approx(5_000, abs=200)
    assert sum(i < 25_000 for i in test_ids) == pytest.approx(5_000, abs=200)
    other_seed_ids = get_test_split_ids(
        splitting.stratified_split(df, seed=1).apply(df)
    )
    assert len(test_ids & other_seed_ids) == pytest.approx(2_000, abs=200)


def test_split_supports_composite_row_key(spark):
    df = spark.range(100).selectExpr(
        "id % 3 AS file_id", "id AS line_no", "int(id < 10) AS target"
    )
    assigned_df = splitting.stratified_split(df, ["file_id", "line_no"]).apply(df)
    assert sorted(splitting.split_summary(assigned_df).collect()) == [
        ("test", 20, 2, 10.0),
        ("train", 80, 8, 10.0),
    ]


@pytest.mark.parametrize(("rows", "defaults"), [(1003, 89), (4, 2)])
def test_fold_sizes_differ_by_at_most_one(spark, rows, defaults):
    df = applications(spark, rows, defaults, unlabelled=3)
    assigned = splitting.stratified_folds(df).apply(df).collect()
    assert len(assigned) == rows
    for labels in ([0], [1], [0, 1]):
        counts = Counter(row.fold for row in assigned if row.target in labels)
        sizes = [counts.pop(fold, 0) for fold in range(1, 6)]
        assert not counts and max(sizes) - min(sizes) <= 1


def test_stable_holdout_preserves_assignments_as_data_grows(spark):
    initial_test_ids = get_test_split_ids(
        splitting.stable_holdout(applications(spark, 5_000, 400))
    )
    expanded_df = applications(spark, 20_000, 9_000, unlabelled=99)
    expanded_test_ids = get_test_split_ids(splitting.stable_holdout(expanded_df))
    assert initial_test_ids == {i for i in expanded_test_ids if i < 5_000}
    assert len(expanded_test_ids) == pytest.approx(4_000, abs=2 * sqrt(20_000))
    assert sum(i % 2 for i in expanded_test_ids) == pytest.approx(
        2_000, abs=2 * sqrt(10_000)
    )


@pytest.mark.parametrize(
    "job", [samples.stratified_split, samples.stable_holdout_assignment]
)
def test_split_jobs_assign_each_labelled_application_once(spark, awkward_dir, job):
    assigned = job(spark, awkward_dir).toArrow()
    labelled_sql = "SELECT sk_id_curr, target FROM applications WHERE target IN (0, 1)"
    assert_same_rows(assigned.drop_columns("split"), run_sql(labelled_sql, awkward_dir))
    for _, splits in assigned.to_pandas().groupby("target").split:
        assert set(splits) == {"train", "test"}
        assert (splits == "test").sum() == pytest.approx(
            len(splits) / 5, abs=2 * sqrt(len(splits))
        )


def test_balanced_weights():
    assert splitting.balanced_weights([8, 2]) == [0.625, 2.5]
    assert splitting.balanced_weights([0, 3]) == [None, 1.0]
