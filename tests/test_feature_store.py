"""Tests that incremental feature store refreshes reuse stored state and match a full recompute."""

import shutil

import pytest

from ledgerlift.operators import feature_store, joins
from ledgerlift.operators.ledger_features import features_from_loans, select_loan_view
from ledgerlift.plans import features_sql, updates, updates_sql
from ledgerlift.sources.publishing import list_complete_runs, publish, read_published
from ledgerlift.sources.tables import read_tables
from tests.awkward_data import write_tables
from tests.comparing import assert_same_rows, run_sql


def test_incremental_refresh_aggregates_only_updated_loans(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ledger_df, updates_df = read_tables(
        spark, awkward_dir, "pos_ledger", "ledger_updates"
    )
    first_batch = updates_df.filter("update_id % 20 > 0")
    second_batch = updates_df.filter("update_id % 20 = 0")
    feature_store.FeatureStore(str(tmp_path), ledger_df, "v1").refresh(first_batch)

    store = feature_store.FeatureStore(str(tmp_path), ledger_df, "v1")
    aggregated_loans = set()
    original_loan_totals = feature_store.loan_totals

    def spy_loan_totals(records):
        aggregated_loans.update(records.select("sk_id_prev").collect())
        return original_loan_totals(records)

    monkeypatch.setattr(feature_store, "loan_totals", spy_loan_totals)
    expected = run_sql(updates_sql.REFRESHED_CUSTOMER_FEATURES, awkward_dir)
    assert_same_rows(store.refresh(second_batch), expected)
    assert aggregated_loans and aggregated_loans <= set(
        second_batch.select("sk_id_prev").collect()
    )
    assert len(list_complete_runs(spark, f"{tmp_path}/before-*/loan_totals")) == 1

    aggregated_loans.clear()
    assert_same_rows(store.refresh(updates_df), expected)
    assert not aggregated_loans and len(list_complete_runs(spark, str(tmp_path))) == 2


def test_overwritten_ledger_triggers_full_recompute(spark, tmp_path):
    for customer_ids in ([1], [2, 3]):
        data_dir = write_tables(
            tmp_path, pos_ledger=[{"sk_id_curr": c} for c in customer_ids]
        )
        refreshed_df = updates.customer_features_refresh(
            spark, data_dir, f"{tmp_path}/output"
        )
        assert sorted(row.sk_id_curr for row in refreshed_df.collect()) == customer_ids


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write a ledger with null keys and duplicates, plus updates that reassign, orphan and restore rows."""
    columns = ("sk_id_prev", "sk_id_curr", "months_balance", "sk_dpd")
    ledger_rows = [
        *[(1, 10, -1, 5), (1, 10, -2, 9), (None, 10, -1, 3)] * 2,
        (1, 10, None, 7),
        (1, 11, -1, 8),
        (2, None, -1, 4),
        (3, 30, -1, None),
        (4, 40, -1, 6),
        (None, None, None, None),
    ]
    update_rows = [
        (4, 40, -1, 60),
        (1, 10, -1, None),
        (2, 20, -1, 4),
        (3, None, -1, 2),
        (None, 10, -1, 99),
        (1, 10, None, 99),
        (4, 40, -1, 6),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        pos_ledger=[dict(zip(columns, row)) for row in ledger_rows],
        ledger_updates=[
            dict(zip(columns, row), update_id=i) for i, row in enumerate(update_rows)
        ]
        * 2,
    )


def test_initial_refresh_scans_ledger_once(spark, awkward_dir, tmp_path):
    ledger_df, updates_df = read_tables(
        spark, awkward_dir, "pos_ledger", "ledger_updates"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = ledger_df.mapInArrow(count_rows, ledger_df.schema)
    feature_store.FeatureStore(str(tmp_path), instrumented_df, "v1").refresh(updates_df)
    assert rows_read.value == ledger_df.count()


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_ROWS, 0])
def test_edge_case_rows_are_stored_correctly_before_and_after_updates(
    spark, odd_dir, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    ledger_df, updates_df = read_tables(spark, odd_dir, "pos_ledger", "ledger_updates")
    refreshed_df = feature_store.FeatureStore(str(tmp_path), ledger_df, "v1").refresh(
        updates_df
    )
    assert_same_rows(
        refreshed_df, run_sql(updates_sql.REFRESHED_CUSTOMER_FEATURES, odd_dir)
    )
    loans_df = read_published(spark, str(tmp_path), "loan_totals")
    assert_same_rows(features_from_loans(loans_df), refreshed_df.drop("is_new"))

    initial_features_df, initial_loans_df = (
        read_published(spark, f"{tmp_path}/before-v1/{name}", name)
        for name in ("features", "loan_totals")
    )
    assert_same_rows(
        initial_features_df, run_sql(features_sql.CUSTOMER_FEATURES, odd_dir)
    )
    assert_same_rows(
        features_from_loans(select_loan_view(initial_loans_df)), initial_features_df
    )


@pytest.mark.parametrize("stop_at", ["features", "customer_features"])
def test_refresh_recovers_from_interrupted_publish(
    spark, odd_dir, tmp_path, monkeypatch, stop_at
):
    def failing_publish(tables, path):
        if stop_at in tables:
            raise InterruptedError
        return publish(tables, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_store, "publish", failing_publish)
        updates.customer_features_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        updates.customer_features_refresh(spark, odd_dir, str(tmp_path)),
        run_sql(updates_sql.REFRESHED_CUSTOMER_FEATURES, odd_dir),
    )


def test_loan_is_restored_after_initial_snapshot_expires(spark, odd_dir, tmp_path):
    ledger_df, updates_df = read_tables(spark, odd_dir, "pos_ledger", "ledger_updates")
    feature_store.FeatureStore(f"{tmp_path}/all", ledger_df, "v1").refresh(
        updates_df.filter("update_id < 2")
    )
    shutil.copytree(
        tmp_path / "all", tmp_path / "left", ignore=shutil.ignore_patterns("before-*")
    )
    store = feature_store.FeatureStore(f"{tmp_path}/left", ledger_df, "v1")
    assert_same_rows(
        store.refresh(updates_df.filter("update_id >= 2")),
        run_sql(updates_sql.REFRESHED_CUSTOMER_FEATURES, odd_dir),
    )
