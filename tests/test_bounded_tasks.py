"""Tests that task count scales with ledger size, keeping task size bounded and results unchanged."""

import pytest

from ledgerlift import runtime
from ledgerlift.operators import joins, ledger_features
from ledgerlift.operators.ledger_merge import LOAN_MONTH_KEY, merge_ledger
from tests.comparing import assert_same_rows

BYTES_PER_TASK = 2000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", BYTES_PER_TASK)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("bounded") / "100% of a ledger"


@pytest.fixture(scope="module")
def ledger(spark, folder):
    """Synthetic ledger in month order, with duplicates, gaps and loans shared by two customers."""
    spark.range(0, 12_000, numPartitions=6).selectExpr(
        "IF(id % 7 = 0, NULL, id % 400 + 400 * (id DIV 5000)) AS sk_id_prev",
        "IF(id % 7 = 0 OR id % 13 = 0, 1, nullif(id % 100, 5)) AS sk_id_curr",
        "nullif(id DIV 240 - 49, -20) AS months_balance",
        "bigint(nullif(pmod(hash(id), 900), 3)) AS sk_dpd",
        "id % 3 AS sk_dpd_def",
    ).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


@pytest.fixture
def steps_of(capsys):
    def get_plan_steps(df) -> list[str]:
        """Return the physical plan operators that shuffle or buffer rows, in execution order."""
        df.explain()
        lines = reversed(capsys.readouterr().out.splitlines())
        operators = ("Exchange", "Aggregate", "Sort", "Join")
        return [
            line for line in lines if any(operator in line for operator in operators)
        ]

    return get_plan_steps


def test_task_count_scales_with_input_size(spark, ledger, folder, monkeypatch):
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", 1)
    total_bytes = sum(file.stat().st_size for file in folder.glob("*.parquet"))
    assert runtime.estimate_task_count(ledger) == total_bytes
    monkeypatch.setattr(runtime, "_MAX_FILES_MEASURED", 3)
    assert runtime.estimate_task_count(ledger) == pytest.approx(total_bytes, rel=0.2)
    assert runtime.estimate_task_count(spark.range(5)) == runtime.shuffle_partitions(
        spark
    )


def test_backfill_repartitions_first_and_never_groups_by_loan_and_cutoff(
    ledger, steps_of
):
    first_step, *later_steps = steps_of(ledger_features.customer_features_as_of(ledger))
    assert f", {runtime.estimate_task_count(ledger)}), REPARTITION_BY_NUM" in first_step
    keys = [step.partition("functions=")[0] for step in later_steps]
    assert not any("months_back" in key and "sk_id_prev" in key for key in keys)


def test_backfill_shuffles_by_customer_once_for_all_cutoffs(ledger, steps_of):
    steps = steps_of(ledger_features.customer_features_as_of(ledger))
    _, customer_shuffle = [step for step in steps if "Exchange" in step]
    assert "sk_id_curr" in customer_shuffle and "months_back" not in customer_shuffle


def test_backfill_handles_null_keys_duplicates_and_cutoff_boundaries(spark, ledger):
    records = [
        *[(1, 10, -13, 4, None)] * 2,
        (1, 10, -12, None, None),
        (1, 10, None, 99, 99),
        (1, 20, -7, None, None),
        (None, 10, -25, 0, None),
        (2, None, -40, 99, 99),
        (3, 30, -6, 99, 99),
    ]
    edge_case_df = spark.createDataFrame(records, ledger.schema)
    backfill_df = ledger_features.customer_features_as_of(
        edge_case_df, [24, 6, 12, 36, 6]
    )
    feature_cols = (
        "pos_loan_count",
        "pos_total_months",
        "sk_dpd_sum",
        "pos_months_since_last",
    )
    assert sorted(
        backfill_df.select("months_back", "sk_id_curr", *feature_cols).collect()
    ) == [
        (6, 10, 1, 4, 8, 6),
        (6, 20, 1, 1, 0, 1),
        (12, 10, 1, 3, 8, 1),
        (24, 10, 0, 1, 0, 1),
    ]
    assert ledger_features.customer_features_as_of(edge_case_df.limit(0)).isEmpty()


def test_backfill_does_not_double_count_loans_spanning_cutoffs(ledger):
    backfill_df = ledger_features.customer_features_as_of(ledger)
    for months_back in (6, 24):
        shifted_df = ledger.withColumn(
            "months_balance", ledger.months_balance + months_back
        )
        assert_same_rows(
            backfill_df.filter(f"months_back = {months_back}").drop("months_back"),
            ledger_features.customer_features(shifted_df.filter("months_balance < 0")),
        )


def test_customer_features_repartitions_before_aggregating_loans(ledger, steps_of):
    first_step, *_ = steps_of(ledger_features.customer_features(ledger))
    assert f", {runtime.estimate_task_count(ledger)}), REPARTITION_BY_NUM" in first_step


def test_two_loan_views_share_one_shuffle_with_twice_the_partitions(ledger, steps_of):
    flagged_df = ledger.selectExpr(
        "*", "sk_dpd > 800 AS overdue", "months_balance < -9 AS early"
    )
    loans_df = ledger_features.loan_totals(
        flagged_df, {"overdue_": "overdue", "early_": "early"}
    )
    (shuffle,) = [step for step in steps_of(loans_df) if "Exchange" in step]
    assert (
        f", {2 * runtime.estimate_task_count(ledger)}), REPARTITION_BY_NUM" in shuffle
    )
    assert_same_rows(
        ledger_features.features_from_loans(
            ledger_features.select_loan_view(loans_df, "overdue_")
        ),
        ledger_features.customer_features(flagged_df.filter("overdue")),
    )


def test_customer_records_with_null_loan_id_are_spread_across_partitions(ledger):
    loans_df = ledger_features.loan_totals(ledger).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partial_totals = [row for row in loans_df.collect() if row.sk_id_prev is None]
    assert (
        sum(row.records for row in partial_totals)
        == ledger.filter("sk_id_prev IS NULL").count()
    )
    assert len({row.task for row in partial_totals}) > 1


@pytest.mark.parametrize("hot_keys", [[], [(3, -49), (None, -49)]])
def test_large_update_feed_is_merged_without_sorting_ledger(
    spark, ledger, steps_of, monkeypatch, hot_keys
):
    hot_hashes_df = spark.createDataFrame(
        hot_keys, "loan bigint, month bigint"
    ).selectExpr("xxhash64(*)")
    monkeypatch.setattr(
        joins, "_hot_hashes", lambda *_: [key for (key,) in hot_hashes_df.collect()]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    updates_df = spark.range(2000).selectExpr(
        "id % 500 AS sk_id_prev", "id DIV 500 - 49 AS months_balance", "id AS update_id"
    )
    merged_df = merge_ledger(ledger, updates_df)
    plan = "".join(steps_of(merged_df))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert (
        plan.count("hashpartitioning")
        == plan.count(f", {runtime.estimate_task_count(ledger)}), ")
        == 2
    )
    unchanged_df = ledger.join(updates_df, list(LOAN_MONTH_KEY), "left_anti")
    assert_same_rows(
        merged_df, unchanged_df.unionByName(updates_df, allowMissingColumns=True)
    )
