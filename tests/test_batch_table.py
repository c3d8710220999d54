"""Tests that append-only streaming tables hold each batch exactly once, regardless of compaction."""

from pathlib import Path

import pytest

from ledgerlift.streaming.batch_table import BatchTable

SCHEMA = "batch bigint, status string"


def write(spark, table, batch_id, status="loaded"):
    table.write(
        spark.sql(f"SELECT {batch_id}L AS batch, '{status}' AS status"), batch_id
    )


def get_input_partitions(df):
    return {Path(file.partition("/run-0000")[0]).name for file in df.inputFiles()}


@pytest.mark.parametrize("partition_by", [None, "status"])
def test_small_batches_are_compacted_in_tiers(spark, tmp_path, partition_by):
    table = BatchTable(
        spark, str(tmp_path), SCHEMA, snapshot_every=2, partition_by=partition_by
    )
    assert table.read().collect() == []
    expected = [
        (batch_id, "loaded" if batch_id % 3 else "rejected") for batch_id in range(7)
    ]
    for batch_id, status in expected:
        write(spark, table, batch_id, status)
    assert sorted(table.read().collect()) == expected
    assert get_input_partitions(table.read()) == {"snapshot-3", "snapshot-5", "batch-6"}
    assert sorted(table.read().filter("status = 'rejected'").collect()) == expected[::3]


def test_replayed_batch_overwrites_its_rows_in_snapshot(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, snapshot_every=2)
    for batch_id, status in [(0, "loaded"), (1, "first try"), (1, "replayed")]:
        write(spark, table, batch_id, status)
    assert sorted(table.read().collect()) == [(0, "loaded"), (1, "replayed")]
    assert get_input_partitions(table.read()) == {"snapshot-1"}


def test_compaction_skips_large_batches_and_merges_later_small_ones(spark, tmp_path):
    large_batch_table = BatchTable(
        spark, str(tmp_path), SCHEMA, snapshot_every=3, small_bytes=0
    )
    small_batch_table = BatchTable(spark, str(tmp_path), SCHEMA, snapshot_every=3)
    for batch_id in range(6):
        write(spark, large_batch_table if batch_id < 3 else small_batch_table, batch_id)
    # Simulate the directory left behind by an interrupted compaction.
    (tmp_path / "snapshot-2" / "run-000001-unfinished").mkdir(parents=True)
    assert sorted(row.batch for row in small_batch_table.read().collect()) == list(
        range(6)
    )
    assert get_input_partitions(small_batch_table.read()) == {
        "batch-0",
        "batch-1",
        "batch-2",
        "snapshot-5",
    }
