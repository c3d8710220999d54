"""Tests for the Feistel permutation and the shard assignment based on it."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlift.llm.sharding import assign_shards, permuted, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, uses_python_workers


def permutation(spark, count, seed=42):
    return [
        row[0]
        for row in spark.range(count).selectExpr(permuted("id", count, seed)).collect()
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 16, 17, 1000, 10_001])
def test_permutation_is_bijective_for_any_count(spark, count):
    assert sorted(permutation(spark, count)) == list(range(count))


def test_permutation_is_pseudorandom_and_depends_on_seed(spark):
    first, second = (np.array(permutation(spark, 10_001, seed)) for seed in (1, 2))
    for a, b in [(first, np.arange(10_001)), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.04


def test_permutation_supports_random_access_in_large_range(spark):
    count = 10**14 + 7
    positions = (
        spark.range(count - 500, count).selectExpr(permuted("id", count)).collect()
    )
    assert len({position for (position,) in positions if 0 <= position < count}) == 500


def test_shard_assignment_depends_on_id_rank_not_partitioning(spark):
    ids_df = spark.range(1003).selectExpr("id * id - 5000 AS doc_id").repartition(7)
    actual = assign_shards(ids_df, 8).sort("doc_id").select("slot", "shard").collect()
    assert list(map(tuple, actual)) == [
        divmod(position, 8) for position in permutation(spark, 1003)
    ]


def test_edge_case_rows_get_unique_positions_and_keep_their_columns(odd_documents):
    sharded_df = assign_shards(odd_documents, 3)
    positions = sorted(row.slot * 3 + row.shard for row in sharded_df.collect())
    assert positions == list(range(len(EDGE_CASE_ROWS)))
    before, after = (
        Counter(df.drop("shard", "slot").collect())
        for df in (odd_documents, sharded_df)
    )
    assert before == after and not uses_python_workers(sharded_df)


def test_empty_table(no_documents):
    assert assign_shards(no_documents, 8).isEmpty()


def test_shard_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(50))
