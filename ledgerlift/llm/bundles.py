"""Hash-bucketed aggregation for data with roughly one entry per word in the corpus.

Shuffling one row per entry would cost several times the size of the entry itself. Instead, each
task partitions its entries into buckets by key and emits one row of arrays per bucket: a *bundle*.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlift.runtime import shuffle_partitions

# Buckets are hash-partitioned across tasks, so several per partition are needed to balance load.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 512
_MAX_BUCKET_ENTRIES = 2**21


def estimate_bucket_count(df: DataFrame, max_entries_expr: str) -> int:
    """Size the bucket count so each fits in task memory, given a SQL bound on entries per row."""
    total_entries = df.selectExpr(f"sum({max_entries_expr})").first()[0] or 0
    min_balanced_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return max(
        _MIN_BUCKETS,
        min_balanced_buckets,
        math.ceil(total_entries / _MAX_BUCKET_ENTRIES),
    )


def bundle_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per ``bucket``, collecting each column's values into a list."""
    order = np.argsort(bucket_ids, kind="stable")
    sorted_ids = bucket_ids[order].astype(np.int32)
    group_starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": sorted_ids[group_starts], **list_columns})


def reduce_buckets(
    bundles_df: DataFrame, reduce_func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Call ``reduce_func`` once per bucket, passing all its entries as one array per column."""

    def flatten_and_reduce(table: pa.Table) -> pa.Table:
        column_names = table.drop_columns("bucket").column_names
        return reduce_func(
            **{
                name: table[name].combine_chunks().flatten().to_numpy()
                for name in column_names
            }
        )

    return bundles_df.groupBy("bucket").applyInArrow(flatten_and_reduce, schema)
