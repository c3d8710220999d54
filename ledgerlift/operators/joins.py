"""Lookup joins that handle data skew caused by hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from ledgerlift.functions.literals import is_in
from ledgerlift.runtime import shuffle_partitions
from ledgerlift.schema import SEED

MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 2_000_000

# A key is hot if its rows would fill at least this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25

# Key frequencies are estimated from a sample; counts below the minimum are ignored as unreliable.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None = None,
    count: int | None = None,
) -> DataFrame:
    """Join ``rows`` with a materialized ``lookup_df`` that has a few fixed-width columns.

    The lookup is counted first unless ``count`` is provided. If it has at most
    ``MAX_BROADCAST_ROWS`` rows, it is broadcast to avoid shuffling ``rows``; otherwise this falls
    back to ``skew_safe_join`` with ``num_partitions``.
    """
    if (lookup_df.count() if count is None else count) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(on), how)
    return skew_safe_join(rows, lookup_df, on, how, num_partitions)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join ``rows`` with a ``lookup_df`` that has one row per join key.

    Rows with hot keys, including a hot null key, avoid the shuffle: their lookup rows, at most
    ``MAX_HOT_KEYS``, are broadcast. All other rows use a regular join. Hot key detection affects
    only the join strategy, never the result.

    If ``num_partitions`` is set, the regular join is a shuffle hash join with at least that many
    partitions. This avoids sorting ``rows``, but each lookup partition must fit in memory.
    """
    on = list(on)
    if rows.select(on).dtypes != lookup_df.select(on).dtypes:
        raise TypeError(f"join keys {on} must have the same types on both sides")
    right_df = (
        lookup_df.repartition(num_partitions, *on).hint("shuffle_hash")
        if num_partitions
        else lookup_df
    )
    key_hash = f"xxhash64({', '.join(on)})"
    hot_hashes = _hot_hashes(rows, key_hash)
    if not hot_hashes:
        return rows.join(right_df, on, how)
    is_hot = expr(is_in(key_hash, hot_hashes))
    hot_joined_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), on, how
    )
    return rows.filter(~is_hot).join(right_df, on, how).unionByName(hot_joined_df)


def _hot_hashes(rows: DataFrame, key_hash: str) -> list[int]:
    top_keys_df = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(_SAMPLE_FRACTION, SEED)
        .rollup("key_hash")
        .count()
        .filter(f"count >= {_MIN_SAMPLE_COUNT}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    sample_counts = dict(top_keys_df.collect())
    avg_partition_size = sample_counts.pop(None, 0) / shuffle_partitions(
        rows.sparkSession
    )
    return [
        key
        for key, n in sample_counts.items()
        if n >= _HOT_KEY_PARTITION_FRACTION * avg_partition_size
    ]
