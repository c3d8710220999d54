"""Running totals over sorted values, without shuffling a whole group to one task.

Values are split into quantile buckets of similar size (the ``band`` column). Cumulative sums are
computed within each bucket, then offset by the totals of the preceding buckets, which requires
only one row per bucket.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.operators.reshape import to_agg_columns, sums
from ledgerlift.runtime import materialize, shuffle_partitions

# Buckets are hash-partitioned, so several per partition are needed to balance the load.
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 20_000


def aggregate_by_bucket(
    df: DataFrame, by: Sequence[str], value_column: str, measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``measures`` per group and distinct value, and add the bucket index as ``band``.

    ``value_column`` must hold finite doubles. ``df`` is scanned once, and tied values are
    pre-aggregated before the shuffle.
    """
    return with_quantile_buckets(
        materialize(df.groupBy(*by, value_column).agg(*to_agg_columns(measures))),
        value_column,
    )


def with_quantile_buckets(df: DataFrame, value_column: str) -> DataFrame:
    """Add the quantile bucket index of ``value_column`` (finite doubles) as ``band``.

    The index is non-decreasing in the value. Boundaries come from a quantile sketch, whose error
    affects load balancing but never the totals.
    """
    num_buckets = min(
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    boundaries = df.approxQuantile(
        value_column,
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=bucket_splits(boundaries), inputCol=value_column, outputCol="band"
    )
    return bucketizer.transform(df).withColumn("band", expr("int(band)"))


def bucket_splits(boundaries: Sequence[float]) -> list[float]:
    """Return valid ``Bucketizer`` splits from -inf to inf, even if ``boundaries`` is empty."""
    return sorted({-math.inf, 0.0, *boundaries, math.inf})


def window_clause(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause: cumulative if ``order_by`` is given, else the whole partition."""
    clauses = [f"PARTITION BY {', '.join(partition_by)}"] if partition_by else []
    if order_by:
        clauses.append(f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING")
    return f"OVER ({' '.join(clauses)})"


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    measures: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Aggregate ``df`` per group and distinct value, and compute cumulative sums in value order.

    ``measures`` maps names to SQL aggregates. Each measure ``m`` produces the columns ``m`` (at
    this value), ``running_m`` (up to and including it) and ``total_m`` (for the whole group).
    """
    direction = "DESC" if descending else "ASC"
    bucket_keys = [*by, "band"]
    aggregated = aggregate_by_bucket(df, by, value_column, measures)
    within_bucket = aggregated.selectExpr(
        "*",
        *(
            f"sum({m}) {window_clause(bucket_keys, f'{value_column} {direction}')} AS within_{m}"
            for m in measures
        ),
    )
    bucket_offsets = (
        aggregated.groupBy(*bucket_keys)
        .agg(*sums(measures))
        .selectExpr(
            *(f"{key} AS earlier_{key}" for key in bucket_keys),
            *(
                f"sum({m}) {window_clause(by, f'band {direction}')} - {m} AS before_{m}"
                for m in measures
            ),
            *(f"sum({m}) {window_clause(by)} AS total_{m}" for m in measures),
        )
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> earlier_{key}" for key in bucket_keys)
    )
    return within_bucket.join(bucket_offsets, join_condition, "left").selectExpr(
        *by,
        value_column,
        *measures,
        *(f"before_{m} + within_{m} AS running_{m}" for m in measures),
        *(f"total_{m}" for m in measures),
    )
