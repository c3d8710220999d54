"""Exact order statistics and medians for columns too large to sort or to hold in one buffer.

Spark's exact ``median`` collects every distinct value in one task. This module instead uses a
histogram to locate the bucket containing the target rank, then iteratively refines that bucket.
Each pass shuffles only bucket counts and narrows the range by a factor of 4,096, so a few passes
are enough for any 64-bit column, regardless of ties or skew.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.literals import array, literal

_FINE_BUCKETS = 4096

# 32 buckets per power of two; the offset keeps the scaled log positive even for the smallest double.
_LOG_BUCKET_EXPR = (
    "IF(value = 0, 0, signum(value) * floor(32 * log2(abs(double(value))) + 40000))"
)


class _Bucket(NamedTuple):
    """A histogram bucket covering values ``low`` to ``high`` and ranks ``first`` to ``last``."""

    column: Hashable
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket must be refined to determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


class RankedColumns:
    """Looks up values by rank in several columns at once.

    ``columns`` maps names to SQL expressions that are all bigint or all finite doubles. Nulls
    are ignored. ``df`` is scanned once per pass, so it should be materialized or cheap to recompute.
    """

    def __init__(self, df: DataFrame, columns: Mapping[Hashable, str]):
        self._df = df
        self._columns = dict(columns)
        histograms = self._histograms(self._columns.values(), _LOG_BUCKET_EXPR)
        self._buckets = {
            name: _build_rank_buckets(name, histograms[index], 1)
            for index, name in enumerate(self._columns)
        }

    def count(self, name: Hashable) -> int:
        """Return the number of non-null values in a column."""
        return self._buckets[name][-1].last if self._buckets[name] else 0

    def values_at(
        self, column_ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple, float]:
        """Return the value for each (column, rank) pair; rank 1 is the smallest."""
        buckets = {
            (name, rank): _find_bucket_for_rank(self._buckets[name], rank)
            for name, rank in column_ranks
        }
        while unresolved := {
            key: b for key, b in buckets.items() if b.value_at(key[1]) is None
        }:
            refined = self._open(list(dict.fromkeys(unresolved.values())))
            buckets |= {
                key: _find_bucket_for_rank(refined[bucket], key[1])
                for key, bucket in unresolved.items()
            }
        return {key: bucket.value_at(key[1]) for key, bucket in buckets.items()}

    def _open(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        def mask_to_bucket(bucket: _Bucket) -> str:
            value = self._columns[bucket.column]
            low = bucket.low
            high = bucket.high
            return f"IF({value} >= {literal(low)} AND {value} <= {literal(high)}, {value}, NULL)"

        lower_bounds = array(literal(bucket.low) for bucket in buckets)
        widths = array(literal(bucket.high - bucket.low) for bucket in buckets)
        sub_bucket_expr = (
            f"floor((value - {lower_bounds}[slot]) / {widths}[slot] * {_FINE_BUCKETS})"
        )
        histograms = self._histograms(map(mask_to_bucket, buckets), sub_bucket_expr)
        return {
            bucket: _build_rank_buckets(bucket.column, histograms[index], bucket.first)
            for index, bucket in enumerate(buckets)
        }

    def _histograms(
        self, value_exprs: Iterable[str], bucket_expr: str
    ) -> dict[int, list[tuple]]:
        bucket_stats = (
            self._df.selectExpr(f"posexplode({array(value_exprs)}) AS (slot, value)")
            .filter("value IS NOT NULL")
            .selectExpr("slot", "value", f"{bucket_expr} AS bucket")
            .groupBy("slot", "bucket")
            .agg(F.expr("min(value)"), F.expr("max(value)"), F.expr("count(*)"))
        )
        histograms = defaultdict(list)
        for index, _, low, high, row_count in bucket_stats.collect():
            histograms[index].append((low, high, row_count))
        return histograms


def _build_rank_buckets(
    column: Hashable, histogram: Iterable[tuple], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, row_count in sorted(histogram):
        buckets.append(
            _Bucket(column, low, high, first_rank, first_rank + row_count - 1)
        )
        first_rank += row_count
    return buckets


def _find_bucket_for_rank(buckets: Iterable[_Bucket], rank: int) -> _Bucket:
    for bucket in buckets:
        if bucket.first <= rank <= bucket.last:
            return bucket
    raise IndexError(f"no value has rank {rank}")


def exact_medians(df: DataFrame, columns: Mapping[str, str]) -> dict[str, float | None]:
    """Compute each double expression's median (mean of the middle two values), or None if empty."""
    ranked = RankedColumns(df, columns)
    middle_ranks = {name: median_ranks(ranked.count(name)) for name in columns}
    values = ranked.values_at(
        (name, rank) for name in columns for rank in middle_ranks[name]
    )
    return {
        name: median_from_middle_values(
            [values[name, rank] for rank in middle_ranks[name]]
        )
        for name in columns
    }


def median_ranks(count: int) -> list[int]:
    """Return the lower and upper median ranks for ``count`` values, or an empty list for 0."""
    return [(count + 1) // 2, count // 2 + 1] if count else []


def median_from_middle_values(middle_values: Sequence[float]) -> float | None:
    """Compute the median from the values at the ``median_ranks``."""
    if not middle_values:
        return None
    low, high = middle_values
    return low if low == high else low / 2 + high / 2


def approximate_medians(
    df: DataFrame, columns: Mapping[str, str]
) -> dict[str, float | None]:
    """Approximate ``exact_medians`` in one pass; each result is a value ranked near the middle."""
    return {
        name: median for name, (median,) in sketch_quantiles(df, columns, [0.5]).items()
    }


def sketch_quantiles(
    df: DataFrame,
    columns: Mapping[str, str],
    probabilities: Sequence[float],
    rank_error: float = 4e-4,
) -> dict[str, list[float | None]]:
    """Estimate quantiles of each expression in one pass, within a relative ``rank_error``.

    Per-task sketches are merged by tree aggregation. An expression with no values yields None for
    every quantile.
    """
    values = df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))
    estimates = values.approxQuantile(list(columns), list(probabilities), rank_error)
    return {
        name: quantiles or [None] * len(probabilities)
        for name, quantiles in zip(columns, estimates)
    }
