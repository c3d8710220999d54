"""Bin each feature into one byte, so that a tree node's rows reduce to small histograms.

Bin edges are computed from all rows. Spark builds a histogram of each feature over narrow value
*buckets*, then refines any bucket that is too coarse for a bin. Only the histograms are shuffled
and collected; their size depends on the value range, not on the row count.

Both steps take rows with ``features`` (an array of finite numbers) and ``target`` (0 or 1).
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlift.models.base import to_feature_matrix, coalesce_batches, find_key_runs
from ledgerlift.operators.reshape import to_agg_columns

MAX_BIN_COUNT = 256

# The first pass splits each power of two into 2 ** _BUCKET_BITS buckets. Later passes divide
# _FINE_BUCKETS among a feature's buckets being refined, which never outnumber the bins.
_BUCKET_BITS = 8
_FRACTION_BITS = 52
_FINE_BUCKETS = 2**16

# Each task pre-aggregates this many rows at a time, and Spark merges the partial histograms.
_HISTOGRAM_CHUNK_ROWS = 100_000
_HISTOGRAM_SCHEMA = (
    "feature_no long, bucket long, low double, high double, repaid long, defaults long"
)

# One in this many edges is placed to best separate the classes; the rest give equal-frequency bins.
_EDGES_PER_PURITY_CUT = 8


class Buckets(NamedTuple):
    """A feature's histogram: ascending, disjoint value ranges with per-class row counts."""

    low: np.ndarray
    high: np.ndarray
    repaid: np.ndarray
    defaults: np.ndarray

    def only(self, selector: np.ndarray) -> "Buckets":
        """Return the buckets selected by a boolean mask or an index array."""
        return Buckets(*(column[selector] for column in self))


def weighted_gini(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return Gini impurity times total weight, for counts with the two classes on the first axis."""
    repaid = counts[0] * class_weights[0]
    defaults = counts[1] * class_weights[1]
    return 2 * repaid * defaults / np.maximum(repaid + defaults, np.finfo(float).tiny)


def find_bin_edges(df: DataFrame, max_bins: int = MAX_BIN_COUNT) -> np.ndarray:
    """Return ``MAX_BIN_COUNT`` upper bin edges per feature, independent of order and partitioning."""
    if not 2 <= max_bins <= MAX_BIN_COUNT:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BIN_COUNT}")
    histograms = _compute_histograms(df, None)
    while True:
        oversized_masks = [
            _find_oversized_buckets(buckets, max_bins) for buckets in histograms
        ]
        if not any(map(np.any, oversized_masks)):
            return np.array(
                [edges_from_buckets(buckets, max_bins) for buckets in histograms]
            )
        refined = _compute_histograms(
            df,
            [buckets.only(mask) for buckets, mask in zip(histograms, oversized_masks)],
        )
        histograms = [
            _sort_buckets(Buckets(*map(np.append, buckets.only(~mask), sub_buckets)))
            for buckets, mask, sub_buckets in zip(histograms, oversized_masks, refined)
        ]


def edges_from_buckets(buckets: Buckets, max_bins: int = MAX_BIN_COUNT) -> np.ndarray:
    """Return midpoints between buckets that form at most ``max_bins`` bins, padded with infinity."""
    counts = np.stack([buckets.repaid, buckets.defaults])
    last_in_bin = np.arange(counts.shape[1] - 1)
    if len(last_in_bin) >= max_bins:
        purity_cuts = _purity_cuts(counts, max_bins // _EDGES_PER_PURITY_CUT)
        last_in_bin = np.union1d(
            purity_cuts,
            _equal_frequency_cuts(counts.sum(axis=0), max_bins - len(purity_cuts)),
        )
    lower = buckets.high[last_in_bin]
    upper = buckets.low[last_in_bin + 1]
    edges = np.full(MAX_BIN_COUNT, np.inf)
    edges[: len(last_in_bin)] = np.clip(
        lower / 2 + upper / 2, lower, np.nextafter(upper, -np.inf)
    )
    return edges


def bin_features(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Replace ``features`` with ``bins``, in which byte i is the bin of feature i."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_feature_matrix(batch["features"])
            bins = np.column_stack([*map(np.searchsorted, edges, values.T)]).astype(
                np.uint8
            )
            buffers = [None, pa.py_buffer(bins.tobytes())]
            packed = pa.Array.from_buffers(pa.binary(len(edges)), len(bins), buffers)
            yield batch.set_column(0, "bins", packed.cast(pa.binary()))

    return df.mapInArrow(bin_batches, "bins binary, target int, draw bigint")


def _compute_histograms(
    df: DataFrame, parents: Sequence[Buckets] | None
) -> list[Buckets]:
    """Compute each feature's histogram in one pass, over its full range or within ``parents``."""

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _HISTOGRAM_CHUNK_ROWS):
            defaulted_indices = np.flatnonzero(chunk["target"].to_numpy())
            for feature_no, values in enumerate(to_feature_matrix(chunk["features"]).T):
                # Adding zero turns -0.0 into 0.0, so that equal values have equal bits.
                bucket_ids, buckets = _aggregate_buckets(
                    values + 0.0,
                    defaulted_indices,
                    parents[feature_no] if parents else None,
                )
                keys = {
                    "feature_no": np.full(len(bucket_ids), feature_no),
                    "bucket": bucket_ids,
                }
                yield pa.record_batch(keys | buckets._asdict())

    agg_exprs = ("min(low)", "max(high)", "sum(repaid)", "sum(defaults)")
    table = (
        df.mapInArrow(aggregate_chunks, _HISTOGRAM_SCHEMA)
        .groupBy("feature_no", "bucket")
        .agg(*to_agg_columns(dict(zip(Buckets._fields, agg_exprs))))
        .toArrow()
    )
    feature_nos = table["feature_no"].to_numpy()
    all_buckets = Buckets(*(table[name].to_numpy() for name in Buckets._fields))
    feature_range = range(len(parents) if parents else feature_nos.max() + 1)
    return [
        _sort_buckets(all_buckets.only(feature_nos == feature_no))
        for feature_no in feature_range
    ]


def _aggregate_buckets(
    values: np.ndarray, defaulted_indices: np.ndarray, parents: Buckets | None
) -> tuple[np.ndarray, Buckets]:
    """Return the bucket ids and histogram of ``values``, which ``defaulted_indices`` indexes into."""
    sorted_values = np.sort(values)
    defaulted_values = np.sort(values[defaulted_indices])
    indices, bucket_ids = _assign_buckets(sorted_values, parents)
    starts, sizes = find_key_runs(bucket_ids)
    low = sorted_values[indices[starts]]
    high = sorted_values[indices[starts + sizes - 1]]
    defaults = np.searchsorted(defaulted_values, high, "right") - np.searchsorted(
        defaulted_values, low
    )
    return bucket_ids[starts], Buckets(low, high, sizes - defaults, defaults)


def _assign_buckets(
    values: np.ndarray, parents: Buckets | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values included in this pass and the bucket id of each."""
    if parents is None:
        return (
            np.arange(len(values)),
            values.view(np.int64) >> _FRACTION_BITS - _BUCKET_BITS,
        )
    parent_ids = np.searchsorted(parents.high, values)
    indices = np.flatnonzero(values >= np.append(parents.low, np.inf)[parent_ids])
    parent_ids = parent_ids[indices]
    relative_pos = (values[indices] - parents.low[parent_ids]) / (
        parents.high - parents.low
    )[parent_ids]
    num_sub_buckets = _FINE_BUCKETS // max(len(parents.low), 1)
    return indices, parent_ids * (num_sub_buckets + 1) + (
        relative_pos * num_sub_buckets
    ).astype(np.int64)


def _sort_buckets(buckets: Buckets) -> Buckets:
    return buckets.only(np.argsort(buckets.low))


def _find_oversized_buckets(buckets: Buckets, max_bins: int) -> np.ndarray:
    """Return a mask of the buckets that span several values and exceed the target bin size."""
    sizes = buckets.repaid + buckets.defaults
    remaining_rows, remaining_bins = _remaining_after_heavy_hitters(sizes, max_bins)
    should_refine = (sizes * remaining_bins > remaining_rows) | (len(sizes) < max_bins)
    return (buckets.low < buckets.high) & should_refine


def _remaining_after_heavy_hitters(sizes: np.ndarray, num_bins: int) -> tuple[int, int]:
    """Return the remaining row and bin counts after each value that overflows a bin gets its own.

    Most customers were never late, so plain quantiles would spend nearly all bins on that zero
    and none on the informative tail.
    """
    num_rows = sizes.sum()
    for size in np.sort(sizes)[:0:-1]:
        if size * num_bins <= num_rows:
            break
        num_rows, num_bins = num_rows - size, num_bins - 1
    return num_rows, num_bins


def _equal_frequency_cuts(sizes: np.ndarray, num_bins: int) -> np.ndarray:
    remaining_rows, remaining_bins = _remaining_after_heavy_hitters(sizes, num_bins)
    # In these units a bin holds ``remaining_rows``, so each heavy hitter is capped at one bin.
    weights = np.minimum(sizes * remaining_bins, remaining_rows)
    return np.flatnonzero(np.diff((weights.cumsum() - weights) // remaining_rows))


def _purity_cuts(counts: np.ndarray, max_cuts: int) -> np.ndarray:
    """Return the first ``max_cuts`` splits of a best-first decision tree on a single feature.

    These give a cluster of defaults its own bin, even if it is far too small to get one by size.
    """
    cumulative = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))
    weights = cumulative[::-1, -1].astype(float)
    split_heap, cuts = [], []

    def push_best_split(start: int, end: int) -> None:
        left, total = np.split(
            cumulative[:, start + 1 : end + 1] - cumulative[:, [start]], [-1], axis=1
        )
        if left.size and total.all():
            gini_delta = weighted_gini(left, weights) + weighted_gini(
                total - left, weights
            )
            gini_delta -= weighted_gini(total, weights)
            heapq.heappush(
                split_heap,
                (gini_delta.min(), start, start + 1 + gini_delta.argmin(), end),
            )

    push_best_split(0, counts.shape[1])
    while split_heap and len(cuts) < max_cuts:
        _, start, split, end = heapq.heappop(split_heap)
        cuts.append(split - 1)
        push_best_split(start, split)
        push_best_split(split, end)
    return np.array(cuts, np.int64)
