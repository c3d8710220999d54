"""Spark job that finds the best split for every open node at one depth, across many trees.

Map side: each task builds histograms for one block of rows and one group of trees (``team``),
counting by open node, candidate feature, bin and class. Spare cores are used for more tree groups
rather than smaller blocks, to minimize the number of partial histograms per node.
Shuffle: only the compressed histograms are shuffled, keyed by node range; the rows never are.
Reduce side: partial histograms are summed, and the split with the lowest Gini impurity is selected
for each node.

Counts are integers, so the result does not depend on partitioning or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlift.models.base import coalesce_batches, find_key_runs
from ledgerlift.models.binning import MAX_BIN_COUNT, weighted_gini
from ledgerlift.models.trees import traverse_tree, take_unchecked

_HISTOGRAM_TYPE = pa.struct(
    {
        "first_node": pa.int64(),
        "rows": pa.list_(pa.int64()),
        "cells": pa.int32(),
        "cell_bytes": pa.int32(),
        "counts": pa.binary(),
    }
)
_SPLITS_SCHEMA = """node bigint, repaid bigint, defaults bigint, is_split boolean, candidate bigint,
             last_left_bin bigint, left_repaid bigint, left_defaults bigint"""

_CHUNK_ROWS = 50_000
_NODES_PER_HISTOGRAM = 128
_CODEC = "zstd"

# Odd 64-bit multipliers from the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9

# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class Frontier(NamedTuple):
    """A partially grown tree and its open nodes, which are still eligible for splitting.

    ``feature`` and ``last_left_bin`` hold the existing splits, indexed by node id. ``candidates``
    has one row of candidate features per entry in ``open_nodes``. If ``bootstrap_no`` is None, the
    tree uses every row exactly once.
    """

    feature: np.ndarray
    last_left_bin: np.ndarray
    open_nodes: np.ndarray
    candidates: np.ndarray
    bootstrap_no: int | None


class Splits(NamedTuple):
    """Class counts and the best split for each non-empty open node of a frontier.

    ``node`` indexes into ``open_nodes``, and ``candidate`` into that node's candidate features.
    The split fields are valid only where ``is_split`` is true.
    """

    node: np.ndarray
    repaid: np.ndarray
    defaults: np.ndarray
    is_split: np.ndarray
    candidate: np.ndarray
    last_left_bin: np.ndarray
    left_repaid: np.ndarray
    left_defaults: np.ndarray


@dataclass(frozen=True)
class SplitSearch:
    """Split search over ``binned`` rows: ``bins`` (one byte per feature), ``target`` and ``draw``.

    The rows are replicated once for each of the ``teams`` tree groups, and each partition must
    contain a single ``team`` value.
    """

    binned: DataFrame
    class_weights: np.ndarray
    min_split_rows: int
    teams: int
    reducers: int

    def run(self, frontiers: Sequence[Frontier], depth: int) -> list[Splits]:
        """Find the best splits for all frontiers in a single pass over the data."""
        class_weights = self.class_weights
        min_split_rows = self.min_split_rows
        num_groups = self.teams
        # Within the job, open nodes are numbered consecutively across all trees.
        node_offsets = np.cumsum(
            [0, *(len(frontier.open_nodes) for frontier in frontiers)]
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = [
                _Rows.of(batch) for batch in coalesce_batches(batches, _CHUNK_ROWS)
            ]
            for tree_idx in (
                range(chunks[0].team, len(frontiers), num_groups) if chunks else ()
            ):
                yield _serialize_histograms(
                    *_histograms(chunks, frontiers[tree_idx], depth),
                    node_offsets[tree_idx],
                )

        def select_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts, node_sizes = _merge_histograms(batches)
            splits = _find_best_splits(
                counts, node_sizes >= min_split_rows, class_weights
            )
            yield pa.record_batch(
                splits._replace(node=splits.node + key[0].as_py())._asdict()
            )

        splits_df = (
            self.binned.mapInArrow(build_histograms, from_arrow_type(_HISTOGRAM_TYPE))
            .repartition(min(self.reducers, len(frontiers)), "first_node")
            .groupBy("first_node")
            .applyInArrow(select_splits, _SPLITS_SCHEMA)
        )
        return _group_splits_by_tree(splits_df.toArrow().sort_by("node"), node_offsets)


def _group_splits_by_tree(
    splits_table: pa.Table, node_offsets: np.ndarray
) -> list[Splits]:
    nodes, *other_columns = (splits_table[name].to_numpy() for name in Splits._fields)
    return [
        Splits(
            nodes[start:end] - offset, *(column[start:end] for column in other_columns)
        )
        for offset, (start, end) in zip(
            node_offsets, pairwise(np.searchsorted(nodes, node_offsets))
        )
    ]


class _Rows(NamedTuple):
    """A chunk of rows sized to fit in CPU cache, with ``bins`` stored contiguously per feature."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    team: int

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Rows":
        bins = np.frombuffer(
            b"".join(batch["bins"].to_numpy(zero_copy_only=False)), np.uint8
        )
        row_hashes = batch["draw"].to_numpy().view(np.uint64)
        group_id = batch["team"][0].as_py()
        bins_by_feature = np.ascontiguousarray(bins.reshape(len(batch), -1).T)
        return cls(bins_by_feature, batch["target"].to_numpy(), row_hashes, group_id)


def _bootstrap_counts(row_hashes: np.ndarray, bootstrap_no: int | None) -> np.ndarray:
    """Derive each row's bootstrap count from its hash, so samples never need to be stored."""
    if bootstrap_no is None:
        return np.ones(len(row_hashes), np.uint8)
    state = row_hashes + np.uint64(bootstrap_no * _GOLDEN_GAMMA % 2**64)
    for _ in range(2):
        state ^= state >> 31
        state *= np.uint64(_MIXER)
    state >>= 48
    return take_unchecked(_POISSON_COUNTS, state.view(np.int64))


def _histograms(
    chunks: Sequence[_Rows], frontier: Frontier, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the histogram counts and the number of distinct rows in each open node.

    Counts are indexed by class, open node and ``candidate * MAX_BIN_COUNT + bin``.
    """
    num_nodes, num_candidates = frontier.candidates.shape
    cells_per_node = num_candidates * MAX_BIN_COUNT
    # Rows outside the open nodes go to a dummy slot, which is cheaper than filtering them out.
    num_slots = num_nodes + 1
    slot_by_node = np.full(2 ** (depth + 1), num_nodes)
    slot_by_node[frontier.open_nodes] = np.arange(num_nodes)
    offset_by_node = slot_by_node * cells_per_node
    candidates = frontier.candidates.T.astype(np.intp).take(
        slot_by_node, axis=1, mode="clip"
    )
    node_sizes = np.zeros(len(slot_by_node), np.int64)
    counts = np.zeros(2 * num_slots * cells_per_node, np.int32)
    for bins, labels, row_hashes, _ in chunks:
        sample_counts = _bootstrap_counts(row_hashes, frontier.bootstrap_no)
        row_indices = np.flatnonzero(sample_counts > 0)
        node_ids = traverse_tree(
            bins, row_indices, frontier.feature, frontier.last_left_bin, depth
        )
        node_sizes += np.bincount(node_ids, minlength=len(node_sizes))
        sample_counts = take_unchecked(sample_counts, row_indices).astype(np.int32)
        cell_offsets = take_unchecked(offset_by_node, node_ids)
        cell_offsets += take_unchecked(labels, row_indices) * np.intp(
            num_slots * cells_per_node
        )
        for candidate, column_offsets in enumerate(candidates * len(labels)):
            indices = take_unchecked(column_offsets, node_ids)
            indices += row_indices
            np.add(cell_offsets, take_unchecked(bins, indices), out=indices)
            np.add.at(counts[candidate * MAX_BIN_COUNT :], indices, sample_counts)
    return (
        counts.reshape(2, num_slots, cells_per_node)[:, :num_nodes],
        node_sizes[frontier.open_nodes],
    )


def _serialize_histograms(
    counts: np.ndarray, node_sizes: np.ndarray, first_node: int
) -> pa.RecordBatch:
    """Return one row per node range, with counts downcast to the smallest dtype and compressed."""
    records = []
    for start in range(0, len(node_sizes), _NODES_PER_HISTOGRAM):
        node_range = slice(start, start + _NODES_PER_HISTOGRAM)
        downcast = counts[:, node_range].astype(
            np.min_scalar_type(counts[:, node_range].max())
        )
        compressed = pa.compress(downcast, _CODEC, asbytes=True)
        records.append(
            (
                first_node + start,
                node_sizes[node_range],
                downcast.size,
                downcast.itemsize,
                compressed,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(records, _HISTOGRAM_TYPE))


def _merge_histograms(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress and sum the partial histograms and row counts for one node range."""
    counts = node_sizes = np.int64(0)
    for batch in batches:
        for _, partial_sizes, num_cells, itemsize, compressed in zip(
            *batch.to_pydict().values()
        ):
            buffer = pa.decompress(compressed, num_cells * itemsize, _CODEC)
            counts = counts + np.frombuffer(buffer, f"u{itemsize}")
            node_sizes = node_sizes + partial_sizes
    return counts.reshape(2, len(node_sizes), -1), node_sizes


def _find_best_splits(
    histograms: np.ndarray, has_min_rows: np.ndarray, class_weights: np.ndarray
) -> Splits:
    """Evaluate a split after every non-empty bin and return the best one for each node.

    Ties go to the earliest of the node's randomly ordered candidate features.
    """
    nonempty_cells = np.flatnonzero((histograms[0] | histograms[1]) > 0)
    counts = histograms.reshape(2, -1).take(nonempty_cells, axis=1)

    # Compute the left-child counts of each split, per node and candidate. Splitting after the last
    # bin is invalid because the right child would be empty.
    starts, lengths = find_key_runs(nonempty_cells // MAX_BIN_COUNT)
    cumulative = counts.cumsum(axis=1)
    left = cumulative - np.repeat((cumulative - counts)[:, starts], lengths, axis=1)
    total = np.repeat(np.add.reduceat(counts, starts, axis=1), lengths, axis=1)
    impurity = weighted_gini(left, class_weights) + weighted_gini(
        total - left, class_weights
    )
    impurity[starts + lengths - 1] = np.inf

    # Select the first minimum-impurity split for each node.
    nodes, cells = np.divmod(nonempty_cells, histograms.shape[2])
    starts, lengths = find_key_runs(nodes)
    minima = np.flatnonzero(
        impurity == np.repeat(np.minimum.reduceat(impurity, starts), lengths)
    )
    best_idx = minima[np.searchsorted(minima, starts)]
    # If empty bins follow, place the threshold midway to the next non-empty bin.
    last_left_cell = (cells[best_idx] + cells.take(best_idx + 1, mode="clip") - 1) // 2
    return Splits(
        node=nodes[best_idx],
        repaid=total[0, best_idx],
        defaults=total[1, best_idx],
        is_split=np.isfinite(impurity[best_idx]) & has_min_rows[nodes[best_idx]],
        candidate=cells[best_idx] // MAX_BIN_COUNT,
        last_left_bin=last_left_cell % MAX_BIN_COUNT,
        left_repaid=left[0, best_idx],
        left_defaults=left[1, best_idx],
    )
