"""Class-balanced decision trees and random forests, trained together one level per pass.

Features are binned once, and each pass runs the histogram job in ``split_search`` (following
Panda et al., "PLANET", 2009). Training to depth 10 takes 10 passes for any number of trees.

Two behaviours matter for credit scoring and are not available in Spark ML's tree learners. First,
the minimum row count applies to the node being split rather than its children, so a small segment
of very late payers can be isolated. Second, sibling leaves that predict the same class are not
merged, because ranking depends on their separate scores.
Splits are invariant to feature scaling, so thresholds are in the original feature units.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.records import IS_LABELLED, seeded_row_hash
from ledgerlift.models.base import feature_array, require_both_classes
from ledgerlift.models.binning import (
    MAX_BIN_COUNT,
    find_bin_edges,
    weighted_gini,
    bin_features,
)
from ledgerlift.models.split_search import Frontier, Splits, SplitSearch
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators.splitting import CUSTOMER_ID, count_classes
from ledgerlift.schema import SEED

# Nodes are stored in arrays indexed by node id, which double in size with every level.
MAX_SUPPORTED_DEPTH = 16

# Each task holds its block of binned rows in memory, which limits the block size. If a block is
# too small, its histograms are larger than the rows themselves.
_MIN_BLOCK_ROWS = 100_000
_MAX_BLOCK_ROWS = 4_000_000


@dataclass(frozen=True)
class TreeSpec:
    """Tree ensemble configuration; see ``decision_tree`` and ``random_forest``."""

    features: Sequence[str]
    trees: int
    candidates_per_node: int
    bootstrap: bool


def decision_tree(features: Sequence[str]) -> TreeSpec:
    """Return a spec for a single tree that uses all rows and considers all features."""
    return TreeSpec(features, 1, len(features), bootstrap=False)


def random_forest(features: Sequence[str], trees: int = 100) -> TreeSpec:
    """Return a forest spec with Poisson bootstrapping and sqrt(n) candidate features per node."""
    return TreeSpec(features, trees, math.isqrt(len(features)), bootstrap=True)


TREE_MODELS = {"DecisionTree": decision_tree, "RandomForest": random_forest}


def fit_trees(
    rows: DataFrame,
    specs: Mapping[Hashable, TreeSpec],
    row_id: Sequence[str] = CUSTOMER_ID,
    max_depth: int = 10,
    min_split_rows: int = 100,
    seed: int = SEED,
    max_bins: int = MAX_BIN_COUNT,
) -> dict[Hashable, TreeEnsemble]:
    """Fit all ``specs`` on the rows with target 0 or 1. ``row_id`` must uniquely identify a row.

    Pure nodes and nodes with fewer than ``min_split_rows`` distinct rows are not split. Thresholds
    are chosen from the edges of ``max_bins`` bins per feature, computed over all training rows.
    Each ensemble is deterministic given the data and seed, regardless of partitioning, row order
    or the other specs.
    """
    if not 1 <= max_depth <= MAX_SUPPORTED_DEPTH:
        raise ValueError(f"max_depth must lie between 1 and {MAX_SUPPORTED_DEPTH}")
    class_counts = count_classes(rows)
    require_both_classes(*class_counts)
    # Weighting each class by the other's count balances them and keeps a score of 0.5 exact.
    weights = np.array(class_counts[::-1], float)
    columns = list(
        dict.fromkeys(name for spec in specs.values() for name in spec.features)
    )
    train_df = rows.filter(IS_LABELLED).selectExpr(
        f"{feature_array(columns)} AS features",
        "int(target) AS target",
        f"{seeded_row_hash(row_id, seed, 'trees')} AS draw",
    )
    bin_edges = find_bin_edges(train_df, max_bins)
    ensembles = {
        key: [
            _GrowingTree(spec, n + 1, columns, max_depth, seed)
            for n in range(spec.trees)
        ]
        for key, spec in specs.items()
    }

    all_trees = [tree for trees in ensembles.values() for tree in trees]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    row_count = sum(class_counts)
    num_blocks = max(
        min(num_cores, row_count // _MIN_BLOCK_ROWS),
        math.ceil(row_count / _MAX_BLOCK_ROWS),
    )
    num_groups = min(max(num_cores // num_blocks, 1), len(all_trees))
    binned_df = (
        bin_features(train_df, bin_edges)
        .selectExpr("*", f"explode(sequence(0, {num_groups - 1})) AS team")
        .repartitionById(
            num_blocks * num_groups,
            expr(f"int(pmod(draw, {num_blocks}) * {num_groups} + team)"),
        )
        .persist()
    )
    try:
        _grow_trees(
            all_trees,
            SplitSearch(binned_df, weights, min_split_rows, num_groups, num_cores),
            max_depth,
        )
    finally:
        binned_df.unpersist()

    return {
        key: TreeEnsemble(
            tuple(specs[key].features),
            pa.concat_tables(
                tree.nodes(bin_edges, weights) for tree in trees
            ).combine_chunks(),
        )
        for key, trees in ensembles.items()
    }


def _grow_trees(
    trees: Sequence["_GrowingTree"], search: SplitSearch, max_depth: int
) -> None:
    """Grow all trees one level per pass, until ``max_depth`` or until no node can be split."""
    for depth in range(max_depth):
        frontiers = {
            tree: tree.frontier(depth, search.min_split_rows) for tree in trees
        }
        trees = [tree for tree in trees if len(frontiers[tree].open_nodes)]
        if not trees:
            return
        for tree, splits in zip(
            trees, search.run([frontiers[tree] for tree in trees], depth)
        ):
            tree.record(frontiers[tree], splits)


class _GrowingTree:
    """Training state for one tree: splits and class counts in arrays indexed by node id."""

    def __init__(
        self,
        spec: TreeSpec,
        tree_no: int,
        columns: list[str],
        max_depth: int,
        seed: int,
    ):
        capacity = 2 ** (max_depth + 1)
        self.spec = spec
        self.tree_no = tree_no
        self.random = np.random.default_rng([seed, tree_no])
        self.columns = np.array(
            [columns.index(name) for name in spec.features], np.int16
        )
        self.column = np.zeros(capacity, np.int16)
        self.last_left_bin = np.full(capacity, MAX_BIN_COUNT - 1, np.uint8)
        self.counts = np.zeros((2, capacity), np.int64)

    def frontier(self, depth: int, min_split_rows: int) -> Frontier:
        """Return the open nodes at ``depth``, each with randomly sampled candidate features."""
        node_ids = np.arange(2**depth, 2 ** (depth + 1))
        counts = self.counts[:, node_ids]
        is_open = counts.all(axis=0) & (counts.sum(axis=0) >= min_split_rows)
        open_nodes = node_ids[is_open] if depth else node_ids
        permuted_columns = self.random.permuted(
            np.tile(self.columns, (len(open_nodes), 1)), axis=1
        )
        return Frontier(
            self.column[: 2**depth],
            self.last_left_bin[: 2**depth],
            open_nodes,
            permuted_columns[:, : self.spec.candidates_per_node],
            self.tree_no if self.spec.bootstrap else None,
        )

    def record(self, frontier: Frontier, splits: Splits) -> None:
        """Update the tree with the splits and class counts found for its frontier."""
        total_counts = np.stack([splits.repaid, splits.defaults])
        left_counts = np.stack([splits.left_repaid, splits.left_defaults])
        self.counts[:, frontier.open_nodes[splits.node]] = total_counts
        is_split = splits.is_split
        parent_ids = frontier.open_nodes[splits.node[is_split]]
        self.column[parent_ids] = frontier.candidates[splits.node, splits.candidate][
            is_split
        ]
        self.last_left_bin[parent_ids] = splits.last_left_bin[is_split]
        self.counts[:, 2 * parent_ids] = left_counts[:, is_split]
        self.counts[:, 2 * parent_ids + 1] = (total_counts - left_counts)[:, is_split]

    def nodes(self, bin_edges: np.ndarray, weights: np.ndarray) -> pa.Table:
        """Return the fitted tree as an Arrow table in the ``TreeEnsemble.nodes`` schema."""
        ids = np.union1d([1], np.flatnonzero(self.counts.any(axis=0))).astype(np.int32)
        column = self.column[ids]
        last_left_bin = self.last_left_bin[ids]
        is_leaf = last_left_bin == MAX_BIN_COUNT - 1
        repaid, defaults = self.counts[:, ids]
        node_weight = repaid * weights[0] + defaults * weights[1]
        # A bootstrap sample of very few rows can be empty; such a tree gets a neutral score of 0.5.
        score = np.divide(
            defaults * weights[1],
            node_weight,
            out=np.full(len(ids), 0.5),
            where=node_weight > 0,
        )
        impurity = weighted_gini(self.counts, weights) / (node_weight[0] or 1)
        child_impurity = impurity.take(2 * ids, mode="clip") + impurity.take(
            2 * ids + 1, mode="clip"
        )
        feature_no = (column[:, None] == self.columns).argmax(axis=1)
        return pa.table(
            {
                "tree_no": np.full_like(ids, self.tree_no),
                "node_id": ids,
                "depth": np.log2(ids).astype(np.int32),
                "feature_no": pa.array(feature_no, pa.int32(), mask=is_leaf),
                "threshold": pa.array(bin_edges[column, last_left_bin], mask=is_leaf),
                "row_count": repaid + defaults,
                "default_count": defaults,
                "score": score,
                "impurity_removed": np.where(
                    is_leaf, 0, np.maximum(impurity[ids] - child_impurity, 0)
                ),
            }
        )
