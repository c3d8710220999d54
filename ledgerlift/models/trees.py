"""Fitted decision trees and random forests, stored as a node table and used for scoring."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from ledgerlift.models.base import to_feature_matrix, feature_array
from ledgerlift.sources.tables import create_literal_table

# Maximum nodes, and minimum rows per node, for a tree level to use full-column scans.
_SWEPT_NODES, _ROWS_PER_SWEPT_NODE = 16, 512


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather flattened ``values`` at in-bounds ``indices``; twice as fast as checked indexing."""
    return values.take(indices, mode="clip")


def traverse_tree(
    columns: np.ndarray,
    row_indices: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the node ID that each row in ``row_indices`` reaches at depth ``max_depth``.

    ``columns`` holds one contiguous array per feature. ``feature`` and ``threshold`` are indexed
    by node ID. Leaves have the largest possible threshold, so their rows continue to the leftmost
    descendant and need no special handling.

    Near the root, scanning a full column per node is much cheaper than looking up a split and a
    feature value per row.
    """
    num_rows = columns.shape[1]
    scan_depth = min(
        max_depth, min(_SWEPT_NODES, num_rows // _ROWS_PER_SWEPT_NODE).bit_length()
    )
    node = np.ones(num_rows, np.uint8)
    for depth in range(scan_depth):
        goes_right = np.zeros(num_rows, bool)
        for parent in range(2**depth, 2 ** (depth + 1)):
            goes_right |= (node == parent) & (
                columns[feature[parent]] > threshold[parent]
            )
        node += node + goes_right.view(np.uint8)
    node = take_unchecked(node, row_indices).astype(np.intp)
    column_offsets = feature.astype(np.intp) * num_rows
    for _ in range(scan_depth, max_depth):
        flat_indices = take_unchecked(column_offsets, node)
        flat_indices += row_indices
        goes_right = take_unchecked(columns, flat_indices) > take_unchecked(
            threshold, node
        )
        node += node
        node += goes_right
    return node


@dataclass(frozen=True)
class TreeEnsemble:
    """One or more decision trees whose leaf scores are averaged.

    ``nodes`` has one row per node, so at most ``trees * 2 ** (depth + 1)`` rows:

    * ``tree_no`` is 1-based. ``node_id`` is 1 for the root; node i has children 2i, for values up
      to and including ``threshold``, and 2i + 1.
    * ``feature_no`` is an index into ``features``. Both it and ``threshold`` are null for leaves.
    * ``row_count`` and ``default_count`` count the training rows that reach the node and the
      defaults among them; a row drawn twice into a bootstrap sample counts twice.
    * ``score`` is the node's weighted default rate. ``impurity_removed`` is the weighted Gini
      impurity decrease of its split, normalized by the tree's total weight.
    """

    features: tuple[str, ...]
    nodes: pa.Table

    def score(self) -> Column:
        """Return each row's leaf score, averaged across trees."""
        feature, threshold, scores, max_depth = self._as_arrays()

        @arrow_udf("double")
        def mean_leaf_score(batch: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_feature_matrix(batch).T)
            row_indices = np.arange(len(batch))
            score_sum = np.zeros(len(batch))
            for *splits, node_scores in zip(feature, threshold, scores):
                score_sum += take_unchecked(
                    node_scores, traverse_tree(columns, row_indices, *splits, max_depth)
                )
            return pa.array(score_sum / len(scores))

        return mean_leaf_score(expr(feature_array(self.features)))

    @property
    def base_score(self) -> float:
        """The mean root score, i.e. the prediction before any split is applied."""
        return float(self._column("score")[self._column("node_id") == 1].mean())

    def contributions(self) -> Column:
        """Return each feature's contribution to a row's score, relative to ``base_score``."""
        feature, threshold, scores, max_depth = self._as_arrays()

        @arrow_udf("array<double>")
        def mean_contributions(batch: pa.Array) -> pa.Array:
            values = to_feature_matrix(batch)
            row_indices = np.arange(len(batch))
            columns = np.ascontiguousarray(values.T)
            contribs = np.zeros(values.shape)
            for node_features, node_thresholds, node_scores in zip(
                feature, threshold, scores
            ):
                node = traverse_tree(
                    columns, row_indices, node_features, node_thresholds, max_depth
                )
                for _ in range(max_depth):
                    contribs[row_indices, node_features[node >> 1]] += (
                        node_scores[node] - node_scores[node >> 1]
                    )
                    node >>= 1
            offsets = np.arange(len(batch) + 1) * values.shape[1]
            return pa.ListArray.from_arrays(offsets, contribs.ravel() / len(scores))

        return mean_contributions(expr(feature_array(self.features)))

    def cut_to_depth(self, max_depth: int) -> "TreeEnsemble":
        """Truncate the trees to ``max_depth``; equivalent to refitting with that depth limit."""
        nodes = self.nodes.filter(pc.field("depth") <= max_depth)
        for name, leaf_value in (
            ("feature_no", None),
            ("threshold", None),
            ("impurity_removed", 0.0),
        ):
            values = pc.if_else(
                pc.equal(nodes["depth"], max_depth), leaf_value, nodes[name]
            )
            nodes = nodes.set_column(nodes.column_names.index(name), name, values)
        return TreeEnsemble(self.features, nodes)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of a tree's impurity decrease, averaged across trees.

        The importances sum to 1, or are all 0 if no split reduces impurity.
        """
        tree_ids = self._column("tree_no")
        gains = self._column("impurity_removed")
        gain_per_tree = np.bincount(tree_ids, gains)
        normalized_gains = (
            gains / np.where(gain_per_tree > 0, gain_per_tree, 1)[tree_ids]
        )
        totals = np.bincount(
            self._column("feature_no", for_leaves=0),
            normalized_gains,
            len(self.features),
        )
        rows = zip(self.features, (totals / (totals.sum() or 1)).tolist())
        return create_literal_table(spark, rows, "feature string, importance double")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame, adding the name of each split's ``feature``."""
        feature_names = pa.array(self.features).take(self.nodes["feature_no"])
        return spark.createDataFrame(self.nodes.append_column("feature", feature_names))

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: tuple[str, ...]
    ) -> "TreeEnsemble":
        """Load an ensemble from the output of ``to_table``."""
        return cls(features, nodes_df.drop("feature").toArrow())

    def _as_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return (tree, node) arrays of feature, threshold and score, and the depth, for ``traverse_tree``."""
        tree_indices = self._column("tree_no") - 1
        node_ids = self._column("node_id")
        max_depth = int(self._column("depth").max())
        shape = (tree_indices.max() + 1, 2 ** (max_depth + 1))
        feature = np.zeros(shape, np.int16)
        threshold = np.full(shape, np.inf)
        feature[tree_indices, node_ids] = self._column("feature_no", for_leaves=0)
        threshold[tree_indices, node_ids] = self._column("threshold", for_leaves=np.inf)
        scores = np.zeros(shape)
        scores[tree_indices, node_ids] = self._column("score")
        for parent in range(1, 2**max_depth):
            is_leaf = np.isinf(threshold[:, parent])
            scores[is_leaf, 2 * parent] = scores[is_leaf, parent]
        return feature, threshold, scores, max_depth

    def _column(self, name: str, for_leaves: float = 0) -> np.ndarray:
        return self.nodes[name].fill_null(for_leaves).to_numpy()
