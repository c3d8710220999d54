"""Partitioning of the Jaccard join into bounded units of work.

A *cell* is a bucket of potentially similar sets. Large cells are hash-partitioned into *blocks*.
A *tile* is one block, or a pair of blocks, whose sets a single task compares using a prefix tree.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ledgerlift.llm.batches import sizes_to_offsets
from ledgerlift.llm.components import connected_components
from ledgerlift.llm.prefix_tree import PrefixTree, min_overlap_fraction
from ledgerlift.operators.joins import lookup_join
from ledgerlift.runtime import materialize

# The first pass over a large cell needs few of the links, so its blocks are smaller by this factor.
# One in ``_BRIDGE_INTERVAL`` sets is replicated to a second block to connect the blocks.
_FIRST_PASS_SPLIT_FACTOR = 6
_BRIDGE_INTERVAL = 4


class Tiling:
    """Finds links (similar pairs) among materialized ``sets``, each of which lists its ``cells``.

    A block holds about ``block_sets`` sets, or fewer if their total size exceeds ``block_shingles``.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, block_sets: int, block_shingles: int
    ):
        self._threshold = threshold
        load_expr = f"least(greatest(size / {block_shingles}D, 1D / {block_sets}), 0.5D) AS load"
        members = sets.selectExpr("*", load_expr, "explode(cells) AS cell")
        cell_stats = members.groupBy("cell").agg(
            expr("count(*) AS members"),
            expr("min(size) AS smallest"),
            expr("int(ceil(sum(load))) AS blocks"),
        )
        self._cells = materialize(cell_stats.filter("members > 1").drop("members"))
        # Prune sets with too few shared shingles to match even the smallest set in the cell.
        numerator, denominator = min_overlap_fraction(threshold)
        self._members = lookup_join(members, self._cells, ["cell"], "inner").filter(
            f"n_shared * {denominator} >= {numerator} * (size + smallest)"
        )

    def all_links(self) -> DataFrame:
        """Compare all block pairs, returning ``set_id``, ``node``, a linked ``root`` and ``links``.

        Each link is counted once, weighted by the other set's ``copies``. Individual pairs are
        never materialized.
        """
        members = self._members.selectExpr(
            "*", "false AS settled", "0 AS settled_blocks"
        )
        return self._run(_in_block_pairs(members), counting=True)

    def components(self) -> DataFrame:
        """Return the ``connected_components`` of all links, skipping redundant comparisons.

        The first pass processes each block independently, which merges nearly all sets in a cell
        of near-duplicates into one component. The second pass compares only the sets outside a
        cell's largest component against the whole cell. A large cluster of near-duplicates
        therefore takes linear time.
        """
        num_blocks = f"IF(blocks > 1, blocks * {_FIRST_PASS_SPLIT_FACTOR}, 1)"
        primary, secondary = (
            f"int(pmod(xxhash64({salt}, node, cell), {num_blocks}))" for salt in (1, 2)
        )
        bridge = (
            f"IF(pmod(xxhash64(node), {_BRIDGE_INTERVAL}) = 0, {secondary}, {primary})"
        )
        single_blocks = self._members.selectExpr(
            "*", f"explode(array_distinct(array({primary}, {bridge}))) AS block"
        ).withColumn("partner", col("block"))
        first_pass = connected_components(
            self._run(single_blocks).select("node", "root")
        )
        if self._cells.filter("blocks > 1").isEmpty():
            return first_pass

        large_cells = lookup_join(
            self._members.filter("blocks > 1"), first_pass, ["node"], "left"
        )
        large_cells = large_cells.withColumn(
            "component", coalesce("component", "node")
        ).drop("blocks")
        unresolved_cells = materialize(_find_unresolved_cells(large_cells))
        if unresolved_cells.isEmpty():
            return first_pass
        members = lookup_join(large_cells, unresolved_cells, ["cell"], "inner")
        second_pass = self._run(
            _in_block_pairs(members.selectExpr("*", "component = main AS settled"))
        )
        return connected_components(
            first_pass.union(second_pass.select("node", "root"))
        )

    def _run(self, assignments: DataFrame, counting: bool = False) -> DataFrame:
        threshold = self._threshold

        def find_links(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, threshold, counting)

        tiles = assignments.selectExpr(
            "cell",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            *("block", "set_id", "node", "size", "shingles", "frequencies"),
            *(("copies", "cells") if counting else ()),
        )
        schema = "set_id bigint, node bigint, root bigint, links bigint"
        return tiles.groupBy("cell", "low", "high").applyInArrow(find_links, schema)


def _find_unresolved_cells(members: DataFrame) -> DataFrame:
    """Return cells with multiple components, and block counts for the ``main`` one and the rest."""
    component_loads = members.groupBy("cell", "component").agg(
        F.sum("load").alias("load")
    )
    cell_stats = component_loads.groupBy("cell").agg(
        expr("count(*) AS parts"),
        expr("max_by(component, struct(load, component)) AS main"),
        expr("int(ceil(max(load))) AS settled_blocks"),
        expr("int(ceil(sum(load) - max(load))) AS blocks"),
    )
    return cell_stats.filter("parts > 1").drop("parts")


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each set's block with every block in its cell, unless both are ``settled``."""
    row_hash = "xxhash64(node, cell)"
    block = f"IF(settled, blocks + pmod({row_hash}, settled_blocks), pmod({row_hash}, blocks))"
    partners = "sequence(0, blocks + IF(settled, 0, settled_blocks) - 1)"
    return members.selectExpr(
        "*", f"int({block}) AS block", f"explode({partners}) AS partner"
    )


def _link_tile(tile: pa.Table, threshold: Fraction, counting: bool) -> pa.Table:
    """Return one row per linked set in the tile, with its smallest reachable node as ``root``."""
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    link_counts = np.zeros(len(tile), np.int64)
    if counting:
        copies = tile["copies"].to_numpy()
        cells = list(map(set, tile["cells"].to_pylist()))
        cell = tile["cell"][0].as_py()
    for row, matches in _find_similar_pairs(tile, threshold):
        roots_to_merge = roots[[row, *matches]]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if counting:
            # A pair appears in every cell the two sets share; count it only in the lowest cell id.
            counted_matches = [
                other for other in matches if min(cells[row] & cells[other]) == cell
            ]
            link_counts[row] += copies[counted_matches].sum()
            link_counts[counted_matches] += copies[row]
    result = pa.table(
        {"set_id": tile["set_id"], "node": nodes, "root": roots, "links": link_counts}
    )
    return result.filter((roots != nodes) | (link_counts > 0))


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, list[int]]]:
    """Index the low block in a prefix tree and probe with the high block; yield each pair once."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_pylist()
    sizes = tile["size"].to_pylist()
    tree = PrefixTree(threshold)
    bitsets = _encode_bitsets(tile)
    for row in sorted(range(len(tile)), key=blocks.__getitem__):
        if blocks[row] == high and (
            matches := list(tree.similar_to(bitsets[row], sizes[row]))
        ):
            yield row, matches
        if blocks[row] == low:
            tree.insert(row, bitsets[row], sizes[row])


def _encode_bitsets(tile: pa.Table) -> list[int]:
    """Encode each set as a bitset over the shingles shared by at least two sets in the tile.

    The globally rarest shingle is the most significant bit.
    """
    shingles, frequencies = (
        tile[name].combine_chunks() for name in ("shingles", "frequencies")
    )
    _, first_indices, inverse, counts = np.unique_all(shingles.flatten().to_numpy())
    shared = np.flatnonzero(counts > 1)
    by_frequency = shared[
        np.argsort(
            frequencies.flatten().to_numpy()[first_indices[shared]], kind="stable"
        )
    ]
    positions = np.full(len(counts), -1)
    positions[by_frequency] = np.arange(len(by_frequency))
    bitsets = []
    for set_positions in np.split(
        positions[inverse], sizes_to_offsets(shingles.value_lengths().to_numpy())[1:-1]
    ):
        bits = np.zeros(len(by_frequency) + 1, bool)
        bits[set_positions] = True
        bitsets.append(int.from_bytes(np.packbits(bits[:-1]).tobytes()))
    return bitsets
