"""Vector best-fit packing of document pieces into training sequences.

A sequence has three capacities: tokens, pieces, and attention cost, which under a per-document
mask is the sum of the pieces' squared lengths. In descending length order, each piece is assigned
to the sequence that satisfies all three limits and has the smallest weighted residual norm
afterwards (Panigrahy et al., 2011). Pieces are distributed round-robin by length into pools that
are packed in parallel. Each pool matches the corpus's length distribution, so pooling costs about
one partially filled sequence per pool.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgerlift.operators.joins import lookup_join
from ledgerlift.operators.ordering import with_row_numbers
from ledgerlift.runtime import materialize


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the weight given to the unused fraction of each.

    ``attention`` is a fraction of the attention cost of a single full-length piece.
    """

    tokens: int = 4096
    pieces: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.tokens, self.pieces, self.attention) <= 0 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive, and weights cannot be negative"
            )


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), pool_pieces: int = 4096
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Offsets are contiguous from 0, while sequence ids may have gaps. ``pool_pieces`` is the maximum
    pool size. The result does not depend on the input's order or partitioning.

    Ties in length are broken by id, and ties between sequences by creation order. A piece that
    exceeds the attention capacity by itself gets its own sequence, whereas one that exceeds the
    token capacity raises an error. A null length is treated as 0. Rows with null or duplicate ids
    are packed individually. Existing ``sequence_id`` and ``offset`` columns are replaced, other
    columns pass through, and empty input yields an empty result.
    """
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_id")
        )
    )
    sort_keys = indexed_df.selectExpr(
        "-coalesce(bigint(row.length), 0) AS shortness",
        "row.doc_id",
        "row.piece",
        "row_id",
    )
    ranked_df, num_pieces = with_row_numbers(sort_keys, sort_keys.columns, "rank")
    num_pools = max(math.ceil(num_pieces / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        local_ids, offsets = pack_best_fit(-pool["shortness"].to_numpy(), capacity)
        sequence_ids = local_ids * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row_id": pool["row_id"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        ranked_df.selectExpr(
            "row_id", "shortness", "rank", f"rank % {num_pools} AS pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "row_id bigint, sequence_id bigint, offset bigint")
    )
    packed_df = lookup_join(indexed_df, materialize(assignments), ["row_id"], "inner")
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, extra_cols: Sequence[str] = (), full_length: int | None = None
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``lengths`` and concatenated ``ids``.

    Each column in ``extra_cols`` becomes an array with one value per piece.

    If no piece is empty, pass the token capacity as ``full_length``. A piece of that length is
    then the only one in its sequence, so it is assembled without a shuffle.
    """
    piece_struct = struct(
        *dict.fromkeys(("offset", "doc_id", "length", "ids", *extra_cols))
    )
    is_full = col("length").eqNullSafe(full_length) if full_length else lit(False)
    full_length_df = packed_df.filter(is_full).select(
        "sequence_id", array(piece_struct).alias("parts")
    )
    # A sequence's pieces are scattered across partitions, so map-side aggregation would only spill.
    grouped_df = (
        packed_df.filter(~is_full)
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece_struct)).alias("parts"))
    )
    return grouped_df.unionByName(full_length_df).select(
        "sequence_id",
        expr("parts.doc_id AS doc_ids"),
        expr("parts.length AS lengths"),
        expr("aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"),
        *(col("parts")[name].alias(name) for name in extra_cols),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity.tokens:
        raise ValueError(
            f"pieces must be 0 to {capacity.tokens} tokens long; cut them first"
        )
    limits = np.array(
        [capacity.tokens, capacity.pieces, capacity.attention * capacity.tokens**2]
    )
    scales = np.array(capacity.weights) / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    residuals = np.repeat(limits[:, None].astype(float), len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            sequence_id = candidates[fits][np.argmin(scales @ remaining[:, fits] ** 2)]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            capacity.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets
