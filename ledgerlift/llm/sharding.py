"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

The cipher's domain is a rectangle just large enough for all rows. The few outputs beyond the last
row are re-encrypted until they are in range (cycle walking; Black and Rogaway, 2002). A row's
shard and slot can therefore be computed from just the seed, the row count and its row number.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from ledgerlift.functions.literals import literal, quoted
from ledgerlift.operators.ordering import with_row_numbers
from ledgerlift.schema import SEED

_FEISTEL_ROUNDS = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Add ``shard`` and ``slot``, contiguous from 0, with shard sizes differing by at most one.

    Rows are numbered by the ``order_by`` columns, nulls first, so the result does not depend on
    input partitioning. Tied rows, including duplicates, each get a distinct position but may swap
    positions between runs. Existing ``shard`` and ``slot`` columns are replaced, all other columns
    pass through unchanged, and empty input yields an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = {f"key_{i}": col(quoted(name)) for i, name in enumerate(order_by)}
    passthrough_cols = [quoted(name) for name in df.drop("shard", "slot").columns]
    keyed_df = df.select(
        struct(*passthrough_cols).alias("row"),
        *(c.alias(k) for k, c in sort_keys.items()),
    )
    numbered_df, num_rows = with_row_numbers(keyed_df, list(sort_keys), "number")
    return numbered_df.withColumn(
        "position", expr(permuted("number", num_rows, seed))
    ).selectExpr(
        "row.*",
        f"int(position % {num_shards}) AS shard",
        f"position DIV {num_shards} AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard; reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permuted(index_expr: str, num_rows: int, seed: int = SEED) -> str:
    """Build SQL that maps ``index_expr`` through a seeded permutation of 0 to ``num_rows - 1``."""
    height = math.isqrt(max(num_rows - 1, 0)) + 1
    width = max(-(-num_rows // height), 1)

    def encrypt(value: str) -> str:
        round_hash = f"pmod(xxhash64({literal(seed)}, pass, x % {width}), {height})"
        round_expr = (
            f"x % {width} * {height} + (x DIV {width} + {round_hash}) % {height}"
        )
        return f"aggregate(sequence(1, {_FEISTEL_ROUNDS}), bigint({value}), (x, pass) -> {round_expr})"

    # Cycle walking never revisits a value, so the number of out-of-range values bounds its length.
    steps = f"sequence(0, {height * width - num_rows})"
    cycle_walk = (
        f"aggregate({steps}, start, (y, step) -> IF(y < {num_rows}, y, {encrypt('y')}))"
    )
    return f"transform(array({encrypt(index_expr)}), start -> IF(start < {num_rows}, start, {cycle_walk}))[0]"
