"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned, sorted and materialized. A prefix sum of the per-partition totals
then gives each partition's offset. Results depend only on the sort order, not on the partition
boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, literal
from ledgerlift.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers ordered by ``order_by``; also return the row count."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset_expr, row_count = _partition_offsets(sorted_df, "1")
    return (
        sorted_df.withColumn(output_column, expr(f"{offset_expr} + _place")).drop(
            "_range", "_place"
        ),
        row_count,
    )


def with_preceding_total(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_column: str
) -> DataFrame:
    """Add the running sum of ``value_expr`` ordered by ``order_by``, excluding the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset_expr, _ = _partition_offsets(sorted_df, value_expr)
    local_sum = f"sum({value_expr}) OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return sorted_df.withColumn(
        output_column, expr(f"{offset_expr} + {local_sum} - {value_expr}")
    ).drop("_range", "_place")


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS _place",
        )
    )


def _partition_offsets(sorted_df: DataFrame, value_expr: str) -> tuple[str, int]:
    totals = dict(sorted_df.groupBy("_range").agg(expr(f"sum({value_expr})")).collect())
    ordered_totals = (
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_totals, initial=0)
    return f"{array(map(literal, offsets))}[_range]", total
