"""Helpers for aggregating, unpivoting and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import literal, quoted


def to_agg_columns(agg_exprs: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of aliases to SQL aggregates into columns for ``agg``."""
    return [expr(f"{aggregate} AS {name}") for name, aggregate in agg_exprs.items()]


def sums(columns: Iterable[str]) -> list[Column]:
    """Build ``agg`` expressions that sum each column and keep its name."""
    return to_agg_columns({name: f"sum({name})" for name in columns})


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``value_exprs`` entry (name to SQL expression)."""
    structs = ", ".join(
        f"struct({literal(name)} AS {name_column}, {value} AS {value_column})"
        for name, value in value_exprs.items()
    )
    return df.selectExpr(*id_columns, f"inline(array({structs}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, with each row's source name in a leading ``tag_column``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {tag_column}", "*")
        for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    stacked = union_all(summaries)
    return stacked.selectExpr(
        *(f"max({name}) AS {name}" for name in map(quoted, stacked.columns))
    )


def fill_missing_groups(
    result: DataFrame, groups: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Left join ``groups`` to ``result``, filling ``count_columns`` with 0 for empty groups."""
    return groups.join(result, groups.columns, "left").fillna(0, list(count_columns))
