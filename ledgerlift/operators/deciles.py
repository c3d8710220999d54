"""Exact decile binning of multiple features, and divergence between two binned distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.operators.reshape import melt, sums
from ledgerlift.operators.running_totals import window_clause, running_totals

# Additive smoothing applied to every count, so that an empty bin has a finite logarithm.
_SMOOTHING = 0.5


def aggregate_by_decile(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Return one row per feature and non-empty decile, with its value range and ``aggregates``.

    The aggregates are counts or sums over ``id_cols``; the first must count the rows that define
    the deciles. A value's decile is determined by the number of strictly smaller values, so ties
    fall in the same decile and a feature with many ties leaves some deciles empty.
    """
    count_col = next(iter(aggregates))
    melted_df = melt(
        df, id_cols, {name: f"double({name})" for name in features}, "feature", "value"
    )
    decile_index = (
        f"10 * (running_{count_col} - {count_col}) DIV nullif(total_{count_col}, 0)"
    )
    return (
        running_totals(
            melted_df.filter("value IS NOT NULL"), ["feature"], "value", aggregates
        )
        .groupBy("feature", expr(f"int(least(1 + {decile_index}, 10)) AS decile"))
        .agg(
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            *sums(aggregates),
        )
    )


def jeffreys_divergence(
    deciles_df: DataFrame, p_count_col: str, q_count_col: str, name: str
) -> DataFrame:
    """Compute sum((p - q) * ln(p / q)) per feature from the decile proportions of two count columns.

    The result is 0 for identical distributions and null if either group has no rows.
    """
    p, q = (
        f"({count_col} + {_SMOOTHING}D) / sum({count_col} + {_SMOOTHING}D) {window_clause(['feature'])}"
        for count_col in (p_count_col, q_count_col)
    )
    divergence = f"IF(sum({p_count_col}) > 0 AND sum({q_count_col}) > 0, sum((p - q) * ln(p / q)), NULL)"
    return (
        deciles_df.selectExpr("*", f"{p} AS p", f"{q} AS q")
        .groupBy("feature")
        .agg(expr("int(count(*)) AS deciles"), expr(f"{divergence} AS {name}"))
    )
