"""Default rates by group and by feature decile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.numeric import percent
from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.operators.deciles import jeffreys_divergence, aggregate_by_decile
from ledgerlift.operators.metrics import CLASS_COUNTS

# Groups with fewer applications are too noisy for the default curve.
MIN_GROUP_SIZE = 100


def default_rate_by(
    df: DataFrame, group_cols: Sequence[str], *extra_aggregates: str, rows: str = "1"
) -> DataFrame:
    """Compute the default rate and labelled count per group, weighting each row by ``rows``."""
    labelled_count = f"sum(IF(target IS NULL, 0, {rows}))"
    return df.groupBy(*group_cols).agg(
        expr(
            f"100 * try_divide(sum(target * {rows}), {labelled_count}) AS default_rate_pct"
        ),
        expr(f"{labelled_count} AS sample_size"),
        *map(expr, extra_aggregates),
    )


def default_rate_by_history(df: DataFrame, rows: str = "1") -> DataFrame:
    """Compute the default rate for applicants with and without ledger history."""
    return default_rate_by(df, ["has_pos_history"], rows=rows)


def default_rate_by_loan_count(
    df: DataFrame, min_size: int = MIN_GROUP_SIZE, limit: int = 10, rows: str = "1"
) -> DataFrame:
    """Compute the default rate for the ``limit`` lowest loan counts, including 0, that meet ``min_size``."""
    rates_df = default_rate_by(df, ["pos_loan_count"], rows=rows)
    return (
        rates_df.filter(f"sample_size >= {min_size}")
        .orderBy("pos_loan_count")
        .limit(limit)
    )


def default_rate_by_decile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the default rate per feature and exact decile; see ``aggregate_by_decile``."""
    aggregates = {"sample_size": "count(*)", "defaults": "sum(target)"}
    deciles_df = aggregate_by_decile(
        df.filter("target IS NOT NULL"), features, ["target"], aggregates
    )
    rate_expr = percent("defaults", "sample_size")
    return deciles_df.selectExpr(
        "* EXCEPT (defaults)", f"{rate_expr} AS default_rate_pct"
    )


def information_value(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's information value (IV) from its default and repaid counts by decile.

    Unlike correlation or AUC, IV also detects non-monotonic relationships such as U-shaped risk.
    """
    aggregates = {"rows": "count(*)", **CLASS_COUNTS}
    deciles_df = aggregate_by_decile(
        df.filter(IS_LABELLED), features, ["target"], aggregates
    )
    return jeffreys_divergence(deciles_df, *CLASS_COUNTS, name="information_value")
