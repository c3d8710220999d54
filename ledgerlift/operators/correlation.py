"""Pearson correlations that return null instead of failing on constant or empty columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, double, literal
from ledgerlift.functions.numeric import finite_or_null
from ledgerlift.operators.scaling import Standardizer

# Round to this many decimals when ranking, so that floating-point noise cannot break ties.
_TIE_DECIMALS = 9

# Squaring values above this threshold could overflow, so they are rescaled by a power of two.
_HUGE, _HUGE_UNIT = 1e100, 2.0**600


def label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by their signed correlation with the label, descending with nulls last.

    ``sample_size`` is the number of labelled rows. The ranking window sees only one row per feature.
    """
    feature_values = array(f"double({name})" for name in features)
    unscaled_corr, rescaled_corr = (
        f"try_divide(covar_pop({x}, target), stddev_pop({x}) * stddev_pop(y))"
        for x in ("x", f"x / {double(_HUGE_UNIT)}")
    )
    pearson = f"IF(greatest(-min(x), max(x)) > {double(_HUGE)}, {rescaled_corr}, {unscaled_corr})"
    feature_stats_df = (
        df.filter("target IS NOT NULL")
        .selectExpr("target", f"posexplode({feature_values}) AS (slot, x)")
        .selectExpr("*", "IF(x IS NULL, NULL, target) AS y")
        .groupBy("slot")
        .agg(
            expr(f"IF(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS r"),
            expr("count(*) AS sample_size"),
        )
    )
    order_by = f"round(correlation, {_TIE_DECIMALS}) DESC NULLS LAST, feature"
    return (
        _build_feature_index(df, features)
        .join(feature_stats_df, "slot", "left")
        .selectExpr(
            "feature",
            f"{finite_or_null('r')} AS correlation",
            "coalesce(sample_size, 0) AS sample_size",
        )
        .selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS correlation_rank")
    )


def top_correlations(correlations_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-ranked correlations, which may include negative ones."""
    return correlations_df.filter(f"correlation_rank <= {k}")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the upper triangle of the correlation matrix, for features with no missing values.

    Each correlation is the mean product of two z-scores, so the second pass needs only sums.
    """
    standardizer = Standardizer.fit(df, features)
    z_scores = array(
        standardizer.z_score(name) if standardizer.moments[name].std else "double(NULL)"
        for name in features
    )
    mean_products = array(f"sum(z * zs[{i}]) / count(*)" for i in range(len(features)))
    matrix_df = (
        df.selectExpr(f"{z_scores} AS zs")
        .selectExpr("zs", "posexplode_outer(zs) AS (slot, z)")
        .groupBy("slot")
        .agg(expr(f"{mean_products} AS correlations"))
    )
    return (
        _build_feature_index(df, features)
        .join(matrix_df, "slot", "left")
        .selectExpr(
            "*", f"posexplode({array(map(literal, features))}) AS (other, feature_b)"
        )
        .filter("slot < other")
        .selectExpr(
            "feature AS feature_a", "feature_b", "correlations[other] AS correlation"
        )
    )


def _build_feature_index(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_names = array(map(literal, features))
    return df.sparkSession.sql(f"SELECT posexplode({feature_names}) AS (slot, feature)")
