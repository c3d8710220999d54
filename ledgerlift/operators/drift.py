"""Feature drift detection between the training population and incoming applicants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlift.operators.deciles import jeffreys_divergence, aggregate_by_decile
from ledgerlift.operators.order_statistics import exact_medians
from ledgerlift.operators.reshape import union_tagged
from ledgerlift.operators.scaling import Standardizer
from ledgerlift.runtime import run_concurrently
from ledgerlift.sources.tables import create_literal_table

_SHIFT_SCHEMA = """feature string, past_mean double, past_std double, new_mean double,
                    mean_shift double, past_median double, new_median double"""


def feature_shift(
    past_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's means and exact medians, with the mean shift in past standard deviations."""
    spark = past_df.sparkSession
    double_exprs = {name: f"double({name})" for name in features}
    past_scaler, new_scaler, past_medians, new_medians = run_concurrently(
        spark,
        lambda: Standardizer.fit(past_df, features),
        lambda: Standardizer.fit(new_df, features),
        lambda: exact_medians(past_df, double_exprs),
        lambda: exact_medians(new_df, double_exprs),
    )
    rows = []
    for name in features:
        past_stats = past_scaler.moments[name]
        new_stats = new_scaler.moments[name]
        shift = (
            (new_stats.mean - past_stats.mean) / past_stats.scale
            if past_stats.rows and new_stats.rows
            else None
        )
        rows.append(
            (
                name,
                past_stats.mean,
                past_stats.std,
                new_stats.mean,
                shift,
                past_medians[name],
                new_medians[name],
            )
        )
    return create_literal_table(spark, rows, _SHIFT_SCHEMA)


def population_stability(
    past_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over the deciles of ``past_df``.

    PSI also detects distribution changes that leave the mean and median unchanged. By convention,
    a value below 0.1 is stable and a value above 0.25 calls for retraining.
    """
    combined_df = union_tagged(
        {"past": past_df.select(*features), "new": new_df.select(*features)}, "period"
    )
    aggregates = {
        "past_rows": "count_if(period = 'past')",
        "new_rows": "count_if(period = 'new')",
    }
    deciles_df = aggregate_by_decile(combined_df, features, ["period"], aggregates)
    return jeffreys_divergence(deciles_df, *aggregates, name="stability_index")
