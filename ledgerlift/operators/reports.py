"""Report tables that present the study's results for charts and analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerlift.functions.literals import array, literal, is_in
from ledgerlift.functions.numeric import round_half_even
from ledgerlift.operators import default_rates
from ledgerlift.operators.correlation import label_correlations, top_correlations
from ledgerlift.operators.metrics import CONFUSION_CELLS, RATE_METRICS, auc_lift
from ledgerlift.operators.reshape import melt, union_all
from ledgerlift.schema import BASELINE_FEATURES, ENHANCED_FEATURES, MODELS

# Grouping keys for ``aggregate_group_stats``, whose output feeds all count-based reports.
GROUP_STATS_KEYS = ("target", "pos_loan_count", "has_pos_history")


def risk_tables(df: DataFrame, group_stats: DataFrame) -> dict[str, DataFrame]:
    """Build default rates by loan count and by history, and the top correlations with default."""
    labelled_stats = group_stats.filter("target IS NOT NULL")
    return {
        "by_loan_count": default_rates.default_rate_by_loan_count(
            labelled_stats, rows="rows"
        ),
        "by_history": default_rates.default_rate_by_history(
            labelled_stats, rows="rows"
        ),
        "top_correlations": top_correlations(label_correlations(df, ENHANCED_FEATURES)),
    }


def stack_risk_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``risk_tables`` into one table of (report, item, value, sample_size)."""
    report_columns = {
        "by_loan_count": ("pos_loan_count", "default_rate_pct"),
        "by_history": ("has_pos_history", "default_rate_pct"),
        "top_correlations": ("feature", "correlation"),
    }
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS report",
            f"string({item}) AS item",
            f"{value} AS value",
            "sample_size",
        )
        for name, (item, value) in report_columns.items()
    )


def metrics_report(metrics: DataFrame, decimals: int = 4) -> DataFrame:
    """Return the test metrics of each model and feature set, rounded for display."""
    return metrics.selectExpr(
        "model",
        "feature_set",
        "sample_size AS test_rows",
        "positives AS test_defaults",
        *CONFUSION_CELLS,
        *(
            f"{round_half_even(name, decimals)} AS {name}"
            for name in (*RATE_METRICS, "auc")
        ),
    )


def lift_report(metrics: DataFrame) -> DataFrame:
    """Return each model's unrounded test AUC without and with ledger features, and the lift."""
    lift = auc_lift(metrics, ["model"])
    return lift.withColumnsRenamed(
        {"sample_size": "test_rows", "positives": "test_defaults"}
    )


def importance_report(importances: DataFrame) -> DataFrame:
    """Add the percentage, feature family and rank to (feature, importance) rows."""
    return with_family_and_rank(
        importances.selectExpr("*", "100 * importance AS importance_pct")
    )


def with_family_and_rank(importances: DataFrame) -> DataFrame:
    """Label each feature as traditional or ledger-derived, and rank by importance.

    The ranking window is unpartitioned, so the input should be small.
    """
    return importances.selectExpr(
        "feature",
        f"IF({is_in('feature', BASELINE_FEATURES)}, 'traditional', 'pos') AS family",
        "* EXCEPT (feature)",
        "row_number() OVER (ORDER BY importance DESC, feature) AS importance_rank",
    )


def top_importances(importances: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of the ``importance_report``."""
    return importance_report(importances).filter(f"importance_rank <= {k}")


def default_curve_report(df: DataFrame, limit: int = 8, rows: str = "1") -> DataFrame:
    """Return the default rate by loan count, limited to the lowest counts for charting."""
    return default_rates.default_rate_by_loan_count(df, limit=limit, rows=rows)


def confusion_report(
    metrics: DataFrame, model: str = "RandomForest", feature_set: str = "enhanced"
) -> DataFrame:
    """Return the confusion matrix and key metrics for one model and feature set."""
    fit_name = f"{model}_{feature_set.capitalize()}"
    fit_metrics = metrics.filter(
        f"model = {literal(model)} AND feature_set = {literal(feature_set)}"
    )
    return fit_metrics.selectExpr(
        f"{literal(fit_name)} AS fit",
        "sample_size AS test_rows",
        *CONFUSION_CELLS,
        *(
            f"100 * {name} AS {name}_pct"
            for name in ("accuracy", "precision", "recall")
        ),
        "auc",
    )


def study_tables(
    group_stats: DataFrame, metrics: DataFrame, importances: DataFrame
) -> dict[str, DataFrame]:
    """Build the four study reports: lift, importances, default curve and confusion matrix."""
    return {
        "auc_lift": lift_report(metrics),
        "importance": top_importances(importances),
        "default_curve": default_curve_report(group_stats, rows="rows"),
        "confusion": confusion_report(metrics),
    }


def stack_study_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the ``study_tables`` into one table of (report, item_no, item, measure, value)."""
    importance = tables["importance"].selectExpr("*", "family = 'pos' AS is_pos_family")
    return union_all(
        [
            _melt_measures(
                "auc_lift",
                tables["auc_lift"],
                item="model",
                item_no=f"array_position({array(map(literal, MODELS))}, model)",
                measures=("baseline_auc", "enhanced_auc", "lift_pct", "improved"),
            ),
            _melt_measures(
                "importance",
                importance,
                item="feature",
                item_no="importance_rank",
                measures=("importance", "importance_pct", "is_pos_family"),
            ),
            _melt_measures(
                "default_curve",
                tables["default_curve"],
                item="pos_loan_count",
                item_no="row_number() OVER (ORDER BY pos_loan_count)",
                measures=("default_rate_pct", "sample_size"),
            ),
            _melt_measures(
                "confusion",
                tables["confusion"],
                item="fit",
                item_no="1",
                measures=tables["confusion"].drop("fit").columns,
            ),
        ]
    )


def _melt_measures(
    report_name: str, df: DataFrame, item: str, item_no: str, measures: Sequence[str]
) -> DataFrame:
    wide_df = df.selectExpr(
        f"'{report_name}' AS report",
        f"int({item_no}) AS item_no",
        f"string({item}) AS item",
        *measures,
    )
    value_exprs = {name: f"double({name})" for name in measures}
    return melt(wide_df, ["report", "item_no", "item"], value_exprs, "measure", "value")
