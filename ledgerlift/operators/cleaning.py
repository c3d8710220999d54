"""Imputation of missing values, infinities and the not-employed sentinel in application data."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.literals import double, quoted
from ledgerlift.functions.numeric import finite_or_null, nan_to_null
from ledgerlift.operators.order_statistics import (
    RankedColumns,
    approximate_medians,
    median_ranks,
    median_from_middle_values,
)
from ledgerlift.schema import (
    BASELINE_FEATURES,
    ENHANCED_FEATURES,
    NOT_EMPLOYED_SENTINEL,
)

_FINITE_FEATURES = {name: finite_or_null(name) for name in BASELINE_FEATURES}


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark treats NaN as a very large number, not as missing."""
    return df.withColumns(
        {name: F.expr(nan_to_null(quoted(name))) for name in float_columns(df)}
    )


@dataclass(frozen=True)
class Cleaner:
    """Median imputer for the baseline features.

    Null, NaN and infinite values are replaced with the column median. ``days_employed`` is imputed
    in two steps: missing values get a median that includes the not-employed sentinels, then the
    sentinels get ``employed_median``, which includes the values imputed in the first step. The
    median is None for a column with no valid values.
    """

    medians: Mapping[str, float | None]
    employed_median: float | None

    @classmethod
    def fit(cls, applications: DataFrame) -> "Cleaner":
        """Compute the exact medians, with no extra passes for ``employed_median``.

        ``employed_median`` is the median of the observed durations plus g copies of the initial
        median, where g is the number of missing values. The k-th value of that combined set is
        the initial median, clamped between the observed values at ranks k - g and k.
        """
        days_expr = finite_or_null("days_employed")
        helper_exprs = {
            "real": f"nullif({days_expr}, {NOT_EMPLOYED_SENTINEL})",
            "gaps": f"IF({days_expr} IS NULL, 0D, NULL)",
        }
        ranked = RankedColumns(applications, _FINITE_FEATURES | helper_exprs)
        num_observed = ranked.count("real")
        num_missing = ranked.count("gaps")
        middle_ranks = {
            name: median_ranks(ranked.count(name))
            for name in (*BASELINE_FEATURES, "real")
        }
        imputed_ranks = median_ranks(num_observed + num_missing)
        values = ranked.values_at(
            [(name, rank) for name, ranks in middle_ranks.items() for rank in ranks]
            + [
                ("real", rank)
                for k in imputed_ranks
                for rank in (k - num_missing, k)
                if 1 <= rank <= num_observed
            ]
        )
        medians = {
            name: median_from_middle_values(
                [values[name, k] for k in middle_ranks[name]]
            )
            for name in middle_ranks
        }
        initial_median = medians["days_employed"]
        employed_median = medians.pop("real")

        def imputed_value_at(k: int) -> float:
            lower_bound = values.get(("real", k - num_missing), -math.inf)
            return min(
                max(initial_median, lower_bound), values.get(("real", k), math.inf)
            )

        if initial_median not in (None, NOT_EMPLOYED_SENTINEL):
            employed_median = median_from_middle_values(
                [imputed_value_at(k) for k in imputed_ranks]
            )
        return cls(medians, employed_median)

    @classmethod
    def fit_approximately(cls, applications: DataFrame) -> "Cleaner":
        """Fit using ``approximate_medians`` instead of exact medians."""
        medians = approximate_medians(applications, _FINITE_FEATURES)
        employed_medians = approximate_medians(
            applications, {"days": _clean_days_employed(medians)}
        )
        return cls(medians, employed_medians["days"])

    def apply(self, applications: DataFrame) -> DataFrame:
        """Impute the baseline features and replace non-finite values in non-feature columns with null."""
        non_feature_cols = [
            name
            for name in float_columns(applications)
            if name not in ENHANCED_FEATURES
        ]
        clean_exprs = {name: finite_or_null(quoted(name)) for name in non_feature_cols}
        clean_exprs |= {
            name: _impute_median(name, self.medians) for name in BASELINE_FEATURES
        }
        clean_exprs["days_employed"] = (
            f"coalesce({_clean_days_employed(self.medians)}, {double(self.employed_median)})"
        )
        return applications.withColumns(
            {name: F.expr(expr) for name, expr in clean_exprs.items()}
        )


def _impute_median(name: str, medians: Mapping[str, float | None]) -> str:
    return f"coalesce({finite_or_null(name)}, {double(medians[name])})"


def _clean_days_employed(medians: Mapping[str, float | None]) -> str:
    return (
        f"nullif({_impute_median('days_employed', medians)}, {NOT_EMPLOYED_SENTINEL})"
    )
