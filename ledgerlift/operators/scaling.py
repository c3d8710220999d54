"""Min-max scaling and standardization, fitted on one table and applied to others as literals."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, double


@dataclass(frozen=True)
class MinMaxScaler:
    """Min-max scaler holding each column's (min, max); both are None if it had no values."""

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        """Compute the bounds of all columns in one pass."""
        bound_exprs = (
            f"array(double(min({name})), double(max({name})))" for name in columns
        )
        return cls(dict(zip(columns, map(tuple, df.selectExpr(*bound_exprs).first()))))

    def scaled(self, name: str) -> str:
        """Return SQL for (x - min) / (max - min), unclipped; constant columns are divided by 1."""
        low, high = self.bounds[name]
        value_range = 1 if low == high else high - low
        return f"({name} - {double(low)}) / {double(value_range)}"


class Moments(NamedTuple):
    """A column's non-null count, mean and population standard deviation."""

    rows: int = 0
    mean: float | None = None
    std: float | None = None

    @property
    def scale(self) -> float | None:
        """The z-score divisor: the standard deviation, or 1 for a constant column."""
        return 1.0 if self.std == 0 else self.std


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler holding each column's fitted moments."""

    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute the moments of all columns in one pass."""
        return cls.fit_each(df, columns, ["true"])[0]

    @classmethod
    def fit_each(
        cls, df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
    ) -> list["Standardizer"]:
        """Fit one standardizer per SQL condition on its matching rows, all in one pass."""
        values = array(f"double({name})" for name in columns)
        summary = (
            df.selectExpr(
                *columns, f"posexplode({array(conditions)}) AS (subset, is_member)"
            )
            .filter("is_member")
            .selectExpr("subset", f"posexplode({values}) AS (slot, value)")
            .groupBy("subset", "slot")
            .agg(
                expr("count(value) AS rows"),
                expr("avg(value) AS mean"),
                expr("stddev_pop(value) AS std"),
                expr("min(value) AS low"),
                expr("max(value) AS high"),
            )
        )
        subset_moments = [dict.fromkeys(columns, Moments()) for _ in conditions]
        for row in summary.filter("rows > 0").collect():
            name = columns[row.slot]
            subset_moments[row.subset][name] = _corrected_moments(
                row, df, name, conditions[row.subset]
            )
        return [cls(moments) for moments in subset_moments]

    def z_score(self, name: str) -> str:
        """Return SQL for (x - mean) / std, which is null if the fitted column had no values."""
        moments = self.moments[name]
        return f"({name} - {double(moments.mean)}) / {double(moments.scale)}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns({name: expr(self.z_score(name)) for name in self.moments})


def _corrected_moments(
    summary: Row, df: DataFrame, name: str, condition: str
) -> Moments:
    """Correct the moments for rounding error in constant columns and overflow on large values."""
    if summary.low == summary.high:
        return Moments(summary.rows, summary.low, 0.0)
    if math.isfinite(summary.mean) and math.isfinite(summary.std):
        return Moments(summary.rows, summary.mean, summary.std)
    max_abs = max(abs(summary.low), abs(summary.high))
    rescaled_df = df.filter(condition).selectExpr(
        f"{name} / {double(max_abs)} AS value"
    )
    mean, std = rescaled_df.selectExpr("avg(value)", "stddev_pop(value)").first()
    return Moments(summary.rows, mean * max_abs, std * max_abs)
