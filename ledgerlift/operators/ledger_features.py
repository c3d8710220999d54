"""Frequency, payment quality and recency features from the monthly loan ledger.

All features are derived from *totals*: partial aggregates (counts, sums, minima and maxima) that
can be merged in any order. Records are aggregated by loan first and then by customer. This limits
skew: a heavy customer is spread across tasks by loan, and contributes only one row per task to
the final aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.literals import array, quoted
from ledgerlift.functions.numeric import ratio_or_zero
from ledgerlift.functions.records import (
    DISTINCT_MONTH_COUNT,
    IS_LATE,
    MONTH_BITMAP_BUCKET,
)
from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.runtime import estimate_task_count
from ledgerlift.schema import LEDGER_FEATURES

# Added to the years of history to avoid division by zero for customers without dated records.
_YEARS_EPSILON = 0.001

# Partitioning keys used by ``_repartition_by_loan``.
_LOAN_GROUP_KEYS = ("sk_id_curr", "sk_id_prev", "portion")

# Maps each total to its per-record expression and the aggregate function that merges it.
_TOTALS = {
    "records": ("1", "sum"),
    "late_records": (IS_LATE, "sum"),
    "dated_records": ("int(months_balance IS NOT NULL)", "sum"),
    "first_month": ("months_balance", "min"),
    "last_month": ("months_balance", "max"),
    "dpd_records": ("int(sk_dpd IS NOT NULL)", "sum"),
    "dpd_sum": ("sk_dpd", "sum"),
    "dpd_max": ("sk_dpd", "max"),
    "dpd_def_records": ("int(sk_dpd_def IS NOT NULL)", "sum"),
    "dpd_def_sum": ("sk_dpd_def", "sum"),
    "dpd_def_max": ("sk_dpd_def", "max"),
}
TOTAL_COLUMNS = dict.fromkeys(_TOTALS, "bigint")

# SQL expression for each feature, based on the totals and ``loans`` (the distinct loan count).
FEATURE_FORMULAS = {
    "pos_loan_count": "loans",
    "pos_total_months": "dated_records",
    "pos_loans_per_year": f"loans / (dated_records / 12 + {_YEARS_EPSILON}D)",
    "sk_dpd_mean": ratio_or_zero("dpd_sum", "dpd_records"),
    "sk_dpd_max": "coalesce(dpd_max, 0L)",
    "sk_dpd_sum": "coalesce(dpd_sum, 0L)",
    "sk_dpd_def_mean": ratio_or_zero("dpd_def_sum", "dpd_def_records"),
    "sk_dpd_def_max": "coalesce(dpd_def_max, 0L)",
    "sk_dpd_def_sum": "coalesce(dpd_def_sum, 0L)",
    "pos_ontime_pct": "100 * (1 - late_records / records)",
    "pos_months_since_last": "coalesce(abs(last_month), 0L)",
    "pos_months_since_first": "coalesce(abs(first_month), 0L)",
}


def record_totals(ledger: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``extra_exprs`` and the per-record value of each total."""
    return ledger.selectExpr(
        *extra_exprs, *(f"{expr} AS {name}" for name, (expr, _) in _TOTALS.items())
    )


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge the totals within a group."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _TOTALS.items()
    ]


def features_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute the twelve ledger features from the totals and the ``loans`` column."""
    return totals.selectExpr(
        *keys, *(f"{FEATURE_FORMULAS[n]} AS {n}" for n in LEDGER_FEATURES)
    )


def _repartition_by_loan(ledger: DataFrame, totals_per_loan: int = 1) -> DataFrame:
    """Drop records without a customer id and repartition by loan into bounded-size partitions.

    The ledger is stored in month order, so the larger it is, the fewer records of a loan share a
    file split, and map-side aggregation would need memory for nearly every record. Records without
    a loan id need not be co-located, so they are salted with their input partition id
    (``portion``).
    """
    return (
        ledger.filter("sk_id_curr IS NOT NULL")
        .withColumn(
            "portion", F.expr("IF(sk_id_prev IS NULL, spark_partition_id(), 0)")
        )
        .repartition(totals_per_loan * estimate_task_count(ledger), *_LOAN_GROUP_KEYS)
    )


def loan_totals(ledger: DataFrame, views: Mapping[str, str] | None = None) -> DataFrame:
    """Aggregate totals by customer and loan; null loan ids may yield several rows per customer.

    ``views`` maps column prefixes to boolean filter columns. If given, the totals of all views are
    computed in one scan and output under their prefixes; use ``select_loan_view`` to extract one.
    """
    views = views or {}
    partitioned = _repartition_by_loan(ledger, totals_per_loan=len(views) or 1)
    records = record_totals(partitioned, *_LOAN_GROUP_KEYS, *views.values())
    view_aggs = [
        F.expr(f"{agg_func}({name}) FILTER (WHERE {filter_column}) AS {prefix}{name}")
        for prefix, filter_column in views.items()
        for name, (_, agg_func) in _TOTALS.items()
    ]
    return (
        records.groupBy(*_LOAN_GROUP_KEYS)
        .agg(*(view_aggs or total_aggregates()))
        .drop("portion")
    )


def select_loan_view(loans: DataFrame, prefix: str = "") -> DataFrame:
    """Select one view from the output of ``loan_totals`` and strip its column ``prefix``."""
    return loans.filter(f"{prefix}records > 0").selectExpr(
        "sk_id_curr", "sk_id_prev", *(f"{prefix}{name} AS {name}" for name in _TOTALS)
    )


def features_from_loans(
    loans: DataFrame, by: Sequence[str] = ("sk_id_curr",), cutoffs: Sequence[int] = ()
) -> DataFrame:
    """Compute the twelve features per customer from the output of ``loan_totals``.

    With ``cutoffs``, features are computed as of each ``months_back`` value, using only totals that
    end before it. In that case, no row of ``loans`` may span a cutoff.
    """
    if cutoffs:
        return features_from_totals(
            _totals_as_of(loans, by, cutoffs), "months_back", *by
        )
    totals = loans.groupBy(*by).agg(
        F.expr("count(sk_id_prev) AS loans"), *total_aggregates()
    )
    return features_from_totals(totals, *by)


def _totals_as_of(
    loans: DataFrame, by: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Aggregate totals per group and cutoff, exploding the cutoffs only after the shuffle."""
    agg_exprs = {"loans": "count(sk_id_prev)"}
    agg_exprs |= {
        name: f"{agg_func}({name})" for name, (_, agg_func) in _TOTALS.items()
    }

    def build_cutoff_struct(cutoff: int) -> str:
        cutoff_filter = f"FILTER (WHERE last_month < {-cutoff})"
        columns = ", ".join(
            f"{expr} {cutoff_filter} AS {name}" for name, expr in agg_exprs.items()
        )
        return f"struct({cutoff} AS months_back, {columns})"

    return (
        loans.groupBy(*by)
        .agg(F.expr(array(map(build_cutoff_struct, cutoffs))).alias("cutoffs"))
        .selectExpr(*by, "inline(cutoffs)")
        .filter("records > 0")
        .withColumns(
            {m: F.expr(f"{m} + months_back") for m in ("first_month", "last_month")}
        )
    )


def customer_features(ledger: DataFrame) -> DataFrame:
    """Compute the twelve features for every customer in a single scan of the ledger.

    Every record counts, so two loans in one month are two months of history. A feature with no
    non-null inputs defaults to 0.
    """
    return features_from_loans(loan_totals(ledger))


def customer_features_as_of(
    ledger: DataFrame, months_back: Sequence[int] = (6, 12, 24, 36)
) -> DataFrame:
    """Compute features as of each ``months_back`` cutoff, using only strictly earlier records.

    Records are aggregated by loan and span (the interval between two cutoffs), then by customer,
    and only then exploded to one row per cutoff. A cutoff that includes any span of a loan includes
    its oldest, so only that span keeps the loan id and each loan is counted once.
    """
    cutoffs = sorted(set(months_back))
    span_index = " + ".join(f"int(months_balance < {-cutoff})" for cutoff in cutoffs)
    records = record_totals(
        _repartition_by_loan(ledger.filter(f"months_balance < {-cutoffs[0]}")),
        *_LOAN_GROUP_KEYS,
        f"{span_index} AS span",
    )
    is_oldest = f"row_number() OVER (PARTITION BY {', '.join(_LOAN_GROUP_KEYS)} ORDER BY span DESC) = 1"
    spans = (
        records.groupBy(*_LOAN_GROUP_KEYS, "span")
        .agg(*total_aggregates())
        .withColumn("sk_id_prev", F.expr(f"IF({is_oldest}, sk_id_prev, NULL)"))
    )
    return features_from_loans(spans, cutoffs=cutoffs)


def loan_summary(ledger: DataFrame) -> DataFrame:
    """Summarize duration, payment quality and recency for each (customer, loan) pair."""
    keys = ("sk_id_curr", "sk_id_prev")
    records = record_totals(
        ledger.dropna(subset=keys),
        *keys,
        "months_balance",
        f"{MONTH_BITMAP_BUCKET} AS month_block",
    )
    return (
        records.groupBy(*keys, "month_block")
        .agg(F.expr(f"{DISTINCT_MONTH_COUNT} AS months"), *total_aggregates())
        .groupBy(*keys)
        .agg(F.expr("sum(months) AS distinct_months"), *total_aggregates())
        .selectExpr(
            *keys,
            "records AS record_count",
            "distinct_months",
            "first_month",
            "last_month",
            *(
                f"{FEATURE_FORMULAS[n]} AS {n}"
                for n in ("sk_dpd_mean", "sk_dpd_max", "sk_dpd_sum")
            ),
            f"{FEATURE_FORMULAS['pos_ontime_pct']} AS ontime_pct",
        )
    )


def with_late_flag(ledger: DataFrame) -> DataFrame:
    """Add ``is_late``: 1 for a record that is past due, else 0."""
    return ledger.withColumn("is_late", F.expr(IS_LATE))


def ledger_customers(ledger: DataFrame) -> DataFrame:
    """Return distinct non-null customer ids; pass to ``attach_features`` for the history flag."""
    return ledger.select("sk_id_curr").filter("sk_id_curr IS NOT NULL").distinct()


def loan_counts(ledger: DataFrame) -> DataFrame:
    """Compute ``pos_loan_count`` per customer, reading only the ledger's two key columns."""
    return customer_features(ledger).select("sk_id_curr", "pos_loan_count")


def attach_features(
    applications: DataFrame, features: DataFrame, unique_customers: bool = False
) -> DataFrame:
    """Left join customer ``features`` onto the applications and add ``has_pos_history``.

    For customers without history, every feature is 0, including the on-time percentage. Set
    ``unique_customers`` when each customer has at most one application, to skip hot key detection.
    """
    flagged_features = features.selectExpr("*", "1 AS has_pos_history")
    if unique_customers:
        joined = applications.join(flagged_features, "sk_id_curr", "left")
    else:
        joined = skew_safe_join(applications, flagged_features, ["sk_id_curr"], "left")
    feature_columns = [
        name for name in flagged_features.columns if name != "sk_id_curr"
    ]
    return joined.selectExpr(
        *map(quoted, applications.columns),
        *(f"coalesce({name}, 0) AS {name}" for name in feature_columns),
    )
