"""DuckDB SQL equivalents of the feature jobs, run against views named after the input tables."""

from ledgerlift.schema import BASELINE_FEATURES, ENHANCED_FEATURES, LEDGER_FEATURES


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


FEATURE_AGGREGATES = """
    count(DISTINCT sk_id_prev) AS pos_loan_count,
    count(months_balance) AS pos_total_months,
    count(DISTINCT sk_id_prev) / (count(months_balance) / 12 + 1e-3) AS pos_loans_per_year,
    coalesce(sum(sk_dpd)::DOUBLE / count(sk_dpd), 0) AS sk_dpd_mean,
    coalesce(max(sk_dpd), 0) AS sk_dpd_max,
    coalesce(sum(sk_dpd), 0)::BIGINT AS sk_dpd_sum,
    coalesce(sum(sk_dpd_def)::DOUBLE / count(sk_dpd_def), 0) AS sk_dpd_def_mean,
    coalesce(max(sk_dpd_def), 0) AS sk_dpd_def_max,
    coalesce(sum(sk_dpd_def), 0)::BIGINT AS sk_dpd_def_sum,
    100 * (1 - count(*) FILTER (sk_dpd > 0) / count(*)) AS pos_ontime_pct,
    coalesce(abs(max(months_balance)), 0) AS pos_months_since_last,
    coalesce(abs(min(months_balance)), 0) AS pos_months_since_first
"""

LEDGER_LATE_FLAGS = """
SELECT sk_id_prev, sk_id_curr, months_balance, sk_dpd, coalesce(sk_dpd > 0, false)::INT AS is_late
FROM pos_ledger
"""

LOAN_REPAYMENT_SUMMARY = """
SELECT sk_id_curr, sk_id_prev, count(*) AS record_count,
       count(DISTINCT months_balance) AS distinct_months,
       min(months_balance) AS first_month, max(months_balance) AS last_month,
       coalesce(avg(sk_dpd), 0) AS sk_dpd_mean, coalesce(max(sk_dpd), 0) AS sk_dpd_max,
       coalesce(sum(sk_dpd), 0)::BIGINT AS sk_dpd_sum,
       100 * (1 - count(*) FILTER (sk_dpd > 0) / count(*)) AS ontime_pct
FROM pos_ledger
WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
GROUP BY sk_id_curr, sk_id_prev
"""


def customer_features_sql(ledger: str) -> str:
    """The customer features of any ledger relation."""
    return f"""
    SELECT sk_id_curr, {FEATURE_AGGREGATES}
    FROM {ledger} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    """


CUSTOMER_FEATURES = customer_features_sql("pos_ledger")

CUSTOMER_FEATURES_AS_OF = f"""
WITH dated AS (SELECT *, unnest([6, 12, 24, 36]) AS months_back FROM pos_ledger),
shifted AS (
    SELECT * REPLACE (months_balance + months_back AS months_balance)
    FROM dated WHERE dated.months_balance < -months_back AND sk_id_curr IS NOT NULL
)
SELECT months_back, sk_id_curr, {FEATURE_AGGREGATES} FROM shifted GROUP BY months_back, sk_id_curr
"""


def with_ledger_features(relation: str, ledger: str = "pos_ledger") -> str:
    """Return SQL that left-joins the ledger features on ``sk_id_curr`` and adds a history flag."""
    return f"""
    SELECT a.*, {format_each("coalesce(f.{0}, 0) AS {0}", LEDGER_FEATURES)},
           (f.sk_id_curr IS NOT NULL)::INT AS has_pos_history
    FROM {relation} a LEFT JOIN ({customer_features_sql(ledger)}) f ON a.sk_id_curr = f.sk_id_curr
    """


_FLOAT_COLUMNS = (
    *BASELINE_FEATURES,
    "bureau_score_a",
    "bureau_score_b",
    "bureau_score_c",
)

APPLICATIONS_WITH_FEATURES = f"""
SELECT * REPLACE ({format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _FLOAT_COLUMNS)})
FROM ({with_ledger_features("applications")})
"""

# Min-max scaling with bounds from the "joined" relation. The score weights four scaled components.
MIN_MAX_SCALE_TEMPLATE = """({0} - (SELECT min({0}) FROM joined))
            / (SELECT coalesce(nullif(max({0}) - min({0}), 0), 1) FROM joined)"""
PROPENSITY_EXPR = f"""
    3e-1 * ({MIN_MAX_SCALE_TEMPLATE.format("pos_loan_count")}) + 2e-1 * ({MIN_MAX_SCALE_TEMPLATE.format("pos_loans_per_year")})
    + 3e-1 * ({MIN_MAX_SCALE_TEMPLATE.format("sk_dpd_mean")})
    + 2e-1 * (1 - {MIN_MAX_SCALE_TEMPLATE.format("pos_months_since_last")})
"""

PROPENSITY_SCORES = f"""
WITH joined AS ({with_ledger_features("applications")})
SELECT sk_id_curr,
       {MIN_MAX_SCALE_TEMPLATE.format("pos_loan_count")} AS scaled_loan_count,
       {MIN_MAX_SCALE_TEMPLATE.format("pos_loans_per_year")} AS scaled_loans_per_year,
       {MIN_MAX_SCALE_TEMPLATE.format("sk_dpd_mean")} AS scaled_dpd_mean,
       {MIN_MAX_SCALE_TEMPLATE.format("pos_months_since_last")} AS scaled_months_since_last,
       {PROPENSITY_EXPR} AS propensity_score
FROM joined
"""

_MEDIAN_TEMPLATE = "(SELECT median({0}) FROM applications WHERE isfinite({0}))"
_IMPUTE_TEMPLATE = "CASE WHEN isfinite({0}) THEN {0} ELSE " + _MEDIAN_TEMPLATE + " END"
_DAYS_EMPLOYED_EXPR = f"nullif({_IMPUTE_TEMPLATE.format('days_employed')}, 365243)"
_DAYS_EMPLOYED_MEDIAN = f"(SELECT median(days) FROM (SELECT {_DAYS_EMPLOYED_EXPR} AS days FROM applications))"

# Select list that imputes any relation's baseline features with medians from the applications.
CLEANED_FEATURES = ", ".join(
    (
        f"coalesce({_DAYS_EMPLOYED_EXPR}, {_DAYS_EMPLOYED_MEDIAN}) AS {name}"
        if name == "days_employed"
        else f"{_IMPUTE_TEMPLATE.format(name)} AS {name}"
    )
    for name in BASELINE_FEATURES
)

CLEAN_APPLICATIONS = f"SELECT sk_id_curr, target, {CLEANED_FEATURES} FROM applications"

MODELLING_TABLE = f"""
WITH joined AS ({with_ledger_features(f"({CLEAN_APPLICATIONS})")})
SELECT *, {PROPENSITY_EXPR} AS propensity_score FROM joined
"""


def unpivot_features(relation: str, *id_columns: str) -> str:
    """Return SQL that unpivots the 20 model features into (feature, value) rows."""
    return f"""
    SELECT {format_each("{0},", id_columns, " ")}
           unnest([{format_each("'{0}'", ENHANCED_FEATURES)}]) AS feature,
           unnest([{format_each("{0}::DOUBLE", ENHANCED_FEATURES)}]) AS value
    FROM {relation}
    """


FEATURE_VALUES = unpivot_features(f"({MODELLING_TABLE})", "sk_id_curr", "target")
FEATURE_NAMES = (
    f"""SELECT unnest([{format_each("'{0}'", ENHANCED_FEATURES)}]) AS feature"""
)

FEATURE_SET_VECTORS = f"""
WITH prepared AS ({MODELLING_TABLE})
SELECT sk_id_curr, 'baseline' AS feature_set, target,
       [{format_each("{0}::DOUBLE", BASELINE_FEATURES)}] AS features
FROM prepared
UNION ALL
SELECT sk_id_curr, 'enhanced', target, [{format_each("{0}::DOUBLE", ENHANCED_FEATURES)}] FROM prepared
"""

_COMPONENTS = (
    "pos_loan_count",
    "pos_loans_per_year",
    "sk_dpd_mean",
    "pos_months_since_last",
)

FITTED_STATISTICS = f"""
WITH summary AS (
    SELECT feature, min(value) AS low, max(value) AS high,
           avg(value) FILTER (target IN (0, 1)) AS mean,
           stddev_pop(value) FILTER (target IN (0, 1)) AS std
    FROM ({FEATURE_NAMES}) LEFT JOIN ({FEATURE_VALUES}) USING (feature) GROUP BY feature
)
SELECT feature, unnest(['mean', 'std']) AS statistic, unnest([mean, std]) AS value FROM summary
UNION ALL
SELECT feature, unnest(['min', 'max']), unnest([low, high])
FROM summary WHERE feature IN ({format_each("'{0}'", _COMPONENTS)})
UNION ALL
{format_each("SELECT '{0}', 'median', " + _MEDIAN_TEMPLATE, BASELINE_FEATURES, " UNION ALL ")}
UNION ALL
SELECT 'days_employed', 'second_median', {_DAYS_EMPLOYED_MEDIAN}
"""
