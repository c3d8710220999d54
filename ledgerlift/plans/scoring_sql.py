"""DuckDB SQL equivalents of the scoring jobs, run against views named after the input tables."""

from ledgerlift.plans.features_sql import (
    CLEANED_FEATURES,
    FEATURE_NAMES,
    FEATURE_VALUES,
    PROPENSITY_EXPR,
    unpivot_features,
    with_ledger_features,
)
from ledgerlift.plans.risk_sql import divergence_sql

PREPARED_NEW_APPLICATIONS = f"""
WITH joined AS ({with_ledger_features("applications")}),
requests AS (SELECT DISTINCT request_id, sk_id_curr, {CLEANED_FEATURES} FROM new_applications)
SELECT *, {PROPENSITY_EXPR} AS propensity_score FROM ({with_ledger_features("requests")})
"""

NEW_APPLICANT_FEATURE_SHIFT = f"""
WITH past AS (
    SELECT feature, avg(value) AS past_mean, stddev_pop(value) AS past_std,
           min(value) = max(value) AS is_constant, median(value) AS past_median
    FROM ({FEATURE_VALUES}) WHERE target IN (0, 1) GROUP BY feature
), incoming AS (
    SELECT feature, avg(value) AS new_mean, median(value) AS new_median
    FROM ({unpivot_features(f"({PREPARED_NEW_APPLICATIONS})")}) GROUP BY feature
)
SELECT feature, past_mean, past_std, new_mean,
       (new_mean - past_mean) / CASE WHEN is_constant THEN 1 ELSE past_std END AS mean_shift,
       past_median, new_median
FROM ({FEATURE_NAMES}) LEFT JOIN past USING (feature) LEFT JOIN incoming USING (feature)
"""

NEW_APPLICANT_STABILITY_INDEX = f"""
WITH pooled AS (
    SELECT feature, value, 1 AS past FROM ({FEATURE_VALUES}) WHERE target IN (0, 1)
    UNION ALL
    SELECT feature, value, 0 FROM ({unpivot_features(f"({PREPARED_NEW_APPLICATIONS})")})
), placed AS (
    SELECT *, sum(past) OVER (PARTITION BY feature) AS past_rows,
           sum(past) OVER (PARTITION BY feature ORDER BY value)
           - sum(past) OVER (PARTITION BY feature, value) AS smaller
    FROM pooled WHERE value IS NOT NULL
), cells AS (
    SELECT feature, sum(past) AS a, sum(1 - past) AS b
    FROM placed GROUP BY feature, least(10 * smaller // greatest(past_rows, 1), 9)
)
{divergence_sql("cells", "stability_index")}
"""
