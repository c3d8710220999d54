"""DuckDB SQL equivalents of the risk jobs, run against views named after the input tables."""

from ledgerlift.plans.evaluation_sql import RANK_SUM_AUC, with_midrank
from ledgerlift.plans.features_sql import (
    APPLICATIONS_WITH_FEATURES,
    FEATURE_NAMES,
    FEATURE_VALUES,
    PROPENSITY_SCORES,
    format_each,
)
from ledgerlift.schema import ENHANCED_FEATURES

DEFAULT_RATE_BY_LOAN_COUNT = f"""
SELECT pos_loan_count, 100 * avg(target) AS default_rate_pct, count(target) AS sample_size
FROM ({APPLICATIONS_WITH_FEATURES})
GROUP BY pos_loan_count HAVING count(target) >= 100 ORDER BY pos_loan_count LIMIT 10
"""

DEFAULT_RATE_BY_HISTORY = f"""
SELECT has_pos_history, 100 * avg(target) AS default_rate_pct, count(target) AS sample_size
FROM ({APPLICATIONS_WITH_FEATURES}) GROUP BY has_pos_history
"""

DEFAULT_RATE_BY_SEGMENT = f"""
SELECT contract_type, income_type, has_pos_history, count(*) AS sample_size,
       100 * avg(target) AS default_rate_pct, avg(propensity_score) AS mean_propensity_score
FROM ({APPLICATIONS_WITH_FEATURES}) JOIN ({PROPENSITY_SCORES}) USING (sk_id_curr)
WHERE target IS NOT NULL AND contract_type IS NOT NULL AND income_type IS NOT NULL
GROUP BY contract_type, income_type, has_pos_history
"""

DEFAULT_RATE_BY_FEATURE_DECILE = f"""
WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                  // count(*) OVER (PARTITION BY feature) AS decile
    FROM ({FEATURE_VALUES}) WHERE target IS NOT NULL AND value IS NOT NULL
)
SELECT feature, decile::INT AS decile, min(value) AS min_value, max(value) AS max_value,
       count(*) AS sample_size, 100 * avg(target) AS default_rate_pct
FROM placed GROUP BY feature, placed.decile
"""


def divergence_sql(decile_counts: str, alias: str) -> str:
    """Return SQL for each feature's divergence between the per-decile counts ``a`` and ``b``."""
    return f"""
    SELECT feature, count(*)::INT AS deciles,
           CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN sum((p - q) * ln(p / q)) END AS {alias}
    FROM (
        SELECT *, (2 * a + 1) / sum(2 * a + 1) OVER (PARTITION BY feature) AS p,
               (2 * b + 1) / sum(2 * b + 1) OVER (PARTITION BY feature) AS q
        FROM {decile_counts}
    ) GROUP BY feature
    """


FEATURE_INFORMATION_VALUE = f"""
WITH placed AS (
    SELECT *, 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
              // count(*) OVER (PARTITION BY feature) AS decile
    FROM ({FEATURE_VALUES}) WHERE target IN (0, 1) AND value IS NOT NULL
), cells AS (
    SELECT feature, sum(target) AS a, sum(1 - target) AS b FROM placed GROUP BY feature, decile
)
{divergence_sql("cells", "information_value")}
"""

DELINQUENCY_ROLL_RATES = """
WITH states AS (
    SELECT sk_id_prev, months_balance,
           CASE WHEN max(sk_dpd) > 90 THEN '91+' WHEN max(sk_dpd) > 60 THEN '61-90'
                WHEN max(sk_dpd) > 30 THEN '31-60' WHEN max(sk_dpd) > 0 THEN '1-30'
                ELSE 'current' END AS band
    FROM pos_ledger WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
    GROUP BY sk_id_prev, months_balance
)
SELECT a.band AS from_band, coalesce(b.band, 'no_record') AS to_band, count(*) AS loan_months,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.band) AS share_pct
FROM states a
LEFT JOIN states b ON b.sk_id_prev = a.sk_id_prev AND b.months_balance = a.months_balance + 1
GROUP BY a.band, b.band
"""

VINTAGE_DELINQUENCY_CURVES = """
WITH records AS (
    SELECT *, min(months_balance) OVER (PARTITION BY sk_id_prev) AS start
    FROM pos_ledger WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
)
SELECT floor(start / 12)::BIGINT AS vintage_year, months_on_book,
       count(DISTINCT sk_id_prev) AS loan_count,
       count(DISTINCT sk_id_prev) FILTER (sk_dpd > 30 AND months_balance - start <= months_on_book)
           AS delinquent_loans,
       100 * delinquent_loans / loan_count AS delinquent_pct
FROM (SELECT *, unnest([3, 6, 12, 24]) AS months_on_book FROM records)
WHERE start + months_on_book <= -1 GROUP BY vintage_year, months_on_book
"""

MONTHLY_DELINQUENCY_TREND = """
SELECT months_balance,
       CASE target WHEN 1 THEN 'default' WHEN 0 THEN 'repaid' ELSE 'unknown' END AS outcome,
       count(*) AS record_count, count(DISTINCT sk_id_curr) AS customer_count,
       count(DISTINCT sk_id_prev) AS loan_count, coalesce(avg(sk_dpd), 0) AS sk_dpd_mean,
       100 * (1 - count(*) FILTER (sk_dpd > 0) / count(*)) AS ontime_pct
FROM pos_ledger LEFT JOIN applications USING (sk_id_curr)
WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL
GROUP BY months_balance, outcome
"""

LABEL_CORRELATIONS = f"""
WITH correlations AS (
    SELECT feature, CASE WHEN min(value) < max(value) AND min(target) < max(target)
                         THEN corr(value, target) END AS correlation
    FROM ({FEATURE_NAMES})
    LEFT JOIN (SELECT * FROM ({FEATURE_VALUES}) WHERE target IS NOT NULL) USING (feature)
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature))::INT
          AS correlation_rank
FROM correlations
"""

FEATURE_CORRELATION_MATRIX = f"""
WITH features AS (
    SELECT feature, list_position([{format_each("'{0}'", ENHANCED_FEATURES)}], feature) AS place
    FROM ({FEATURE_NAMES})
), cells AS (SELECT * FROM features LEFT JOIN ({FEATURE_VALUES}) USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.sk_id_curr IS NOT DISTINCT FROM b.sk_id_curr AND a.place < b.place
GROUP BY a.feature, b.feature
"""

SINGLE_FEATURE_AUC = f"""
WITH scored AS (
    SELECT feature, target, value AS score FROM ({FEATURE_VALUES}) WHERE target IN (0, 1)
)
SELECT feature, count(target) AS sample_size,
       CASE WHEN count(score) > 0 THEN {RANK_SUM_AUC} END AS auc
FROM ({FEATURE_NAMES}) LEFT JOIN ({with_midrank("scored", "feature")}) USING (feature)
GROUP BY feature
"""
