"""DuckDB reference queries for the streaming results once all input has been processed.

The customer features and latest updates match their batch equivalents in ``ledgerlift.plans``.
"""

from ledgerlift.plans.features_sql import APPLICATIONS_WITH_FEATURES

DAILY_LATENESS = """
SELECT posted_at::DATE AS posted_day, count(*) AS update_count,
       count(*) FILTER (sk_dpd > 0) AS late_count,
       100 * (1 - late_count / update_count) AS ontime_pct,
       coalesce(avg(sk_dpd), 0) AS sk_dpd_mean, coalesce(max(sk_dpd), 0) AS sk_dpd_max,
       count(*) FILTER (received_at > posted_at + INTERVAL 24 HOUR) AS delayed_count
FROM (SELECT DISTINCT * FROM ledger_updates) WHERE posted_at IS NOT NULL GROUP BY posted_day
"""

DEFAULT_RATE_FOR_ALL_LOAN_COUNTS = f"""
SELECT pos_loan_count, count(*) AS sample_size, 100 * avg(target) AS default_rate_pct,
       count(*) >= 100 AS large_enough
FROM ({APPLICATIONS_WITH_FEATURES}) WHERE target IS NOT NULL GROUP BY pos_loan_count
"""
