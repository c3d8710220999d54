"""DuckDB SQL for the study's descriptive risk report, which requires no trained model."""

from ledgerlift.plans.features_sql import MODELLING_TABLE
from ledgerlift.plans.ingest_sql import LOADED_APPLICATIONS, LOADED_LEDGER
from ledgerlift.plans.risk_sql import LABEL_CORRELATIONS

RISK_REPORT = f"""
WITH known AS (SELECT * FROM ({MODELLING_TABLE}) WHERE target IS NOT NULL)
(
    SELECT 'by_loan_count' AS report, pos_loan_count::TEXT AS item, 100 * avg(target) AS value,
           count(*) AS sample_size
    FROM known GROUP BY pos_loan_count HAVING count(*) >= 100 ORDER BY pos_loan_count LIMIT 10
)
UNION ALL
SELECT 'by_history', has_pos_history::TEXT, 100 * avg(target), count(*)
FROM known GROUP BY has_pos_history
UNION ALL
SELECT 'top_correlations', feature, correlation, (SELECT count(*) FROM known)
FROM ({LABEL_CORRELATIONS}) WHERE correlation_rank <= 10
"""

RISK_REPORT_FROM_CSV = f"""
WITH applications AS MATERIALIZED ({LOADED_APPLICATIONS}),
pos_ledger AS MATERIALIZED ({LOADED_LEDGER})
SELECT * FROM ({RISK_REPORT})
"""
