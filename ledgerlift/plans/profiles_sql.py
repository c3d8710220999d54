"""DuckDB SQL equivalents of the profiling jobs, run against views named after the input tables."""

from ledgerlift.plans.features_sql import MODELLING_TABLE, format_each
from ledgerlift.schema import BASELINE_FEATURES

_APPLICATION_COLUMN_COUNT = "(SELECT count(*)::INT FROM (DESCRIBE applications))"

_MISSING_COUNTS_TEMPLATE = """
SELECT '{0}' AS table_name, column_name, missing_count
FROM (
    SELECT count(nullif(COLUMNS(*), false)) FROM (
        SELECT COLUMNS(*) IS NULL
               OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan')
        FROM {0}
    )
) UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
"""

MISSING_BY_COLUMN = format_each(
    _MISSING_COUNTS_TEMPLATE, ("applications", "pos_ledger"), " UNION ALL "
)

INPUT_PROFILE = f"""
SELECT count(*) AS application_rows, {_APPLICATION_COLUMN_COUNT} AS application_columns,
       count(*) - count(target) AS missing_labels, 100 * avg(target) AS default_rate_pct,
       (SELECT count(*) FROM pos_ledger) AS ledger_rows,
       (SELECT count(DISTINCT sk_id_curr) FROM pos_ledger) AS ledger_customers,
       100 * (SELECT count(DISTINCT sk_id_curr) FROM pos_ledger) / nullif(count(*), 0)
           AS coverage_pct,
       (SELECT sum(missing_count)::BIGINT FROM ({_MISSING_COUNTS_TEMPLATE.format("pos_ledger")}))
           AS ledger_missing_cells
FROM applications
"""

LABEL_DISTRIBUTION = """
SELECT target, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, target))::INT AS frequency_rank
FROM applications WHERE target IS NOT NULL GROUP BY target
"""

MODELLING_TABLE_SUMMARY = f"""
SELECT count(*) AS row_count, {_APPLICATION_COLUMN_COUNT} + 13 AS column_count,
       count(*) FILTER (has_pos_history = 1) AS history_rows,
       100 * avg(has_pos_history) AS history_pct,
       min(propensity_score) AS score_min, max(propensity_score) AS score_max
FROM ({MODELLING_TABLE})
"""

INPUT_VALIDATION_REPORT = f"""
WITH ledger AS (
    SELECT *, row_number() OVER (PARTITION BY sk_id_prev, months_balance) AS copy_no,
           count(DISTINCT sk_id_curr) OVER (PARTITION BY sk_id_prev) AS owners,
           sk_id_curr IN (SELECT sk_id_curr FROM applications) AS applied
    FROM pos_ledger
), of_applications AS (
    SELECT 'applications' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (target IS NULL OR target NOT IN (0, 1)) AS bad_label,
           count(*) FILTER ({format_each("isfinite({0}) IS NOT TRUE", BASELINE_FEATURES, " OR ")})
               AS unusable_feature,
           count(*) FILTER (days_employed = 365243) AS employment_marker
    FROM applications
), of_ledger AS (
    SELECT 'pos_ledger' AS table_name, count(*) AS checked_rows,
           count(*) - count(sk_id_curr) AS null_customer,
           count(*) - count(sk_id_prev) AS null_loan,
           count(*) FILTER (months_balance > 0) AS future_month,
           count(*) FILTER (copy_no > 1 AND sk_id_prev IS NOT NULL AND months_balance IS NOT NULL)
               AS repeated_loan_month,
           count(sk_id_prev) FILTER (owners > 1) AS shared_loan,
           count(sk_id_curr) FILTER (NOT applied) AS no_application
    FROM ledger
)
SELECT table_name, rule_name, checked_rows, failing_rows FROM of_applications
UNPIVOT (failing_rows FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
UNION ALL
SELECT table_name, rule_name, checked_rows, failing_rows FROM of_ledger
UNPIVOT (failing_rows FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
"""
