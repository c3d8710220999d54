"""DuckDB SQL equivalents of the update jobs, querying views named after the input tables."""

from ledgerlift.plans.features_sql import (
    FEATURE_AGGREGATES,
    PROPENSITY_EXPR,
    format_each,
    customer_features_sql,
    with_ledger_features,
)
from ledgerlift.schema import LEDGER_FEATURES, LEDGER_RECORD_COLUMNS

_RECORD_COLUMNS = ", ".join(LEDGER_RECORD_COLUMNS)

LATEST_LEDGER_UPDATES = f"""
SELECT {_RECORD_COLUMNS}, update_id FROM ledger_updates
WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sk_id_prev, months_balance ORDER BY posted_at DESC NULLS LAST, update_id DESC
)
"""

MERGED_LEDGER = f"""
WITH winners AS ({LATEST_LEDGER_UPDATES})
SELECT * FROM winners
UNION ALL
SELECT {_RECORD_COLUMNS}, NULL FROM pos_ledger ANTI JOIN winners USING (sk_id_prev, months_balance)
"""

REFRESHED_CUSTOMER_FEATURES = f"""
SELECT *, NOT EXISTS (SELECT 1 FROM pos_ledger l WHERE l.sk_id_curr = f.sk_id_curr) AS is_new
FROM ({customer_features_sql(f"({MERGED_LEDGER})")}) f
"""


def _propensity_scores_sql(ledger: str) -> str:
    return f"""
    WITH joined AS ({with_ledger_features("applications", ledger)})
    SELECT sk_id_curr, has_pos_history, {PROPENSITY_EXPR} AS score FROM joined
    """


PROPENSITY_SCORE_CHANGES = f"""
SELECT sk_id_curr, b.has_pos_history AS history_before, a.has_pos_history AS history_after,
       b.score AS score_before, a.score AS score_after
FROM ({_propensity_scores_sql("pos_ledger")}) b JOIN ({_propensity_scores_sql(f"({MERGED_LEDGER})")}) a USING (sk_id_curr)
"""

FEATURES_AS_KNOWN_AT_SUBMISSION = f"""
WITH joined AS ({with_ledger_features("applications")}),
requests AS (SELECT DISTINCT request_id, sk_id_curr, submitted_at FROM new_applications),
ever_theirs AS (
    SELECT sk_id_curr, sk_id_prev, months_balance FROM pos_ledger
    SEMI JOIN ledger_updates USING (sk_id_prev, months_balance)
    UNION
    SELECT sk_id_curr, sk_id_prev, months_balance FROM ledger_updates
), winners AS (
    SELECT request_id, r.sk_id_curr AS requester, u.*
    FROM requests r JOIN ever_theirs USING (sk_id_curr)
    JOIN ledger_updates u USING (sk_id_prev, months_balance) WHERE received_at <= submitted_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id, sk_id_prev, months_balance
        ORDER BY posted_at DESC NULLS LAST, update_id DESC
    )
), known AS (
    SELECT request_id, {_RECORD_COLUMNS} FROM winners WHERE sk_id_curr = requester
    UNION ALL
    SELECT request_id, {_RECORD_COLUMNS} FROM requests JOIN pos_ledger USING (sk_id_curr)
    ANTI JOIN winners USING (request_id, sk_id_prev, months_balance)
), features AS (
    SELECT r.*, {format_each("coalesce({0}, 0) AS {0}", LEDGER_FEATURES)},
           (f.request_id IS NOT NULL)::INT AS has_pos_history
    FROM requests r LEFT JOIN (
        SELECT request_id, {FEATURE_AGGREGATES} FROM known GROUP BY request_id
    ) f ON r.request_id = f.request_id
)
SELECT *, {PROPENSITY_EXPR} AS propensity_score FROM features
"""
