"""DuckDB reference queries for the evaluation jobs, over views named after the input tables."""

_SCORE_NAMES = (
    "unnest(['bureau_score_a', 'bureau_score_b', 'bureau_score_c']) AS score_name"
)

SCORED_ROWS = f"""
SELECT * FROM (
    SELECT branch_id, target, {_SCORE_NAMES},
           unnest([bureau_score_a, bureau_score_b, bureau_score_c]) AS score
    FROM applications
) WHERE target IN (0, 1) AND isfinite(score)
"""


def with_midrank(relation: str, partition_by: str) -> str:
    """Build a query that adds each row's score rank within its group, averaging tied ranks."""
    return f"""
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
              + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS midrank
    FROM {relation}
    """


_POSITIVES = "count(*) FILTER (target = 1)"
_NEGATIVES = "count(*) FILTER (target = 0)"

# AUC from the rank sum of the positive class (Mann-Whitney U statistic).
RANK_SUM_AUC = f"""
    (sum(midrank) FILTER (target = 1) - {_POSITIVES} * ({_POSITIVES} + 1) / 2)
    / nullif({_POSITIVES} * {_NEGATIVES}, 0)
"""

_CONFUSION_METRICS = """
    count(score) AS sample_size,
    count(*) FILTER (target = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (target = 0 AND score > 0.5) AS fp,
    count(*) FILTER (target = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (target = 1 AND score > 0.5) AS tp,
    (tp + tn) / nullif(sample_size, 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

CLASSIFICATION_METRICS = f"""
SELECT score_name, {_CONFUSION_METRICS}
FROM (SELECT {_SCORE_NAMES}) LEFT JOIN ({SCORED_ROWS}) USING (score_name) GROUP BY score_name
"""

ROC_AUC = f"""
SELECT score_name, {_POSITIVES} AS positives, {_NEGATIVES} AS negatives, {RANK_SUM_AUC} AS auc
FROM (SELECT {_SCORE_NAMES}) LEFT JOIN ({with_midrank(f"({SCORED_ROWS})", "score_name")})
USING (score_name) GROUP BY score_name
"""

METRICS_BY_BRANCH = f"""
SELECT score_name, branch_id, {_CONFUSION_METRICS}, {RANK_SUM_AUC} AS auc
FROM ({with_midrank(f"({SCORED_ROWS})", "score_name, branch_id")})
WHERE branch_id IS NOT NULL GROUP BY score_name, branch_id
"""

ROC_CURVE_POINTS = f"""
WITH tallies AS (
    SELECT score_name, score, {_POSITIVES} AS p, {_NEGATIVES} AS n
    FROM ({SCORED_ROWS}) GROUP BY score_name, score
)
SELECT score_name, row_number() OVER downwards AS point_no, score AS cutoff,
       (sum(p) OVER downwards)::BIGINT AS tp, (sum(n) OVER downwards)::BIGINT AS fp,
       coalesce(tp / nullif(sum(p) OVER whole, 0), 0) AS recall,
       coalesce(fp / nullif(sum(n) OVER whole, 0), 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM tallies
WINDOW whole AS (PARTITION BY score_name),
       downwards AS (PARTITION BY score_name ORDER BY score DESC)
"""

CHALLENGER_AUC_LIFT = f"""
WITH pairs AS (
    SELECT target, bureau_score_a AS incumbent_score,
           EXISTS (SELECT 1 FROM pos_ledger l WHERE l.sk_id_curr = a.sk_id_curr)::INT
               AS has_pos_history,
           unnest(['bureau_score_b', 'bureau_score_c']) AS challenger,
           unnest([bureau_score_b, bureau_score_c]) AS challenger_score
    FROM applications a
), scored AS (
    SELECT challenger, has_pos_history, target, unnest([true, false]) AS is_incumbent,
           unnest([incumbent_score, challenger_score]) AS score
    FROM pairs WHERE target IN (0, 1) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), aucs AS (
    SELECT challenger, has_pos_history, is_incumbent, count(*) AS n, {RANK_SUM_AUC} AS auc
    FROM ({with_midrank("scored", "challenger, has_pos_history, is_incumbent")}) GROUP BY ALL
), wanted (challenger, has_pos_history) AS (
    VALUES ('bureau_score_b', 0), ('bureau_score_b', 1),
           ('bureau_score_c', 0), ('bureau_score_c', 1)
)
SELECT challenger, has_pos_history, coalesce(max(n), 0) AS sample_size,
       max(auc) FILTER (is_incumbent) AS incumbent_auc,
       max(auc) FILTER (NOT is_incumbent) AS challenger_auc,
       challenger_auc - incumbent_auc AS auc_gain,
       100 * auc_gain / nullif(incumbent_auc, 0) AS lift_pct, auc_gain > 0 AS improved
FROM wanted LEFT JOIN aucs USING (challenger, has_pos_history) GROUP BY challenger, has_pos_history
"""
