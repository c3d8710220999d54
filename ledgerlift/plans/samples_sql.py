"""DuckDB SQL equivalents of the sampling jobs whose results do not depend on randomness."""

BALANCED_CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
           AS class_weight
FROM applications WHERE target IN (0, 1)
"""

# Largest-remainder allocation: with two classes the remainders sum to n or 0, so the positive
# class gets the extra training row exactly when its remainder exceeds n / 2.
SPLIT_SUMMARY = """
WITH quotas AS (
    SELECT count(*) AS n, count(*) FILTER (target = 1) AS defaults, n - (n + 4) // 5 AS train,
           defaults * train // n + (2 * (defaults * train % n) > n)::INT AS train_defaults
    FROM applications WHERE target IN (0, 1) HAVING count(*) > 0
), sides AS (
    SELECT unnest(['train', 'test']) AS split, unnest([train, n - train]) AS row_count,
           unnest([train_defaults, defaults - train_defaults]) AS default_count
    FROM quotas
)
SELECT *, 100 * default_count / row_count AS default_rate_pct FROM sides WHERE row_count > 0
"""
