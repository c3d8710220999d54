"""Row-level business rules for applications, ledger records and scores."""

from collections.abc import Sequence

# The outcome is known and usable for training.
IS_LABELLED = "target IN (0, 1)"

# A record with null days past due is treated as on time.
IS_LATE = "IF(sk_dpd > 0, 1, 0)"

HAS_LOAN_MONTH = "(sk_id_prev IS NOT NULL AND months_balance IS NOT NULL)"

# Sets of months are stored as 64-month bitmaps. Grouped by MONTH_BITMAP_BUCKET, MONTH_BITMAP is
# exact, needs eight bytes of state, and supports partial aggregation before the shuffle.
MONTH_BITMAP_BUCKET = "shiftright(months_balance, 6)"
MONTH_BITMAP = "bit_or(shiftleft(1L, int(months_balance & 63)))"
DISTINCT_MONTH_COUNT = f"coalesce(bit_count({MONTH_BITMAP}), 0)"

DECISION_CUTOFF = 0.5


def predicts_default(score: str, cutoff: float = DECISION_CUTOFF) -> str:
    """Check whether the score predicts a default, i.e. is strictly greater than the cutoff."""
    return f"({score} > {cutoff}D)"


def seeded_row_hash(key_columns: Sequence[str], seed: int, salt: str) -> str:
    """Compute a deterministic pseudo-random 64-bit hash of the row's key columns.

    Unlike ``rand``, it is stable across task retries, repartitioning and reruns. Different salts
    give independent hashes, and distinct values of a single bigint key never collide.
    """
    return f"xxhash64('{salt}', {seed}L, {', '.join(key_columns)})"
