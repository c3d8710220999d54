"""Upsert a feed of new and restated records into the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.records import HAS_LOAN_MONTH
from ledgerlift.operators.joins import lookup_join
from ledgerlift.operators.reshape import union_all
from ledgerlift.runtime import estimate_task_count
from ledgerlift.schema import LEDGER_RECORD_COLUMNS

LOAN_MONTH_KEY = ("sk_id_prev", "months_balance")


def filter_null_key_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that cannot be applied because their loan or month key is null."""
    return updates.filter(f"NOT {HAS_LOAN_MONTH}")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest record for each loan-month, with its ``update_id`` and ``posted_at``.

    Versions are ordered by ``posted_at`` (null is oldest), with ties going to the highest
    ``update_id``. The result is independent of arrival order, so the outputs of separate batches
    can be unioned and deduplicated again.
    """
    payload = ", ".join(
        name for name in LEDGER_RECORD_COLUMNS if name not in LOAN_MONTH_KEY
    )
    return (
        updates.filter(HAS_LOAN_MONTH)
        .groupBy(*LOAN_MONTH_KEY)
        .agg(expr(f"max(struct(posted_at, update_id, {payload})) AS winner"))
        .select(*LOAN_MONTH_KEY, "winner.*")
        .select(*LEDGER_RECORD_COLUMNS, "update_id", "posted_at")
    )


def merge_ledger(ledger: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert the output of ``latest_updates``, replacing all ledger rows of each loan-month in it.

    All other rows are preserved, including duplicates and null keys. ``update_id`` identifies the
    update a row came from. ``upserts`` should be materialized. Each task holds a bounded share of
    its keys in memory and does not buffer ledger rows.
    """
    num_tasks = max(estimate_task_count(ledger), estimate_task_count(upserts))
    unchanged = lookup_join(
        ledger, upserts.select(*LOAN_MONTH_KEY), LOAN_MONTH_KEY, "left_anti", num_tasks
    )
    return union_all([unchanged, upserts.drop("posted_at")])
