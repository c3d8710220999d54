"""Streaming tables for the ledger update feed, which has late, duplicate and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators.ledger_features import (
    FEATURE_FORMULAS,
    TOTAL_COLUMNS,
    total_aggregates,
    record_totals,
)
from ledgerlift.operators.ledger_merge import latest_updates, filter_null_key_updates
from ledgerlift.operators.reshape import sums
from ledgerlift.runtime import run_concurrently
from ledgerlift.schema import LEDGER_RECORD_COLUMNS, UPDATE_COLUMNS, to_ddl
from ledgerlift.streaming.base import LiveTable, deduplicate_stream
from ledgerlift.streaming.batch_table import BatchTable


class LiveLatestUpdates(LiveTable):
    """Maintains the latest version of each updated loan-month.

    The stored table is the only state. Versions are ordered by event time (``posted_at``) rather
    than arrival time, so a late-arriving update cannot overwrite a newer version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = f"{to_ddl(LEDGER_RECORD_COLUMNS)}, update_id bigint, posted_at timestamp_ntz"
        self.latest = BatchTable(
            spark, f"{folder}/latest_updates", schema_ddl, latest_updates
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", to_ddl(UPDATE_COLUMNS)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.latest.write(latest_updates(batch), batch_id),
            lambda: self.quarantine.write(filter_null_key_updates(batch), batch_id),
        )

    def read(self) -> DataFrame:
        return self.latest.read().drop("posted_at")


class LiveDailyLateness(LiveTable):
    """Maintains late-payment metrics by posting date. Late-arriving updates revise past dates."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = f"posted_day date, delayed_count bigint, {to_ddl(TOTAL_COLUMNS)}"
        self.totals = BatchTable(
            spark, f"{folder}/daily_totals", schema_ddl, _aggregate_by_day
        )

    def transform(self, source: DataFrame) -> DataFrame:
        posted_updates = source.filter("posted_at IS NOT NULL").selectExpr(
            "update_id",
            "date(posted_at) AS posted_day",
            "IF(received_at > posted_at + INTERVAL 24 HOURS, 1, 0) AS delayed_count",
            *("months_balance", "sk_dpd", "sk_dpd_def"),
        )
        return deduplicate_stream(posted_updates, ["update_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.write(
            _aggregate_by_day(record_totals(batch, "posted_day", "delayed_count")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "posted_day",
            "records AS update_count",
            "late_records AS late_count",
            f"{FEATURE_FORMULAS['pos_ontime_pct']} AS ontime_pct",
            *(
                f"{FEATURE_FORMULAS[name]} AS {name}"
                for name in ("sk_dpd_mean", "sk_dpd_max")
            ),
            "delayed_count",
        )


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    return totals.groupBy("posted_day").agg(
        *sums(["delayed_count"]), *total_aggregates()
    )
