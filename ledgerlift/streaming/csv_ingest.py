"""Streaming ingestion of ledger CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerlift.functions.records import IS_LATE
from ledgerlift.runtime import run_concurrently, scratch_scope
from ledgerlift.schema import LEDGER_COLUMNS
from ledgerlift.sources.csv_files import number_lines, with_file_position
from ledgerlift.sources.csv_lines import (
    parsed_lines_schema,
    select_loaded_rows,
    parse_csv_lines,
    select_rejected_lines,
)
from ledgerlift.streaming.base import LiveTable
from ledgerlift.streaming.batch_table import BatchTable

_HEADER_ERROR_SCHEMA = "file_id string, absent_columns string, repeated_columns string"
_FILE_AUDIT_SCHEMA = """file_id string, loaded_lines bigint, rejected_lines bigint,
                      empty_lines bigint, late_records bigint"""


class LiveLedgerIngest(LiveTable):
    """Ingests each file from ``spark.readStream.text(landing_dir)`` once, using its own header.

    Each line is appended once to a table partitioned by status, which backs both ``ledger`` and
    ``quarantine``. The result has one audit row per file, with the file path as ``file_id``. Files
    must arrive atomically, for example by being moved into the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = parsed_lines_schema("string", LEDGER_COLUMNS)
        self.lines = BatchTable(
            spark, f"{folder}/lines", schema_ddl, partition_by="status"
        )
        self.header_faults = BatchTable(
            spark, f"{folder}/header_faults", _HEADER_ERROR_SCHEMA
        )
        self.accounts = BatchTable(spark, f"{folder}/file_accounts", _FILE_AUDIT_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return with_file_position(source)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = parse_csv_lines(number_lines(batch), LEDGER_COLUMNS)
            published_lines = self.lines.write(parsed.lines, batch_id)
            run_concurrently(
                self.spark,
                lambda: self.header_faults.write(parsed.header_faults, batch_id),
                lambda: self.accounts.write(
                    _count_lines_by_file(published_lines), batch_id
                ),
            )

    def read(self) -> DataFrame:
        return self.accounts.read()

    def ledger(self) -> DataFrame:
        """Return the valid lines from all ingested files as typed rows."""
        return select_loaded_rows(self.lines.read(), LEDGER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all ingested files."""
        return select_rejected_lines(self.lines.read())


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(
        *(
            expr(f"count_if(status = '{status}') AS {status}_lines")
            for status in ("loaded", "rejected", "empty")
        ),
        expr(f"count_if(status = 'loaded' AND {IS_LATE} = 1) AS late_records"),
    )
