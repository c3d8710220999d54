"""Jobs that parse raw CSV lines into typed tables.

Each loader writes every line once, to the ``lines/status=loaded`` or ``lines/status=rejected``
partition of its run. ``ParsedCsv.load`` reads them back as the typed table and the quarantine table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.runtime import on_all_cores, scratch_scope
from ledgerlift.schema import APPLICATION_COLUMNS, LEDGER_COLUMNS
from ledgerlift.sources.csv_lines import parse_csv_lines
from ledgerlift.sources.portfolio import Portfolio
from ledgerlift.sources.publishing import job_folder, publish
from ledgerlift.sources.tables import read_table


def load_applications_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the application files into a typed table and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "application_lines")
    folder = job_folder(spark, output_dir, "load_applications_csv")
    return _load_csv_lines(lines, APPLICATION_COLUMNS, folder)


def load_ledger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the monthly ledger files into a typed table and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "ledger_lines")
    folder = job_folder(spark, output_dir, "load_ledger_csv")
    return _load_csv_lines(lines, LEDGER_COLUMNS, folder)


@scratch_scope()
def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rejected lines of both inputs with their rejection reasons, so they can be fixed."""
    quarantine = Portfolio.from_line_tables(spark, data_dir).quarantine()
    return publish(quarantine, job_folder(spark, output_dir, "csv_rejected_lines"))[
        "quarantine"
    ]


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows and missing values for every column of both inputs, required or not."""
    return Portfolio.from_line_tables(spark, data_dir).column_profile()


@scratch_scope()
def _load_csv_lines(
    lines: DataFrame, columns: Mapping[str, str], folder: str
) -> DataFrame:
    return parse_csv_lines(on_all_cores(lines), columns).save(folder).rows
