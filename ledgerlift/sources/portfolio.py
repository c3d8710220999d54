"""Load a lender's applications and ledger together from raw CSV."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators.profiling import column_profile
from ledgerlift.operators.reshape import union_tagged
from ledgerlift.runtime import run_concurrently, on_all_cores
from ledgerlift.schema import APPLICATION_COLUMNS, LEDGER_COLUMNS
from ledgerlift.sources.csv_files import read_numbered_lines
from ledgerlift.sources.csv_lines import ParsedCsv, parse_csv_lines
from ledgerlift.sources.filesystem import require_inputs
from ledgerlift.sources.tables import read_tables


@dataclass(frozen=True)
class Portfolio:
    """Parsed applications and ledger. Applications may have duplicate or null customer IDs."""

    applications: ParsedCsv
    ledger: ParsedCsv

    @classmethod
    def from_files(
        cls, spark: SparkSession, applications_path: str, ledger_path: str
    ) -> "Portfolio":
        """Load from CSV files; each path is a file, a folder or a glob pattern."""
        require_inputs(
            spark, {"applications": applications_path, "ledger": ledger_path}
        )
        return cls.from_lines(
            read_numbered_lines(spark, applications_path),
            read_numbered_lines(spark, ledger_path),
        )

    @classmethod
    def from_line_tables(cls, spark: SparkSession, data_dir: str) -> "Portfolio":
        """Load from the tables in ``data_dir`` that hold one row per CSV line."""
        tables = read_tables(spark, data_dir, "application_lines", "ledger_lines")
        return cls.from_lines(*map(on_all_cores, tables))

    @classmethod
    def from_lines(
        cls, application_lines: DataFrame, ledger_lines: DataFrame
    ) -> "Portfolio":
        """Load from numbered lines."""
        return cls(
            *run_concurrently(
                application_lines.sparkSession,
                lambda: parse_csv_lines(application_lines, APPLICATION_COLUMNS),
                lambda: parse_csv_lines(ledger_lines, LEDGER_COLUMNS),
            )
        )

    def stored(self) -> "Portfolio":
        """Return a copy with both inputs materialized, to avoid reparsing on later passes."""
        spark = self.ledger.lines.sparkSession
        return Portfolio(
            *run_concurrently(spark, self.applications.stored, self.ledger.stored)
        )

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the rejected lines and invalid headers of both inputs as tables to publish."""
        return {
            "quarantine": self._of_both(lambda parsed: parsed.rejected),
            "header_faults": self._of_both(lambda parsed: parsed.header_faults),
        }

    def column_profile(self) -> DataFrame:
        """Profile every column of both inputs, including columns that are not required."""
        return self._of_both(
            lambda parsed: column_profile(parsed.lines, parsed.headers)
        )

    def _of_both(self, transform: Callable[[ParsedCsv], DataFrame]) -> DataFrame:
        tables = {
            "application_lines": transform(self.applications),
            "ledger_lines": transform(self.ledger),
        }
        return union_tagged(tables, "source_table")
