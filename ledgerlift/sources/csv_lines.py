"""Parse CSV lines into typed rows using each file's own header.

The input has one row per line: ``file_id``, ``line_no`` (1 is the header) and ``raw_line``.
Lines are not grouped by file, so a large file is parsed in parallel across its splits.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ledgerlift.functions import csv_fields
from ledgerlift.functions.literals import array, literal
from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.runtime import materialize
from ledgerlift.schema import to_ddl
from ledgerlift.sources.publishing import get_latest_run, publish

logger = logging.getLogger(__name__)

LINE_ID = ("file_id", "line_no")

# Each header is reduced to a file ID and a few positions, so this many take tens of megabytes.
MAX_BROADCAST_HEADERS = 200_000


@dataclass(frozen=True)
class ParsedCsv:
    """Parsed CSV lines, each with a ``status`` of header, empty, loaded or rejected.

    ``headers`` holds each file's column ``names`` and a ``usable`` flag marking valid headers.
    """

    lines: DataFrame
    headers: DataFrame
    columns: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The accepted lines as typed rows."""
        return select_loaded_rows(self.lines, self.columns)

    @property
    def rejected(self) -> DataFrame:
        """The raw rejected lines with their rejection reason: header, shape or value."""
        return select_rejected_lines(self.lines)

    @property
    def header_faults(self) -> DataFrame:
        """The missing and duplicate columns of each invalid header."""
        return self.headers.filter("NOT usable").selectExpr(
            "file_id",
            "array_join(absent_columns, ' ') AS absent_columns",
            "array_join(repeated_columns, ' ') AS repeated_columns",
        )

    def stored(self) -> "ParsedCsv":
        """Return a copy with ``lines`` materialized, to avoid reparsing on later passes."""
        return replace(self, lines=materialize(self.lines))

    def save(self, path: str) -> "ParsedCsv":
        """Publish ``lines`` partitioned by status, along with the headers and header faults."""
        tables = {
            "lines": self.lines.drop("gaps"),
            "headers": self.headers,
            "header_faults": self.header_faults,
        }
        published = publish(tables, path, partition_by={"lines": "status"})
        return replace(self, lines=published["lines"], headers=published["headers"])

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Mapping[str, str]
    ) -> "ParsedCsv":
        """Load the latest run saved at ``path``."""
        run_path = get_latest_run(spark, path)
        headers = spark.read.parquet(f"{run_path}/headers")
        lines_schema = parsed_lines_schema(dict(headers.dtypes)["file_id"], columns)
        return cls(
            spark.read.schema(lines_schema).parquet(f"{run_path}/lines"),
            headers,
            tuple(columns),
        )


def select_loaded_rows(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the successfully parsed lines as typed rows."""
    return lines.filter("status = 'loaded'").select(*LINE_ID, *columns)


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw text."""
    return lines.filter("status = 'rejected'").select(*LINE_ID, "reason", "raw_line")


def parsed_lines_schema(file_id_type: str, columns: Mapping[str, str]) -> str:
    """Return the DDL schema of the saved ``lines`` table."""
    metadata_columns = dict.fromkeys(("reason", "raw_line", "status"), "string")
    return to_ddl(
        {"file_id": file_id_type, "line_no": "bigint", **columns, **metadata_columns}
    )


def parse_csv_lines(
    lines: DataFrame,
    columns: Mapping[str, str],
    max_broadcast: int = MAX_BROADCAST_HEADERS,
) -> ParsedCsv:
    """Parse ``columns`` (name to type), matching their upper-case names to each file's header.

    A line is rejected for the first of these reasons that applies:

    * ``header``: its file has no header that contains every required column exactly once;
    * ``shape``: it has an unclosed quote, or more fields than the header;
    * ``value``: a required column holds neither a missing marker nor a valid number of its type.

    Fields omitted from a short line are null. Other columns are not cast, but ``gaps`` lists the
    positions of all missing values. Only the headers are read eagerly.
    """
    headers = materialize(_read_headers(lines, columns))
    layouts = headers.filter("usable").select("file_id", "header_width", "positions")
    if _count_usable_headers_and_warn(headers) <= max_broadcast:
        with_layout = lines.join(broadcast(layouts), "file_id", "left")
    else:
        with_layout = skew_safe_join(lines, layouts, ["file_id"], "left")
    return ParsedCsv(_parse_lines(with_layout, columns), headers, tuple(columns))


def _read_headers(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    required = array(literal(name.upper()) for name in columns)
    return (
        lines.filter("line_no = 1")
        .selectExpr("file_id", f"{csv_fields.split_fields('raw_line')} AS fields")
        .selectExpr(
            "*",
            f"transform(fields, f -> {csv_fields.strip_quotes_and_spaces('f')}) AS bare",
        )
        .selectExpr(
            "file_id",
            f"transform(fields, f -> {csv_fields.unquote_field('f')}) AS names",
            "size(bare) AS header_width",
            f"transform({required}, c -> int(array_position(bare, c)) - 1) AS positions",
            f"array_except({required}, bare) AS absent_columns",
            f"filter({required}, c -> size(filter(bare, n -> n = c)) > 1) AS repeated_columns",
        )
        .selectExpr("*", "size(absent_columns) + size(repeated_columns) = 0 AS usable")
    )


def _count_usable_headers_and_warn(headers: DataFrame) -> int:
    header_counts = (
        headers.groupBy("usable", "absent_columns", "repeated_columns")
        .count()
        .collect()
    )
    for usable, missing_columns, duplicate_columns, file_count in header_counts:
        if not usable:
            logger.warning(
                "%d file(s) rejected: header lacks %s and repeats %s",
                file_count,
                missing_columns,
                duplicate_columns,
            )
    return sum(row["count"] for row in header_counts if row.usable)


def _parse_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    field_exprs = [
        f"get(fields, positions[{i}]) AS {name}_field" for i, name in enumerate(columns)
    ]
    text_exprs = [
        f"{csv_fields.strip_quotes_and_spaces(f'{name}_field')} AS {name}_text"
        for name in columns
    ]
    value_exprs = [
        f"{csv_fields.parse_number(f'{name}_text', data_type)} AS {name}"
        for name, data_type in columns.items()
    ]
    has_invalid_value = " OR ".join(
        f"({name} IS NULL AND NOT {csv_fields.is_missing(f'{name}_text')})"
        for name in columns
    )
    reason_expr = f"""CASE WHEN positions IS NULL THEN 'header'
                      WHEN {csv_fields.has_unclosed_quote("raw_line")} THEN 'shape'
                      WHEN size(fields) > header_width THEN 'shape'
                      WHEN {has_invalid_value} THEN 'value' END"""
    status_expr = """CASE WHEN line_no = 1 THEN 'header'
                     WHEN raw_line = '' THEN 'empty'
                     WHEN reason IS NULL THEN 'loaded'
                     ELSE 'rejected' END"""
    is_missing = csv_fields.is_missing(
        csv_fields.strip_quotes_and_spaces("get(fields, i)")
    )
    return (
        lines.selectExpr("*", f"{csv_fields.split_fields('raw_line')} AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            *LINE_ID,
            *columns,
            f"{status_expr} AS status",
            "reason",
            "IF(reason IS NULL, NULL, raw_line) AS raw_line",
            f"filter(sequence(0, header_width - 1), i -> {is_missing}) AS gaps",
        )
    )
