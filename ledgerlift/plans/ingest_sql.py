"""DuckDB SQL equivalents of the CSV jobs, run against views named after the input tables."""

from collections.abc import Mapping

from ledgerlift.functions.csv_fields import MISSING_MARKERS
from ledgerlift.plans.features_sql import format_each
from ledgerlift.schema import APPLICATION_COLUMNS, LEDGER_COLUMNS

_FIELDS_EXPR = """list_transform(
    regexp_extract_all(raw_line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
    lambda field: trim(regexp_replace(field, '^"([^"]*)"([^"]*)$', '\\1\\2'), ' ')
)"""

_HEADER_NAMES_EXPR = """list_transform(
    regexp_extract_all(raw_line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
    lambda field: replace(regexp_replace(field, '^"(.*)"$', '\\1'), '""', '"')
)"""

_IS_DECIMAL = r"regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def _parse_number_sql(text_expr: str, data_type: str) -> str:
    if data_type == "double":
        return f"""CASE WHEN {_IS_DECIMAL.format(text_expr)} OR {text_expr} IN ('inf', '-inf')
                        THEN TRY_CAST({text_expr} AS DOUBLE) END"""
    decimal_expr = f"TRY_CAST({text_expr} AS DECIMAL(38, 18))"
    return f"""CASE WHEN {_IS_DECIMAL.format(text_expr)} AND {decimal_expr} = floor({decimal_expr})
                    THEN TRY_CAST({decimal_expr} AS {data_type}) END"""


def _validated_lines_sql(table: str, columns: Mapping[str, str]) -> str:
    """Return SQL that parses each non-empty data line and adds its rejection reason, if any."""
    missing_markers = format_each("'{0}'", MISSING_MARKERS)
    appears_once_template = (
        "len(list_filter(names, lambda name: name = upper('{0}'))) = 1"
    )
    return f"""
    WITH split AS (SELECT *, {_FIELDS_EXPR} AS fields FROM {table}),
    headers AS (
        SELECT * FROM (SELECT file_id, fields AS names FROM split WHERE line_no = 1)
        WHERE {format_each(appears_once_template, columns, " AND ")}
    ), texts AS (
        SELECT *, {format_each("fields[list_position(names, upper('{0}'))] AS {0}_text", columns)}
        FROM split LEFT JOIN headers USING (file_id) WHERE line_no != 1 AND raw_line != ''
    ), typed AS (
        SELECT *, {", ".join(f"{_parse_number_sql(f'{name}_text', dtype)} AS {name}" for name, dtype in columns.items())}
        FROM texts
    )
    SELECT file_id, line_no, {", ".join(columns)}, raw_line,
           CASE WHEN names IS NULL THEN 'header'
                WHEN len(string_split(raw_line, '"')) % 2 = 0 OR len(fields) > len(names)
                THEN 'shape'
                WHEN {format_each("({0} IS NULL AND {0}_text NOT IN (" + missing_markers + "))", columns, " OR ")}
                THEN 'value' END AS reason
    FROM typed
    """


VALIDATED_APPLICATION_LINES = _validated_lines_sql(
    "application_lines", APPLICATION_COLUMNS
)
VALIDATED_LEDGER_LINES = _validated_lines_sql("ledger_lines", LEDGER_COLUMNS)

LOADED_APPLICATIONS = f"""
SELECT * EXCLUDE (raw_line, reason) FROM ({VALIDATED_APPLICATION_LINES}) WHERE reason IS NULL
"""

LOADED_LEDGER = f"""
SELECT * EXCLUDE (raw_line, reason) FROM ({VALIDATED_LEDGER_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT 'application_lines' AS source_table, file_id, line_no, reason, raw_line
FROM ({VALIDATED_APPLICATION_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'ledger_lines', file_id, line_no, reason, raw_line
FROM ({VALIDATED_LEDGER_LINES}) WHERE reason IS NOT NULL
"""


def _column_profile_sql(
    table: str, validated_sql: str, columns: Mapping[str, str]
) -> str:
    appears_once_template = (
        "len(list_filter(names, lambda name: trim(name, ' ') = upper('{0}'))) = 1"
    )
    return f"""
    WITH headers AS (
        SELECT * FROM (SELECT file_id, {_HEADER_NAMES_EXPR} AS names FROM {table} WHERE line_no = 1)
        WHERE {format_each(appears_once_template, columns, " AND ")}
    ), accepted AS (
        SELECT file_id, {_FIELDS_EXPR} AS fields FROM ({validated_sql}) WHERE reason IS NULL
    ), profile AS (
        SELECT column_name, count(DISTINCT file_id) AS file_count, count(fields) AS row_count,
               count(fields) FILTER (
                   coalesce(fields[list_position(names, column_name)], '') IN {MISSING_MARKERS}
               ) AS missing_count
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
        LEFT JOIN accepted USING (file_id) GROUP BY column_name
    )
    SELECT '{table}' AS source_table, *,
           (SELECT count(*) FROM accepted) - row_count AS absent_count,
           (count(*) OVER ())::INT AS source_columns,
           (sum(missing_count) OVER ())::BIGINT AS source_missing_cells
    FROM profile
    """


COLUMN_PROFILE = f"""
({_column_profile_sql("application_lines", VALIDATED_APPLICATION_LINES, APPLICATION_COLUMNS)})
UNION ALL
({_column_profile_sql("ledger_lines", VALIDATED_LEDGER_LINES, LEDGER_COLUMNS)})
"""
