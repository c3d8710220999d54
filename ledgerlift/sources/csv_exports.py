"""Read trusted CSV exports with all their columns, failing the job on malformed input."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, md5

from ledgerlift import schema
from ledgerlift.functions import csv_fields
from ledgerlift.functions.literals import array, literal, quoted
from ledgerlift.operators.joins import lookup_join
from ledgerlift.runtime import materialize
from ledgerlift.sources.csv_files import read_multiline_records, with_file_position
from ledgerlift.sources.filesystem import require_inputs

# Representations of missing values and infinity used by export tools.
_EXPORTED_NANS = (
    "-nan",
    "-NaN",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EXPORTED_MISSING_MARKERS = csv_fields.MISSING_MARKERS + _EXPORTED_NANS
EXPORTED_INFINITIES = (*csv_fields.INFINITIES, "Inf", "-Inf", "Infinity", "-Infinity")

# Limit on distinct headers per input, since they are collected to the driver.
MAX_HEADER_LAYOUTS = 10_000

_FIELDS_EXPR = csv_fields.split_fields("raw_line")
_HEADER_NAMES_EXPR = (
    f"transform({_FIELDS_EXPR}, field -> lower({csv_fields.unquote_field('field')}))"
)


def scan_applications(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    missing: Sequence[str] = EXPORTED_MISSING_MARKERS,
) -> DataFrame:
    """Read application CSV files with all their columns; see ``scan_csv``."""
    columns = schema.APPLICATION_COLUMNS
    types = schema.APPLICATION_RECORD_COLUMNS
    return scan_csv(spark, path, columns, "applications", types, multiline, missing)


def scan_pos_ledger(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    missing: Sequence[str] = EXPORTED_MISSING_MARKERS,
) -> DataFrame:
    """Read ledger CSV files with all their columns; see ``scan_csv``."""
    columns = schema.LEDGER_COLUMNS
    types = schema.LEDGER_RECORD_COLUMNS
    return scan_csv(spark, path, columns, "pos_ledger", types, multiline, missing)


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    table: str,
    optional_columns: Mapping[str, str] | None = None,
    multiline: bool = False,
    missing: Sequence[str] = EXPORTED_MISSING_MARKERS,
) -> DataFrame:
    """Read a CSV export whose header has all ``columns`` (name to type), in any order and case.

    ``optional_columns`` are also cast if present, and all other columns pass through as strings.
    The ``missing`` markers become null in every column, as do fields omitted from a short record.
    A record with more fields than its header or with an unclosed quote raises an error regardless
    of which columns are selected. An invalid number raises an error if its column is selected.

    By default, this is a single lazy pass: all files must share a header and no field may span
    lines. With ``multiline``, quoted fields may span lines and each file is parsed using its own
    header, at the cost of extra passes. In both modes, large files are split across tasks.
    """
    require_inputs(spark, {table: path})
    read_records = (
        _read_with_per_file_headers if multiline else _read_with_shared_header
    )
    records, positions = read_records(spark, path, columns, table)
    types = {**(optional_columns or {}), **columns}
    shape_check = f"""CASE WHEN {csv_fields.has_unclosed_quote("raw_line")}
                     THEN {_raise_error_expr("a quote is not closed on its line (see multiline)")}
                     WHEN size(fields) > width
                     THEN {_raise_error_expr("a record has more fields than its header")}
                     ELSE true END"""
    # explode() ensures each line is split only once. Validating in a filter survives column pruning.
    tokenized_df = records.selectExpr(
        "*", f"explode(array({_FIELDS_EXPR})) AS fields"
    ).filter(shape_check)
    field_exprs = (
        csv_fields.unquote_field(f"get(fields, {position})")
        for position in positions.values()
    )
    text_df = tokenized_df.selectExpr(*field_exprs).toDF(*positions)
    return text_df.selectExpr(
        *(_parse_value_expr(n, types.get(n, "string"), missing) for n in positions)
    )


def _read_with_shared_header(
    spark: SparkSession, path: str, required: Collection[str], table: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the data lines (excluding blank and header lines) and each column's position."""
    lines = with_file_position(spark.read.text(path)).filter("trim(raw_line) != ''")
    first_line = (
        lines.filter("split_start = 0")
        .selectExpr("raw_line", _HEADER_NAMES_EXPR)
        .first()
    )
    header, names = first_line or ("", [])
    _validate_header_names(names, required, table)
    is_header = " AND ".join(
        f"raw_line RLIKE {literal(rf'(?i)\Q{name}\E')}" for name in required
    )
    is_data_line = f"""CASE WHEN raw_line = {literal(header)} THEN false
                      WHEN {is_header} THEN {_raise_error_expr("the files do not share one header")}
                      ELSE true END"""
    records = lines.filter(is_data_line).withColumn("width", lit(len(names)))
    return records, {name: str(names.index(name)) for name in names}


def _read_with_per_file_headers(
    spark: SparkSession, path: str, required: Collection[str], table: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the data records and a SQL expression for each column's position in its own file."""
    records = read_multiline_records(spark, path).withColumn("file_key", md5("file_id"))
    headers = materialize(
        records.filter("line_no = 1").selectExpr(
            "file_key", f"{_HEADER_NAMES_EXPR} AS names"
        )
    )
    layouts = sorted(
        headers.select("names").distinct().limit(MAX_HEADER_LAYOUTS + 1).collect()
    )
    if len(layouts) > MAX_HEADER_LAYOUTS:
        raise ValueError(
            f"the files of {table} have over {MAX_HEADER_LAYOUTS} different headers"
        )
    for (layout,) in layouts or [([],)]:
        _validate_header_names(layout, required, table)
    names = dict.fromkeys(name for (layout,) in layouts for name in layout)
    positions_expr = array(
        f"int(array_position(names, {literal(name)})) - 1" for name in names
    )
    file_layouts = headers.selectExpr(
        "file_key", "size(names) AS width", f"{positions_expr} AS positions"
    )
    data_records = records.filter("line_no > 1 AND trim(raw_line) != ''")
    positions = {name: f"positions[{index}]" for index, name in enumerate(names)}
    return lookup_join(data_records, file_layouts, ["file_key"], "inner"), positions


def _validate_header_names(
    names: Sequence[str], required: Collection[str], table: str
) -> None:
    if missing_columns := [name for name in required if name not in names]:
        raise ValueError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    if duplicate_columns := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"{table} repeats columns: {', '.join(duplicate_columns)}")


def _raise_error_expr(message: str) -> str:
    return f"raise_error({literal(message + ' in ')} || file_id || ': ' || left(raw_line, 200))"


def _parse_value_expr(name: str, data_type: str, missing: Sequence[str]) -> str:
    text_expr = value_expr = quoted(name)
    if data_type != "string":
        text_expr = f"trim({text_expr})"
        number_expr = csv_fields.parse_number(text_expr, data_type, EXPORTED_INFINITIES)
        error_prefix = literal(f"{name} is not a valid {data_type}: ")
        value_expr = (
            f"coalesce({number_expr}, raise_error(concat({error_prefix}, {text_expr})))"
        )
    is_missing = csv_fields.is_missing(text_expr, missing)
    return f"CASE WHEN NOT {is_missing} THEN {value_expr} END AS {quoted(name)}"
