"""Batch and streaming readers for input tables, plus small literal tables of fitted values."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from ledgerlift import schema
from ledgerlift.functions.literals import array, literal
from ledgerlift.functions.numeric import nan_to_null
from ledgerlift.runtime import run_concurrently
from ledgerlift.sources import filesystem
from ledgerlift.sources.csv_exports import scan_applications, scan_pos_ledger

_LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "raw_line": "string"}

REQUIRED_COLUMNS = {
    "applications": schema.APPLICATION_COLUMNS,
    "pos_ledger": schema.LEDGER_COLUMNS,
    "new_applications": schema.REQUEST_COLUMNS,
    "ledger_updates": schema.UPDATE_COLUMNS,
    "application_lines": _LINE_COLUMNS,
    "ledger_lines": _LINE_COLUMNS,
}

# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
_DEFAULT_RATE_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}

_CSV_READERS = {"applications": scan_applications, "pos_ledger": scan_pos_ledger}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.{file_format}"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, lowercasing column names and casting required columns to the schema.

    The applications and ledger tables fall back to a CSV export if there is no Parquet table.
    """
    paths = {name: _find_table_path(spark, data_dir, name) for name in names}
    filesystem.require_inputs(spark, paths)
    return run_concurrently(
        spark, *(partial(_read_typed_table, spark, name, paths[name]) for name in names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table. See ``read_tables``."""
    return read_tables(spark, data_dir, name)[0]


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the table's current version, used to detect stale derived data."""
    return filesystem.version(spark, _find_table_path(spark, data_dir, name))


def file_stream_reader(spark: SparkSession, **rate_limit: str) -> DataStreamReader:
    """Return a file stream reader limited by ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.

    Files moved into place keep their modification time, so ``maxFileAge`` is set high enough that
    none are skipped as too old.
    """
    return spark.readStream.options(
        maxFileAge="36500d", **(rate_limit or _DEFAULT_RATE_LIMIT)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **rate_limit: str
) -> DataFrame:
    """Read a table's Parquet files as a stream using ``file_stream_reader``."""
    filesystem.require_inputs(spark, {name: table_path(data_dir, name)})
    # The file source requires a directory or a glob. Using a glob also supports single files.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        file_stream_reader(spark, **rate_limit)
        .schema(schema.to_ddl(REQUIRED_COLUMNS[name]))
        .parquet(pattern)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from SQL literals, so that it needs no Python worker."""
    structs = array(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(CAST({structs} AS array<struct<{schema_ddl}>>))")


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    formats = ("parquet", "csv") if name in _CSV_READERS else ("parquet",)
    paths = [table_path(data_dir, name, file_format) for file_format in formats]
    return next((path for path in paths if filesystem.glob(spark, path)), paths[0])


def _read_typed_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return _CSV_READERS[name](spark, path)
    df = schema.require_columns(spark.read.parquet(path), REQUIRED_COLUMNS[name], name)
    # Some writers store nullable integer columns as doubles, with NaN for missing values.
    casts = {
        column: expr(nan_to_null(column) if actual_type == "double" else column).cast(
            expected_type
        )
        for column, actual_type in df.dtypes
        if (expected_type := REQUIRED_COLUMNS[name].get(column, actual_type))
        != actual_type
    }
    return df.withColumns(casts) if casts else df
