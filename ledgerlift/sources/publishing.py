"""Atomic publishing of versioned output tables.

Each run writes its tables to a new directory and writes a completion marker last::

    <path>/run-000002-1f3a9c0e/auc_lift/part-...
    <path>/run-000002-1f3a9c0e/importance/part-...
    <path>/run-000002-1f3a9c0e/_COMPLETE

Readers use the latest complete run, so a job that fails midway leaves the previous output
readable, and a job can safely read the table it is replacing. Nothing is deleted: superseded
runs remain as an audit trail until the storage retention policy expires them.
"""

import logging
import re
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.runtime import run_concurrently, new_temp_folder
from ledgerlift.sources import filesystem

logger = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"
_RUN_NUMBER_PATTERN = re.compile(r"/run-(\d+)-\w+$")
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's directory under ``output_dir``, or a temporary one in shared storage."""
    return (
        f"{str(output_dir).rstrip('/')}/{job_name}"
        if output_dir
        else new_temp_folder(spark, job_name)
    )


def publish(
    tables: Mapping[str, DataFrame],
    path: str,
    file_format: str = "parquet",
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the tables as a new run at ``path`` and return DataFrames that read them back.

    Each table gets its own directory. ``partition_by`` optionally maps table names to their
    partition column.
    """
    spark = next(iter(tables.values())).sparkSession
    run_path = _next_run_path(spark, path)
    options = _FORMAT_OPTIONS.get(file_format, {})

    def write_table(name: str) -> DataFrame:
        partition_col = (partition_by or {}).get(name)
        tables[name].write.save(
            f"{run_path}/{name}", file_format, partitionBy=partition_col, **options
        )
        return spark.read.load(
            f"{run_path}/{name}", file_format, tables[name].schema, **options
        )

    published_dfs = run_concurrently(
        spark, *(partial(write_table, name) for name in tables)
    )
    filesystem.create(spark, f"{run_path}/{_COMPLETION_MARKER}")
    logger.info("published %s in %s", ", ".join(tables), run_path)
    return dict(zip(tables, published_dfs))


def read_published(
    spark: SparkSession, path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from the latest complete run at ``path``."""
    options = _FORMAT_OPTIONS.get(file_format, {})
    return spark.read.load(
        f"{get_latest_run(spark, path)}/{table_name}", file_format, **options
    )


def list_published_tables(spark: SparkSession, path: str) -> list[str]:
    """List the table names in the latest complete run at ``path``."""
    table_paths = filesystem.glob(spark, f"{get_latest_run(spark, path)}/[^_]*")
    return [table_path.rpartition("/")[2] for table_path in table_paths]


def get_latest_run(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete run at ``path``."""
    runs = list_complete_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return runs[-1]


def list_complete_runs(spark: SparkSession, path: str) -> list[str]:
    """List the complete run directories at ``path``, oldest first. ``path`` may be a glob."""
    markers = filesystem.glob(spark, f"{path}/run-*/{_COMPLETION_MARKER}")
    return [marker.removesuffix(f"/{_COMPLETION_MARKER}") for marker in markers]


def _next_run_path(spark: SparkSession, path: str) -> str:
    matches = (
        _RUN_NUMBER_PATTERN.search(folder)
        for folder in filesystem.glob(spark, f"{path}/run-*")
    )
    run_number = 1 + max((int(match[1]) for match in matches if match), default=0)
    return f"{path}/run-{run_number:06d}-{uuid.uuid4().hex[:8]}"
