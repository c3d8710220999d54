"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession

_WRITE_CHUNK_BYTES = 2**22


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file, or the folder's file set, is rewritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()}-{summary.getFileCount()}-{summary.getLength()}"
    )


def require_inputs(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Fail fast with ``FileNotFoundError`` if any of the named inputs is missing."""
    missing_inputs = [
        f"{name} ({path})" for name, path in paths.items() if not glob(spark, path)
    ]
    if missing_inputs:
        raise FileNotFoundError(
            f"required inputs: {', '.join(paths)}; not found: {', '.join(missing_inputs)}"
        )


def create(spark: SparkSession, path: str, content: bytes | memoryview = b"") -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        for start in range(0, len(content), _WRITE_CHUNK_BYTES):
            stream.write(bytes(content[start : start + _WRITE_CHUNK_BYTES]))
