"""Utilities for Spark sessions, shared scratch storage and concurrent actions."""

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerlift.sources import filesystem

_APPLICATION_FOLDER = f"ledgerlift-{uuid.uuid4().hex}"

# About a million ledger records in Parquet.
_STORED_BYTES_PER_TASK = 8 * 2**20
_MAX_FILES_MEASURED = 256

_scratch_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def session_builder(app_name: str = "ledgerlift") -> SparkSession.Builder:
    """Return a session builder with recommended defaults. The library does not require them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the size of the input files of ``df`` to bound the data per task.

    By default, Spark sizes tasks by compressed shuffle bytes, which greatly underestimates memory
    use for narrow rows of small numbers. For inputs with many files, the total size is extrapolated
    from a sample. Without input files, this falls back to the session's shuffle partition count.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return shuffle_partitions(spark)
    sampled_files = files[:: math.ceil(len(files) / _MAX_FILES_MEASURED)]
    sampled_bytes = sum(filesystem.size(spark, unquote(uri)) for uri in sampled_files)
    task_count = math.ceil(
        sampled_bytes * len(files) / len(sampled_files) / _STORED_BYTES_PER_TASK
    )
    return max(task_count, spark.sparkContext.defaultParallelism)


def shared_storage_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or else the warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    return root.rstrip("/")


def new_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    app_folder = f"{shared_storage_root(spark)}/{_APPLICATION_FOLDER}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, app_folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{app_folder}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a ``new_temp_folder`` that is deleted when the active ``scratch_scope`` (if any) exits."""
    folder = new_temp_folder(spark, "scratch")
    if cleanup_stack := _scratch_cleanup_stack.get():
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a ``scratch_folder`` and read it back.

    The result survives executor loss, supports column pruning in later passes, and gives the
    planner an accurate size for choosing a join strategy.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in this block on exit.

    Yields a ``materialize`` function for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_cleanup_stack.reset, _scratch_cleanup_stack.set(cleanup_stack)
        )
        yield lambda df: outer_context.copy().run(materialize, df)


def on_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition a file scan with fewer partitions than cores, before expensive per-row work."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= parallelism
        else scan.repartition(parallelism)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
