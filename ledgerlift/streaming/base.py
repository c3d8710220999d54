"""Base class and shared helpers for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, first
from pyspark.sql.streaming import StreamingQuery

# State grows with the number of customers and message IDs, so use RocksDB to keep it on executor
# disks instead of the heap. With changelog checkpointing, each batch uploads only its changes.
# Existing session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table updated incrementally from a stream, with its checkpoint and data in ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``write_batch``."""
        return source

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, source: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing any options to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        query = self.start(source, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not already set.

    A query copies the session config when it starts, so they are only needed until then.
    """
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def measured(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a micro-batch so that the planner has its size statistics.

    If the batch is small, Spark can broadcast its keys and filter a large lookup table without
    shuffling it.
    """
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains the key.

    Requires update output mode, and rows that share a key must be exact duplicates.

    Unlike streaming ``dropDuplicates``, an aggregation combines rows map-side before the shuffle,
    so a heavily duplicated key does not skew one task. A key is new if all its occurrences have
    the same batch timestamp, which stays the same when a batch is replayed.
    """
    payload_aggs = [
        first(name).alias(name) for name in stream.columns if name not in key_columns
    ]
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*key_columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"), *payload_aggs)
        .filter("is_new")
        .select(*stream.columns)
    )
