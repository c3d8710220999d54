"""An exactly-once table sink for streaming micro-batches, with snapshot compaction."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.operators.reshape import union_all
from ledgerlift.sources import filesystem
from ledgerlift.sources.publishing import list_complete_runs, publish


class BatchTable:
    """A table that publishes each micro-batch under its batch ID, making replays idempotent.

    Every ``snapshot_every`` consecutive batches form an *era*. At the end of an era, batches are
    compacted into a snapshot, which readers use instead of the batches it covers.

    With ``fold``, the table is merge-on-read: each batch is a delta that has already been reduced,
    and ``fold`` merges multiple deltas into the current rows. The cost of a batch depends only on
    the rows it changes, and each snapshot covers all batches so far.

    Without ``fold``, the table is the union of its batches and compaction is tiered: a snapshot
    compacts one era, and every ``snapshot_every`` snapshots of the same tier are compacted in
    turn. Read and write amplification therefore grow logarithmically with the number of batches.
    Directories averaging more than ``small_bytes`` are already efficient to read and are not
    compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 20,
        partition_by: str | None = None,
        small_bytes: int = 128 * 2**20,
    ):
        if snapshot_every < 2:
            raise ValueError("a snapshot must cover at least two batches")
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._snapshot_every = snapshot_every
        self._partition_by = partition_by
        self._small_bytes = small_bytes

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch atomically and return a DataFrame that reads it back."""
        era, era_offset = divmod(batch_id, self._snapshot_every)
        published_df = self._publish(df, f"era-{era}/batch-{batch_id}")
        if era_offset == self._snapshot_every - 1:
            folders = self._folders(
                self._first_covered(batch_id), snapshots_before=batch_id
            )
            if self._fold or self._are_small(folders):
                self._publish(self._rows_in(folders), f"snapshot-{batch_id}")
        return published_df

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the ``partition_by`` column prune partitions."""
        return self._rows_in(self._folders())

    def _rows_in(self, folders: list[str]) -> DataFrame:
        read_parquet = self._spark.read.schema(self._schema).parquet
        if len(folders) < 2:
            return read_parquet(*folders)
        # Spark's partition discovery only works under a single base path.
        df = (
            union_all(map(read_parquet, folders))
            if self._partition_by
            else read_parquet(*folders)
        )
        return self._fold(df) if self._fold else df

    def _folders(
        self, start_id: int = 0, snapshots_before: float = math.inf
    ) -> list[str]:
        """List directories that cover each batch from ``start_id`` onward exactly once.

        Snapshots that span the most batches are preferred.
        """
        candidates = [
            (self._first_covered(last_id), last_id, f"snapshot-{last_id}")
            for last_id in self._numbers("snapshot")
            if last_id < snapshots_before
        ]
        for era in self._numbers("era"):
            first_id = era * self._snapshot_every
            candidates.append(
                (first_id, first_id + self._snapshot_every - 1, f"era-{era}/batch-*")
            )
        folders = []
        for first_id, last_id, pattern in sorted(
            candidates, key=lambda x: (x[0], -x[1])
        ):
            if first_id >= start_id and (data_paths := self._newest_runs(pattern)):
                folders += data_paths
                start_id = last_id + 1
        return folders

    def _first_covered(self, last_id: int) -> int:
        """Return the first batch ID covered by the snapshot taken after batch ``last_id``."""
        if self._fold:
            return 0
        span = self._snapshot_every
        while (last_id + 1) % (span * self._snapshot_every) == 0:
            span *= self._snapshot_every
        return last_id + 1 - span

    def _are_small(self, folders: list[str]) -> bool:
        total_bytes = sum(filesystem.size(self._spark, folder) for folder in folders)
        return total_bytes <= self._small_bytes * len(folders)

    def _publish(self, df: DataFrame, subpath: str) -> DataFrame:
        tables = {"rows": df.to(self._schema)}
        partition_cols = {"rows": self._partition_by}
        return publish(tables, f"{self._path}/{subpath}", partition_by=partition_cols)[
            "rows"
        ]

    def _numbers(self, prefix: str) -> list[int]:
        folders = filesystem.glob(self._spark, f"{self._path}/{prefix}-*")
        return [int(folder.rpartition("-")[2]) for folder in folders]

    def _newest_runs(self, pattern: str) -> list[str]:
        """Return the data path of the latest complete run of each matching batch or snapshot."""
        runs = list_complete_runs(self._spark, f"{self._path}/{pattern}")
        return list({run.rpartition("/")[0]: f"{run}/rows" for run in runs}.values())
