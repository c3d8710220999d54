"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlift.plans import features_sql, ingest_sql, scoring_sql, updates_sql
from ledgerlift.schema import ENHANCED_FEATURES, LEDGER_COLUMNS
from ledgerlift.sources.tables import stream_table
from ledgerlift.streaming import jobs, jobs_sql
from ledgerlift.streaming.applications import LiveDefaultRates
from ledgerlift.streaming.base import measured
from ledgerlift.streaming.batch_table import BatchTable
from ledgerlift.streaming.csv_ingest import LiveLedgerIngest
from ledgerlift.streaming.customer_features import LiveCustomerFeatures
from ledgerlift.streaming.ledger_feed import LiveDailyLateness, LiveLatestUpdates
from tests import brute_force
from tests.awkward_data import make_edge_case_rows, table
from tests.comparing import assert_same_rows, run_sql

EDGE_CASE_ROWS = make_edge_case_rows()


class IncrementalSource:
    """A data directory in which one table's rows are shuffled and delivered one file at a time."""

    def __init__(self, root: Path, streamed_table: str, instalments: int = 2):
        self.data_dir = str(root)
        self.output_dir = str(root / "output")
        self._streamed = streamed_table
        self._folder = root / f"{streamed_table}.parquet"
        self._folder.mkdir()
        for name in EDGE_CASE_ROWS.keys() - {streamed_table}:
            pq.write_table(table(name, EDGE_CASE_ROWS[name]), root / f"{name}.parquet")
        rows = random.Random(2).sample(
            EDGE_CASE_ROWS[streamed_table], len(EDGE_CASE_ROWS[streamed_table])
        )
        self.pending = [rows[start::instalments] for start in range(instalments)]

    def deliver(self) -> None:
        """Write the next file atomically via a dot-prefixed temp file, which streams ignore."""
        pq.write_table(
            table(self._streamed, self.pending.pop()), self._folder / ".arriving"
        )
        (self._folder / ".arriving").rename(
            self._folder / f"part-{len(self.pending)}.parquet"
        )


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after a batch is written but before it is checkpointed."""
    original_write = BatchTable.write

    def write_then_fail(self, df, batch_id):
        original_write(self, df, batch_id)
        raise RuntimeError("simulated crash")

    def run_with_crash(job, *args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "write", write_then_fail)
            job(*args)

    return run_with_crash


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (jobs.stream_customer_features, "pos_ledger", features_sql.CUSTOMER_FEATURES),
        (
            jobs.stream_latest_ledger_updates,
            "ledger_updates",
            updates_sql.LATEST_LEDGER_UPDATES,
        ),
        (jobs.stream_daily_lateness, "ledger_updates", jobs_sql.DAILY_LATENESS),
        (
            jobs.stream_default_rate_by_loan_count,
            "applications",
            jobs_sql.DEFAULT_RATE_FOR_ALL_LOAN_COUNTS,
        ),
    ],
    ids=["customer features", "latest updates", "daily lateness", "default rates"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, tmp_path, crash, job, streamed, sql
):
    source = IncrementalSource(tmp_path, streamed)
    job_args = spark, source.data_dir, source.output_dir
    source.deliver()
    assert_same_rows(job(*job_args), run_sql(sql, source.data_dir))
    source.deliver()
    crash(job, *job_args)
    assert_same_rows(job(*job_args), run_sql(sql, source.data_dir))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_small_micro_batches_produce_same_latest_updates_and_quarantine(
    spark, tmp_path
):
    source = IncrementalSource(tmp_path, "ledger_updates", instalments=4)
    while source.pending:
        source.deliver()
    pipeline = LiveLatestUpdates(spark, source.output_dir)
    stream_df = stream_table(
        spark, source.data_dir, "ledger_updates", maxFilesPerTrigger="1"
    )
    latest_df = pipeline.catch_up(stream_df)
    assert_same_rows(
        latest_df, run_sql(updates_sql.LATEST_LEDGER_UPDATES, source.data_dir)
    )
    null_key_sql = "SELECT * FROM ledger_updates WHERE sk_id_prev IS NULL OR months_balance IS NULL"
    assert_same_rows(pipeline.quarantine.read(), run_sql(null_key_sql, source.data_dir))


def test_running_stream_is_readable_after_each_new_file(spark, tmp_path):
    source = IncrementalSource(tmp_path, "ledger_updates")
    pipeline = LiveDailyLateness(spark, source.output_dir)
    assert pipeline.read().isEmpty()
    query = pipeline.start(stream_table(spark, source.data_dir, "ledger_updates"))
    try:
        while source.pending:
            source.deliver()
            # The first call can return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(
                pipeline.read(), run_sql(jobs_sql.DAILY_LATENESS, source.data_dir)
            )
    finally:
        query.stop()


def test_requests_are_scored_exactly_once_with_model_from_first_run(
    spark, tmp_path, crash
):
    source = IncrementalSource(tmp_path, "new_applications")
    job_args = spark, source.data_dir, source.output_dir
    source.deliver()
    jobs.stream_application_scoring(*job_args)
    source.deliver()
    train_pdf = run_sql(features_sql.MODELLING_TABLE, source.data_dir).to_pandas()
    train_pdf = train_pdf[train_pdf.target.isin([0, 1])]
    requests = run_sql(scoring_sql.PREPARED_NEW_APPLICATIONS, source.data_dir).sort_by(
        "request_id"
    )

    pq.write_table(table("applications", []), tmp_path / "applications.parquet")
    crash(jobs.stream_application_scoring, *job_args)
    scores = jobs.stream_application_scoring(*job_args).toArrow().sort_by("request_id")

    passthrough_columns = [
        "request_id",
        "sk_id_curr",
        "has_pos_history",
        "propensity_score",
    ]
    assert_same_rows(
        scores.select(passthrough_columns), requests.select(passthrough_columns)
    )
    expected = brute_force.logistic_scores(
        train_pdf[list(ENHANCED_FEATURES)].to_numpy(float),
        train_pdf.target.to_numpy(int),
        requests.select(ENHANCED_FEATURES).to_pandas().to_numpy(float),
    )
    np.testing.assert_allclose(scores["score"], expected, atol=1e-5)


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path, awkward_dir, crash):
    file_contents = defaultdict(str)
    for line in EDGE_CASE_ROWS["ledger_lines"]:
        if line["file_id"] != 7:
            file_contents[line["file_id"]] += line["raw_line"] + "\n"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job_args = spark, str(landing_dir), str(tmp_path)

    (landing_dir / "1").write_text(file_contents.pop(1))
    assert jobs.ingest_ledger_files(*job_args).count() == 1
    for file_id, text in file_contents.items():
        (landing_dir / str(file_id)).write_text(text)
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(landing_dir / "2", (old_mtime, old_mtime))
    crash(jobs.ingest_ledger_files, *job_args)
    file_stats_df = jobs.ingest_ledger_files(*job_args)

    def with_numeric_file_id(df):
        return df.selectExpr(
            "bigint(right(file_id, 1)) AS file_id", "* EXCEPT (file_id)"
        )

    pipeline = LiveLedgerIngest(spark, f"{tmp_path}/ingest_ledger_files")
    loaded = run_sql(
        f"FROM ({ingest_sql.LOADED_LEDGER}) WHERE file_id != 7", awkward_dir
    )
    rejected = run_sql(
        f"""SELECT file_id, line_no, reason, raw_line FROM ({ingest_sql.VALIDATED_LEDGER_LINES})
            WHERE reason IS NOT NULL AND file_id != 7""",
        awkward_dir,
    )
    assert_same_rows(with_numeric_file_id(pipeline.ledger()), loaded)
    assert_same_rows(with_numeric_file_id(pipeline.quarantine()), rejected)
    loaded_counts, rejected_counts = (
        Counter(t["file_id"].to_pylist()) for t in (loaded, rejected)
    )
    assert sorted(row[:3] for row in with_numeric_file_id(file_stats_df).collect()) == [
        (file_id, loaded_counts[file_id], rejected_counts[file_id])
        for file_id in (1, *file_contents)
    ]


def test_snapshot_supersedes_earlier_batches(spark, tmp_path):
    def get_latest_records(df):
        return df.groupBy("id").max("seen").toDF("id", "seen")

    batch_table = BatchTable(
        spark,
        str(tmp_path),
        "id bigint, seen bigint",
        get_latest_records,
        snapshot_every=3,
    )
    assert batch_table.read().collect() == []
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id}L AS seen"
        )
        batch_table.write(batch_df, batch_id)
    assert sorted(batch_table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    input_partitions = {
        Path(file).parts[-4] for file in batch_table.read().inputFiles()
    }
    assert input_partitions == {"snapshot-2", "batch-3"}


def test_small_batch_filters_loan_counts_before_shuffle(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    ledger_df = session.range(20_000).selectExpr(
        *(f"id AS {name}" for name in LEDGER_COLUMNS)
    )
    pipeline = LiveDefaultRates(session, str(tmp_path), ledger_df)
    with measured(
        session.range(10).selectExpr("id AS sk_id_curr", "1 AS target")
    ) as batch_df:
        pipeline.count_outcomes(batch_df).explain()
    plan_above_scan = (
        capsys.readouterr().out.partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_above_scan)


def test_loans_are_partially_aggregated_in_jvm_before_shuffle(
    spark, small_dir, tmp_path, capsys
):
    pipeline = LiveCustomerFeatures(spark, str(tmp_path))
    pipeline.transform(stream_table(spark, small_dir, "pos_ledger")).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.partition("Exchange")[2] and not re.search(
        "Python|Arrow", plan
    )
