"""Streaming job entry points. Each processes all available input and returns its result table.

Rerunning a job with the same ``output_dir`` reads only new files. Without an ``output_dir``, the
job starts from scratch in a temporary directory in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.models.logistic import LogisticSpec, fit_logistic
from ledgerlift.models.scorer import Scorer
from ledgerlift.plans.stages import fit_scoring_history
from ledgerlift.schema import ENHANCED_FEATURES
from ledgerlift.sources.filesystem import require_inputs
from ledgerlift.sources.publishing import job_folder
from ledgerlift.sources.tables import file_stream_reader, read_table, stream_table
from ledgerlift.streaming.applications import LiveDefaultRates, LiveScores
from ledgerlift.streaming.csv_ingest import LiveLedgerIngest
from ledgerlift.streaming.customer_features import LiveCustomerFeatures
from ledgerlift.streaming.ledger_feed import LiveDailyLateness, LiveLatestUpdates


def stream_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the twelve customer features current while ledger records stream in."""
    live_table = LiveCustomerFeatures(
        spark, job_folder(spark, output_dir, "stream_customer_features")
    )
    return live_table.catch_up(stream_table(spark, data_dir, "pos_ledger"))


def stream_latest_ledger_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each updated loan-month, regardless of arrival order."""
    live_table = LiveLatestUpdates(
        spark, job_folder(spark, output_dir, "stream_latest_ledger_updates")
    )
    return live_table.catch_up(stream_table(spark, data_dir, "ledger_updates"))


def stream_daily_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate late-payment metrics for incoming ledger updates by posting date."""
    live_table = LiveDailyLateness(
        spark, job_folder(spark, output_dir, "stream_daily_lateness")
    )
    return live_table.catch_up(stream_table(spark, data_dir, "ledger_updates"))


def stream_default_rate_by_loan_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the default rate by loan count from streaming application outcomes."""
    folder = job_folder(spark, output_dir, "stream_default_rate_by_loan_count")
    live_table = LiveDefaultRates(
        spark, folder, read_table(spark, data_dir, "pos_ledger")
    )
    return live_table.catch_up(stream_table(spark, data_dir, "applications"))


def stream_application_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests as they arrive, with an enhanced logistic model saved on the first run."""

    def fit_scorer() -> Scorer:
        history = fit_scoring_history(spark, data_dir)
        model = fit_logistic(history.table, {"final": LogisticSpec(ENHANCED_FEATURES)})[
            "final"
        ]
        return Scorer(model, history.preparation, history.customer_features)

    requests = stream_table(spark, data_dir, "new_applications")
    live_table = LiveScores(
        spark, job_folder(spark, output_dir, "stream_application_scoring"), fit_scorer
    )
    return live_table.catch_up(requests)


def ingest_ledger_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each ledger CSV file in ``landing_dir`` once and return per-file audit counts."""
    require_inputs(spark, {"ledger files": landing_dir})
    live_table = LiveLedgerIngest(
        spark, job_folder(spark, output_dir, "ingest_ledger_files")
    )
    return live_table.catch_up(
        file_stream_reader(spark).text(landing_dir, recursiveFileLookup=True)
    )
