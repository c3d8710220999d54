"""Jobs that apply the update feed of new and corrected ledger records."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import ledger_merge
from ledgerlift.operators.feature_store import FeatureStore
from ledgerlift.operators.point_in_time import with_point_in_time_features
from ledgerlift.operators.propensity import score_applicants, with_propensity
from ledgerlift.runtime import run_concurrently, materialize, scratch_scope
from ledgerlift.schema import LEDGER_RECORD_COLUMNS
from ledgerlift.sources.publishing import job_folder, publish
from ledgerlift.sources.tables import read_tables, table_version


@scratch_scope()
def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the ledger and publish it, quarantining updates with null keys."""
    ledger, updates = read_tables(spark, data_dir, "pos_ledger", "ledger_updates")
    merged_df = ledger_merge.merge_ledger(ledger, _materialize_latest_updates(updates))
    outputs = {
        "pos_ledger": merged_df.select(*LEDGER_RECORD_COLUMNS, "update_id"),
        "quarantine": ledger_merge.filter_null_key_updates(updates),
    }
    return publish(outputs, job_folder(spark, output_dir, "ledger_upsert"))[
        "pos_ledger"
    ]


def customer_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the stored customer features up to date with the feed, recomputing only touched loans.

    The whole ledger is rolled up only on the first run in an ``output_dir``, and again if the
    ledger table itself has been rewritten since.
    """
    ledger, updates = read_tables(spark, data_dir, "pos_ledger", "ledger_updates")
    folder = job_folder(spark, output_dir, "customer_features_refresh")
    store = FeatureStore(folder, ledger, table_version(spark, data_dir, "pos_ledger"))
    return store.refresh(updates)


def point_in_time_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's ledger features as of its submission time.

    Corrections received after submission are excluded, so the result is suitable for audits and
    retraining.
    """
    applications, ledger, requests, updates = read_tables(
        spark,
        data_dir,
        "applications",
        "pos_ledger",
        "new_applications",
        "ledger_updates",
    )
    requests = requests.select("request_id", "sk_id_curr", "submitted_at").distinct()
    features_df, (_, scaler) = run_concurrently(
        spark,
        lambda: with_point_in_time_features(materialize(requests), ledger, updates),
        lambda: score_applicants(applications.select("sk_id_curr"), ledger),
    )
    return with_propensity(features_df, scaler)


def propensity_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's propensity score before and after applying the ledger updates.

    The scaling bounds are refitted, so a score can change even for a customer with no updates.
    """
    applications, ledger, updates = read_tables(
        spark, data_dir, "applications", "pos_ledger", "ledger_updates"
    )

    def compute_scores(ledger_df: DataFrame, suffix: str) -> DataFrame:
        scored_df, _ = score_applicants(applications.select("sk_id_curr"), ledger_df)
        return scored_df.selectExpr(
            "sk_id_curr",
            f"has_pos_history AS history_{suffix}",
            f"propensity_score AS score_{suffix}",
        )

    before_df, after_df = run_concurrently(
        spark,
        lambda: compute_scores(ledger, "before"),
        lambda: compute_scores(
            ledger_merge.merge_ledger(ledger, _materialize_latest_updates(updates)),
            "after",
        ),
    )
    return before_df.join(after_df, "sk_id_curr").select(
        "sk_id_curr", "history_before", "history_after", "score_before", "score_after"
    )


def _materialize_latest_updates(updates: DataFrame) -> DataFrame:
    return materialize(ledger_merge.latest_updates(updates))
