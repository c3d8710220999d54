"""Persisted customer features, refreshed incrementally per loan from a feed of ledger updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from ledgerlift.operators.joins import lookup_join
from ledgerlift.operators.ledger_features import (
    TOTAL_COLUMNS,
    features_from_loans,
    ledger_customers,
    loan_totals,
    select_loan_view,
)
from ledgerlift.operators.ledger_merge import LOAN_MONTH_KEY, latest_updates
from ledgerlift.operators.reshape import union_all
from ledgerlift.runtime import materialize, scratch_scope, estimate_task_count
from ledgerlift.sources.publishing import list_complete_runs, publish, read_published
from ledgerlift.sources.tables import create_literal_table

_UPDATED_PREFIX = "updated_"


class FeatureStore:
    """Stores customer features, loan totals and all applied updates as runs under ``root_dir``.

    The store is tied to one ``version`` of the ledger. A base snapshot of its features and totals
    before any update is kept in the ``before-<version>`` subdirectory. The version's first refresh
    creates the snapshot and also writes each loan's totals after that first feed to additional
    ``updated_...`` columns.
    """

    def __init__(self, root_dir: str, ledger: DataFrame, version: str):
        self._spark = ledger.sparkSession
        self._folder = root_dir
        self._ledger = ledger
        self._version = version

    @scratch_scope()
    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert a feed of new or replayed updates and return the stored features.

        A corrected month can lower a maximum, so totals must be recomputed rather than adjusted.
        The first refresh computes them in the same pass that aggregates the original ledger. Later
        refreshes recompute only loans with a new latest update: the ledger is filtered once, and a
        single update does not reprocess every record of a very large customer. Customers with no
        remaining records are dropped, and ``is_new`` flags those absent from the original ledger.
        """
        last_run = self._last_run()
        applied_df = last_run.get("applied_updates", latest_updates(updates).limit(0))
        latest_updates_df = materialize(
            latest_updates(union_all([applied_df, updates]))
        )
        if list_complete_runs(self._spark, self._first_path("loan_totals")):
            new_updates_df = latest_updates_df.join(
                applied_df, [*LOAN_MONTH_KEY, "update_id"], "left_anti"
            )
            affected_loans_df = materialize(
                new_updates_df.select("sk_id_prev").distinct()
            )
            if last_run and affected_loans_df.isEmpty():
                return last_run["customer_features"]
            snapshot_df = read_published(
                self._spark, self._first_path("loan_totals"), "loan_totals"
            )
            old_loans_df = last_run.get("loan_totals", select_loan_view(snapshot_df))
            loans, changed_df = self._roll_up_touched(
                old_loans_df, affected_loans_df, latest_updates_df
            )
        else:
            snapshot_df = self._roll_up_all(latest_updates_df)
            loans = select_loan_view(snapshot_df, _UPDATED_PREFIX)
            changed_df = snapshot_df.filter("changed")
            # These changes are relative to the original ledger, so start from the base features, not the last run.
            last_run = {}

        snapshot_features_df = self._of_version(
            "features", features_from_loans(select_loan_view(snapshot_df))
        )
        base_features_df = snapshot_features_df.withColumn("is_new", lit(False))
        features_df = last_run.get("customer_features", base_features_df)
        affected_customers_df = materialize(ledger_customers(changed_df))
        tables = {
            "customer_features": self._recomputed(
                features_df, base_features_df, loans, affected_customers_df
            ),
            "loan_totals": loans,
            "applied_updates": latest_updates_df,
            "ledger_version": create_literal_table(
                self._spark, [[self._version]], "version string"
            ),
        }
        return publish(tables, self._folder)["customer_features"]

    def _roll_up_all(self, latest_updates_df: DataFrame) -> DataFrame:
        """Publish each loan's totals before and after the updates, with a ``changed`` flag."""
        update_keys_df = latest_updates_df.selectExpr(
            *LOAN_MONTH_KEY, "true AS replaced"
        )
        num_tasks = max(
            estimate_task_count(self._ledger), estimate_task_count(latest_updates_df)
        )
        ledger = lookup_join(
            self._ledger, update_keys_df, LOAN_MONTH_KEY, "left", num_tasks
        )
        record_dfs = [
            ledger.withColumns({"in_ledger": lit(True), "stands": isnull("replaced")}),
            latest_updates_df.withColumns(
                {"in_ledger": lit(False), "stands": lit(True)}
            ),
        ]
        loans = loan_totals(
            union_all(record_dfs), {"": "in_ledger", _UPDATED_PREFIX: "stands"}
        )
        is_unchanged = " AND ".join(
            f"{name} <=> {_UPDATED_PREFIX}{name}" for name in TOTAL_COLUMNS
        )
        tables = {"loan_totals": loans.withColumn("changed", ~expr(is_unchanged))}
        return publish(tables, self._first_path("loan_totals"))["loan_totals"]

    def _roll_up_touched(
        self,
        old_loans_df: DataFrame,
        affected_loans_df: DataFrame,
        latest_updates_df: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Return all loan totals after the updates, and the old and new totals of the affected loans."""
        loan_count = affected_loans_df.count()

        def join_affected_loans(rows: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                rows, affected_loans_df, ["sk_id_prev"], how, count=loan_count
            )

        records_df = join_affected_loans(self._ledger, "left_semi")
        retained_df = lookup_join(
            records_df,
            latest_updates_df.select(*LOAN_MONTH_KEY),
            LOAN_MONTH_KEY,
            "left_anti",
        )
        new_loans_df = materialize(
            loan_totals(
                union_all(
                    [retained_df, join_affected_loans(latest_updates_df, "left_semi")]
                )
            )
        )
        loans = join_affected_loans(old_loans_df, "left_anti").unionByName(new_loans_df)
        return loans, join_affected_loans(old_loans_df, "left_semi").unionByName(
            new_loans_df
        )

    def _recomputed(
        self,
        features_df: DataFrame,
        base_features_df: DataFrame,
        loans: DataFrame,
        affected_customers_df: DataFrame,
    ) -> DataFrame:
        customer_count = affected_customers_df.count()

        def join_affected_customers(rows: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                rows, affected_customers_df, ["sk_id_curr"], how, count=customer_count
            )

        existing_customers_df = join_affected_customers(
            base_features_df.select("sk_id_curr", "is_new"), "left_semi"
        )
        recomputed_df = (
            features_from_loans(join_affected_customers(loans, "left_semi"))
            .join(existing_customers_df, "sk_id_curr", "left")
            .fillna(True, ["is_new"])
        )
        return join_affected_customers(features_df, "left_anti").unionByName(
            recomputed_df
        )

    def _first_path(self, name: str) -> str:
        return f"{self._folder}/before-{self._version}/{name}"

    def _of_version(self, name: str, rows: DataFrame) -> DataFrame:
        path = self._first_path(name)
        if list_complete_runs(self._spark, path):
            return read_published(self._spark, path, name)
        return publish({name: rows}, path)[name]

    def _last_run(self) -> dict[str, DataFrame]:
        """Return the latest run's tables, or an empty dict if there is no run or its ledger version differs."""
        read_parquet = self._spark.read.parquet
        runs = list_complete_runs(self._spark, self._folder)
        if (
            not runs
            or read_parquet(f"{runs[-1]}/ledger_version").first().version
            != self._version
        ):
            return {}
        table_names = ("customer_features", "loan_totals", "applied_updates")
        return {name: read_parquet(f"{runs[-1]}/{name}") for name in table_names}
