"""The twelve customer features, kept current while ledger records stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerlift.operators.ledger_features import (
    TOTAL_COLUMNS,
    total_aggregates,
    features_from_totals,
    record_totals,
)
from ledgerlift.operators.reshape import union_all
from ledgerlift.schema import to_ddl
from ledgerlift.streaming.base import LiveTable, deduplicate_stream
from ledgerlift.streaming.batch_table import BatchTable


class LiveCustomerFeatures(LiveTable):
    """Maintains customer features by writing per-customer partial aggregates for each batch.

    The state store holds one key per loan. The exact distinct loan count comes from counting each
    loan's first occurrence, so a customer's loans are never collected into a set.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = f"sk_id_curr bigint, loans bigint, {to_ddl(TOTAL_COLUMNS)}"
        self.totals = BatchTable(
            spark, f"{folder}/customer_totals", schema_ddl, _aggregate_by_customer
        )

    def transform(self, source: DataFrame) -> DataFrame:
        ledger = source.filter("sk_id_curr IS NOT NULL")
        loans = ledger.select("sk_id_curr", "sk_id_prev").filter(
            "sk_id_prev IS NOT NULL"
        )
        new_loans = deduplicate_stream(loans, loans.columns).selectExpr(
            "sk_id_curr", "1 AS loans"
        )
        return union_all([record_totals(ledger, "sk_id_curr", "0 AS loans"), new_loans])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.write(_aggregate_by_customer(batch), batch_id)

    def read(self) -> DataFrame:
        return features_from_totals(self.totals.read(), "sk_id_curr")


def _aggregate_by_customer(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sk_id_curr").agg(
        expr("sum(loans) AS loans"), *total_aggregates()
    )
