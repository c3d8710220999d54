"""Tables kept from streams of applications: scores of new ones, default rates of decided ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerlift.models.scorer import SCORE_SCHEMA, Scorer
from ledgerlift.operators.default_rates import MIN_GROUP_SIZE, default_rate_by
from ledgerlift.operators.ledger_features import attach_features, loan_counts
from ledgerlift.runtime import scratch_scope
from ledgerlift.schema import REQUEST_COLUMNS
from ledgerlift.sources.publishing import list_complete_runs, publish, read_published
from ledgerlift.streaming.base import LiveTable, deduplicate_stream, measured
from ledgerlift.streaming.batch_table import BatchTable

_OUTCOME_SCHEMA = "pos_loan_count bigint, target int, rows bigint"


class LiveScores(LiveTable):
    """Scores each request exactly once, deduplicating resent requests by ``request_id``.

    ``fit_scorer`` is called only if ``folder`` has no saved scorer, so restarts reuse the model.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, fit_scorer: Callable[[], Scorer]
    ):
        super().__init__(spark, folder)
        if not list_complete_runs(spark, f"{folder}/scorer"):
            with scratch_scope():
                fit_scorer().save(f"{folder}/scorer")
        self.scorer = Scorer.load(spark, f"{folder}/scorer")
        self.scores = BatchTable(spark, f"{folder}/scores", SCORE_SCHEMA)

    def transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(source.select(*REQUEST_COLUMNS), ["request_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with measured(batch):
            self.scores.write(
                self.scorer.for_customers_of(batch).score(batch), batch_id
            )

    def read(self) -> DataFrame:
        return self.scores.read()


class LiveDefaultRates(LiveTable):
    """Maintains the default rate by loan count from a stream with one application per customer.

    Loan counts from ``ledger`` are saved as a lookup table on the first start, so batches do not
    re-aggregate the ledger and applications are grouped the same way after a restart. Each batch
    looks up only its own customers and writes its counts; the stream needs no other state.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, ledger: DataFrame):
        super().__init__(spark, folder)
        lookup_path = f"{folder}/lookup"
        if list_complete_runs(spark, lookup_path):
            self.loan_counts = read_published(spark, lookup_path, "loan_counts")
        else:
            self.loan_counts = publish(
                {"loan_counts": loan_counts(ledger)}, lookup_path
            )["loan_counts"]
        self.outcomes = BatchTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, _sum_by_outcome
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("sk_id_curr", "target").filter("target IS NOT NULL")

    def count_outcomes(self, batch: DataFrame) -> DataFrame:
        """Count the batch's applications by loan count and outcome."""
        batch_loan_counts = self.loan_counts.join(batch, "sk_id_curr", "left_semi")
        enriched_df = attach_features(batch, batch_loan_counts, unique_customers=True)
        return _sum_by_outcome(enriched_df.withColumn("rows", lit(1)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with measured(batch):
            self.outcomes.write(self.count_outcomes(batch), batch_id)

    def read(self) -> DataFrame:
        rates = default_rate_by(self.outcomes.read(), ["pos_loan_count"], rows="rows")
        large_enough_expr = f"sample_size >= {MIN_GROUP_SIZE} AS large_enough"
        return rates.selectExpr(
            "pos_loan_count", "sample_size", "default_rate_pct", large_enough_expr
        )


def _sum_by_outcome(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pos_loan_count", "target").agg(expr("sum(rows) AS rows"))
