"""Bundle a model with everything needed to score raw requests, saved and loaded as one artifact."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.models.base import with_prediction
from ledgerlift.models.logistic import LogisticModel
from ledgerlift.models.trees import TreeEnsemble
from ledgerlift.operators.preparation import Preparation
from ledgerlift.runtime import run_concurrently
from ledgerlift.sources.publishing import get_latest_run, publish
from ledgerlift.sources.tables import create_literal_table

SCORE_SCHEMA = """request_id bigint, sk_id_curr bigint, has_pos_history int,
                   propensity_score double, score double, prediction int"""


@dataclass(frozen=True)
class Scorer:
    """A fitted model with its preprocessing statistics and customer feature table."""

    model: LogisticModel | TreeEnsemble
    preparation: Preparation
    customer_features: DataFrame

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Score each request independently, returning exactly one row per input row."""
        prepared_df = self.preparation.prepare(requests_df, self.customer_features)
        scored_df = prepared_df.select(
            "request_id",
            "sk_id_curr",
            "has_pos_history",
            "propensity_score",
            self.model.score().alias("score"),
        )
        return with_prediction(scored_df)

    def for_customers_of(self, requests_df: DataFrame) -> "Scorer":
        """The same scorer with only the customer features that these requests need."""
        customer_ids_df = requests_df.select("sk_id_curr").distinct()
        features_df = self.customer_features.join(
            customer_ids_df, "sk_id_curr", "left_semi"
        )
        return replace(self, customer_features=features_df)

    def save(self, path: str, **extra_tables: DataFrame) -> None:
        """Publish the scorer and any ``extra_tables``, atomically replacing the previous version."""
        spark = self.customer_features.sparkSession
        feature_order = enumerate(self.model.features)
        tables = {
            "model": self.model.to_table(spark),
            "feature_order": create_literal_table(
                spark, feature_order, "feature_no int, feature string"
            ),
            "statistics": self.preparation.to_table(spark),
            "customer_features": self.customer_features,
        }
        publish(extra_tables | tables, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load the most recently saved scorer from ``path``."""
        run_path = get_latest_run(spark, path)
        model_df, feature_order, preparation, customer_features = run_concurrently(
            spark,
            lambda: spark.read.parquet(f"{run_path}/model"),
            lambda: sorted(spark.read.parquet(f"{run_path}/feature_order").collect()),
            lambda: Preparation.from_table(
                spark.read.parquet(f"{run_path}/statistics")
            ),
            lambda: spark.read.parquet(f"{run_path}/customer_features"),
        )
        model_cls = TreeEnsemble if "tree_no" in model_df.columns else LogisticModel
        features = tuple(row.feature for row in feature_order)
        return cls(
            model_cls.from_table(model_df, features), preparation, customer_features
        )
