"""From applications and customer features to the twenty model features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.literals import array
from ledgerlift.operators.cleaning import Cleaner
from ledgerlift.operators.ledger_features import attach_features
from ledgerlift.operators.propensity import COMPONENTS, with_propensity
from ledgerlift.operators.reshape import melt
from ledgerlift.operators.scaling import MinMaxScaler, Standardizer
from ledgerlift.runtime import run_concurrently, materialize
from ledgerlift.schema import BASELINE_FEATURES, FEATURE_SETS, REQUEST_COLUMNS
from ledgerlift.sources.tables import create_literal_table


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on historical applications."""

    cleaner: Cleaner
    scaler: MinMaxScaler

    def apply(self, joined: DataFrame) -> DataFrame:
        """Clean and score rows already joined with their ledger features, without refitting."""
        return with_propensity(self.cleaner.apply(joined), self.scaler)

    def prepare(self, requests: DataFrame, features: DataFrame) -> DataFrame:
        """Join customer ``features`` onto new requests, then clean and score them."""
        return self.apply(attach_features(requests, features))

    def to_table(
        self, spark: SparkSession, standardizer: Standardizer | None = None
    ) -> DataFrame:
        """Serialize the statistics, and any standardizer's, as (feature, statistic, value) rows."""
        rows = [
            (name, "median", median) for name, median in self.cleaner.medians.items()
        ]
        rows.append(("days_employed", "second_median", self.cleaner.employed_median))
        for name, (low, high) in self.scaler.bounds.items():
            rows += [(name, "min", low), (name, "max", high)]
        for name, moments in standardizer.moments.items() if standardizer else ():
            rows += [(name, "mean", moments.mean), (name, "std", moments.std)]
        return create_literal_table(
            spark, rows, "feature string, statistic string, value double"
        )

    @classmethod
    def from_table(cls, statistics: DataFrame) -> "Preparation":
        """Deserialize a ``Preparation`` from the output of ``to_table``."""
        stats = {
            (row.feature, row.statistic): row.value for row in statistics.collect()
        }
        medians = {name: stats[name, "median"] for name in BASELINE_FEATURES}
        bounds = {name: (stats[name, "min"], stats[name, "max"]) for name in COMPONENTS}
        return cls(
            Cleaner(medians, stats["days_employed", "second_median"]),
            MinMaxScaler(bounds),
        )


def build_modelling_table(
    applications: DataFrame,
    features: DataFrame,
    fit_on: str = "true",
    unique_customers: bool = False,
    cleaner: Cleaner | None = None,
) -> tuple[DataFrame, Preparation]:
    """Join, clean and score the applications; return them with the fitted ``Preparation``.

    Statistics are fitted on rows matching the SQL predicate ``fit_on``. The join is materialized
    once, so later passes do not rescan the ledger. The medians do not depend on the ledger and are
    computed concurrently with its aggregation. ``applications`` is scanned several times, so it
    should be materialized and pruned to the required columns. Pass a ``cleaner`` to reuse
    previously fitted medians.
    """

    def join_and_fit_scaler() -> tuple[DataFrame, MinMaxScaler]:
        materialized = materialize(
            attach_features(applications, features, unique_customers)
        )
        return materialized, MinMaxScaler.fit(materialized.filter(fit_on), COMPONENTS)

    (joined, scaler), fitted_cleaner = run_concurrently(
        applications.sparkSession,
        join_and_fit_scaler,
        lambda: cleaner or Cleaner.fit(applications.filter(fit_on)),
    )
    preparation = Preparation(fitted_cleaner, scaler)
    return preparation.apply(joined), preparation


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Select the model input columns and deduplicate by ``request_id``."""
    return requests.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])


def feature_vectors(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Return one row per application and feature set, with the features as an ordered array."""
    vector_exprs = {
        name: array(f"double({column})" for column in columns)
        for name, columns in feature_sets.items()
    }
    unpivoted = melt(
        df, ["sk_id_curr", "target"], vector_exprs, "feature_set", "features"
    )
    return unpivoted.select("sk_id_curr", "feature_set", "target", "features")
