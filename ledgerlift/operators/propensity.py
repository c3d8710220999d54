"""Score each customer's propensity to buy in instalments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import double
from ledgerlift.operators.ledger_features import attach_features, customer_features
from ledgerlift.operators.scaling import MinMaxScaler
from ledgerlift.runtime import materialize

# Weight of each min-max scaled ledger feature: frequency, intensity, lateness and recency.
WEIGHTS = {
    "pos_loan_count": 0.3,
    "pos_loans_per_year": 0.2,
    "sk_dpd_mean": 0.3,
    "pos_months_since_last": 0.2,
}
COMPONENTS = tuple(WEIGHTS)

# Components for which a lower value means a higher propensity.
INVERTED_COMPONENTS = ("pos_months_since_last",)


def with_propensity(
    df: DataFrame,
    scaler: MinMaxScaler,
    weights: Mapping[str, float] = WEIGHTS,
    inverted: Sequence[str] = INVERTED_COMPONENTS,
) -> DataFrame:
    """Add ``propensity_score``, the weighted sum of the scaled components.

    An applicant without history has 0 months since the last loan and therefore gets the full
    recency weight: with the default weights the score is 0.2, not 0.
    """
    terms = []
    for name, weight in weights.items():
        component = (
            f"1 - {scaler.scaled(name)}" if name in inverted else scaler.scaled(name)
        )
        terms.append(f"{double(weight)} * ({component})")
    return df.withColumn("propensity_score", expr(" + ".join(terms)))


def score_applicants(
    applicants: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, MinMaxScaler]:
    """Add the components, ``has_pos_history`` and the score to a table with one row per customer.

    Also returns the scaler, which is fitted on these applicants only, not on all ledger customers.
    """
    components = customer_features(ledger).select("sk_id_curr", *COMPONENTS)
    joined = materialize(attach_features(applicants, components, unique_customers=True))
    scaler = MinMaxScaler.fit(joined, COMPONENTS)
    return with_propensity(joined, scaler), scaler
