"""Delinquency analysis: monthly trends by outcome, roll rates and vintage curves."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import array, literal
from ledgerlift.functions.numeric import percent
from ledgerlift.functions.records import (
    HAS_LOAN_MONTH,
    IS_LATE,
    IS_LABELLED,
    MONTH_BITMAP,
    MONTH_BITMAP_BUCKET,
)
from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.operators.reshape import to_agg_columns
from ledgerlift.operators.running_totals import window_clause

# Aggregates over ledger records.
PAYMENT_QUALITY = {
    "sk_dpd_mean": "coalesce(avg(sk_dpd), 0)",
    "ontime_pct": f"100 * (1 - sum({IS_LATE}) / count(*))",
}


def delinquency_by_month_and_outcome(
    ledger: DataFrame, applications: DataFrame
) -> DataFrame:
    """Aggregate ledger metrics by month and customer outcome (default, repaid or unknown).

    ``applications`` must have one row per customer. For the distinct counts, each customer or loan
    is shuffled as a bitmap of its active months instead of as one row per month.
    """
    records_df = ledger.dropna(subset=["sk_id_curr", "months_balance"])
    labels_df = applications.filter(IS_LABELLED).select("sk_id_curr", "target")
    grains = ["months_balance", "sk_id_curr", "sk_id_prev"]
    monthly_aggregates = {"record_count": "count(*)", **PAYMENT_QUALITY}
    return (
        skew_safe_join(records_df, labels_df, ["sk_id_curr"], "left")
        .selectExpr("*", f"{MONTH_BITMAP_BUCKET} AS block")
        .groupingSets(
            [["target", "block", grain] for grain in grains], "target", "block", *grains
        )
        .agg(*to_agg_columns({"active": MONTH_BITMAP, **monthly_aggregates}))
        .selectExpr("*", "months_balance IS NOT NULL AS is_month")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(active, bit) = 1")
        .groupBy(expr("64 * block + bit AS months_balance"), "target")
        .agg(
            expr("count(sk_id_curr) AS customer_count"),
            expr("count(sk_id_prev) AS loan_count"),
            *to_agg_columns(
                {
                    name: f"max({name}) FILTER (WHERE is_month)"
                    for name in monthly_aggregates
                }
            ),
        )
        .selectExpr(
            "months_balance",
            "CASE target WHEN 1 THEN 'default' WHEN 0 THEN 'repaid' ELSE 'unknown' END AS outcome",
            "record_count",
            "customer_count",
            "loan_count",
            *PAYMENT_QUALITY,
        )
    )


def roll_rates(
    ledger: DataFrame, band_limits: Sequence[int] = (0, 30, 60, 90)
) -> DataFrame:
    """Compute month-to-month transition rates between days-past-due (DPD) bands.

    Duplicate loan-months count once, in their worst band; a null DPD counts as current. A loan
    with no record in the next month transitions to ``no_record``. Each record is exploded into its
    own month and the previous one, which pairs consecutive months without a per-loan sort.
    """
    range_labels = (f"{low + 1}-{high}" for low, high in pairwise(band_limits))
    band_labels = array(
        map(literal, ["current", *range_labels, f"{band_limits[-1] + 1}+"])
    )
    band_index = " + ".join(f"IF(sk_dpd > {limit}, 1, 0)" for limit in band_limits)
    transitions_df = (
        ledger.filter(HAS_LOAN_MONTH)
        .selectExpr("*", f"{band_index} AS band", "explode(array(0, 1)) AS back")
        .groupBy("sk_id_prev", expr("months_balance - back"))
        .agg(
            expr("max(band) FILTER (WHERE back = 0) AS this_month"),
            expr("max(band) FILTER (WHERE back = 1) AS next_month"),
        )
        .filter("this_month IS NOT NULL")
        .groupBy("this_month", "next_month")
        .agg(expr("count(*) AS loan_months"))
    )
    from_band_total = f"sum(loan_months) {window_clause(['this_month'])}"
    return transitions_df.selectExpr(
        f"get({band_labels}, this_month) AS from_band",
        f"coalesce(get({band_labels}, next_month), 'no_record') AS to_band",
        "loan_months",
        f"{percent('loan_months', from_band_total)} AS share_pct",
    )


def vintage_curves(
    ledger: DataFrame,
    months_on_book: Sequence[int] = (3, 6, 12, 24),
    days_past_due: int = 30,
) -> DataFrame:
    """Compute the cumulative delinquency rate by vintage year and months on book.

    A loan's vintage is the year of its first record: ``vintage_year`` -1 covers months -12 to -1.
    A loan is included at a given age only if it has reached that age by the ledger's latest month,
    -1, so that unseasoned loans do not bias the rate downward.
    """
    loans_df = (
        ledger.filter(HAS_LOAN_MONTH)
        .groupBy("sk_id_prev")
        .agg(
            expr("min(months_balance) AS start"),
            expr(
                f"min(months_balance) FILTER (WHERE sk_dpd > {days_past_due}) AS first_arrears"
            ),
        )
    )
    return (
        loans_df.selectExpr(
            "*", f"explode({array(map(str, months_on_book))}) AS months_on_book"
        )
        .filter("start + months_on_book < 0")
        .groupBy(expr("floor(start / 12) AS vintage_year"), "months_on_book")
        .agg(
            expr("count(*) AS loan_count"),
            expr(
                "count_if(first_arrears <= start + months_on_book) AS delinquent_loans"
            ),
        )
        .selectExpr(
            "*", f"{percent('delinquent_loans', 'loan_count')} AS delinquent_pct"
        )
    )
