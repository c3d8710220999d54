"""Data quality checks that count the input rows violating the study's assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import literal
from ledgerlift.functions.numeric import finite_or_null
from ledgerlift.functions.records import (
    DISTINCT_MONTH_COUNT,
    IS_LABELLED,
    MONTH_BITMAP_BUCKET,
)
from ledgerlift.operators.reshape import melt, combine_summaries, sums, union_all
from ledgerlift.schema import BASELINE_FEATURES, NOT_EMPLOYED_SENTINEL


def validation_report(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the checked and failing row counts per rule; a row can fail several rules."""
    ledger_counts = combine_summaries(
        _check_loan_rules(ledger), _check_customer_rules(ledger, applications)
    )
    return union_all(
        [
            _melt_rule_counts(_check_application_rules(applications), "applications"),
            _melt_rule_counts(ledger_counts, "pos_ledger"),
        ]
    )


def _check_application_rules(applications: DataFrame) -> DataFrame:
    has_invalid_feature = " OR ".join(
        f"{finite_or_null(name)} IS NULL" for name in BASELINE_FEATURES
    )
    return applications.selectExpr(
        "count(*) AS checked_rows",
        f"count(*) - count_if({IS_LABELLED}) AS bad_label",
        f"count_if({has_invalid_feature}) AS unusable_feature",
        f"count_if(days_employed = {NOT_EMPLOYED_SENTINEL}) AS employment_marker",
    )


def _check_loan_rules(ledger: DataFrame) -> DataFrame:
    """Count loan rule violations; a loan is shared if its min and max customer IDs differ."""
    per_bucket = ledger.groupBy("sk_id_prev", expr(MONTH_BITMAP_BUCKET)).agg(
        expr("count(*) AS records"),
        expr("count_if(months_balance > 0) AS future"),
        expr(f"count(months_balance) - {DISTINCT_MONTH_COUNT} AS repeats"),
        expr("min(sk_id_curr) AS least_customer"),
        expr("max(sk_id_curr) AS greatest_customer"),
    )
    per_loan = per_bucket.groupBy("sk_id_prev").agg(
        *sums(["records", "future", "repeats"]),
        expr("min(least_customer) < max(greatest_customer) AS is_shared"),
    )
    return per_loan.selectExpr(
        "sum(records) AS checked_rows",
        "sum(records) FILTER (WHERE sk_id_prev IS NULL) AS null_loan",
        "sum(future) AS future_month",
        "sum(repeats) FILTER (WHERE sk_id_prev IS NOT NULL) AS repeated_loan_month",
        "sum(records) FILTER (WHERE sk_id_prev IS NOT NULL AND is_shared) AS shared_loan",
    )


def _check_customer_rules(ledger: DataFrame, applications: DataFrame) -> DataFrame:
    applicants = (
        applications.select("sk_id_curr").distinct().selectExpr("*", "true AS applied")
    )
    per_customer = (
        ledger.groupBy("sk_id_curr").count().join(applicants, "sk_id_curr", "left")
    )
    return per_customer.selectExpr(
        "sum(count) FILTER (WHERE sk_id_curr IS NULL) AS null_customer",
        "sum(count) FILTER (WHERE sk_id_curr IS NOT NULL AND applied IS NULL) AS no_application",
    )


def _melt_rule_counts(counts: DataFrame, table_name: str) -> DataFrame:
    rule_exprs = {
        name: f"coalesce({name}, 0)"
        for name in counts.columns
        if name != "checked_rows"
    }
    return melt(
        counts, ["checked_rows"], rule_exprs, "rule_name", "failing_rows"
    ).selectExpr(
        f"{literal(table_name)} AS table_name",
        "rule_name",
        "coalesce(checked_rows, 0) AS checked_rows",
        "failing_rows",
    )
