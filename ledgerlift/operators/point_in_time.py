"""Point-in-time customer features over a ledger whose records are restated by updates.

Each record version is valid for one time interval, which maps to a contiguous range of its
customer's requests. Joining requests to records would be quadratic for a customer with many of
both. Instead, a segment tree is built with grouped aggregations: each range is split into aligned
blocks of 1, 2, 4, ... requests, totals are aggregated per block, and each request merges the one
block per level that contains it. No subtraction is needed, so a restatement can lower a maximum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.records import HAS_LOAN_MONTH
from ledgerlift.operators.joins import lookup_join, skew_safe_join
from ledgerlift.operators.ledger_features import (
    TOTAL_COLUMNS,
    total_aggregates,
    features_from_totals,
    ledger_customers,
    record_totals,
)
from ledgerlift.operators.ledger_merge import LOAN_MONTH_KEY
from ledgerlift.operators.reshape import sums, union_all
from ledgerlift.operators.running_totals import running_totals
from ledgerlift.runtime import materialize, scratch_scope
from ledgerlift.schema import LEDGER_COLUMNS, LEDGER_FEATURES

# Sentinel timestamps in microseconds, ordered _ALWAYS < _UNDATED < any real timestamp < _NEVER.
_ALWAYS = "-2e19"
_UNDATED = "-1e19"
_NEVER = "1e19"

_LOAN_KEY = ("sk_id_curr", "sk_id_prev")
_BLOCK_KEY = ("sk_id_curr", "level", "block")
_TIMELINE_KEY = ("sk_id_curr", "time")


def with_point_in_time_features(
    requests: DataFrame, ledger: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the twelve features and ``has_pos_history`` to a materialized table of requests.

    Each request uses the ledger merged with the updates received up to its ``submitted_at``; if
    that is null, no updates apply. All added columns are 0 for a request with no matching records,
    such as one with a null ``sk_id_curr``.
    """
    timed_requests = requests.withColumn(
        "time", expr(f"coalesce({_to_micros('submitted_at')}, {_UNDATED})")
    )
    with scratch_scope() as materialize_result:
        spans = materialize(
            _spans(materialize(ledger_customers(requests)), ledger, updates)
        )
        timeline = materialize(_build_timeline(timed_requests, spans))
        blocks = materialize(_aggregate_by_block(_to_request_ranges(spans, timeline)))
        blocks_expr = f"posexplode({_per_level_array('moments', 'shiftright(rank, k)')}) AS (level, block)"
        request_blocks = timeline.filter("asked = 1").selectExpr(
            *_TIMELINE_KEY, blocks_expr
        )
        totals = _merge_totals(
            skew_safe_join(request_blocks, blocks, _BLOCK_KEY, "inner"), _TIMELINE_KEY
        )
        features = materialize_result(
            features_from_totals(totals, *_TIMELINE_KEY, "1 AS has_pos_history")
        )
    return skew_safe_join(timed_requests, features, _TIMELINE_KEY, "left").selectExpr(
        *requests.columns,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in (*LEDGER_FEATURES, "has_pos_history")
        ),
    )


def _to_micros(timestamp: str) -> str:
    return f"double(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01', {timestamp}))"


def _per_level_array(count_expr: str, value_expr: str) -> str:
    """Build a SQL array of ``value_expr`` for each level ``k`` with ``2 ** k <= count_expr``."""
    return f"transform(sequence(0, length(bin({count_expr})) - 1), k -> {value_expr})"


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def _merge_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.groupBy(*by).agg(*sums(["loans"]), *total_aggregates())


def _with_validity_intervals(updates: DataFrame) -> DataFrame:
    """Add each update's validity interval, from its arrival until a superseding update arrives.

    Updates are compared within their ``posted_at`` minute, and each minute against later minutes,
    so that a frequently restated loan-month (a hot key) is not sorted by a single task.
    """
    minute_keys = [*LOAN_MONTH_KEY, "minute"]
    deduplicated = materialize(
        updates.filter(HAS_LOAN_MONTH)
        .selectExpr(
            *LEDGER_COLUMNS,
            "posted_at",
            "update_id",
            f"{_to_micros('received_at')} AS since",
        )
        .withColumn(
            "minute",
            expr(f"coalesce(floor({_to_micros('posted_at')} / 6e7), {_UNDATED})"),
        )
        .distinct()
    )
    until_across_minutes = (
        f"min(since) {_preceding_rows_window(LOAN_MONTH_KEY, 'minute DESC')} AS until"
    )
    per_minute = deduplicated.groupBy(*minute_keys).agg(expr("min(since) AS since"))
    until_within_minute = f"min(since) {_preceding_rows_window(minute_keys, 'posted_at DESC, update_id DESC')}"
    return (
        deduplicated.join(
            per_minute.selectExpr(*minute_keys, until_across_minutes), minute_keys
        )
        .withColumn("until", expr(f"least(until, {until_within_minute})"))
        .filter("until IS NULL OR since < until")
    )


def _spans(customers: DataFrame, ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate totals by loan and half-open validity interval ``[since, until)``."""
    versions = materialize(_with_validity_intervals(updates))
    first_restatements = materialize(
        versions.groupBy(*LOAN_MONTH_KEY).agg(expr("min(since) AS until"))
    )

    def filter_to_customers(records: DataFrame) -> DataFrame:
        return lookup_join(records, customers, ["sk_id_curr"], "left_semi")

    originals = lookup_join(
        filter_to_customers(ledger), first_restatements, LOAN_MONTH_KEY, "left"
    )
    bounds = (
        f"coalesce(since, {_ALWAYS}) AS since",
        f"coalesce(until, {_NEVER}) AS until",
    )
    records = record_totals(
        union_all([originals, filter_to_customers(versions)]), *_LOAN_KEY, *bounds
    )
    return records.groupBy(*_LOAN_KEY, "since", "until").agg(*total_aggregates())


def _build_timeline(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Rank each customer's request times and interval bounds by the count of earlier request times."""
    request_events = requests.filter("sk_id_curr IS NOT NULL").selectExpr(
        *_TIMELINE_KEY, "1 AS is_request"
    )
    change_events = spans.selectExpr("sk_id_curr", "explode(array(since, until))", "0")
    events = request_events.union(change_events)
    return running_totals(
        events, ["sk_id_curr"], "time", {"asked": "max(is_request)"}
    ).selectExpr(
        *_TIMELINE_KEY,
        "asked",
        "running_asked - asked AS rank",
        "total_asked AS moments",
    )


def _to_request_ranges(spans: DataFrame, timeline: DataFrame) -> DataFrame:
    """Map validity intervals to request rank ranges ``[first, last)`` with totals and ``loans``."""
    for bound_column, rank_column in (("since", "first"), ("until", "last")):
        ranks = timeline.selectExpr(
            "sk_id_curr", f"time AS {bound_column}", f"rank AS {rank_column}"
        )
        spans = lookup_join(spans, ranks, ["sk_id_curr", bound_column], "inner")
    # To count each loan once, a range adds to ``loans`` only after the loan's earlier ranges end.
    covered_until = f"max(last) {_preceding_rows_window(_LOAN_KEY, 'first')}"
    return (
        spans.filter("first < last")
        .withColumn("starts", expr(f"array(first, greatest(first, {covered_until}))"))
        .selectExpr("* EXCEPT (first)", "posexplode(starts) AS (loans, first)")
        .filter("loans = 0 OR sk_id_prev IS NOT NULL")
        .withColumns(
            {name: expr(f"IF(loans = 0, {name}, NULL)") for name in TOTAL_COLUMNS}
        )
    )


def _aggregate_by_block(request_ranges: DataFrame) -> DataFrame:
    """Split each range into maximal aligned blocks (at most two per level) and aggregate by block."""
    low = "shiftright(first - 1, k) + 1"
    high = "shiftright(last, k)"
    covered_blocks = _per_level_array(
        "last", f"struct(k AS level, {low} AS low, {high} AS high)"
    )
    boundary_blocks = (
        "array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))"
    )
    range_blocks = (
        request_ranges.selectExpr("*", f"inline({covered_blocks})")
        .filter("low < high")
        .selectExpr("*", f"explode(array_compact({boundary_blocks})) AS block")
    )
    return _merge_totals(range_blocks, _BLOCK_KEY)
