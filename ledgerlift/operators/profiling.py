"""Data profiling: table sizes, class balance, coverage, missing values and quantiles."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlift.functions.literals import quoted
from ledgerlift.functions.numeric import percent
from ledgerlift.operators.cleaning import float_columns
from ledgerlift.operators.order_statistics import sketch_quantiles
from ledgerlift.operators.reshape import melt, combine_summaries
from ledgerlift.schema import LEDGER_FEATURES
from ledgerlift.sources.tables import create_literal_table

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
_SKETCH_REGISTER_BITS = 16

# Per-task sketches are first merged into this many groups to avoid a single-task bottleneck.
_SKETCH_MERGE_PARTITIONS = 512

# Includes ledger customers without an application, so it can exceed 100.
_COVERAGE_EXPR = f"{percent('ledger_customers', 'application_rows')} AS coverage_pct"


def _missing_value_conditions(df: DataFrame) -> dict[str, str]:
    float_names = float_columns(df)
    return {
        name: f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if name in float_names else "")
        for name in df.columns
    }


def missing_by_column(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    conditions = _missing_value_conditions(df)
    counts = df.selectExpr(
        *(
            f"count_if({condition}) AS {quoted(n)}"
            for n, condition in conditions.items()
        )
    )
    return melt(
        counts,
        [],
        {name: quoted(name) for name in conditions},
        "column_name",
        "missing_count",
    )


def column_profile(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count files, loaded rows and missing values for each column in any usable header.

    ``absent_count`` is the number of loaded rows in files that lack the column. The inputs come
    from a ``ParsedCsv``; lines are pre-aggregated by file and position before any shuffle.
    """
    header_columns = headers.filter("usable").selectExpr(
        "file_id", "names", "explode(array_distinct(names)) AS column_name"
    )
    # Missing values are keyed by column position; sentinel position -1 holds the file's row count.
    counts = (
        lines.filter("status = 'loaded'")
        .selectExpr("file_id", "explode(array_append(gaps, -1)) AS position")
        .groupBy("file_id", "position")
        .count()
        .groupBy("file_id")
        .agg(expr("map_from_entries(collect_list(struct(position, count))) AS counts"))
    )
    return (
        header_columns.withColumn(
            "position", expr("int(array_position(names, column_name)) - 1")
        )
        .join(counts, "file_id", "left")
        .groupBy("column_name")
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(counts[-1]) AS row_count"),
            expr("sum(counts[position]) AS missing_count"),
            expr("sum(counts[-1]) FILTER (WHERE position = 0) AS rows_that_it_leads"),
        )
        .fillna(0)
        .selectExpr(
            "* EXCEPT (rows_that_it_leads)",
            "sum(rows_that_it_leads) OVER () - row_count AS absent_count",
            "int(count(*) OVER ()) AS source_columns",
            "sum(missing_count) OVER () AS source_missing_cells",
        )
    )


def label_distribution(applications: DataFrame, rows: str = "1") -> DataFrame:
    """Count applications per non-null label, weighted by ``rows``; rank 1 is the most frequent."""
    labelled = applications.filter("target IS NOT NULL")
    counts = labelled.groupBy("target").agg(expr(f"sum({rows}) AS count"))
    return counts.selectExpr(
        "target",
        "count AS row_count",
        "row_number() OVER (ORDER BY count DESC, target) AS frequency_rank",
    )


def input_profile(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    """Profile both inputs in one row: shape, default rate, ledger coverage and missing values."""
    application_stats = applications.selectExpr(
        "count(*) AS application_rows",
        f"{len(applications.columns)} AS application_columns",
        "count_if(target IS NULL) AS missing_labels",
        "100 * avg(target) AS default_rate_pct",
    )
    missing_cells = " + ".join(
        f"int({condition})" for condition in _missing_value_conditions(ledger).values()
    )
    ledger_stats = ledger.selectExpr(
        "count(*) AS ledger_rows",
        "count(DISTINCT sk_id_curr) AS ledger_customers",
        f"coalesce(sum({missing_cells}), 0) AS ledger_missing_cells",
    )
    return combine_summaries(application_stats, ledger_stats).selectExpr(
        *application_stats.columns,
        "ledger_rows",
        "ledger_customers",
        _COVERAGE_EXPR,
        "ledger_missing_cells",
    )


def approximate_coverage(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count rows and estimate the ledger's distinct customers and loans with HyperLogLog sketches."""
    sketches = ledger.groupBy(
        expr(f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS}")
    ).agg(
        expr("count(*) AS rows"),
        expr(f"hll_sketch_agg(sk_id_curr, {_SKETCH_REGISTER_BITS}) AS customers"),
        expr(f"hll_sketch_agg(sk_id_prev, {_SKETCH_REGISTER_BITS}) AS loans"),
    )
    ledger_stats = sketches.selectExpr(
        "coalesce(sum(rows), 0) AS ledger_rows",
        "hll_sketch_estimate(hll_union_agg(customers)) AS ledger_customers",
        "hll_sketch_estimate(hll_union_agg(loans)) AS ledger_loans",
    )
    application_stats = applications.selectExpr("count(*) AS application_rows")
    return combine_summaries(application_stats, ledger_stats).selectExpr(
        "*", _COVERAGE_EXPR
    )


def joined_table_summary(
    applicants: DataFrame, application_columns: Iterable[str]
) -> DataFrame:
    """Summarize the joined table in one row: shape, share with ledger history and score range."""
    return summarize_group_stats(
        aggregate_group_stats(applicants, ["has_pos_history"]), application_columns
    )


def aggregate_group_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a modelling table's row count and propensity range per group, for reuse in reports."""
    return df.groupBy(*by).agg(
        expr("count(*) AS rows"),
        expr("min(propensity_score) AS score_min"),
        expr("max(propensity_score) AS score_max"),
    )


def summarize_group_stats(
    group_stats: DataFrame, application_columns: Iterable[str]
) -> DataFrame:
    """Roll up ``aggregate_group_stats`` output into the ``joined_table_summary``.

    The grouping columns must include ``has_pos_history``.
    """
    joined_columns = [*application_columns, *LEDGER_FEATURES, "has_pos_history"]
    return group_stats.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        f"{len(joined_columns)} AS column_count",
        "coalesce(sum(rows * has_pos_history), 0) AS history_rows",
        f"{percent('sum(rows * has_pos_history)', 'sum(rows)')} AS history_pct",
        "min(score_min) AS score_min",
        "max(score_max) AS score_max",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles in one pass, one row per column and percentile (null if no values)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = sketch_quantiles(df, {name: name for name in columns}, probabilities)
    rows = [
        (name, *point)
        for name in columns
        for point in zip(percentiles, estimates[name])
    ]
    return create_literal_table(
        df.sparkSession, rows, "feature string, percentile int, value double"
    )
