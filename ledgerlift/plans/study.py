"""End-to-end study of whether point-of-sale loan history improves default prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.records import IS_LABELLED
from ledgerlift.models.comparison import fit_models, evaluate_on_test_set
from ledgerlift.operators import profiling, reports
from ledgerlift.operators.ledger_features import customer_features
from ledgerlift.operators.preparation import build_modelling_table
from ledgerlift.operators.splitting import (
    CUSTOMER_ID,
    IS_TRAIN,
    split_summary,
    stratified_split,
)
from ledgerlift.plans.stages import (
    build_prepared_and_assigned_tables,
    build_prepared_table,
)
from ledgerlift.runtime import run_concurrently, materialize, scratch_scope
from ledgerlift.schema import APPLICATION_COLUMNS
from ledgerlift.sources.csv_lines import LINE_ID
from ledgerlift.sources.portfolio import Portfolio
from ledgerlift.sources.publishing import job_folder, publish
from ledgerlift.sources.tables import create_literal_table


@scratch_scope()
def default_risk_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study from raw CSV lines, write all reports and return each model's AUC lift."""
    portfolio = Portfolio.from_line_tables(spark, data_dir)
    return study_portfolio(
        portfolio, job_folder(spark, output_dir, "default_risk_study")
    )


@scratch_scope()
def risk_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Go from raw CSV lines to default rates by loan count and history, and top correlations."""
    portfolio = Portfolio.from_line_tables(spark, data_dir).stored()
    table = _build_modelling_table(portfolio.applications.rows, portfolio.ledger.rows)
    outputs = _build_risk_tables(table) | portfolio.quarantine()
    published = publish(outputs, job_folder(spark, output_dir, "risk_report_from_csv"))
    return reports.stack_risk_tables(published)


@scratch_scope()
def write_risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three risk tables from the typed inputs and write them as CSV for spreadsheets."""
    outputs = _build_risk_tables(build_prepared_table(spark, data_dir))
    published = publish(
        outputs, job_folder(spark, output_dir, "write_risk_report"), "csv"
    )
    return reports.stack_risk_tables(published)


@scratch_scope()
def study_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the six models and write the lift, importance, default curve and confusion reports."""
    table, assigned = build_prepared_and_assigned_tables(spark, data_dir)
    group_stats = profiling.aggregate_group_stats(table, reports.GROUP_STATS_KEYS)
    outputs = reports.study_tables(
        group_stats, *_fit_and_evaluate(assigned, CUSTOMER_ID)
    )
    published = publish(outputs, job_folder(spark, output_dir, "study_report_tables"))
    return reports.stack_study_tables(published)


@scratch_scope()
def study_portfolio(
    portfolio: Portfolio, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Call ``run_study`` on the rows loaded from raw CSV.

    Rejected lines are published separately under ``<path>/rejected``, and the input column profile
    under ``<path>/inputs``, so that both can be inspected even if too few valid rows remain to fit
    the models.
    """
    portfolio = portfolio.stored()
    applications = portfolio.applications.rows
    ledger = portfolio.ledger.rows.drop(*LINE_ID)
    profile = {"column_profile": portfolio.column_profile()}
    *_, lift = run_concurrently(
        applications.sparkSession,
        lambda: publish(portfolio.quarantine(), f"{path}/rejected", file_format),
        lambda: publish(profile, f"{path}/inputs", file_format),
        lambda: run_study(applications, ledger, path, file_format, LINE_ID),
    )
    return lift


@scratch_scope()
def run_study(
    applications: DataFrame,
    ledger: DataFrame,
    path: str,
    file_format: str = "parquet",
    row_id: Sequence[str] = CUSTOMER_ID,
) -> DataFrame:
    """Profile, prepare, train and report; return each model's AUC with and without ledger features.

    ``row_id`` lists the columns that uniquely identify an application. The reports at ``path``
    atomically replace those of any earlier run.
    """
    spark = applications.sparkSession
    extra_id_columns = [name for name in row_id if name not in APPLICATION_COLUMNS]
    source_applications = applications.drop(*extra_id_columns)
    model_inputs = applications.select(*extra_id_columns, *APPLICATION_COLUMNS)
    table, split = run_concurrently(
        spark,
        lambda: _build_modelling_table(model_inputs, ledger),
        lambda: stratified_split(model_inputs, row_id),
    )
    with_split = table.selectExpr("*", f"{split.rule} AS split")
    (metrics, importances), group_stats = run_concurrently(
        spark,
        lambda: _fit_and_evaluate(split.apply(table), row_id),
        lambda: materialize(
            profiling.aggregate_group_stats(
                with_split, [*reports.GROUP_STATS_KEYS, "split"]
            )
        ),
    )
    outputs = {
        "input_profile": profiling.input_profile(source_applications, ledger),
        "label_distribution": profiling.label_distribution(group_stats, rows="rows"),
        "modelling_table": table,
        "table_summary": profiling.summarize_group_stats(
            group_stats, source_applications.columns
        ),
        **reports.risk_tables(table, group_stats),
        "split_summary": split_summary(group_stats.filter(IS_LABELLED), rows="rows"),
        "set_aside": create_literal_table(
            spark, [[split.set_aside]], "unlabelled_rows bigint"
        ),
        "model_metrics": reports.metrics_report(metrics),
        **reports.study_tables(group_stats, metrics, importances),
    }
    published = publish(outputs, path, file_format)
    train_row_count = published["split_summary"].filter(IS_TRAIN).first().row_count
    return published["auc_lift"].selectExpr(
        "model",
        f"{train_row_count}L AS train_rows",
        "test_rows",
        "test_defaults",
        "baseline_auc",
        "enhanced_auc",
        "lift_pct",
    )


def _build_modelling_table(applications: DataFrame, ledger: DataFrame) -> DataFrame:
    table, _ = build_modelling_table(applications, customer_features(ledger))
    return table


def _build_risk_tables(table: DataFrame) -> dict[str, DataFrame]:
    return reports.risk_tables(
        table,
        materialize(profiling.aggregate_group_stats(table, reports.GROUP_STATS_KEYS)),
    )


def _fit_and_evaluate(
    assigned: DataFrame, row_id: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Fit the six models; return their test metrics and the enhanced forest's importances."""
    models = fit_models(assigned, row_id=row_id)
    importances = models["RandomForest", "enhanced"].importances(assigned.sparkSession)
    return materialize(evaluate_on_test_set(assigned, models)), importances
