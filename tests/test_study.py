"""End-to-end tests for the study: model comparison, reports, saved models and the CLI."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from ledgerlift import cli
from ledgerlift.models.scorer import Scorer
from ledgerlift.operators.reports import stack_risk_tables
from ledgerlift.operators.splitting import allocate_train_counts
from ledgerlift.plans import (
    features_sql,
    ingest_sql,
    profiles_sql,
    risk_sql,
    scoring,
    scoring_sql,
    study,
    study_sql,
    training,
)
from ledgerlift.schema import ENHANCED_FEATURES, FEATURE_SETS, MODELS
from ledgerlift.sources.publishing import read_published
from tests import brute_force
from tests.awkward_data import make_edge_case_rows, write_tables
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def comparison(spark, study_dir):
    rows = training.model_comparison(spark, study_dir).collect()
    return {(row.model, row.feature_set): row for row in rows}


def test_all_six_models_are_evaluated_on_same_test_set(comparison, split_frame):
    labels = split_frame.target[split_frame.split == "test"]
    assert set(comparison) == {
        (model, name) for model in MODELS for name in FEATURE_SETS
    }
    for row in comparison.values():
        assert row.tn + row.fp + row.fn + row.tp == row.test_rows == len(labels)
        assert row.tp + row.fn == row.test_defaults == labels.sum()
        assert row.f1 == np.round(2 * row.tp / (2 * row.tp + row.fp + row.fn), 4)


def test_comparison_metrics_match_published_scores(spark, study_dir, comparison):
    scores_pdf = (
        training.decision_tree_scores(spark, study_dir)
        .where("split = 'test'")
        .toPandas()
    )
    for name, group in scores_pdf.groupby("feature_set"):
        metrics = comparison["DecisionTree", name]
        auc = brute_force.pairwise_auc(group.target, group.score)
        assert metrics.auc == pytest.approx(auc, abs=5e-5)
        assert metrics.tp == (group.target & group.prediction).sum()


def test_report_tables_match_model_comparison(spark, study_dir, comparison, tmp_path):
    reports = defaultdict(lambda: defaultdict(dict))
    for row in sorted(
        study.study_report_tables(spark, study_dir, f"{tmp_path}/new").collect()
    ):
        reports[row.report][row.item][row.measure] = row.value

    assert tuple(reports["auc_lift"]) == MODELS
    for model, lift in reports["auc_lift"].items():
        baseline_auc = lift["baseline_auc"]
        enhanced_auc = lift["enhanced_auc"]
        aucs = [comparison[model, name].auc for name in FEATURE_SETS]
        assert [baseline_auc, enhanced_auc] == pytest.approx(aucs, abs=5e-5)
        assert lift["lift_pct"] == pytest.approx(
            100 * (enhanced_auc - baseline_auc) / baseline_auc
        )
        assert lift["improved"] == (enhanced_auc > baseline_auc)
    confusion = reports["confusion"]["RandomForest_Enhanced"]
    assert confusion["fp"] == comparison["RandomForest", "enhanced"].fp
    assert confusion["auc"] == reports["auc_lift"]["RandomForest"]["enhanced_auc"]
    importances = [
        measures["importance"] for measures in reports["importance"].values()
    ]
    assert len(importances) == 10 and importances == sorted(importances, reverse=True)
    curve = run_sql(risk_sql.DEFAULT_RATE_BY_LOAN_COUNT, study_dir).to_pylist()[:8]
    expected_points = {
        str(point.pop("pos_loan_count")): pytest.approx(point) for point in curve
    }
    assert reports["default_curve"] == expected_points
    for name, items in reports.items():
        published_df = read_published(
            spark, f"{tmp_path}/new/study_report_tables", name
        )
        assert published_df.count() == len(items)


def test_lift_is_null_when_test_set_has_one_class(spark, tmp_path):
    rows = [
        {"sk_id_curr": n, "target": int(n == 0), "amt_credit": n / 1} for n in range(10)
    ]
    lift_df = training.model_auc_lift(spark, write_tables(tmp_path, applications=rows))
    assert sorted(lift_df.collect()) == [
        (model, 2, 0, *[None] * 5) for model in sorted(MODELS)
    ]


def test_study_writes_reports_consistent_with_its_result(spark, awkward_dir, tmp_path):
    result_df = study.default_risk_study(spark, awkward_dir, str(tmp_path))

    def read_report(name):
        return read_published(spark, f"{tmp_path}/default_risk_study", name)

    labels = run_sql(ingest_sql.LOADED_APPLICATIONS, awkward_dir)["target"].to_pylist()
    class_counts = np.array([labels.count(0), labels.count(1)])
    train_counts = allocate_train_counts(class_counts.tolist(), 0.2)
    expected_sizes = (
        sum(train_counts),
        sum(class_counts - train_counts),
        (class_counts - train_counts)[1],
    )
    assert [row[1:4] for row in result_df.collect()] == [expected_sizes] * 3
    lift_df = result_df.drop("train_rows")
    assert_same_rows(lift_df, read_report("auc_lift").select(*lift_df.columns))
    risk_tables = {
        name: read_report(name)
        for name in ("by_loan_count", "by_history", "top_correlations")
    }
    assert_same_rows(
        stack_risk_tables(risk_tables),
        run_sql(study_sql.RISK_REPORT_FROM_CSV, awkward_dir),
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/default_risk_study/rejected", "quarantine"),
        run_sql(ingest_sql.REJECTED_LINES, awkward_dir),
    )
    assert read_report("input_profile").first().application_rows == len(labels)
    assert read_report("set_aside").first().unlabelled_rows == len(labels) - sum(
        class_counts
    )
    expected_counts = {
        "modelling_table": len(labels),
        "model_metrics": 6,
        "importance": 10,
        "confusion": 1,
    }
    assert {
        name: read_report(name).count() for name in expected_counts
    } == expected_counts


def test_new_application_scores_match_saved_forest(spark, awkward_dir, tmp_path):
    scores = scoring.score_new_applications(spark, awkward_dir, str(tmp_path)).toArrow()
    prepared = run_sql(scoring_sql.PREPARED_NEW_APPLICATIONS, awkward_dir).sort_by(
        "request_id"
    )
    passthrough_columns = [
        "request_id",
        "sk_id_curr",
        "has_pos_history",
        "propensity_score",
    ]
    assert_same_rows(
        scores.select(passthrough_columns), prepared.select(passthrough_columns)
    )

    forest = Scorer.load(spark, f"{tmp_path}/score_new_applications/scorer").model
    assert forest.features == ENHANCED_FEATURES
    requests_pdf = prepared.to_pandas()
    expected = np.zeros(len(prepared))
    for _, nodes in forest.to_table(spark).toPandas().groupby("tree_no"):
        indices_by_node = brute_force.rows_by_node(nodes, requests_pdf)
        for leaf in nodes[nodes.feature.isna()].itertuples():
            expected[indices_by_node[leaf.node_id]] += leaf.score / 100
    np.testing.assert_allclose(scores.sort_by("request_id")["score"], expected)


def test_cli_runs_study_on_csv_files(spark, tmp_path, capsys):
    for name in ("application_lines", "ledger_lines"):
        lines = [
            line["raw_line"]
            for line in make_edge_case_rows()[name]
            if line["file_id"] == 2
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    cli.main(
        [
            "study",
            f"--applications={tmp_path}/application_lines.csv",
            f"--ledger={tmp_path}/ledger_lines.csv",
            f"--output={tmp_path}/reports",
            "--format=csv",
        ]
    )
    assert "RandomForest" in capsys.readouterr().out
    assert (
        read_published(spark, f"{tmp_path}/reports", "model_metrics", "csv").count()
        == 6
    )
    cli.main(["show", f"{tmp_path}/reports/rejected", "--format=csv"])
    assert {"header_faults", "quarantine"} <= set(capsys.readouterr().out.splitlines())


def test_strict_study_includes_all_columns_of_csv_exports(spark, small_dir, tmp_path):
    for name in ("applications", "pos_ledger"):
        csv.write_csv(
            pq.read_table(f"{small_dir}/{name}.parquet"), tmp_path / f"{name}.csv"
        )
    input_args = (
        f"--applications={tmp_path}/applications.csv",
        f"--ledger={tmp_path}/pos_ledger.csv",
    )
    cli.main(["study", "--strict", *input_args, f"--output={tmp_path}/reports"])
    reference_queries = {
        "table_summary": profiles_sql.MODELLING_TABLE_SUMMARY,
        "modelling_table": features_sql.MODELLING_TABLE,
    }
    for name, sql in reference_queries.items():
        published_df = read_published(spark, f"{tmp_path}/reports", name)
        assert_same_rows(published_df, run_sql(sql, small_dir))


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "stream_daily_lateness" in capsys.readouterr().out
    cli.main(
        ["run", "label_distribution", "--data", small_dir, "--output", str(tmp_path)]
    )
    published_df = read_published(
        spark, f"{tmp_path}/label_distribution", "label_distribution"
    )
    assert published_df.count() == 2
    with pytest.raises(SystemExit, match="not found: applications"):
        cli.main(["run", "label_distribution", "--data", str(tmp_path)])
