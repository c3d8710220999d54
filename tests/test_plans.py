"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from ledgerlift.operators.joins import skew_safe_join
from ledgerlift.plans import evaluation, features, profiles, risk, samples
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_customer_features_scan_once_and_partition_by_loan(spark, small_dir, plan_of):
    plan = plan_of(features.customer_features(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan
    assert "contract_status" not in plan
    customer_shuffle_keys, loan_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan
    )
    assert (
        "sk_id_prev" in loan_shuffle_keys and "sk_id_prev" not in customer_shuffle_keys
    )


def test_default_curve_reads_only_key_and_label_columns(spark, small_dir, plan_of):
    plan = plan_of(risk.default_rate_by_loan_count(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sk_id_curr:bigint,target:int",
        "sk_id_prev:bigint,sk_id_curr:bigint",
    }


@pytest.mark.parametrize(
    "job",
    [
        samples.stratified_split,
        samples.balanced_class_weights,
        features.clean_applications,
    ],
)
def test_fitted_statistics_are_applied_without_shuffle_join_or_udf(
    spark, small_dir, plan_of, job
):
    assert not re.search("Exchange|Join|Python", plan_of(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job", [evaluation.metrics_by_branch, evaluation.roc_curve_points]
)
def test_score_windows_are_partitioned_by_band(spark, small_dir, plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specified", plan_of(job(spark, small_dir))
    )
    score_windows = [window for window in windows if re.search(r"\bscore#", window)]
    assert score_windows and all("band#" in window for window in score_windows)


@pytest.mark.parametrize(
    "job", [profiles.input_profile, profiles.input_validation_report]
)
def test_summaries_are_combined_without_a_cross_join(spark, small_dir, plan_of, job):
    assert not re.search("Cartesian|NestedLoop", plan_of(job(spark, small_dir)))


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join_and_distributes_hot_keys(unaided, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 12 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = unaided.range(0, 24_000, numPartitions=8).selectExpr(
        "id", key_expr, "1 AS part"
    )
    lookup_df = unaided.range(0, 24_000, 2).selectExpr(
        "id AS key", "1 AS part", "-id AS found"
    )
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key", "part"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["key", "part"], how))
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) <= 2000


def test_skew_safe_join_rejects_mismatched_key_types(unaided):
    df = unaided.range(10).selectExpr("1 AS id")
    with pytest.raises(TypeError, match="same types"):
        skew_safe_join(df, unaided.range(3), ["id"], "left")
