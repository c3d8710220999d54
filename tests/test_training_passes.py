"""Training passes avoid recomputation while keeping row counts exact."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerlift.models import binning, selection
from ledgerlift.models.base import coalesce_batches
from ledgerlift.models.trees import traverse_tree
from tests.test_trees import make_training_df


def test_candidates_and_best_model_reuse_materialized_folds(spark, monkeypatch, capsys):
    def with_explain(fit):
        def explain_and_fit(df, *args, **kwargs):
            df.explain()
            return fit(df, *args, **kwargs)

        return explain_and_fit

    for name in ("fit_logistic", "fit_trees"):
        monkeypatch.setattr(selection, name, with_explain(getattr(selection, name)))
    df = make_training_df(spark, 300, "id % 7 < 2", x="id % 7 + id % 3").coalesce(1)
    split_df = df.selectExpr("*", "IF(sk_id_curr < 240, 'train', 'test') AS split")
    selection.select_model(split_df, ["x"], penalties=[100], depths=[1], folds=2)
    plans = capsys.readouterr().out
    assert plans.count("FileScan parquet") == 4
    assert "xxhash64" not in plans


def test_bin_edges_are_computed_from_pre_aggregated_counts(spark, monkeypatch):
    df = spark.range(0, 24_000, numPartitions=2).selectExpr(
        "array(double(id % 3 - 1), double(id % 2)) AS features",
        "int(id % 5 = 0) AS target",
    )
    map_in_arrow = type(df).mapInArrow
    output_counts = []

    def map_and_count(*args):
        mapped_df = map_in_arrow(*args)
        output_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(df), "mapInArrow", map_and_count)
    assert binning.find_bin_edges(df)[:, :2].tolist() == [[-0.5, 0.5], [0.5, np.inf]]
    assert output_counts == [2 * (3 + 2)]


def test_bucket_counts_match_rows_in_range(spark):
    df = spark.range(0, 5000, numPartitions=2).selectExpr(
        "array(hash(id) % 2000 / 7) AS features", "int(id % 5 = 0) AS target"
    )
    values, labels = np.array([(row.features[0], row.target) for row in df.collect()]).T
    (coarse,) = binning._compute_histograms(df, None)
    to_refine = coarse.only(coarse.low < coarse.high)
    (fine,) = binning._compute_histograms(df, [to_refine])
    assert sum(coarse.repaid + coarse.defaults) == len(values)
    assert (
        sum(fine.repaid + fine.defaults)
        == sum(to_refine.repaid + to_refine.defaults)
        > 0
    )
    for low, high, repaid, defaults in (*zip(*coarse), *zip(*fine)):
        bucket_labels = labels[(low <= values) & (values <= high)]
        assert (repaid + defaults, defaults) == (
            len(bucket_labels),
            bucket_labels.sum(),
        )


@pytest.mark.parametrize(("batches", "sizes"), [(0, []), (4, [6, 6]), (5, [6, 6, 3])])
def test_coalesce_batches_preserves_all_rows(batches, sizes):
    batch = pa.record_batch({"value": [1, 2, 3]})
    assert [len(chunk) for chunk in coalesce_batches([batch] * batches, 5)] == sizes


@pytest.mark.parametrize("size", [100, 1500, 20_000])
def test_traverse_tree_matches_level_by_level_traversal(size):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 9, (5, size))
    row_indices = np.arange(0, size, 3)
    feature = rng.integers(0, 5, 1024, np.int16)
    threshold = rng.integers(0, 9, 1024)
    expected = np.ones(len(row_indices), int)
    for depth in range(1, 11):
        expected = 2 * expected + (
            columns[feature[expected], row_indices] > threshold[expected]
        )
        np.testing.assert_array_equal(
            traverse_tree(columns, row_indices, feature, threshold, depth), expected
        )
