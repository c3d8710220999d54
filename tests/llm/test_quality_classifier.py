"""Tests for the co-trained quality classifier, using synthetic clean and low-quality text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerlift.llm.calibration import fit_platt_scaling, sigmoid
from ledgerlift.llm.quality_classifier import (
    CoTrainingConfig,
    co_train,
    featurize_documents,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    labels,
    generate_text,
    words_of,
)


def make_low_quality_text(seed, kind):
    words = words_of(generate_text(seed))
    if kind == "symbols":
        return " ".join(word + random.Random(word).choice("#$%&") * 3 for word in words)
    return " ".join(words[:4] * 20)


def collect_scores(classifier, features_df):
    scored_df = features_df.select(
        "doc_id", classifier.scores(col("views")).alias("scores")
    )
    return (
        scored_df.select("doc_id", "scores.*")
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    kinds = {0: "symbols", 1: "repeats"}
    rows = [
        (
            i,
            (
                make_low_quality_text(i, kinds[i % 7])
                if i % 7 in kinds
                else generate_text(i)
            ),
            "en",
        )
        for i in range(700)
    ]
    return featurize_documents(make_documents_df(spark, rows)), np.array(
        [int(i % 7 > 1) for i in range(700)]
    )


def test_classifies_unlabelled_documents_from_few_labels(spark, corpus):
    features_df, y_true = corpus
    labels_df = labels(spark, list(enumerate(y_true[:70].tolist())))
    classifier = co_train(
        features_df, labels_df, CoTrainingConfig(exchanges=2, growth=70)
    )
    scores = collect_scores(classifier, features_df)
    assert classifier.pseudo_labels == {"content": 140, "metadata": 140}
    for score_col in ("score", "content_score", "metadata_score"):
        assert ((scores[score_col] >= 0.5) == y_true).mean() > 0.99


def test_trains_on_all_confident_pseudo_labels(spark):
    rows = [
        (i, generate_text(i) if i % 4 else make_low_quality_text(i, "repeats"), "en")
        for i in range(2000)
    ]
    features_df = featurize_documents(make_documents_df(spark, rows))
    y_true = np.arange(2000) % 4 > 0
    classifier = co_train(
        features_df, labels(spark, [(i, int(y_true[i])) for i in range(200)])
    )
    assert classifier.pseudo_labels == {"content": 1800, "metadata": 1800}
    assert ((collect_scores(classifier, features_df)["score"] >= 0.5) == y_true).all()


def test_metadata_view_learns_unlabelled_source_from_pseudo_labels(spark):
    # Labelled adverts all come from one source; a second source has only unlabelled ones.
    def make_row(i):
        if i % 3:
            return i, generate_text(i), "en", f"paper {i % 2}"
        advert = "buy now " + generate_text(i).replace("the ", "win ")
        return i, advert, "en", "ads" if i < 90 else "more ads"

    features_df = featurize_documents(
        make_documents_df(spark, [make_row(i) for i in range(900)])
    )
    labels_df = labels(spark, [(i, int(i % 3 > 0)) for i in range(90)])
    held_out_df = featurize_documents(
        make_documents_df(
            spark, [(i, generate_text(i), "en", "more ads") for i in range(900, 950)]
        )
    )
    baseline_scores, co_trained_scores = (
        collect_scores(
            co_train(features_df, labels_df, CoTrainingConfig(exchanges=n)), held_out_df
        )["metadata_score"]
        for n in (0, 1)
    )
    assert co_trained_scores.mean() < baseline_scores.mean() - 0.3


def test_capped_training_sample_is_independent_of_partitioning(spark, corpus):
    features_df, y_true = corpus
    labels_df = labels(spark, list(enumerate(y_true[:600].tolist())))
    config = CoTrainingConfig(max_labelled=60, exchanges=1, growth=20)
    input_dfs = features_df, features_df.repartition(3)
    first, second = (co_train(df, labels_df, config) for df in input_dfs)
    assert np.array_equal(first.per_view["content"], second.per_view["content"])


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    label_rows = [(0, 0), (1, 0), (11, 0), (12, 1), (13, 1), (100, 1), (100, 1)]
    label_rows += [(2, None), (None, 1), (3, 0), (3, 1), (999, 1)]
    features_df = featurize_documents(odd_documents)
    scores = collect_scores(
        co_train(features_df, labels(spark, label_rows)), features_df
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and scores["score"].between(0, 1).all()
    assert scores.query("doc_id == 100")["score"].nunique() == 1


def test_handles_empty_input_and_single_class_labels(spark, corpus, no_documents):
    features_df, _ = corpus
    empty_df = featurize_documents(no_documents)
    untrained_model = co_train(empty_df, labels(spark, []))
    assert collect_scores(untrained_model, empty_df).empty
    assert set(collect_scores(untrained_model, features_df)["score"]) == {0.5}
    positive_only_model = co_train(features_df, labels(spark, [(2, 1), (3, 1), (4, 1)]))
    assert collect_scores(positive_only_model, features_df)["score"].min() > 0.5


def test_platt_scaling_recovers_known_coefficients():
    margins = np.linspace(-3, 3, 25)
    positives = 10**5 * sigmoid(2 * margins - 1)
    coefficients = fit_platt_scaling(margins[:, None], positives, 10**5 - positives)
    assert coefficients == pytest.approx([2, -1], abs=1e-3)
