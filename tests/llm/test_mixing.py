"""Tests for source mixing: hand-computed targets and schedule invariants."""

from collections import Counter

import pandas as pd
import pytest

from ledgerlift.llm import mixing
from ledgerlift.llm.mixing import (
    mix_sources,
    repeat_documents,
    repeating_weights,
    compute_source_targets,
)
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, words_of

SOURCE_WEIGHTS = {"big": 1, "medium": 2, "small": 3}
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 14 + ["medium"] * 5 + ["small"]
    return make_documents_df(
        spark, [(i, "w " * (i % 41), "en", sources[i % 20]) for i in range(600)]
    )


@pytest.fixture(scope="module")
def mix(spark, corpus):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = mix_sources(corpus, SOURCE_WEIGHTS, block_words=BLOCK_WORDS)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return result.schedule.sort("step", "offset").toPandas(), result.usage.toPandas()


def test_source_targets_match_hand_computed_values():
    sizes = {"a": 80, "b": 15, "c": 5}
    # c is capped at 15. Of the remaining 85, b would get 56.7 but is capped at 45; a gets the rest.
    assert compute_source_targets(sizes, {"a": 1, "b": 2, "c": 3}, 1, 3) == {
        "a": 40,
        "b": 45,
        "c": 15,
    }
    assert compute_source_targets(sizes, {"a": 3, "b": 1}, 0.5, 3) == {
        "a": 37.5,
        "b": 12.5,
        "c": 0,
    }
    assert compute_source_targets(sizes, dict.fromkeys(sizes, 1), 9, 2) == {
        "a": 160,
        "b": 30,
        "c": 10,
    }


def test_each_source_meets_target_by_sampling_documents_evenly(mix):
    _, usage = mix
    for _, source_usage in usage.groupby("source"):
        assert source_usage["taken"].sum() == round(source_usage["target"].iloc[0])
        epochs = (source_usage["taken"] / source_usage["size"]).dropna()
        assert epochs.max() <= 3 and epochs.max() - epochs.min() <= 1
        assert (epochs % 1 > 0).sum() <= 1


def test_blocks_are_full_and_contiguous(mix):
    schedule, _ = mix
    blocks = schedule.groupby("step")
    assert (schedule["offset"] == blocks["length"].cumsum() - schedule["length"]).all()
    assert blocks["source"].nunique().max() == 1
    assert (blocks["length"].sum() != BLOCK_WORDS).sum() <= len(SOURCE_WEIGHTS)
    expected_starts = (
        schedule.groupby(["doc_id", "epoch"])["length"].cumsum() - schedule["length"]
    )
    assert (schedule["start"] == expected_starts).all()


def test_every_schedule_prefix_approximates_target_proportions(mix):
    schedule, _ = mix
    source_one_hot = pd.get_dummies(schedule.drop_duplicates("step")["source"]).astype(
        float
    )
    assert (
        len(source_one_hot) > 700
        and (source_one_hot - source_one_hot.mean()).cumsum().abs().max().max() < 4
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus, mix):
    def build_schedule(df, seed):
        result = mix_sources(df, SOURCE_WEIGHTS, block_words=BLOCK_WORDS, seed=seed)
        return result.schedule.sort("step", "offset").toPandas()

    assert build_schedule(corpus.repartition(5), 42).equals(mix[0])
    assert not build_schedule(corpus, 43).equals(mix[0])


def test_edge_case_rows(odd_documents):
    result = mix_sources(odd_documents, repeating_weights(1, 2, 3))
    usage = result.usage.collect()
    expected = Counter(
        (i, source, len(words_of(text))) for i, text, _, source in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == expected
    assert sum(row.taken for row in usage) == pytest.approx(
        sum(row.size for row in usage), abs=2
    )
    assert all(row.taken == 3 * row.size for row in usage if row.source in (None, ""))

    repeated_df = repeat_documents(odd_documents, result)
    repeat_counts = Counter(
        row.doc_id for row in repeated_df.select("doc_id").collect()
    )
    assert repeated_df.columns == odd_documents.columns
    assert (
        repeat_counts[2**63 - 1],
        repeat_counts[100],
        repeat_counts[None],
        repeat_counts[0],
    ) == (3, 6, 0, 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_schedule(spark, rows):
    result = mix_sources(make_documents_df(spark, rows), repeating_weights(1))
    assert result.schedule.isEmpty()
    assert [(row.target, row.taken) for row in result.usage.collect()] == [
        (0, 0)
    ] * len(rows)


@pytest.mark.parametrize(
    "weights",
    [repeating_weights(1, 2, 3), lambda names: {names[1]: 0.1, names[2]: 0.7, None: 2}],
)
def test_mix_is_unchanged_when_sources_exceed_collect_limit(
    odd_documents, monkeypatch, weights
):
    expected = mix_sources(odd_documents, weights)
    monkeypatch.setattr(mixing, "MAX_COLLECTED_SOURCES", 2)
    actual = mix_sources(odd_documents, weights)
    assert Counter(actual.usage.collect()) == Counter(expected.usage.collect())
    assert Counter(actual.schedule.collect()) == Counter(expected.schedule.collect())
