"""Tests for the Kneser-Ney counts and models, and for toxicity scoring on held-out texts.

The toxic terms are nonsense words invented for these tests.
"""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerlift.llm.bigram_counts import count_bigrams, encode_bigram_keys, tokenize
from ledgerlift.llm.toxicity import fit_toxicity
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    labels,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
    words_of,
)

TOXIC_WORDS = ("zorg", "Blurx!", "quux")
TOXIC_PHRASE = ("pickled", "walrus")


def make_text_with_terms(seed, terms):
    rng = random.Random(seed)
    words = words_of(generate_text(seed))
    for term in terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def example(number):
    """Return a synthetic (text, label) pair.

    Toxic texts contain toxic words, rare forms of a toxic stem, or a phrase of two benign words.
    """
    toxic_terms = [
        TOXIC_WORDS,
        [f"grunk{number}x{i}" for i in range(3)],
        [" ".join(TOXIC_PHRASE)] * 3,
    ]
    if number % 10 < len(toxic_terms):
        return make_text_with_terms(number, toxic_terms[number % 10]), 1
    return (
        make_text_with_terms(number, [f"{word} {number}" for word in TOXIC_PHRASE]),
        0,
    )


def tokenize_to_ids(text):
    tokens = tokenize(pa.array([text or ""]))
    return tokens.words[tokens.codes].tolist()


def reference_ngram_counts(examples):
    bigrams = defaultdict(lambda: np.zeros(2))
    for text, label in examples:
        ids = tokenize_to_ids(text)
        for bigram in set(zip([0, *ids], ids)):
            bigrams[bigram][label] += 1
    continuations = defaultdict(lambda: np.zeros(2))
    for (_, word), counts in bigrams.items():
        continuations[word] += counts / counts.sum()
    return bigrams, continuations


def collect_scores(model, documents_df):
    return [row.score for row in model.scores(documents_df).sort("doc_id").collect()]


@pytest.fixture(scope="module")
def training():
    return [example(number) for number in range(1000, 1800)] + [example(0)] * 60


@pytest.fixture(scope="module")
def model(spark, training):
    documents_df = make_documents_df(
        spark, [(i, text) for i, (text, _) in enumerate(training)]
    )
    return fit_toxicity(
        documents_df,
        labels(spark, [(i, label) for i, (_, label) in enumerate(training)]),
    )


def test_bigram_counts_match_reference(spark):
    examples = [
        *map(example, range(60)),
        *((text or "", 0) for text in EDGE_CASE_TEXTS[:12]),
    ]
    examples_df = spark.createDataFrame(examples, "text string, label int").coalesce(3)
    bigrams, continuations = reference_ngram_counts(examples)
    actual = count_bigrams(examples_df, min_settings=1).collect()
    assert len(actual) == len(bigrams) + len(continuations)
    for row in actual:
        if row.context is None:
            actual_continuations = row.continuations_0, row.continuations_1
            assert np.abs(actual_continuations - continuations[row.word]).max() < 1e-9
        else:
            assert [row.count_0, row.count_1] == bigrams[row.context, row.word].tolist()


def test_class_models_are_normalized_and_follow_chain_rule(model, training):
    models = model.terms.collected()
    words, stems, backoffs, bigrams = (dict(zip(k.tolist(), v)) for k, v in models[1:])
    tokens = tokenize(pa.array([text for text, _ in training]))
    word_to_stem = dict(zip(tokens.words.tolist(), tokens.stems.tolist()))
    _, continuations = reference_ngram_counts(training)
    total = sum(continuations.values()).sum()

    def likelihood_ratio(context, word):
        unigram = words.get(word, stems.get(word_to_stem[word], models.backoff))
        key = encode_bigram_keys(np.int32(context), np.int32(word))
        return bigrams.get(key, 0) + backoffs.get(context, 1) * unigram

    assert words and stems and bigrams
    for context in tokenize_to_ids(f"{TOXIC_PHRASE[0]} the"):
        probability_mass = sum(
            likelihood_ratio(context, w) * n.sum() / total
            for w, n in continuations.items()
        )
        assert probability_mass == pytest.approx([1, 1])

    text = training[2][0]
    ids = tokenize_to_ids(training[2][0])
    expected = np.log(list(map(likelihood_ratio, [0, *ids], ids))).mean(axis=0)
    assert models.log_likelihoods(pa.array(["other text", text]))[1] == pytest.approx(
        expected
    )


def test_classifies_held_out_texts(spark, model):
    texts, y_true = zip(*map(example, range(2000, 2200)))
    scores = collect_scores(model, make_documents_df(spark, list(enumerate(texts))))
    assert [int(score >= 0.7) for score in scores] == list(y_true)


def test_duplicate_toxic_texts_do_not_bias_benign_words(spark, model):
    assert (
        collect_scores(model, make_documents_df(spark, [(0, generate_text(0))]))[0]
        < 0.1
    )


def test_edge_case_rows_score_as_non_toxic(model, odd_documents):
    scores = collect_scores(model, odd_documents)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.1 for score in scores
    )


def test_join_fallback_matches_broadcast_scores(spark, model):
    held_out = [(number, example(number)[0]) for number in range(2000, 2040)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + held_out + held_out[:3])
    )
    join_model = replace(model, margins=model.terms.margins(max_broadcast=1))
    assert "Exchange" not in get_executed_plan(model.scores(documents_df))

    join_scores_df = join_model.scores(documents_df)
    assert "Join" in get_executed_plan(join_scores_df)
    actual, expected = (
        df.sort("doc_id").collect()
        for df in (join_scores_df, model.scores(documents_df))
    )
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]
    assert [row.margin for row in actual] == pytest.approx(
        [row.margin for row in expected]
    )
    assert len(set(actual)) == len(set(expected))

    filtered_df = join_model.keep_below(documents_df, 0.7)
    assert filtered_df.dtypes == documents_df.dtypes
    toxic_ids = {number for number, _ in held_out if example(number)[1]}
    assert Counter(filtered_df.collect()) == Counter(
        r for r in documents_df.collect() if r.doc_id not in toxic_ids
    )


def test_single_class_with_invalid_labels_predicts_smoothed_prior(spark, odd_documents):
    label_rows = [(i, 0) for i in range(8)] + [
        (0, 0),
        (8, None),
        (None, 1),
        (9, 0),
        (9, 1),
        (10, 7),
    ]
    fitted_model = fit_toxicity(odd_documents, labels(spark, label_rows))
    (score,) = Counter(np.round(collect_scores(fitted_model, odd_documents), 9))
    assert score == pytest.approx(1 / 10, abs=0.01)


def test_empty_tables(spark, no_documents):
    fitted_model = fit_toxicity(no_documents, labels(spark, []))
    assert collect_scores(fitted_model, no_documents) == []
    assert fitted_model.terms.margins(max_broadcast=-1)(no_documents).collect() == []
    assert collect_scores(
        fitted_model, make_documents_df(spark, [(1, "anything")])
    ) == [0.5]
