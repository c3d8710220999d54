"""Tests for the quality rules, checked against a pure-Python reference implementation."""

from collections import Counter

import pytest

from ledgerlift.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    uses_python_workers,
    words_of,
)


def reference_text_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(odd_documents):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = apply_quality_rules(odd_documents).select(*columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, *reference_text_counts(text)) for i, text, *_ in EDGE_CASE_ROWS
    )


def test_each_rule_rejects_violating_text(spark):
    # Synthetic text, deliberately corrupted to violate one rule at a time.
    words = words_of(generate_text(7, 120))
    lines = [" ".join(words[i : i + 6]) for i in range(0, 120, 6)]
    cases = {
        "": generate_text(7, 120),
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join([*words, "z" * 1_000]),
        "symbols_per_word": " ".join([*words, "#" * 13]),
        "stop_word_ratio": " ".join(word + "x" for word in words),
        "repeat_word_ratio": " ".join(words * 2),
        "dup_line_ratio": " ".join(words) + "\nmenu" * 5,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    result_df = apply_quality_rules(
        make_documents_df(spark, list(enumerate(cases.values())))
    ).sort("doc_id")
    assert [(row.failed_rules, row.kept) for row in result_df.collect()] == [
        (rule, not rule) for rule in cases
    ]


def test_rule_bounds_are_inclusive(spark):
    documents_df = make_documents_df(spark, [(n, "word " * n) for n in range(5)])
    passed_df = apply_quality_rules(
        documents_df, [Rule("n_words", 2, 3)], stop_words=[]
    ).filter("kept")
    assert sorted(row.doc_id for row in passed_df.collect()) == [2, 3]
    assert apply_quality_rules(documents_df, []).filter("kept").count() == 5


def test_unknown_measure_raises(no_documents):
    with pytest.raises(ValueError, match="unknown measures: charm"):
        apply_quality_rules(no_documents, [Rule("charm", 1)])


def test_empty_table(no_documents):
    assert apply_quality_rules(no_documents).isEmpty()


def test_filtered_plan_is_single_pass_without_python_workers_or_shuffle(odd_documents):
    passed_df = apply_quality_rules(odd_documents).filter("kept")
    assert not uses_python_workers(passed_df) and "Exchange" not in get_executed_plan(
        passed_df
    )
    assert get_executed_plan(passed_df).count("xxhash64") == 1
