"""Tests for closed syncmer selection and fingerprint matching."""

import pytest
from pyspark.sql.functions import col, lit

from ledgerlift.llm.fingerprints import Syncmers, decode_anchors
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text


def syncmer_offsets(text, k, s):
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[i : i + s], "little") * 0x9E3779B97F4A7C15 % 2**64 >> 32
        for i in range(len(data) - s + 1)
    ]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(data) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def compare_text_pairs(spark, *pairs):
    syncmers = Syncmers()
    left, right = (syncmers.fingerprint(col(col_name)) for col_name in ("a", "b"))
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return pairs_df.select(
        syncmers.likeness(left, right).alias("likeness"),
        syncmers.matching_spans(left, right).alias("spans"),
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(48, 8), (24, 5), (13, 8)])
def test_anchors_match_reference_closed_syncmers(odd_documents, k, s):
    rows = odd_documents.select(
        "text", Syncmers(k, s).fingerprint(col("text"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    hash_by_kmer = {}
    for text, fingerprint in rows:
        offsets, hashes = decode_anchors(fingerprint)
        assert offsets.tolist() == syncmer_offsets(text, k, s)
        data = (text or "").encode()
        for offset, anchor_hash in zip(offsets, hashes):
            assert (
                hash_by_kmer.setdefault(data[offset : offset + k], anchor_hash)
                == anchor_hash
            )
    assert len({fingerprint for _, fingerprint in rows}) == len(
        {text or "" for text, _ in rows}
    )


def test_similarity_approximates_fraction_of_shared_text(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    third = len(text) // 3
    identical, edited, swapped, rotated, unrelated = (
        row.likeness
        for row in compare_text_pairs(
            spark,
            (text, text),
            (text, text[:-third] + other_text[:third]),
            (text[:-third] + other_text[:third], text),
            (text, text[third:] + text[:third]),
            (text, other_text),
        )
    )
    assert (identical, unrelated) == (1, 0) and rotated > 0.98
    assert edited == swapped == pytest.approx(2 / 3, abs=0.04)


def test_edited_short_texts_score_higher_than_unrelated_texts(spark):
    # Both the texts and their edits are synthetic.
    word_counts = [num_words for num_words in range(5, 21) for _ in range(10)]
    unrelated_pairs = [
        (generate_text(seed, n), generate_text(1000 + seed, n))
        for seed, n in enumerate(word_counts)
    ]
    edited_pairs = [
        (a, a[: -(len(a) // 3)] + b[: len(a) // 3]) for a, b in unrelated_pairs
    ]
    for edited, unrelated in zip(
        compare_text_pairs(spark, *edited_pairs),
        compare_text_pairs(spark, *unrelated_pairs),
        strict=True,
    ):
        assert edited.likeness > unrelated.likeness


def test_quarter_length_prefix_matches_across_text_lengths(spark):
    texts = [generate_text(size)[:size] for size in range(12, 260)]
    pairs = [(text, text[: -(-len(text) // 4)]) for text in texts]
    for (_, prefix), (similarity, (span,)) in zip(
        pairs, compare_text_pairs(spark, *pairs), strict=True
    ):
        assert similarity > 0 and span.left_start == span.right_start
        assert span.right_start + span.length <= len(prefix)


def test_texts_without_anchors(spark):
    rows = compare_text_pairs(
        spark, (None, ""), ("hi", "hi"), ("hi", "ho"), ("", generate_text(1))
    )
    assert [(row.likeness, row.spans) for row in rows] == [
        (1, []),
        (1, []),
        (0, []),
        (0, []),
    ]


def test_matching_spans_locate_shared_passage_in_both_texts(spark):
    passage = generate_text(3, 60)
    left = generate_text(4, 30) + passage
    right = generate_text(5, 200) + passage + generate_text(6)
    ((_, (span,)),) = compare_text_pairs(spark, (left, right))
    matched_text = left[span.left_start :][: span.length]
    assert matched_text == right[span.right_start :][: span.length]
    assert len(matched_text) >= len(passage) - 2 * (24 - 5)


def test_null_fingerprints_and_empty_input(spark, no_documents):
    syncmers = Syncmers()
    null_col = lit(None).cast("string")
    comparison_cols = (
        syncmers.likeness(null_col, null_col),
        syncmers.matching_spans(null_col, null_col),
    )
    assert tuple(spark.range(1, numPartitions=1).select(*comparison_cols).first()) == (
        None,
        None,
    )
    assert no_documents.select(syncmers.fingerprint(col("text"))).collect() == []


def test_rejects_invalid_syncmer_sizes():
    with pytest.raises(ValueError, match="syncmers need"):
        Syncmers(k=8, s=8)
