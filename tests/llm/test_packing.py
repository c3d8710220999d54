"""Tests for tokenization and sequence packing against the tokenizer and a reference best fit."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlift.llm import jobs
from ledgerlift.llm.batches import WordCache
from ledgerlift.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from ledgerlift.llm.tokenizing import (
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from ledgerlift.operators import joins
from tests.llm.made_up import EDGE_CASE_ROWS, with_clashing_columns

CHARACTER_STRATEGY = st.characters(codec="utf-8") | st.sampled_from(" \n'sΣ\u0301.")
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_best_fit(lengths, capacity):
    limits = (capacity.tokens, capacity.pieces, capacity.attention * capacity.tokens**2)
    sequences, placements = [], []
    for length in lengths:
        candidates = []
        for sequence_id, piece_lengths in enumerate(sequences):
            new_lengths = [*piece_lengths, length]
            used = (sum(new_lengths), len(new_lengths), sum(n * n for n in new_lengths))
            slack = [1 - amount / limit for amount, limit in zip(used, limits)]
            if min(slack) >= 0:
                candidates.append(
                    (
                        sum(w * s * s for w, s in zip(capacity.weights, slack)),
                        sequence_id,
                    )
                )
        if not candidates:
            sequences.append([])
        sequence_id = min(candidates)[1] if candidates else len(sequences) - 1
        placements.append((sequence_id, sum(sequences[sequence_id])))
        sequences[sequence_id].append(length)
    return placements


@pytest.fixture(scope="module")
def word_tokenizer():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    return Tokenizer.from_file(path), Encoder(Path(path).read_bytes())


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(CHARACTER_STRATEGY), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    tokenizer, encoder = word_tokenizer
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_returns_correct_values_when_full():
    def compute_lengths(words):
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(pa.int32(), max_bytes=60)
    for start in range(20):
        words = ["x" * n for n in range(start, start + 4)]
        assert cache.get(pa.array(words), compute_lengths) == compute_lengths(words)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_token_ids_of_edge_case_rows(odd_documents, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, i // 512, i, ids[i : i + 512]) for i in range(0, len(ids), 512)
        )

    pieces_df = with_clashing_columns(
        tokenize_into_pieces(odd_documents, resolve_tokenizer_path(name), 512, end_id=1)
    )
    packed_df = pack_pieces(pieces_df, Capacity(tokens=512), pool_pieces=40)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in packed_df.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 512
    assert sum(map(len, sequences.values())) == sum(
        len(ids) for *_, ids in expected.elements()
    )


@pytest.mark.parametrize(
    "capacity",
    [
        Capacity(256),
        Capacity(256, pieces=4),
        Capacity(256, attention=0.25, weights=(1, 0.5, 2)),
    ],
)
def test_best_fit_matches_reference_under_each_constraint(capacity):
    rng = random.Random(1)
    lengths = sorted(
        (min(256, 1 + int(rng.expovariate(1 / 40))) for _ in range(400)), reverse=True
    )
    sequence_ids, offsets = pack_best_fit(np.array(lengths), capacity)
    assert list(zip(sequence_ids.tolist(), offsets.tolist())) == reference_best_fit(
        lengths, capacity
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "1 + pmod(xxhash64(id), 60) * pmod(hash(id), 60) AS length",
    )
    baseline_rows, repartitioned_rows = (
        sorted(pack_pieces(df, pool_pieces=2000).collect())
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert baseline_rows == repartitioned_rows
    min_sequences = math.ceil(sum(row.length for row in baseline_rows) / 4096)
    assert len({row.sequence_id for row in baseline_rows}) <= min_sequences + 3


def test_duplicate_rows_are_distributed_evenly_across_pools(spark):
    duplicates_df = spark.range(300).selectExpr(
        "7L AS doc_id", "0 AS piece", "1L AS length"
    )
    counts_df = (
        pack_pieces(duplicates_df, pool_pieces=100).groupBy("sequence_id").count()
    )
    assert [row["count"] for row in counts_df.collect()] == [100] * 3


def test_null_lengths_and_empty_input(spark, no_documents):
    (packed_row,) = pack_pieces(
        spark.createDataFrame([(None, None, None)], PIECE_SCHEMA)
    ).collect()
    assert packed_row.offset == 0
    empty_df = tokenize_into_pieces(
        no_documents, resolve_tokenizer_path("word_bpe_49k.json"), 512, end_id=1
    )
    assert assemble_sequences(pack_pieces(empty_df)).isEmpty()


def test_token_ids_of_full_pieces_are_not_shuffled(odd_documents, capsys):
    jobs.build_packed_pieces(odd_documents).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    shuffle_subplan = plan.partition("Exchange hashpartitioning")[2].partition(
        "FileScan"
    )[0]
    assert re.search(
        rf"Filter .*NOT \(row#\d+\.length <=> {jobs.SEQUENCE_CAPACITY.tokens}\)",
        shuffle_subplan,
    )


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_ROWS, 0])
def test_skipping_shuffle_for_full_pieces_produces_same_sequences(
    odd_documents, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    duplicated_df = odd_documents.union(odd_documents)
    pieces_df = tokenize_into_pieces(
        duplicated_df, resolve_tokenizer_path("word_bpe_49k.json"), 512, end_id=1
    )
    packed_df = pack_pieces(pieces_df, Capacity(tokens=512), pool_pieces=40)
    actual = sorted(assemble_sequences(packed_df, ["start"], full_length=512).collect())
    assert actual == sorted(assemble_sequences(packed_df, ["start"]).collect())
    assert {row.lengths == [512] for row in actual} == {True, False}


def test_empty_pieces_share_sequence_with_full_piece(spark):
    rows = [(1, 0, 2, bytes(8)), (2, 0, 0, b""), (None, None, None, b"")]
    pieces_df = spark.createDataFrame(rows, f"{PIECE_SCHEMA}, ids binary")
    (sequence,) = assemble_sequences(
        pack_pieces(pieces_df, Capacity(tokens=2))
    ).collect()
    assert sequence.lengths == [2, None, 0]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="cut them first"):
        pack_best_fit(np.array([4097]), Capacity())
