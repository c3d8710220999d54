"""Tests for token counting, checked against the SentencePiece unigram encoder."""

import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerlift.llm.token_counts import UnigramCounter, count_tokens, piece_scores
from ledgerlift.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, get_executed_plan, generate_text

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores, byte_fallback):
    """Serialize a SentencePiece unigram model with the given scores to protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [encode_piece("<unk>", 0, UNKNOWN)]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    trainer_spec = encode_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    whitespace_preserving_normalizer = encode_field(
        3, encode_field(1, b"identity") + bytes([0x20, 0])
    )
    return b"".join([*pieces, trainer_spec, whitespace_preserving_normalizer])


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def test_counts_match_sentencepiece_on_edge_cases(odd_documents, model_path):
    scores = piece_scores(SentencePieceProcessor(model_file=model_path))
    encoder = SentencePieceProcessor(
        model_proto=build_unigram_model(scores, byte_fallback=True)
    )
    counts_df = count_tokens(odd_documents, model_path)
    expected = Counter(
        (i, len(encoder.encode(text or ""))) for i, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter(map(tuple, counts_df.collect())) == expected
    assert "Exchange" not in get_executed_plan(counts_df)


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-0.5, -1.0, -1.5, -2.0, -3.0]),
    ),
    texts=st.lists(st.text("aab é漢", max_size=30), min_size=1, max_size=5),
    byte_fallback=st.booleans(),
)
def test_counts_match_sentencepiece_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = build_unigram_model(scores | {"▁": -2.5}, byte_fallback)
    expected = [
        len(SentencePieceProcessor(model_proto=model).encode(text)) for text in texts
    ]
    assert UnigramCounter(model).count_texts(pa.array(texts)).to_pylist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    # "a b cd" and "abc d" both score -4.5.
    scores = {"▁": -1.5, "a": -1.5, "b": -1.5, "cd": -1.5, "abc": -2.0, "d": -2.5}
    counter = UnigramCounter(build_unigram_model(scores, byte_fallback=False))
    assert counter.count_texts(pa.array(["abcd"])).to_pylist() == [4]


def test_counts_with_bpe_vocabulary_approximate_bpe_encoder(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    text = generate_text(1, 2000)
    (count,) = UnigramCounter(model.serialized_model_proto()).count_texts(
        pa.array([text])
    )
    assert count.as_py() == pytest.approx(len(model.encode(text)), rel=0.1)


def test_empty_table(no_documents, model_path):
    assert count_tokens(no_documents, model_path).collect() == []
