"""Token counts under a unigram vocabulary (Kudo, 2018), without materializing the tokens.

An Aho-Corasick automaton lists every piece that occurs in a word, ordered by end position.
The Viterbi recursion over those matches tracks the best score and its piece count, so it needs
neither a stored lattice nor backtracking.
"""

import math
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from ledgerlift.llm.batches import (
    WordCache,
    EncodedWords,
    dictionary_encode_words,
    map_texts,
    sizes_to_offsets,
    make_worker_loader,
    utf8_bytes,
)

# SentencePiece's space marker, and an unknown character's penalty below the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

# Rank-derived scores are multiples of this step, so that their sums, and hence ties, are exact.
_SCORE_STEP = 1 / 8


def count_tokens(documents_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` using a SentencePiece model file on the driver.

    The count matches a unigram tokenizer that uses the model's ``piece_scores``, without special
    tokens. For a BPE model it is therefore only an estimate of the merge-based count.

    Ties between segmentations are broken by the longest last piece, as in the tokenizers. An
    unknown character counts once per UTF-8 byte if the model has byte pieces; otherwise a run of
    unknown characters counts once. Null and empty texts count 0. Rows are counted independently
    and without truncation, so null and duplicate ids pass through. Other columns are ignored,
    empty input gives an empty result, and no shuffle is needed.
    """
    source = Path(model_path).read_bytes()
    get_counter = make_worker_loader(documents_df.sparkSession, source, UnigramCounter)
    counts = map_texts(
        col("text"), lambda texts: get_counter().count_texts(texts), "bigint"
    )
    return documents_df.select("doc_id", counts.alias("n_tokens"))


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece that can occur in a text.

    A BPE model stores integer ranks instead, which are converted to probabilities by Zipf's law.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(map(float.is_integer, scores.values())):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -round(math.log(rank * harmonic) / _SCORE_STEP) * _SCORE_STEP
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


class UnigramCounter:
    """Counts the pieces in texts, caching the count of each distinct word."""

    def __init__(self, source: bytes):
        self._model = SentencePieceProcessor(model_proto=source)
        scores = piece_scores(self._model)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
        self._has_bytes = self._model.is_byte(self._model.piece_to_id("<0x00>"))
        self._spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in scores
        )
        self._cache = WordCache(pa.int32())

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of pieces in each text."""
        normalized = pa.array(
            list(map(self._model.normalize, texts.to_pylist())), pa.string()
        )
        words = self._split(normalized)
        counts_per_word = self._cache.get(
            words.vocabulary, self._count_words
        ).to_numpy()
        return pa.array(
            np.diff(sizes_to_offsets(counts_per_word[words.codes])[words.offsets])
        )

    def _count_words(self, words: list[str]) -> pa.Array:
        return pa.array(list(map(self._count, words)), pa.int32())

    def _split(self, texts: pa.Array) -> EncodedWords:
        """Split texts before each run of spaces, unless any piece spans a word boundary."""
        data, offsets = utf8_bytes(texts)
        word_offsets = offsets
        if not self._spans_words:
            first, second, third = _SPACE_MARKER.encode()
            spaces = np.flatnonzero(data == first)
            spaces = spaces[(data[spaces + 1] == second) & (data[spaces + 2] == third)]
            word_offsets = np.sort(
                np.append(offsets, spaces[np.diff(spaces, prepend=-4) != 3])
            )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return dictionary_encode_words(words, np.searchsorted(word_offsets, offsets))

    def _count(self, word: str) -> int:
        # The automaton yields the longest match first at each end position, so it wins any tie.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_matches = [
                (i, self._unknown)
                for i, c in enumerate(word)
                if c not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        # Both lists are indexed by the position of a prefix's last character (-1 if it is empty).
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score, is_known) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_known:
                    counts[end] = counts[prev_end] + 1
                else:
                    increment = (
                        len(word[end].encode())
                        if self._has_bytes
                        else prev_end != last_unknown
                    )
                    counts[end], last_unknown = counts[prev_end] + increment, end
        return counts[len(word) - 1]
