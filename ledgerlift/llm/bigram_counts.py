"""Bigram and continuation counts per class over all labelled texts, for Kneser-Ney models."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.batches import (
    hash_strings,
    offsets_to_parent_indices,
    iter_slices,
    split_words,
)
from ledgerlift.llm.bundles import (
    estimate_bucket_count,
    bundle_by_bucket,
    reduce_buckets,
)
from ledgerlift.operators.reshape import sums
from ledgerlift.schema import to_ddl

STEM_LENGTH = 5

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"

# Salt each word's bigrams across this many buckets to reduce skew from frequent words.
_BUCKETS_PER_WORD = 16

# Size of the per-class bitset that records a bigram's settings (its surrounding word pairs).
_SETTING_BITS = 16

_KEYS = ("context", "word", "stem")
_BUNDLE_COLUMN_TYPES = dict.fromkeys(
    (*_KEYS, "count_0", "count_1", "settings"), "array<int>"
)
_MEASURE_TYPES = {
    f"{name}_{label}": data_type
    for name, data_type in (
        ("count", "bigint"),
        ("continuations", "double"),
        ("settings", "bigint"),
    )
    for label in (0, 1)
}


class Tokens(NamedTuple):
    """Hashed tokens: text ``i`` is ``words[codes[offsets[i]:offsets[i + 1]]]``.

    Each text ends with a boundary token, which also serves as the start token of the next text.
    """

    words: np.ndarray
    stems: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Hash lowercased, punctuation-trimmed words and their ``STEM_LENGTH``-character stems."""
    encoded = split_words(texts)
    words = pc.utf8_trim(pc.utf8_lower(encoded.vocabulary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
    return Tokens(
        *(
            np.append(hash_strings(terms).astype(np.int32), np.int32(0))
            for terms in (words, stems)
        ),
        np.insert(encoded.codes, encoded.offsets[1:], len(words)),
        encoded.offsets + np.arange(len(encoded.offsets)),
    )


def encode_bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Encode each bigram as an int64 key that sorts by word, then by context."""
    return words.astype(np.int64) << 32 | contexts.astype(np.uint32)


def count_bigrams(labelled_df: DataFrame, min_settings: int) -> DataFrame:
    """Aggregate ``text`` and ``label`` rows into one row per word and one per widely used bigram.

    Each measure has one column per class. A text adds at most 1 to a bigram's ``count``. Unigram
    rows have a null ``context``; each distinct preceding word adds 1 to ``continuations``, split
    between the classes in proportion to their counts of that bigram. ``settings`` is a lower bound
    on the number of distinct word pairs surrounding a bigram; bigrams below ``min_settings`` are
    dropped. Duplicate texts increase the counts, but add neither continuations nor settings.
    """
    num_buckets = estimate_bucket_count(labelled_df, "octet_length(text) DIV 2 + 2")

    def bundle_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                bigrams = _merge_bigram_counts(
                    **_first_bigram_occurrences(
                        batch["text"][row_slice], batch["label"][row_slice]
                    )
                )
                salted_keys = (
                    bigrams["word"].astype(np.int64)
                    + bigrams["context"] % _BUCKETS_PER_WORD
                )
                yield bundle_by_bucket(salted_keys % num_buckets, **bigrams)

    def aggregate_bucket(**bigrams: np.ndarray) -> pa.Table:
        return _build_count_table(
            _merge_bigram_counts(**bigrams, count_type=np.int64), min_settings
        )

    bundles_df = labelled_df.mapInArrow(
        bundle_bigrams, f"bucket int, {to_ddl(_BUNDLE_COLUMN_TYPES)}"
    )
    partial_counts_df = reduce_buckets(
        bundles_df,
        aggregate_bucket,
        to_ddl(dict.fromkeys(_KEYS, "int") | _MEASURE_TYPES),
    )
    return partial_counts_df.groupBy("context", "word").agg(
        F.min("stem").alias("stem"), *sums(_MEASURE_TYPES)
    )


def _first_bigram_occurrences(
    texts: pa.Array, labels: pa.Array
) -> dict[str, np.ndarray]:
    """Return the first occurrence of each bigram in each text."""
    tokens = tokenize(texts)
    text_indices = offsets_to_parent_indices(tokens.offsets)
    word_hashes = tokens.words[tokens.codes]
    keys = encode_bigram_keys(np.roll(word_hashes, 1), word_hashes)
    order = np.argsort(keys, kind="stable")
    positions = order[
        np.append(
            True, (np.diff(keys[order]) != 0) | (np.diff(text_indices[order]) != 0)
        )
    ]
    # Mask out surrounding words that lie beyond a boundary token (hash 0).
    prev_words = word_hashes.take(positions - 2, mode="wrap") * (
        word_hashes[positions - 1] != 0
    )
    next_words = word_hashes.take(positions + 1, mode="wrap") * (
        word_hashes[positions] != 0
    )
    label = labels.to_numpy()[text_indices[positions]]
    return {
        "context": word_hashes[positions - 1],
        "word": word_hashes[positions],
        "stem": tokens.stems[tokens.codes[positions]],
        "count_0": 1 - label,
        "count_1": label,
        "settings": np.int32(1)
        << (prev_words ^ next_words >> 8) % _SETTING_BITS + label * _SETTING_BITS,
    }


def _merge_bigram_counts(
    count_type: type = np.int32, **bigrams: np.ndarray
) -> dict[str, np.ndarray]:
    """Aggregate entries by bigram, returning them in ``encode_bigram_keys`` order."""
    keys = encode_bigram_keys(bigrams["context"], bigrams["word"])
    order = np.argsort(keys)
    group_starts = _run_starts(keys[order])
    merged = {name: bigrams[name][order[group_starts]] for name in _KEYS}
    for name in ("count_0", "count_1"):
        merged[name] = np.add.reduceat(
            bigrams[name][order], group_starts, dtype=count_type
        )
    return merged | {
        "settings": np.bitwise_or.reduceat(bigrams["settings"][order], group_starts)
    }


def _build_count_table(bigrams: dict[str, np.ndarray], min_settings: int) -> pa.Table:
    positive_rate = bigrams["count_1"] / (bigrams["count_0"] + bigrams["count_1"])
    bitsets = np.divmod(bigrams.pop("settings").view(np.uint32), 2**_SETTING_BITS)
    bigrams["settings_1"], bigrams["settings_0"] = setting_counts = np.bitwise_count(
        bitsets
    ).astype(np.int64)
    bigrams["continuations_0"], bigrams["continuations_1"] = (
        1 - positive_rate,
        positive_rate,
    )
    group_starts = _run_starts(bigrams["word"])
    unigrams = {
        name: np.add.reduceat(bigrams[name], group_starts) for name in _MEASURE_TYPES
    }
    unigrams |= {name: bigrams[name][group_starts] for name in ("word", "stem")}
    bigram_table = pa.table(bigrams).filter(setting_counts.sum(axis=0) >= min_settings)
    return pa.concat_tables(
        [bigram_table, pa.table(unigrams)], promote_options="default"
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
