"""Two separate feature views of a document, each encoded as a fixed-width byte vector.

The *content* view captures which words a text uses. The *metadata* view has no word features: only
document fields, such as source and language, and size and layout statistics.
"""

import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr

from ledgerlift.functions.literals import array, literal, quoted
from ledgerlift.llm.batches import (
    hash_strings,
    offsets_to_parent_indices,
    iter_slices,
    split_words,
    utf8_bytes,
)

_WORD_BUCKETS = 192
_AFFIX_BUCKETS = 128
_FIELD_BUCKETS = 64

# Spline knots for measures in [0, 1], so that a linear model can fit nonlinear effects.
_KNOTS = np.linspace(0, 1, 9)

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS.encode(),
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))).encode(),
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _CLASS_OF_BYTE[list(_members)] = _number

# Document size at which the normalized length feature saturates at 1.
_LARGE_PAGE_BYTES = 2**20

VIEW_WIDTHS = {
    "content": _WORD_BUCKETS + 2 * _AFFIX_BUCKETS + len(_KNOTS),
    "metadata": _FIELD_BUCKETS + (len(_BYTE_CLASSES) + 3) * len(_KNOTS),
}


def extract_views(fields: Sequence[str]) -> Column:
    """Return a struct column of the ``content`` and ``metadata`` feature views of ``text``.

    The metadata view includes ``fields``. Null text is treated as empty, and a null field as a
    distinct value.
    """

    def featurize_batch(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = [
            (_content_features(texts[s]), _metadata_features(texts[s], buckets[s]))
            for s in iter_slices(texts)
        ]
        columns = [_quantize_features(np.vstack(view)) for view in zip(*chunks)]
        return pa.StructArray.from_arrays(columns, list(VIEW_WIDTHS))

    bucket_exprs = (
        f"pmod(xxhash64({literal(f)}, {quoted(f)}), {_FIELD_BUCKETS})" for f in fields
    )
    buckets = expr(array(bucket_exprs)).cast("array<int>")
    featurize_udf = arrow_udf(
        featurize_batch, "struct<content: binary, metadata: binary>"
    )
    return featurize_udf(col("text").cast("string"), buckets)


def to_matrix(encoded_features: pa.Array, view: str) -> np.ndarray:
    """Decode quantized views into a feature matrix with one row each and values in [0, 1]."""
    return utf8_bytes(encoded_features)[0].reshape(-1, VIEW_WIDTHS[view]) / np.float32(
        255
    )


def _quantize_features(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.rint(features * 255).astype(np.uint8)])


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed word, prefix and suffix frequencies, and the bigram repetition rate."""
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    term_groups = (
        (pc.utf8_lower(words.vocabulary), _WORD_BUCKETS),
        (pc.utf8_slice_codeunits(words.vocabulary, 0, 2), _AFFIX_BUCKETS),
        (pc.utf8_slice_codeunits(words.vocabulary, -2), _AFFIX_BUCKETS),
    )
    features = []
    for terms, num_buckets in term_groups:
        terms = terms.dictionary_encode()
        buckets = (hash_strings(terms.dictionary) % num_buckets).astype(np.uint8)[
            terms.indices
        ]
        features.append(
            _sqrt_frequencies(buckets[words.codes], num_buckets, words.offsets)
        )

    # Encode each bigram as a single integer, with the text index in the high bits.
    bigram_bits = 63 - len(texts).bit_length()
    bigrams = (
        words.codes[:-1].astype(np.int64) * len(words.vocabulary) + words.codes[1:]
    )
    bigrams = np.sort(
        (text_indices[1:] << bigram_bits | bigrams % 2**bigram_bits)[
            np.diff(text_indices) == 0
        ]
    )
    repeat_counts = np.bincount(
        bigrams[1:][np.diff(bigrams) == 0] >> bigram_bits, minlength=len(texts)
    )
    return np.hstack(
        [
            *features,
            _linear_spline_basis(repeat_counts / np.maximum(np.diff(words.offsets), 1)),
        ]
    )


def _metadata_features(texts: pa.Array, buckets: pa.Array) -> np.ndarray:
    """Compute hashed field features, length, compression ratio and character class frequencies."""
    field_features = np.zeros((len(texts), _FIELD_BUCKETS))
    np.put_along_axis(
        field_features,
        buckets.flatten().to_numpy().reshape(len(texts), -1),
        0.25,
        axis=1,
    )
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    compressed_sizes = [
        len(zlib.compress(text_bytes, 1))
        for text_bytes in np.split(data, offsets[1:-1])
    ]
    measures = (
        np.log1p(sizes) / np.log(_LARGE_PAGE_BYTES),
        compressed_sizes / np.maximum(sizes, 1),
        *_sqrt_frequencies(_CLASS_OF_BYTE[data], len(_BYTE_CLASSES) + 1, offsets).T,
    )
    return np.hstack([field_features, *map(_linear_spline_basis, measures)])


def _sqrt_frequencies(
    categories: np.ndarray, num_categories: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the square root of each category's relative frequency within each text."""
    counts = [
        np.bincount(segment, minlength=num_categories)
        for segment in np.split(categories, offsets[1:-1])
    ]
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _linear_spline_basis(measure: np.ndarray) -> np.ndarray:
    return np.maximum(
        1 - np.abs(np.minimum(measure, 1)[:, None] - _KNOTS) / _KNOTS[1], 0
    )
