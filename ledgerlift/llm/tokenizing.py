"""Tokenize whole documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlift.llm.batches import (
    WordCache,
    sizes_to_offsets,
    make_worker_loader,
    offsets_to_parent_indices,
    iter_slices,
    split_words,
)
from ledgerlift.llm.corpus import select_texts

# A tokenizer that keeps only the matches of this pattern never depends on context across
# whitespace, provided that it uses only the normalizers listed below.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass or set TOKENIZER_DIR, the folder that holds {name}")
    return str(Path(directory, name))


def tokenize_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``max_tokens`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 values). ``tokenizer_path`` is a ``tokenizers`` file on the
    driver; no special tokens are added.

    A null or empty text yields one piece containing ``end_id``. Rows are split independently, so
    null and duplicate ids pass through. Other columns are ignored; empty input yields no pieces.
    """
    source = Path(tokenizer_path).read_bytes()
    get_encoder = make_worker_loader(documents_df.sparkSession, source, Encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(documents_df).mapInArrow(tokenize_batches, schema)


class Encoder:
    """Encodes texts with a ``tokenizers`` file, caching ids per word when that is exact."""

    def __init__(self, source: bytes):
        self._by_word = _supports_word_caching(json.loads(source))
        self._tokenizer = Tokenizer.from_buffer(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cache = WordCache(pa.list_(pa.from_numpy_dtype(self._id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            encode = self._tokenizer.encode
            ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            return np.fromiter(chain(*ids), np.uint32), sizes_to_offsets(
                list(map(len, ids))
            )
        words = split_words(texts)
        ids_per_word = self._cache.get(words.vocabulary, self._encode_words).take(
            words.codes
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.offsets],
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoded.ids, self._id_type))


def _supports_word_caching(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and not any(
            map(str.isspace, "".join(t["content"] for t in config["added_tokens"]))
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-doc_lengths // max_tokens))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    byte_offsets = (sizes_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
