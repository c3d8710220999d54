"""Array utilities for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text, so process batches in slices.
MAX_SLICE_BYTES = 2 * 2**20

_WORDS_PER_CALL = 512

# Arrow buffers double as they grow, so keep the batch size slightly below a power of two.
_MAX_BATCH_BYTES = 7 * 2**19
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is already configured.

    The executor and its Python worker hold several off-heap copies of each batch. The setting
    does not affect results, and must stay in place because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def iter_slices(values: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or list array, each at most ``max_bytes`` plus one row.

    Unused memory is released to the OS after the last slice. Python workers are reused across
    tasks and would otherwise retain the peak allocations of every operator they have run.
    """
    if pa.types.is_list(values.type):
        sizes = values.value_lengths().to_numpy() * values.type.value_type.byte_width
    else:
        sizes = pc.binary_length(values).to_numpy()
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1
    yield from map(
        slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(values)]
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF, treating null text as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, max_bytes)]
        )

    return arrow_udf(apply, return_type)(text.cast("string"))


def make_worker_loader[T](
    spark: SparkSession, model_bytes: bytes, deserialize: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a serialized model and return a loader that caches it once per Python worker."""
    model_broadcast = spark.sparkContext.broadcast({"source": model_bytes})

    def load_model() -> T:
        cache = model_broadcast.value
        if "built" not in cache:
            cache["built"] = deserialize(cache["source"])
        return cache["built"]

    return load_model


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    """Dictionary-encode the words so that each distinct word is processed only once."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return dictionary_encode_words(
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class WordCache:
    """Cache of per-word values, limited to ``max_bytes``.

    When full, it evicts the newest half of its entries, since frequent words are inserted early.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int = 32 * 2**20):
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)
        self._max_bytes = max_bytes

    def get(
        self, distinct_words: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, calling ``compute`` on cache misses in small batches."""
        words = distinct_words.cast(pa.string())
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hit_indices]] = hit_indices
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        new_values = [
            compute(new_words.slice(start, _WORDS_PER_CALL).to_numpy(False).tolist())
            for start in range(0, len(miss_indices), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, *new_values])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
