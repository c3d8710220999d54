"""Word shingle sets and an exact prefilter for documents that cannot have a near-duplicate."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from ledgerlift.llm.batches import (
    hash_strings,
    map_texts,
    sizes_to_offsets,
    iter_slices,
    split_words,
)
from ledgerlift.llm.bundles import (
    estimate_bucket_count,
    bundle_by_bucket,
    reduce_buckets,
)
from ledgerlift.runtime import materialize, scratch_scope

# The prefilter samples this multiple of the fraction of unique shingles a near-duplicate may have.
_PROBE_SLACK_FACTOR = 2.5

# Sentinel key for a probe that is already known to occur in another document.
_SHARED = 0


def shingle_set(text: Column, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct with the ``size``, 128-bit ``digest`` and ``shingles`` of a shingle set.

    Shingles are 64-bit hashes of ``width`` words with A-Z lower-cased; a shorter text yields one
    shingle of all its words. Only shingles in a fixed ``sample_fraction`` of the hash space are
    listed.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        shingle_sets = _compute_shingle_sets(texts, width)
        sampled = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        values = np.concatenate(sampled).view(np.int64)
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "shingles": pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, sampled))), values
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return map_texts(
        text,
        build_shingle_structs,
        "struct<size:bigint, digest:binary, shingles:array<bigint>>",
    )


def prefilter_candidates(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize each row's ``doc_id``, row id (``row``), ``size``, ``digest`` and ``alone`` flag.

    A shingle unique to one document is in no intersection, so a document whose fraction of unique
    shingles exceeds ``1 - threshold`` has no near-duplicate and is flagged ``alone``. Probing the
    shingles in one hash range proves this for most documents; the rest remain candidates.
    """
    probes = shingle_set(col("text"), width, _PROBE_SLACK_FACTOR * float(1 - threshold))
    with scratch_scope() as retain:
        shingled_df = texts_df.select("doc_id", probes.alias("set"))
        probes_df = materialize(
            shingled_df.select(
                "doc_id", "set.*", monotonically_increasing_id().alias("row")
            )
        )
        max_overlap = "size - probed + coalesce(shared, 0)"
        is_isolated = f"size = 0 OR {threshold.denominator} * ({max_overlap}) < {threshold.numerator} * size"
        stats_df = probes_df.selectExpr(
            "doc_id", "row", "size", "digest", "size(shingles) AS probed"
        )
        joined_df = stats_df.join(_count_shared_probes(probes_df), "row", "left")
        return retain(
            joined_df.selectExpr(
                "doc_id", "row", "size", "digest", f"{is_isolated} AS alone"
            )
        )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[shift:][: len(shingles)]
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    n_words = np.diff(words.offsets)
    counts = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    return [
        _deduplicate_sorted(shingles[start:][:count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _count_shared_probes(probes_df: DataFrame) -> DataFrame:
    """Return ``shared``, an upper bound on how many probes of each ``row`` occur in other rows.

    Probes are keyed by 32 bits within a bucket; a hash collision can only increase the count.
    """
    num_buckets = estimate_bucket_count(probes_df, "size")

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["shingles"]):
                yield _bundle_probes(
                    batch["shingles"][row_slice], batch["row"][row_slice], num_buckets
                )

    def find_shared(key: np.ndarray, holder: np.ndarray) -> pa.Table:
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        return pa.table({"row": holder[(counts[inverse] > 1) | (key == _SHARED)]})

    schema = "bucket int, key array<int>, holder array<bigint>"
    bundles_df = probes_df.select("row", "shingles").mapInArrow(bundle_batches, schema)
    shared_df = reduce_buckets(bundles_df, find_shared, "row bigint")
    return shared_df.groupBy("row").agg(F.count("*").alias("shared"))


def _bundle_probes(
    shingle_sets: pa.ListArray, row_ids: pa.Array, num_buckets: int
) -> pa.RecordBatch:
    probes = shingle_sets.flatten().to_numpy()
    probe_row_ids = np.repeat(row_ids.to_numpy(), shingle_sets.value_lengths())
    # Two occurrences prove that a probe is shared. Further ones need not be co-located, so salt
    # them with the row id to keep a very common shingle from skewing its bucket.
    order = np.argsort(probes)
    surplus = order[2:][probes[order[2:]] == probes[order[:-2]]]
    bucket_hashes = probes >> 32
    keys = probes.astype(np.int32)
    bucket_hashes[surplus], keys[surplus] = (
        bucket_hashes[surplus] + probe_row_ids[surplus],
        _SHARED,
    )
    return bundle_by_bucket(bucket_hashes % num_buckets, key=keys, holder=probe_row_ids)
