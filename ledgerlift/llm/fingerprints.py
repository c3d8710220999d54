"""Document fingerprints based on closed syncmers (Edgar, 2021).

A window of ``k`` bytes is an *anchor* if the minimum hash among its ``s``-byte substrings (s-mers)
is at the first or last position. Selection depends only on the window, so a passage has the same
anchors regardless of its position, and anchors are at most ``k - s`` bytes apart. Two texts are
compared by aligning their shared anchors.

Only passages of at least ``2 * k - s`` bytes are guaranteed to contain an anchor, so short texts
also get anchors for shorter windows, and two texts are compared on their shortest common window.
They therefore share an anchor whenever a common passage of three or more bytes covers a quarter of
the longer text.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerlift.llm.batches import hash_strings, map_texts, splitmix64, utf8_bytes

# Serialized anchor: its hash and its byte distance from the previous anchor.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("left_start", "right_start", "length"), pa.int64())
)

# Sized so that intermediate arrays (about 30 bytes per byte of text) fit in the CPU cache.
_SLICE_BYTES = 2**17

# Fallback ``(k, s)`` pairs. A text uses the next pair if a quarter of it may still have no anchor.
_SHORT_WINDOWS = ((8, 4), (3, 2))


@dataclass(frozen=True)
class Syncmers:
    """Column functions that compute and compare fingerprints.

    Anchor density is about 2 per ``k - s + 1`` bytes. The functions run row by row on full texts
    with no shuffle, so duplicate rows, empty tables and extra columns need no special handling.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not (1 <= self.s <= 8 <= self.k and 0 < self.k - self.s < 256):
            raise ValueError("syncmers need 1 <= s <= 8 <= k and 0 < k - s < 256")

    def fingerprint(self, text: Column) -> Column:
        """Compute a deterministic fingerprint of the form ``<text hash>:<base64 anchors>``.

        Short texts get an extra ``:<anchors>`` segment per shorter window. Null text is treated as
        empty, and texts under three bytes have no anchors.
        """
        return map_texts(text, self._fingerprints, "string", _SLICE_BYTES)

    def likeness(self, left: Column, right: Column) -> Column:
        """Compute similarity (0 to 1) as the fraction of anchors that lie in ``matching_spans``.

        Identical fingerprints score 1, even without anchors. Returns null if either is null.
        """

        def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            return pa.array(
                list(map(_fingerprint_similarity, left_batch, right_batch)),
                pa.float64(),
            )

        return arrow_udf(compare, "double")(left, right)

    def matching_spans(self, left: Column, right: Column) -> Column:
        """Find the spans two fingerprints share, as UTF-8 offsets in both texts and a length.

        A span is two or more consecutive anchors with the same spacing in both texts, or a single
        anchor at the same offset. Repeated anchors are paired in order of occurrence. Returns null
        if either fingerprint is null.
        """

        def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            return pa.array(
                list(map(self._spans, left_batch, right_batch)), pa.list_(_SPAN_TYPE)
            )

        return_type = (
            "array<struct<left_start: bigint, right_start: bigint, length: bigint>>"
        )
        return arrow_udf(compare, return_type)(left, right)

    @property
    def _windows(self) -> list[tuple[int, int]]:
        return [(self.k, self.s), *((k, s) for k, s in _SHORT_WINDOWS if k < self.k)]

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        fingerprints = [
            f"{text_hash:016x}" for text_hash in hash_strings(texts).tolist()
        ]
        row_indices = np.arange(len(texts))
        for k, s in self._windows:
            data, offsets = utf8_bytes(texts)
            for row_index, anchors in zip(
                row_indices.tolist(), _anchors_per_text(data, offsets, k, s)
            ):
                fingerprints[
                    row_index
                ] += f":{base64.b64encode(anchors.tobytes()).decode()}"
            short_indices = np.flatnonzero(np.diff(offsets) < 4 * (2 * k - s))
            if not len(short_indices):
                break
            texts, row_indices = texts.take(short_indices), row_indices[short_indices]
        return pa.array(fingerprints, pa.string())

    def _spans(
        self, left: pa.Scalar, right: pa.Scalar
    ) -> list[tuple[int, int, int]] | None:
        if not (left.is_valid and right.is_valid):
            return None
        pair = left.as_py(), right.as_py()
        k, _ = self._windows[_common_level(*pair)]
        left_starts, right_starts, last_anchor_offsets, _ = _find_aligned_runs(*pair)
        return list(
            zip(
                left_starts.tolist(),
                right_starts.tolist(),
                (last_anchor_offsets + k).tolist(),
            )
        )


def decode_anchors(fingerprint: str, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint's anchor byte offsets and hashes. Higher levels use shorter windows."""
    anchors = np.frombuffer(
        base64.b64decode(fingerprint.split(":")[level + 1]), _ANCHOR_DTYPE
    )
    return np.cumsum(anchors["gap"], dtype=np.int64), anchors["hash"]


def _anchors_per_text(
    data: np.ndarray, offsets: np.ndarray, k: int, s: int
) -> list[np.ndarray]:
    starts, hashes = _find_anchors(data, k, s)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + k <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = np.empty(len(starts), _ANCHOR_DTYPE)
    anchors["hash"] = hashes[in_bounds]
    anchors["gap"] = np.minimum(
        np.diff(starts, prepend=0), starts - offsets[text_indices]
    )
    return np.split(anchors, np.searchsorted(starts, offsets[1:-1]))


def _find_anchors(data: np.ndarray, k: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([data, np.zeros(k + 8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + k, "<u8", padded, strides=(1,))
    smer_hashes = _hash_smers(uint64_windows, s)
    last_offset = k - s
    min_hashes = _sliding_minimum(smer_hashes, last_offset + 1)[: len(data)]
    is_anchor = (min_hashes == smer_hashes[: len(data)]) | (
        min_hashes == smer_hashes[last_offset:][: len(data)]
    )
    starts = np.flatnonzero(is_anchor)
    hashes = np.zeros(len(starts), np.uint64)
    width = min(k, 8)
    mask = np.uint64(2 ** (8 * width) - 1)
    for offset in range(0, k, 8):
        hashes = splitmix64(
            hashes ^ (uint64_windows[starts + min(offset, k - width)] & mask)
        )
    return starts, (hashes >> 32).astype(np.uint32)


def _hash_smers(uint64_windows: np.ndarray, s: int) -> np.ndarray:
    """Hash the first ``s`` bytes of each window using 64-bit Fibonacci (golden ratio) hashing."""
    hashes = uint64_windows & np.uint64(2 ** (8 * s) - 1)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes >>= 32
    return hashes.astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fingerprint_similarity(left: pa.Scalar, right: pa.Scalar) -> float | None:
    if not (left.is_valid and right.is_valid):
        return None
    if left == right:
        return 1.0
    *_, anchor_fractions = _find_aligned_runs(left.as_py(), right.as_py())
    return min(float(anchor_fractions.sum()), 1.0)


def _common_level(left: str, right: str) -> int:
    """Return the level of the shortest window present in both fingerprints."""
    return min(left.count(":"), right.count(":")) - 1


def _find_aligned_runs(left: str, right: str) -> tuple[np.ndarray, ...]:
    """Return each run's start in both texts, distance to its last anchor, and anchor fraction."""
    level = _common_level(left, right)
    left_offsets, left_hashes = decode_anchors(left, level)
    right_offsets, right_hashes = decode_anchors(right, level)
    keys = _append_occurrence_index(left_hashes), _append_occurrence_index(right_hashes)
    _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    if not len(i):
        return i, i, i, i
    order = np.argsort(i)
    i, j = i[order], j[order]
    shift = right_offsets[j] - left_offsets[i]
    breaks = np.flatnonzero(
        (np.diff(i) != 1) | (np.diff(j) != 1) | (np.diff(shift) != 0)
    )
    run_starts = np.append(0, breaks + 1)
    run_ends = np.append(breaks, len(i) - 1)
    is_valid_run = (run_ends > run_starts) | (shift[run_starts] == 0)
    run_starts = run_starts[is_valid_run]
    run_ends = run_ends[is_valid_run]
    anchor_fractions = (
        2 * (run_ends - run_starts + 1) / (len(left_offsets) + len(right_offsets))
    )
    return (
        left_offsets[i[run_starts]],
        right_offsets[j[run_starts]],
        left_offsets[i[run_ends]] - left_offsets[i[run_starts]],
        anchor_fractions,
    )


def _append_occurrence_index(hashes: np.ndarray) -> np.ndarray:
    """Make the hashes unique by appending each one's zero-based occurrence index."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order].astype(np.int64)
    keys = np.empty_like(sorted_hashes)
    keys[order] = sorted_hashes << 31 | np.arange(len(sorted_hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return keys
