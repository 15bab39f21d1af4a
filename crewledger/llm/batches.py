"""Vectorized helpers for processing an Arrow batch of texts within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Slices of this size keep their working arrays in the CPU cache.
_SLICE_BYTES = 1 << 18
# Per-row overhead added to each text's size, which caps the number of rows in a slice.
_ROW_BYTES = 1 << 9
# Hash width that leaves enough high bits for a text's row index within its slice.
_HASH_BITS = np.uint64(54)


class HashedWords(NamedTuple):
    """Hashed words for a batch of texts. `counts` has one entry per text; the other arrays have one per word."""

    counts: np.ndarray
    row: np.ndarray
    n_bytes: np.ndarray
    hashes: np.ndarray


class WeightedSets(NamedTuple):
    """Weighted sets stored as parallel arrays, sorted by the `row` that each element belongs to."""

    row: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, given the segment lengths (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return segment_idx, np.arange(len(segment_idx)) - start_offsets(counts)[segment_idx]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), -1)


def slices(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `n_bytes` each without splitting any text. Texts must be non-null."""
    offsets = start_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_starts = np.flatnonzero(np.diff(offsets // n_bytes, prepend=-1))
    for start, end in itertools.pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Split the texts in a slice on ASCII whitespace and hash each word in 8-byte chunks."""
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b" " * 8, b"")
    )
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), padding, separator)
    )
    boundaries = np.flatnonzero(
        np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False)
    )
    word_starts = boundaries[::2]
    n_bytes = boundaries[1::2] - boundaries[::2]

    n_chunks = (n_bytes + 7) >> 3
    word_idx, chunk_idx = expand_counts(n_chunks)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        word_starts[word_idx] + 8 * chunk_idx
    ]
    unused_bits = 8 * np.maximum(8 * chunk_idx + 8 - n_bytes[word_idx], 0)
    chunk_hashes = mix64(
        (chunks << unused_bits.view(np.uint64))
        + chunk_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    hashes = mix64(
        np.add.reduceat(chunk_hashes, start_offsets(n_chunks)) + n_bytes.view(np.uint64)
    )

    counts = np.diff(np.searchsorted(word_starts, offsets))
    return HashedWords(
        counts, np.repeat(np.arange(len(counts)), counts), n_bytes, hashes
    )


def count_shingles(words: HashedWords, width: int) -> WeightedSets:
    """Hash and count each text's distinct shingles of `width` words. A shorter text yields a single shingle."""
    row, shingle_idx = expand_counts(np.maximum(words.counts - width + 1, 1))
    first_word_idx = start_offsets(words.counts)[row] + shingle_idx
    n_words = words.counts[row]
    hashes = np.append(words.hashes, np.zeros(width, np.uint64))
    shingles = np.zeros(len(row), np.uint64)
    for offset in range(width):
        shingles = (
            shingles + hashes[first_word_idx + offset] * (n_words > offset)
        ) * GOLDEN_GAMMA
    sorted_keys = np.sort(
        row.view(np.uint64) << _HASH_BITS
        | mix64(shingles) >> (np.uint64(64) - _HASH_BITS)
    )
    group_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    element = sorted_keys[group_starts] & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
    return WeightedSets(
        row[group_starts], element, np.diff(group_starts, append=len(sorted_keys))
    )
