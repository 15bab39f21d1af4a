"""Extract character n-grams from an Arrow batch of texts and score them with per-language models."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from crewledger.llm.batches import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    slices,
    start_offsets,
)

# For unseen characters, every model backs off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16

# N-grams are processed in fixed-size windows regardless of text length. A window index fits in a hash's low bits.
_WINDOW, _PLACE_BITS = 1 << 20, np.uint64(24)
_SPACE = ord(" ")
_OTHER, _MARK, _LETTER = range(3)


class SortedTable(NamedTuple):
    """Lookup table with 64-bit keys sorted in ascending order."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> SortedTable:
        """Build a table by summing the values for each distinct key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values, len(unique_keys)))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


class CharNgramModel(NamedTuple):
    """Discounted conditional probability of each n-gram (`shares`) and their sum per context (`claimed`)."""

    shares: SortedTable
    claimed: SortedTable


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of all texts as one flat array."""
    return np.frombuffer(
        get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= GOLDEN_GAMMA
    return hashes


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index for each distinct key and the inverse mapping. A rare hash collision can leave duplicates.

    Packing each index into its key's low bits and sorting is several times faster than an argsort.
    """
    packed = np.sort(
        keys >> _PLACE_BITS << _PLACE_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    indices = (packed & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).view(np.int64)
    sorted_keys = keys[indices]
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty(len(keys), np.int64)
    inverse[indices] = np.cumsum(is_first) - 1
    return indices[is_first], inverse


def _char_category(code: int) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(chr(code))[0], _OTHER)


def _normalize_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, a mask of the characters to predict, and their count per text.

    A normalized text is `order - 1` spaces of start padding, then lowercase words, each followed by one space.
    """
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (" " * (order - 1), " ", "")
    )
    padded = pc.binary_join_element_wise(
        prefix, pc.utf8_lower(texts), suffix, separator
    )
    codes = to_code_points(padded)
    lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    categories = np.zeros(codes.max() + 1, np.uint8)
    starts = start_offsets(lengths)
    categories[codes] = True
    categories[categories > 0] = list(map(_char_category, np.flatnonzero(categories)))
    categories = categories[codes]

    in_word = (categories > _OTHER) & np.repeat(
        np.maximum.reduceat(categories, starts) == _LETTER, lengths
    )
    is_predicted = in_word | np.roll(in_word, 1)
    keep_mask = is_predicted.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    normalized = np.where(in_word, codes, _SPACE)[keep_mask]
    return (
        normalized,
        is_predicted[keep_mask],
        np.add.reduceat(is_predicted, starts, dtype=np.int64),
    )


def _iter_ngram_windows(
    codes: np.ndarray, is_predicted: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's distinct n-grams and the index of the n-gram ending at each predicted character."""
    for start in range(0, len(codes) - order + 1, _WINDOW):
        ngrams = sliding_window_view(codes[start : start + _WINDOW + order - 1], order)
        predicted_indices = np.flatnonzero(
            is_predicted[start + order - 1 :][: len(ngrams)]
        )
        if len(predicted_indices):
            unique_indices, inverse = distinct_keys(
                hash_ngrams(ngrams)[predicted_indices]
            )
            yield ngrams[predicted_indices[unique_indices]], inverse


def iter_ngram_counts(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams of the texts in chunks, as rows of code points with their counts."""
    for chunk in slices(texts, _WINDOW):
        for ngrams, inverse in _iter_ngram_windows(
            *_normalize_texts(chunk, order)[:2], order
        ):
            yield ngrams, np.bincount(inverse)


def _iter_ngram_probabilities(
    ngrams: np.ndarray, models: Sequence[CharNgramModel]
) -> Iterator[np.ndarray]:
    """For each model, yield the probability of each n-gram's last character given its context."""
    levels = []
    while ngrams.shape[1]:
        unique_indices, backoff_indices = distinct_keys(hash_ngrams(ngrams[:, 1:]))
        levels.append(
            (hash_ngrams(ngrams), hash_ngrams(ngrams[:, :-1]), backoff_indices)
        )
        ngrams = ngrams[unique_indices, 1:]
    for model in models:
        probability = np.array([1 / ALPHABET_SIZE])
        for keys, contexts, backoff_indices in reversed(levels):
            probability = (
                model.shares.get(keys)
                + (1 - model.claimed.get(contexts)) * probability[backoff_indices]
            )
        yield probability


def compute_cross_entropies(
    texts: pa.Array, models: Sequence[CharNgramModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted character count and its cross-entropy (nats per character) under each model."""
    all_counts, all_entropies = [], []
    for chunk in slices(texts, _WINDOW):
        codes, is_predicted, counts = _normalize_texts(chunk, order)
        nats = np.zeros((len(chunk), len(models)))
        ends = np.cumsum(counts)
        for ngrams, inverse in _iter_ngram_windows(codes, is_predicted, order):
            rows_in_window = np.flatnonzero(
                (counts > 0) & (ends > 0) & (ends - counts < len(inverse))
            )
            starts = np.maximum(ends - counts, 0)[rows_in_window]
            for model_index, probability in enumerate(
                _iter_ngram_probabilities(ngrams, models)
            ):
                nats[rows_in_window, model_index] -= np.add.reduceat(
                    np.log(probability)[inverse], starts
                )
            ends = ends - len(inverse)
        all_counts.append(counts)
        all_entropies.append(nats / np.maximum(counts, 1)[:, None])
    return np.concatenate(all_counts), np.concatenate(all_entropies)
