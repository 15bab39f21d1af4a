"""Language-independent surface statistics of text, transformed to be approximately normally distributed."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from crewledger.llm.batches import (
    to_list_array,
    hash_words,
    get_bytes_and_offsets,
    count_shingles,
    slices,
)
from crewledger.llm.corpus import null_to_empty

# Each statistic is a ratio, listed with its typical value in prose. Short texts are smoothed towards that value.
BASELINE_RATIOS = {
    "capitals": 0.02,
    "digits": 0.0,
    "punctuation": 0.025,
    "exclamations": 0.0,
    "symbols": 0.0,
    "spaces": 0.15,
    "one_letter_words": 0.02,
    "short_words": 0.3,
    "doubled_words": 0.01,
    "repeated_triples": 0.0,
}

# Strength of the smoothing prior, as word and character pseudocounts of typical prose.
_PRIOR_WORDS, _PRIOR_CHARS = 30, 200
# Added before taking the square root so that a single character does not cause a large change.
_RATIO_FLOOR = 0.02

_CONTROL_CHARS = "".join(
    chr(code) for code in (*range(32), 127) if chr(code) not in string.whitespace
)
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~" + _CONTROL_CHARS,
    "spaces": string.whitespace,
}


def _count_character_classes(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    counts = {
        name: histogram[:, list(chars.encode())].sum(axis=1)
        for name, chars in _BYTE_CLASSES.items()
    }
    counts["symbols"] += pc.count_substring(
        texts, "\N{REPLACEMENT CHARACTER}"
    ).to_numpy()
    return counts, np.diff(offsets) - histogram[:, 0x80:0xC0].sum(axis=1)


def _count_word_classes(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    words = hash_words(texts)
    trigrams = count_shingles(words, 3)
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        words.row[1:] == words.row[:-1]
    )
    counts = {
        "one_letter_words": np.bincount(
            words.row[words.n_bytes == 1], minlength=len(texts)
        ),
        "short_words": np.bincount(
            words.row[(words.n_bytes > 1) & (words.n_bytes < 4)], minlength=len(texts)
        ),
        "doubled_words": np.bincount(words.row[1:][is_doubled], minlength=len(texts)),
        "repeated_triples": np.bincount(trigrams.row, trigrams.weight - 1, len(texts)),
    }
    return counts, words.counts


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text in a batch slice, with columns in `BASELINE_RATIOS` order."""
    ratios = {}
    for (counts, total), prior in (
        (_count_character_classes(texts), _PRIOR_CHARS),
        (_count_word_classes(texts), _PRIOR_WORDS),
    ):
        ratios |= {
            name: (count + prior * BASELINE_RATIOS[name]) / (total + prior)
            for name, count in counts.items()
        }
    return np.sqrt(
        np.stack([ratios[name] for name in BASELINE_RATIOS], axis=1) + _RATIO_FLOOR
    )


def text_statistics(text: Column | str) -> Column:
    """Return a text's statistics as an array, or null if it contains no letters and so is not prose."""

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [compute_statistics(chunk) for chunk in slices(texts.fill_null(b""))]
        )
        return pc.if_else(
            texts.is_valid(),
            to_list_array(features, np.full(len(texts), len(BASELINE_RATIOS))),
            None,
        )

    # Return the UDF call unwrapped so that it can share a Python worker with a UDF that consumes its result.
    return statistics(
        when(null_to_empty(text).rlike(r"\p{L}"), null_to_empty(text).cast("binary"))
    )
