"""Filter documents by comparing their character and common-word distributions with language references.

All rules are row-level column expressions, with no Python UDFs or shuffles. Repetition within a text is
detected by sorting rather than by pairwise comparison.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from crewledger.llm.corpus import (
    SPACE_CHAR_CLASS,
    WORD_PATTERN,
    carried,
    null_to_empty,
    unpack_with_results,
    words,
)
from crewledger.llm.languages import (
    CHARACTER_CLASSES,
    LANGUAGE_REFERENCES,
    LanguageReference,
)

# Lowercase letters, plus letters from caseless scripts.
_LETTER = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_PUNCTUATION = r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡…"""
_REFERENCE_SCHEMA = """array<struct<
    language: string, classes: array<double>, words: array<string>, shares: array<double>, widest_limit: double>>"""


class QualityThresholds(NamedTuple):
    """Thresholds that a document must meet to be kept.

    A document fails outright if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    percent of them are in repeated trigrams. Its Jensen-Shannon distances (0 to 1) are checked only when
    it has at least `min_sample` characters or words, respectively. The distance thresholds are relaxed
    for short texts by `chance_factor` times the divergence expected from sampling noise. The word
    threshold is never relaxed beyond `widest_share` times the distance of a text that contains none of
    the reference's words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    min_sample: int = 50
    chance_factor: float = 1.5
    widest_share: float = 0.95


def _count_chars(text: Column | str, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", "")).cast("bigint")


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(f"[{_LETTER}]+"), 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _with_char_class_counts(docs_df: DataFrame) -> DataFrame:
    df = docs_df.select(carried(), null_to_empty("text").alias("text"))
    # Stripping `_LETTER` characters and whitespace leaves a short string, so the other classes are cheap to count.
    df = df.withColumns(
        {
            "words": words("text"),
            "marks": regexp_replace("text", f"[{SPACE_CHAR_CLASS}{_LETTER}]+", ""),
        }
    )
    df = df.withColumns(
        {
            "n_words": size("words").cast("bigint"),
            "word_chars": length(concat_ws("", "words")).cast("bigint"),
            "n_chars": length("text").cast("bigint"),
            "capital": _count_chars("marks", r"\p{Lu}"),
            "digit": _count_chars("marks", r"\p{Nd}"),
            "punctuation": _count_chars("marks", _PUNCTUATION),
        }
    )
    return df.withColumns(
        {
            "letter": expr("word_chars - length(marks)"),
            "space": expr("n_chars - word_chars"),
            "symbol": expr("length(marks) - capital - digit - punctuation"),
        }
    )


def _with_repetition_stats(df: DataFrame) -> DataFrame:
    n_trigrams = size("words") - 2
    trigrams = arrays_zip(*(F.slice("words", start, n_trigrams) for start in (1, 2, 3)))
    indexed_trigrams = arrays_zip(
        trigrams.alias("triple"), sequence(lit(1), n_trigrams).alias("at")
    )
    df = df.withColumns(
        {
            "windows": when(n_trigrams > 0, sort_array(indexed_trigrams)),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )

    def get_covered_positions(index: Column) -> Column:
        starts = col("windows")[index]["at"], col("windows")[index - 1]["at"]
        return array(*(start + offset for start in starts for offset in range(3)))

    def matches_previous_trigram(index: Column) -> Column:
        return get("windows", index)["triple"] == get("windows", index - 1)["triple"]

    duplicate_indices = F.filter(
        sequence(lit(1), array_size("windows")), matches_previous_trigram
    )
    n_repeat_words = array_size(
        array_distinct(flatten(transform(duplicate_indices, get_covered_positions)))
    )
    return df.withColumns(
        {
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast(
                "bigint"
            ),
            "n_repeat_words": coalesce(n_repeat_words, lit(0)).cast("bigint"),
        }
    )


def _with_word_frequencies(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add `word_shares`, a map from each vocabulary word found in the text to its relative frequency."""
    df = df.withColumn(
        "common",
        sort_array(
            F.filter(_extract_words("text"), lambda word: word.isin(vocabulary))
        ),
    )
    df = df.withColumn("present", array_distinct("common"))
    df = df.withColumn(
        "firsts", transform("present", lambda word: array_position("common", word))
    )
    n_common = size("common")

    def compute_frequency(first_position: Column, index: Column) -> Column:
        return (
            coalesce(get("firsts", index + 1), n_common + 1) - first_position
        ) / greatest("n_words", n_common)

    return df.withColumn(
        "word_shares",
        map_from_arrays("present", transform("firsts", compute_frequency)),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance (0 to 1) between two arrays of probabilities that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _compare_to_reference(reference: Column, limits: QualityThresholds) -> Column:
    """Return a struct of a document's distances to one reference. Results within the thresholds sort first."""

    def exceeds_threshold(
        distance: Column,
        threshold: float,
        n_bins: Column,
        sample_size: Column,
        max_threshold: Column,
    ) -> Column:
        sampling_divergence = (n_bins - 1) / (
            8 * math.log(2) * greatest(sample_size, lit(1))
        )
        adjusted_threshold = least(
            sqrt(threshold**2 + limits.chance_factor * sampling_divergence),
            max_threshold,
        )
        return (sample_size >= limits.min_sample) & (distance > adjusted_threshold)

    def append_out_of_vocab_bin(word_freqs: Column) -> Column:
        return concat(word_freqs, array(greatest(1 - _array_sum(word_freqs), lit(0.0))))

    word_freqs = transform(
        reference["words"], lambda word: coalesce(col("word_shares")[word], lit(0.0))
    )
    word_distance = jensen_shannon_distance(
        append_out_of_vocab_bin(word_freqs),
        append_out_of_vocab_bin(reference["shares"]),
    )
    class_freqs = array(
        *(col(name) / greatest("n_chars", lit(1)) for name in CHARACTER_CLASSES)
    )
    class_distance = jensen_shannon_distance(class_freqs, reference["classes"])
    n_bins = size(reference["words"]) + 1
    words_diverge = exceeds_threshold(
        word_distance,
        limits.max_word_distance,
        n_bins,
        col("n_words"),
        reference["widest_limit"],
    )
    classes_diverge = exceeds_threshold(
        class_distance,
        limits.max_class_distance,
        size(class_freqs),
        col("n_chars"),
        lit(1.0),
    )
    return struct(
        (words_diverge | classes_diverge).alias("diverges"),
        word_distance.alias("word_distance"),
        class_distance.alias("class_distance"),
        reference["language"].alias("language"),
    )


def _reference_to_dict(reference: LanguageReference, limits: QualityThresholds) -> dict:
    language, class_freqs, word_freqs = reference
    oov_freq = max(1 - sum(word_freqs.values()), 1e-12)
    no_overlap_divergence = (
        1
        - oov_freq
        + math.log2(2 / (1 + oov_freq))
        + oov_freq * math.log2(2 * oov_freq / (1 + oov_freq))
    ) / 2
    return {
        "language": language,
        "classes": list(class_freqs),
        "words": list(word_freqs),
        "shares": list(word_freqs.values()),
        "widest_limit": max(
            limits.widest_share * math.sqrt(no_overlap_divergence),
            limits.max_word_distance,
        ),
    }


def apply_quality_rules(
    docs_df: DataFrame,
    references: Sequence[LanguageReference] = LANGUAGE_REFERENCES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each `text` and flag whether to keep the document.

    Returns all input rows and columns, with the following columns set:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of `#*$%&|<>`),
      `n_dup_lines` (lines that contain a word and duplicate an earlier line) and `n_repeat_words`
      (words in a trigram that occurs more than once);
    - `base_failed`: the text is too short or too repetitive;
    - `kept`: the text passes the base checks and is within the thresholds of at least one reference;
    - `nearest_language`, `class_distance` and `word_distance`, which are null for a text without words.

    A null text is treated as empty and fails. Rows are evaluated independently, so ids and duplicate
    rows do not affect the result.
    """
    if not references:
        raise ValueError("At least one language reference is needed.")
    references_col = from_json(
        lit(json.dumps([_reference_to_dict(ref, limits) for ref in references])),
        _REFERENCE_SCHEMA,
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )

    df = _with_word_frequencies(
        _with_repetition_stats(_with_char_class_counts(docs_df)), vocabulary
    )
    df = df.withColumn(
        "nearest",
        array_min(
            transform(references_col, lambda ref: _compare_to_reference(ref, limits))
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    result_cols = {
        "n_words": n_words,
        "word_chars": col("word_chars"),
        "n_symbols": _count_chars("marks", "#*$%&|<>"),
        "n_dup_lines": col("n_dup_lines"),
        "n_repeat_words": col("n_repeat_words"),
        "base_failed": base_failed,
        "kept": ~base_failed & ~col("nearest.diverges"),
        "nearest_language": when(n_words > 0, col("nearest.language")),
        "class_distance": when(n_words > 0, col("nearest.class_distance")),
        "word_distance": when(n_words > 0, col("nearest.word_distance")),
    }
    return unpack_with_results(df, result_cols)


def fit_reference(
    trusted_df: DataFrame, language: str, vocab_size: int = 20
) -> LanguageReference:
    """Fit a reference on trusted documents in one language, using their `vocab_size` most frequent words."""
    totals = (
        _with_char_class_counts(trusted_df)
        .agg(*(F.sum(name) for name in ("n_words", *CHARACTER_CLASSES)))
        .first()
    )
    total_words, *class_counts = totals
    if not total_words:
        raise ValueError("The trusted documents have no words.")
    word_counts_df = (
        trusted_df.select(explode(_extract_words("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = word_counts_df.orderBy(desc("count"), "word").take(vocab_size)
    class_freqs = [count / sum(class_counts) for count in class_counts]
    return LanguageReference(
        language, class_freqs, {word: count / total_words for word, count in top_words}
    )
