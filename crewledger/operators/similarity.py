"""Similarity self-join for strings within edit distance two, using blocking keys instead of a cross join.

The shorter string is split into segments. Two edits affect at most two of them, so the others appear
unchanged in the longer string, at nearly the same position. Each choice of two edited segments gives one
blocking key, so no pair is missed. This extends the partition filter of Li et al., "Pass-Join" (VLDB 2011).

Strings that share a key differ only in their edited segments, and by no more edits than before. Skewed
keys are therefore refined by splitting those segments again in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    xxhash64,
)

from crewledger.operators.keyed import lookup, union_all
from crewledger.session import materialize

MAX_EDIT_DISTANCE = 2

# A blocking key is refined if it would produce more candidate pairs per row than this.
_PAIRS_PER_ROW = 16


def find_similar_pairs(
    rows: DataFrame, blocking_cols: Sequence[str], text: str, num_segments: int = 4
) -> DataFrame:
    """Find unordered pairs of distinct rows that match exactly on `blocking_cols` and fuzzily on `text`.

    Returns the two rows as structs `a` and `b`, and their edit `distance`. A higher `num_segments` (at
    least three) makes each key cover more of the string, at the cost of more keys per row.
    """
    a, b = col("a"), col("b")
    candidates = generate_candidate_pairs(
        rows, blocking_cols, text, num_segments
    ).filter((length(a[text]) < length(b[text])) | (a < b))
    for name in blocking_cols:
        candidates = candidates.filter(a[name] == b[name])
    scored = candidates.select(
        "a", "b", levenshtein(a[text], b[text], MAX_EDIT_DISTANCE).alias("distance")
    )
    return scored.filter(col("distance") >= 0).distinct()


def generate_candidate_pairs(
    rows: DataFrame, blocking_cols: Sequence[str], text: str, num_segments: int = 4
) -> DataFrame:
    """Return row pairs `a` and `b`, once per shared blocking key. The text of `a` is never longer than that of `b`."""

    def build_initial_keys(alias: str, length_diffs: range) -> DataFrame:
        return rows.distinct().select(
            struct(*rows.columns).alias(alias),
            xxhash64(*blocking_cols).alias("key"),
            col(text).alias("rest"),
            explode(lit(list(length_diffs))).alias("growth"),
        )

    shorter = build_initial_keys("a", range(1))
    longer = build_initial_keys("b", range(MAX_EDIT_DISTANCE + 1))
    candidate_dfs = []
    while True:
        shorter = materialize(_refine_blocking_keys(shorter, num_segments, [0])).rows
        longer = _refine_blocking_keys(longer, num_segments, [-1, 0, 1])
        skewed_keys, counts = materialize(_find_skewed_keys(shorter, longer))
        # Force a sort-merge join: rows repeat per key and compress so well that Spark would broadcast even a large side.
        candidate_dfs.append(
            lookup(shorter, skewed_keys, "key", "anti")
            .join(longer.hint("merge"), "key")
            .select("a", "b")
        )
        if not counts["rows"]:
            return union_all(candidate_dfs)
        shorter = lookup(shorter, skewed_keys, "key", "semi")
        longer = materialize(lookup(longer, skewed_keys, "key", "semi").distinct()).rows


def _find_skewed_keys(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    splittable = shorter.filter(length("rest") > MAX_EDIT_DISTANCE).select(
        "key", lit(True).alias("is_shorter")
    )
    key_counts = union_all([splittable, longer.select("key")]).groupBy("key")
    key_counts = key_counts.agg(
        count("is_shorter").cast("double").alias("shorter"), count("*").alias("both")
    )
    return key_counts.filter(
        expr("shorter * (`both` - shorter)") > _PAIRS_PER_ROW * col("both")
    ).select("key")


def _refine_blocking_keys(
    rows: DataFrame, num_segments: int, shifts: Sequence[int]
) -> DataFrame:
    """Refine each row's `key` once per layout, and store the edited segments in `rest`.

    `growth` is how much longer this string is than the one being segmented. A layout specifies the two
    edited segments and the shift of the substring between them.
    """
    layouts = [
        [first, second, shift]
        for first, second in combinations(range(num_segments), 2)
        for shift in ([0] if second == first + 1 else shifts)
    ]
    first, second, shift = (col("layout")[position] for position in range(3))
    length_diff = col("growth")
    base_length = length("rest") - col("growth")

    def segment_start(index: Column) -> Column:
        return floor(base_length * index / num_segments).cast("int")

    bounds = (
        lit(0),
        segment_start(first),
        segment_start(first + 1) + shift,
        segment_start(second) + shift,
        segment_start(second + 1) + length_diff,
    )
    substrings = [
        substring("rest", start + 1, stop - start)
        for start, stop in pairwise([*bounds, length("rest")])
    ]
    exploded = rows.withColumn("layout", explode(lit(layouts)))
    feasible = exploded.filter(
        (base_length >= 0) & ((second == first + 1) | (shift >= length_diff - 1))
    )
    key = xxhash64("key", base_length, first, second, *substrings[::2])
    return feasible.withColumns({"key": key, "rest": concat(*substrings[1::2])}).drop(
        "layout"
    )
