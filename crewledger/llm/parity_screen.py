"""Prune dissimilar pairs of sets in hot buckets with a bitmap filter, before they are materialized as rows.

Each element of a set flips one bit of its bitmap (Sandes, Teodoro and Melo, 2020). Elements shared by two
sets cancel out, however many there are, so the Hamming distance between the bitmaps is a lower bound on
the size of the sets' symmetric difference. The filter therefore has no false negatives.

Each bucket has a left ("host") side and a right ("guest") side. Rows on both sides have the columns
`meeting` (the bucket key), `node`, `class_id` and `size`.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crewledger.llm.batches import to_list_array, mix64, start_offsets
from crewledger.operators.keyed import lookup

# If either side has at most this many sets, a bucket's pair count is a small multiple of its row count.
_SMALL_BUCKET_THRESHOLD = 8
_BITS_PER_ELEMENT = 2
# Target number of sets per block; blocks of large sets hold fewer.
_BLOCK_SETS = 2048
_ELEMENTS_PER_BLOCK = 1 << 24
# Sized so that each step's distance matrix fits in the CPU cache.
_PAIRS_PER_STEP = 1 << 15
_TILE_KEYS = ("meeting", "host_block", "guest_block")


def bitmaps(sets: pa.Array) -> pa.Array:
    """Build the XOR bitmap of each set. Its word count is a power of two, so it can be folded in half."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    n_words = 1 << np.ceil(
        np.log2(np.maximum(sizes * _BITS_PER_ELEMENT / 64, 1))
    ).astype(np.int64)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    bit_idx = mix64(pc.list_flatten(sets).to_numpy().view(np.uint64)).view(np.int64) & (
        64 * n_words[set_idx] - 1
    )
    words = np.zeros(n_words.sum(), np.int64)
    np.bitwise_xor.at(
        words, start_offsets(n_words)[set_idx] + (bit_idx >> 6), 1 << (bit_idx & 63)
    )
    return to_list_array(words, n_words)


def _group_by_width(block: pa.Table) -> Iterator[tuple[pa.Table, int]]:
    widths = pc.list_value_length(block["bitmap"])
    return (
        (block.filter(pc.equal(widths, width)), width.as_py())
        for width in pc.unique(widths)
    )


def _fold_bitmaps(block: pa.Table, width: int) -> np.ndarray:
    """XOR-fold equal-length bitmaps to `width` words, returning one row per word and one column per set."""
    words = (
        pc.list_flatten(block["bitmap"])
        .to_numpy()
        .view(np.uint64)
        .reshape(len(block), -1, width)
    )
    return np.ascontiguousarray(np.bitwise_xor.reduce(words, axis=1).T)


def _screen_tile(
    left_block: pa.Table, right_block: pa.Table, threshold: float
) -> pa.Table:
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    candidates = [pa.table({"a": left_block["node"][:0], "b": right_block["node"][:0]})]
    for (left, left_width), (right, right_width) in itertools.product(
        _group_by_width(left_block), _group_by_width(right_block)
    ):
        left_words, right_words = (
            _fold_bitmaps(side, min(left_width, right_width)) for side in (left, right)
        )
        left_size, right_size = (side["size"].to_numpy() for side in (left, right))
        left_class, right_class = (
            side["class_key"].to_numpy() for side in (left, right)
        )
        for chunk in np.array_split(
            np.arange(len(left)), len(left) * len(right) // _PAIRS_PER_STEP + 1
        ):
            hamming_distance = np.zeros((len(chunk), len(right)), np.int32)
            for left_word, right_word in zip(left_words[:, chunk, None], right_words):
                hamming_distance += np.bitwise_count(left_word ^ right_word)
            idx_in_chunk, right_idx = np.nonzero(
                hamming_distance
                <= max_diff_ratio * (left_size[chunk, None] + right_size)
            )
            left_idx = chunk[idx_in_chunk]
            size_mask = np.abs(
                left_size[left_idx] - right_size[right_idx]
            ) <= max_diff_ratio * (left_size[left_idx] + right_size[right_idx])
            if (
                mask := size_mask & (left_class[left_idx] != right_class[right_idx])
            ).any():
                candidates.append(
                    pa.table(
                        {
                            "a": left["node"].take(left_idx[mask]),
                            "b": right["node"].take(right_idx[mask]),
                        }
                    )
                )
    return pa.concat_tables(candidates).combine_chunks()


def find_hot_buckets(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return buckets with many sets on both sides, with each side's block count and a `members` checksum."""

    def count_blocks(is_on_side: Column) -> Column:
        weight = greatest("size", lit(_ELEMENTS_PER_BLOCK // _BLOCK_SETS))
        return ceil(F.sum(when(is_on_side, weight)) / _ELEMENTS_PER_BLOCK)

    is_left = col("is_host")
    members_df = left_df.withColumn("is_host", lit(True)).unionByName(
        right_df.withColumn("is_host", lit(False))
    )
    buckets_df = members_df.groupBy("meeting").agg(
        least(count_if(is_left), count_if(~is_left)).alias("n_fewer"),
        bit_xor(xxhash64("node", is_left)).alias("members"),
        count_blocks(is_left).alias("host_blocks"),
        count_blocks(~is_left).alias("guest_blocks"),
    )
    return buckets_df.filter(col("n_fewer") > _SMALL_BUCKET_THRESHOLD).drop("n_fewer")


def find_candidate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    hot_buckets_df: DataFrame,
    sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return cross-class pairs (left `a`, right `b`) whose `sets` may reach a Jaccard similarity of `threshold`.

    Hot buckets with identical members are deduplicated first. Both sides of a bucket are split into blocks,
    and each pair of blocks (a tile) is processed in a separate call, so no task holds an entire hot bucket.
    """
    hot_buckets_df = hot_buckets_df.groupBy(
        "members", "host_blocks", "guest_blocks"
    ).agg(F.min("meeting").alias("meeting"))
    bitmaps_df = sets.select(
        "node", arrow_udf(bitmaps, "array<bigint>")("units").alias("bitmap")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup(
            lookup(df, hot_buckets_df, "meeting", "inner"), bitmaps_df, "node", "inner"
        ).select(
            # Both sides derive from the same table, so alias the columns to avoid ambiguous references.
            *(col(name).alias(name) for name in ("meeting", "node", "size", "bitmap")),
            xxhash64("class_id").alias("class_key"),
            pmod(xxhash64("node"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    tiles = (
        assign_tiles(left_df, "host", "guest")
        .groupBy(*_TILE_KEYS)
        .cogroup(assign_tiles(right_df, "guest", "host").groupBy(*_TILE_KEYS))
    )
    pair_schema = sets.selectExpr("node as a", "node as b").schema.toNullable()
    return tiles.applyInArrow(
        lambda left, right: _screen_tile(left, right, threshold), pair_schema
    )
