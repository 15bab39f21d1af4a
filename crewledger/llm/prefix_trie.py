"""Build a trie of shared conversation prefixes and compute the prefix-cache savings at each node.

No tree traversal is needed. A prefix is keyed by its depth and the XOR of the 128-bit hashes of its
turns and their positions. Identical conversations are deduplicated into one weighted sequence with a
list of their ids, a sequence that is not a proper prefix of another is a leaf, and each node metric is a
sum over the weighted sequences that pass through the node. Texts are hashed map-side and never shuffled.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    least,
    length,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from crewledger.llm.corpus import null_to_empty
from crewledger.operators import ordering
from crewledger.operators.keyed import lookup, union_all
from crewledger.operators.ordering import (
    Running,
    apply_by_group_size,
    build_id_buckets,
    add_sorted_row_index,
    add_running_aggregates,
    running_sum,
)
from crewledger.session import materialize

_HASH_COLUMNS = ("high", "low")


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each terminal node to the conversations ending there.

    `nodes` has the `node` and `parent` keys, the `depth`, and the `turn_key` and `size` of the last turn.
    `n_convs` counts the conversations that start with the prefix, `conv_id` is their minimum id, and
    `parent_conv_id` is the parent's `conv_id`. `n_children` counts direct children. `n_leaves` and
    `saved_tokens` (the savings from computing each turn once instead of once per conversation) cover
    the node's subtree.

    `ends` has the `node` key, the number of conversations ending there (`weight`), and their sorted
    `conv_ids`. Very long id lists are split across multiple rows, ordered by `block`.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_key() -> Column:
    role = null_to_empty("role")
    return unhex(
        sha2(concat_ws(":", length(role), role, null_to_empty("text")), 224)
    ).alias("turn_key")


def _filter_valid_conv_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("conv_id", col("conv_id").cast("bigint")).filter(
        "conv_id is not null"
    )


def _node_key(depth: Column, high: Column, low: Column) -> Column:
    return struct(
        *(
            part.cast("bigint").alias(name)
            for part, name in zip((depth, high, low), ("depth", *_HASH_COLUMNS))
        )
    )


def _build_root_nodes(conversations_df: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    root_key = _node_key(zero, zero, zero).alias("node")
    return conversations_df.select(
        "conv_id", root_key, zero.alias("size"), zero.alias("size_before")
    )


def _build_edges(turns_df: DataFrame, size: Column) -> DataFrame:
    """Return one `parent`-to-`node` edge per turn, with the total size of the preceding turns as `size_before`."""

    def compute_prefix_keys(df: DataFrame, blocks: Sequence[Column]) -> DataFrame:
        df = add_sorted_row_index(
            df, ["conv_id"], ["turn", "turn_key"], "place", bool(blocks)
        )
        turn_hashes = {
            hash_col: xxhash64(lit(hash_col), "place", "turn_key")
            for hash_col in _HASH_COLUMNS
        }
        aggregates = {
            hash_col: Running(
                turn_hashes[hash_col],
                bit_xor,
                lambda a, b: coalesce(a.bitwiseXOR(b), a, b),
            )
            for hash_col in turn_hashes
        }
        aggregates["size_before"] = running_sum(col("size"))
        preceding = {name: coalesce(name, lit(0)) for name in aggregates}
        return add_running_aggregates(
            df, ["conv_id"], ["place"], blocks, **aggregates
        ).select(
            "conv_id",
            _node_key(
                col("place") + 1,
                *(
                    preceding[hash_col].bitwiseXOR(turn_hashes[hash_col])
                    for hash_col in turn_hashes
                ),
            ).alias("node"),
            _node_key(
                col("place"), *(preceding[hash_col] for hash_col in turn_hashes)
            ).alias("parent"),
            "turn_key",
            "size",
            preceding["size_before"].alias("size_before"),
        )

    size_col = coalesce(size.cast("bigint"), lit(0)).alias("size")
    hashed_df, metrics = materialize(
        _filter_valid_conv_ids(
            turns_df.select("conv_id", "turn", _turn_key(), size_col)
        )
    )
    return materialize(
        apply_by_group_size(
            hashed_df,
            ["conv_id"],
            build_id_buckets("place"),
            compute_prefix_keys,
            metrics["rows"],
        )
    ).rows


def _is_hot_node() -> Column:
    return col("weight") > 1 << ordering.BLOCK_BITS


def _deduplicate_sequences(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sequences, each with its minimum `conv_id` and count (`weight`), and their id lists."""
    end_node = _node_key(
        F.max("node.depth"),
        *(max_by(f"node.{hash_col}", "node.depth") for hash_col in _HASH_COLUMNS),
    )
    conversations_df = materialize(
        edges_df.groupBy("conv_id").agg(
            end_node.alias("node"), F.sum("size").alias("whole_size")
        )
    ).rows
    sequences_df = conversations_df.groupBy("node", "whole_size").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("weight")
    )
    sequences_df = materialize(sequences_df).rows
    block = (
        when(_is_hot_node(), build_id_buckets("conv_id")[-1])
        .otherwise(0)
        .alias("block")
    )
    grouped_by_block = lookup(
        conversations_df, sequences_df.select("node", "weight"), "node", "inner"
    ).groupBy("node", "weight", block)
    return sequences_df, grouped_by_block.agg(
        sort_array(collect_list("conv_id")).alias("conv_ids")
    )


def build_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    size: Column | None = None,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    A turn's `size` defaults to its text length in code points. `conversations_df` may supply additional
    ids; conversations without turns end at the root, which has depth 0 and no text. If there are no
    conversations, the trie has no nodes.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, ties are broken by
    hash, and duplicate rows count as additional turns. Rows with a null `conv_id` are dropped, and other
    columns are ignored. A conversation may have any number of turns and any number of duplicates.
    """
    edges_df = _build_edges(turns_df, length("text") if size is None else size)
    root_dfs = (
        []
        if conversations_df is None
        else [
            _build_root_nodes(
                _filter_valid_conv_ids(conversations_df.select("conv_id"))
            )
        ]
    )
    sequences_df, ends_df = _deduplicate_sequences(union_all([edges_df, *root_dfs]))

    def expand_prefixes(weighted_df: DataFrame) -> DataFrame:
        return lookup(
            union_all([edges_df, _build_root_nodes(sequences_df)]),
            weighted_df.drop("node"),
            "conv_id",
            "inner",
        )

    nodes_df = expand_prefixes(sequences_df).groupBy(
        "node", "parent", "turn_key", "size"
    )
    nodes_df = materialize(
        nodes_df.agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")
        )
    ).rows
    child_counts_df = nodes_df.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    leaves_df = sequences_df.join(child_counts_df, "node", "left_anti").select(
        "conv_id", lit(True).alias("is_leaf")
    )

    # Each node's compute cost is attributed to its minimum conv_id, so a sequence's uncached nodes are a suffix of its path.
    uncached_sizes_df = nodes_df.groupBy("conv_id").agg(F.sum("size").alias("paid"))
    suffix_size = col("whole_size") - col("size_before")
    saved_tokens = col("weight") * suffix_size - least(
        coalesce("paid", lit(0)), suffix_size
    )
    subtrees_df = expand_prefixes(
        sequences_df.join(uncached_sizes_df, "conv_id", "left").join(
            leaves_df, "conv_id", "left"
        )
    ).groupBy("node")
    subtrees_df = subtrees_df.agg(
        count("is_leaf").alias("n_leaves"), F.sum(saved_tokens).alias("saved_tokens")
    )

    enriched_df = (
        nodes_df.join(subtrees_df, "node")
        .join(child_counts_df, "node", "left")
        .fillna(0, ["n_children"])
    )
    enriched_df = lookup(
        enriched_df,
        nodes_df.selectExpr("node as parent", "conv_id as parent_conv_id"),
        "parent",
    )
    summary_cols = [
        "conv_id",
        "node.depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return PrefixTrie(
        enriched_df.select(*summary_cols, "node", "parent", "turn_key", "size"), ends_df
    )


def join_turns(nodes_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn from the trie's source turns. Both are null for the root."""
    turn_texts_df = turns_df.select(
        "conv_id",
        _turn_key(),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    return lookup(nodes_df, turn_texts_df.distinct(), ["conv_id", "turn_key"])


def compute_end_digests(ends_df: DataFrame) -> DataFrame:
    """Return each terminal `node` with `ends_sha256`, the SHA-256 of its comma-separated ids in ascending order.

    SHA-256 must be computed sequentially, so a hot node's id lists are streamed through a single task.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["node"], batch["listed"]))
        for node, node_rows in itertools.groupby(rows, lambda row: row[0]):
            hasher = hashlib.sha256()
            for i, (_, ids_csv) in enumerate(node_rows):
                hasher.update(f"{',' if i else ''}{ids_csv.as_py()}".encode())
            yield pa.record_batch(
                {"node": pa.repeat(node, 1), "ends_sha256": [hasher.hexdigest()]}
            )

    serialized_df = ends_df.withColumn(
        "listed", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    single_block_df = serialized_df.filter(~_is_hot_node()).select(
        "node", sha2("listed", 256).alias("ends_sha256")
    )
    hot_nodes_df = (
        serialized_df.filter(_is_hot_node())
        .repartition("node")
        .sortWithinPartitions("node", "block")
    )
    return single_block_df.unionByName(
        hot_nodes_df.select("node", "listed").mapInArrow(
            hash_partition, single_block_df.schema
        )
    )
