"""Mix data sources according to target weights, with word-level precision.

Each document is assigned a pseudorandom hash key. Within each source, the keys are range-partitioned
and sorted, and a prefix sum of document sizes locates the cutoff where the source's budget is exhausted.
The resulting plan has one row per source, holding its number of full epochs and its cutoff, and can be
applied without sorting the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.corpus import (
    SPACE_CHAR_CLASS,
    WORD_PATTERN,
    carried,
    unpack_with_results,
    word_count,
)
from crewledger.operators.keyed import lookup
from crewledger.operators.ordering import (
    add_row_index,
    add_running_aggregates,
    running_sum,
)
from crewledger.session import materialize, create_small_df


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct()).rows
    ranked = add_row_index(sources.orderBy(asc_nulls_last("source")), "rank")
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[col("rank") % len(weight_cycle)].alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, total_size: float, max_epochs: float
) -> DataFrame:
    """Allocate `total_size` by weight, iteratively redistributing any excess over a source's capacity to the others."""
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * size_per_weight
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_size_per_weight = (
            (total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(capacity, weight * size_per_weight)
            )
        size_per_weight = next_size_per_weight


def _plan_epochs(
    keyed_docs: DataFrame, weights: DataFrame, total_factor: float, max_epochs: float
) -> DataFrame:
    """Compute the number of full `epochs` and the cutoff key of the final partial epoch for each source (`group`)."""
    key_sizes = keyed_docs.groupBy("group", "key").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    key_sizes, metrics = materialize(key_sizes, size=F.sum("size"))
    sources = key_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_keys")
    )
    weights = weights.groupBy(struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = lookup(sources, weights, "group").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = _allocate_targets(
        materialize(sources).rows, total_factor * (metrics["size"] or 0), max_epochs
    )

    budget = least(
        F.round("target"), floor(col("source_size") * float(max_epochs))
    ).cast("bigint")
    sources = sources.withColumn("budget", budget).withColumns(
        {
            "epochs": expr("budget div greatest(source_size, 1)"),
            "rest": expr("budget % greatest(source_size, 1)"),
        }
    )

    # Using sqrt(n_keys) ranges keeps both the keys per range and the ranges per source small.
    key_range = floor((col("key") / 2.0**64 + 0.5) * sqrt("n_keys"))
    partial_epoch_keys = lookup(
        key_sizes,
        sources.filter("rest > 0").select("group", "n_keys", "rest"),
        "group",
        "inner",
    )
    prefix_sums = add_running_aggregates(
        partial_epoch_keys,
        ["group"],
        ["key"],
        [key_range],
        before=running_sum(col("size")),
    )
    remaining_budget = col("rest") - coalesce("before", lit(0))
    cutoffs = prefix_sums.withColumn("room", remaining_budget).filter(
        "room >= 0 and room < size"
    )
    cutoffs = cutoffs.selectExpr(
        "group", "key as cut_key", "room div copies as cut_size"
    )
    return lookup(sources, cutoffs, "group").select(
        "group", "source_size", "target", "epochs", "cut_key", "cut_size"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_factor: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how much of each document to sample for a mix of `total_factor` times the corpus size.

    The mix is allocated across sources by `weights`, a mapping or a DataFrame of `source` and `weight`.
    Each source is capped at `max_epochs` times its size. `size` is the document size expression and
    defaults to the word count. All input rows and columns are returned, with `size`, `source_size`,
    `target` and `taken` set. The document at the cutoff is partially sampled, so `taken` sums to each
    source's rounded target. Sampling is deterministic given the ids, sizes and `seed`.

    A null source is treated like any other, and sources without a positive weight contribute nothing.
    A null or empty text has size 0. Duplicate rows are all counted; duplicates at the cutoff split the
    remaining budget equally, rounded down.
    """
    if not isinstance(weights, DataFrame):
        weights = create_small_df(
            docs.sparkSession, "source string, weight double", weights.items()
        )
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    keyed_docs = docs.select(
        carried(), struct("source").alias("group"), "doc_id", size.alias("size")
    )
    keyed_docs = keyed_docs.withColumn("key", xxhash64(lit(seed), "doc_id", "size"))
    plan = materialize(_plan_epochs(keyed_docs, weights, total_factor, max_epochs)).rows

    partial_epoch_size = expr(
        "case when key < cut_key then size when key = cut_key then least(size, cut_size) else 0 end"
    )
    result_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_with_results(
        lookup(keyed_docs, plan, "group"),
        result_columns | {"taken": expr("epochs * size") + partial_epoch_size},
    )


def materialize_mix(mixed_docs: DataFrame) -> DataFrame:
    """Expand a mix sized in words into one row per document and zero-based `epoch`.

    A partially sampled document is truncated to its remaining word budget. Unsampled documents are dropped.
    """
    n_epochs = expr("(taken + size - 1) div greatest(size, 1)").cast("int")
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    exploded = mixed_docs.select(
        carried(), "size", "taken", explode(epochs).alias("epoch")
    )
    remaining_words = expr("taken - epoch * size")
    words_with_whitespace = regexp_extract_all(
        "carried.text", lit(rf"\G[{SPACE_CHAR_CLASS}]*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, remaining_words.cast("int")), ""
    )
    text = when(remaining_words < col("size"), truncated_text).otherwise(
        col("carried.text")
    )
    return unpack_with_results(exploded, {"text": text, "epoch": col("epoch")})
