"""Estimate an interpolated Kneser-Ney character model per language (Chen and Goodman, 1999).

Each task counts the highest-order n-grams of its texts, and the remaining steps aggregate over distinct
n-grams. Lower orders use continuation counts: the number of distinct preceding characters. An n-gram's
discounted probability (`share`) is (count - discount) / context total. The remaining probability mass
backs off to the next shorter context, so a model still sums to 1 after rare n-grams are pruned.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    left,
    lit,
    log2,
    right,
    substr,
    when,
)

from crewledger.llm.character_grams import (
    CharNgramModel,
    SortedTable,
    to_code_points,
    iter_ngram_counts,
    distinct_keys,
    hash_ngrams,
)
from crewledger.session import materialize, create_small_df

ModelsByLanguage = dict[str, CharNgramModel]

_MODEL_KEY_COLUMNS = ["is_trial", "lang"]
_MAX_NGRAMS_IN_MEMORY = 1 << 21

# Resolution of the log-scale count histogram. Counts 1 and 2 each get their own bucket.
_COUNT_BUCKETS_PER_DOUBLING = 8


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def merge_counts(partial_counts: Mapping[tuple, list]) -> Iterator[pa.RecordBatch]:
        for (lang, is_held), chunks in partial_counts.items():
            ngrams, counts = map(np.concatenate, zip(*chunks))
            unique_indices, inverse = distinct_keys(hash_ngrams(ngrams))
            ngram_strings = pa.array(
                np.ascontiguousarray(ngrams[unique_indices], "<u4")
                .view(f"<U{order}")
                .ravel(),
                pa.string(),
            )
            key_columns = {
                "lang": pa.repeat(lang, len(unique_indices)),
                "is_held": pa.repeat(is_held, len(unique_indices)),
            }
            counts_table = pa.table(
                {
                    **key_columns,
                    "gram": ngram_strings,
                    "count": np.bincount(inverse, counts).astype(np.int64),
                }
            )
            yield from counts_table.to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_buffered = defaultdict(list), 0
        for batch in batches:
            indices_by_key = defaultdict(list)
            for row_index, key in enumerate(
                zip(batch["lang"].to_pylist(), batch["is_held"].to_pylist())
            ):
                indices_by_key[key].append(row_index)
            for key, row_indices in indices_by_key.items():
                for ngrams, counts in iter_ngram_counts(
                    batch["text"].take(row_indices), order
                ):
                    partial_counts[key].append((ngrams, counts))
                    n_buffered += len(ngrams)
                    if n_buffered > _MAX_NGRAMS_IN_MEMORY:
                        yield from merge_counts(partial_counts)
                        partial_counts, n_buffered = defaultdict(list), 0
        yield from merge_counts(partial_counts)

    return texts.mapInArrow(
        count_partition, "lang string, is_held boolean, gram string, count bigint"
    )


def _expand_to_all_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every `length` with their `count`, histogram bucket (`count_class`) and context `total`."""
    trial_flags = when(col("is_held"), lit([False])).otherwise(lit([False, True]))
    highest_order = counts_df.withColumn("is_trial", explode(trial_flags)).groupBy(
        *_MODEL_KEY_COLUMNS, "gram"
    )
    highest_order = materialize(highest_order.agg(F.sum("count").alias("count"))).rows
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    distinct_suffixes = highest_order.select(
        *_MODEL_KEY_COLUMNS, explode(suffixes).alias("gram")
    ).distinct()
    lower_orders = distinct_suffixes.groupBy(
        *_MODEL_KEY_COLUMNS, substr("gram", lit(2)).alias("gram")
    ).count()
    # Window partitions are bounded: a context has at most one n-gram per Unicode character.
    context_window = Window.partitionBy(
        *_MODEL_KEY_COLUMNS, left("gram", F.length("gram") - 1)
    )
    return highest_order.unionByName(lower_orders).withColumns(
        {
            "total": F.sum("count").over(context_window),
            "length": F.length("gram"),
            "count_class": F.round(log2("count") * _COUNT_BUCKETS_PER_DOUBLING).cast(
                "int"
            ),
        }
    )


def _estimate_discount_and_cutoff(histogram: Counter, budget: int) -> tuple[float, int]:
    """Return the discount estimated from n-grams seen once and twice, and the lowest bucket that fits the budget."""
    n1 = histogram[0] + 1
    n2 = histogram[_COUNT_BUCKETS_PER_DOUBLING] + 1
    buckets_desc = sorted(histogram, reverse=True)
    within_budget = [
        bucket
        for bucket, total in zip(
            buckets_desc, accumulate(map(histogram.get, buckets_desc))
        )
        if total <= budget
    ]
    return n1 / (n1 + 2 * n2), min(within_budget, default=buckets_desc[0] + 1)


def _build_model(ngram_table: pa.Table, order: int) -> CharNgramModel:
    keys, contexts, probabilities = [], [], []
    for length in range(1, order + 1):
        subset = ngram_table.filter(
            pc.equal(pc.utf8_length(ngram_table["gram"]), length)
        )
        ngrams = (
            to_code_points(subset["gram"].combine_chunks()).reshape(-1, length)
            if len(subset)
            else np.zeros((0, 1), "<u4")
        )
        keys.append(hash_ngrams(ngrams))
        contexts.append(hash_ngrams(ngrams[:, :-1]))
        probabilities.append(subset["share"].to_numpy())
    return CharNgramModel(
        *(
            SortedTable.of_sums(np.concatenate(hashes), np.concatenate(probabilities))
            for hashes in (keys, contexts)
        )
    )


def estimate_models(
    texts: DataFrame, order: int, max_grams: int
) -> tuple[ModelsByLanguage, ModelsByLanguage]:
    """Return per-`lang` models trained on every `text`, and trial models that exclude held-out (`is_held`) rows.

    All n-grams are counted before pruning. The `max_grams` budget is split evenly across (language, length)
    pairs, and each keeps its most frequent n-grams. A language whose texts contain no letters gets no model.
    """
    if order < 2:
        raise ValueError("A model needs n-grams of at least two characters.")
    ngrams_df = materialize(
        _expand_to_all_orders(_count_ngrams(texts, order), order)
    ).rows
    histograms = defaultdict(Counter)
    for *key, count_bucket, n_grams in (
        ngrams_df.groupBy(*_MODEL_KEY_COLUMNS, "length", "count_class")
        .count()
        .collect()
    ):
        histograms[tuple(key)][count_bucket] = n_grams
    budget = max_grams // max(sum(not is_trial for is_trial, *_ in histograms), 1)
    smoothing_params = [
        (*key, *_estimate_discount_and_cutoff(histogram, budget))
        for key, histogram in histograms.items()
    ]
    schema = (
        "is_trial boolean, lang string, length int, discount double, lowest_class int"
    )
    retained_df = ngrams_df.join(
        create_small_df(texts.sparkSession, schema, smoothing_params),
        [*_MODEL_KEY_COLUMNS, "length"],
    )
    retained_df = retained_df.filter("count_class >= lowest_class").withColumn(
        "share", expr("(count - discount) / total")
    )

    def collect_models(is_trial: bool) -> ModelsByLanguage:
        ngram_table = (
            retained_df.filter(col("is_trial") == is_trial)
            .select("lang", "gram", "share")
            .toArrow()
        )
        languages = sorted(
            {lang for trial_flag, lang, _ in histograms if trial_flag == is_trial}
        )
        return {
            lang: _build_model(
                ngram_table.filter(pc.equal(ngram_table["lang"], lang)), order
            )
            for lang in languages
        }

    return collect_models(False), collect_models(True)
