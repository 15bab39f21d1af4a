"""Cluster near-duplicate documents by word shingle similarity.

1. Texts with identical shingles are deduplicated first, so exact duplicates add no further cost.
2. DartMinHash signatures are split into LSH bands. Each member of a band's bucket is compared exactly
   with the bucket's lowest id, which keeps the work linear in the bucket size.
3. Buckets that still span multiple clusters are resolved exactly by `similar_sets`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lower,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from crewledger.llm.batches import (
    GOLDEN_GAMMA,
    WeightedSets,
    to_list_array,
    hash_words,
    mix64,
    count_shingles,
    slices,
    expand_counts,
)
from crewledger.llm.corpus import carried, null_to_empty, row_key, unpack_with_results
from crewledger.llm.dart_minhash import compute_band_keys, compute_signatures
from crewledger.llm.similar_sets import SimilarityClusters, saved
from crewledger.operators.keyed import earliest, lookup
from crewledger.session import materialize


class NearDedupSettings(NamedTuple):
    """Texts match if their `shingle_words`-word shingles have a weighted Jaccard similarity of at least `threshold`.

    With the default bands, the LSH false negative rate is one in 20,000 for pairs at the threshold and
    under one in a million at similarity 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5


def _lowercase_text_bytes() -> Column:
    return lower(null_to_empty("text")).cast("binary")


def _iter_shingle_sets(
    texts: pa.Array, settings: NearDedupSettings
) -> Iterator[WeightedSets]:
    return (
        count_shingles(hash_words(chunk), settings.shingle_words)
        for chunk in slices(texts)
    )


def _minhash_sketch(settings: NearDedupSettings) -> Column:
    """Return an array column containing a checksum of all shingles followed by the LSH band keys."""

    @arrow_udf("array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = []
        for shingle_sets in _iter_shingle_sets(texts, settings):
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, settings.bands * settings.band_rows),
                settings.bands,
            )
            checksums = np.zeros(len(band_keys), np.int64)
            np.add.at(
                checksums,
                shingle_sets.row,
                mix64(shingle_sets.element).view(np.int64) * shingle_sets.weight,
            )
            sketches.append(np.column_stack([checksums, band_keys]))
        return to_list_array(
            np.concatenate(sketches), np.full(len(texts), settings.bands + 1)
        )

    return compute_sketches(_lowercase_text_bytes())


def _shingle_occurrence_ids(settings: NearDedupSettings) -> Column:
    """Return a distinct id per shingle occurrence, so Jaccard similarity on ids equals weighted Jaccard on shingles."""

    @arrow_udf("array<bigint>")
    def compute_occurrence_ids(texts: pa.Array) -> pa.Array:
        id_arrays = []
        for shingle_sets in _iter_shingle_sets(texts, settings):
            shingle_idx, occurrence_idx = expand_counts(shingle_sets.weight)
            occurrence_ids = (
                shingle_sets.element[shingle_idx]
                + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA
            )
            id_arrays.append(
                to_list_array(
                    occurrence_ids.view(np.int64),
                    np.bincount(shingle_sets.row[shingle_idx]),
                )
            )
        return pa.concat_arrays(id_arrays)

    return compute_occurrence_ids(_lowercase_text_bytes())


def _assign_node_ids(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Deduplicate rows by id and text, and return them with a node id column.

    The node id is `doc_id`, combined with the text hash if any ids are duplicated. Only rows with
    duplicate ids are shuffled.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(count("doc_id").alias("n_rows"))
        .filter("n_rows > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs, col("doc_id").alias("node")
    keyed_docs = docs.select(carried(), "doc_id", row_key())
    duplicate_ids = materialize(duplicate_ids).broadcast_if_few()
    representatives = earliest(
        lookup(keyed_docs, duplicate_ids, "doc_id", "semi"),
        ["row_key"],
        [to_json("carried")],
    )
    distinct_docs = unpack_with_results(
        lookup(keyed_docs, duplicate_ids, "doc_id", "anti").unionByName(
            representatives
        ),
        {},
    )
    return distinct_docs, when(col("doc_id").isNotNull(), row_key()).alias("node")


def _cluster_distinct_texts(
    texts: DataFrame,
    representatives: DataFrame,
    n_texts: int,
    settings: NearDedupSettings,
) -> SimilarityClusters:
    buckets = representatives.select(
        "node", explode(F.slice("sketch", 2, settings.bands)).alias("bucket")
    )
    shared_buckets = buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n_members")
    )
    shared_buckets = saved(
        shared_buckets.filter("n_members > 1"), n_texts * settings.bands
    ).broadcast_if_few()
    candidates = materialize(lookup(buckets, shared_buckets, "bucket", "inner"))

    members = candidates.rows
    texts = texts.join(candidates.broadcast_if_few(), "node", "left_semi")
    clusters = SimilarityClusters(
        texts.select("node", _shingle_occurrence_ids(settings).alias("units")),
        settings.threshold,
    )
    clusters.link(members.selectExpr("node as a", "pivot as b"))

    # Skip two-member buckets: their only pair has already been compared.
    labeled_members = clusters.label(members.filter("n_members > 2"))
    unresolved_buckets = (
        labeled_members.groupBy("bucket")
        .agg((F.min("class_id") != F.max("class_id")).alias("divided"))
        .filter("divided")
    )
    clusters.link_all_among(
        lookup(labeled_members, unresolved_buckets, "bucket", "semi")
        .select("node", "class_id")
        .distinct()
    )
    return clusters


def _cluster_texts(
    texts: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, SimilarityClusters]:
    """Group exact duplicates and cluster their representatives.

    Return a DataFrame mapping each `member` to its group's representative (`node`) and highest id
    (`last_copy`, null if it has no exact duplicates), along with the clusters.
    """
    texts = texts.filter("node is not null")
    sketches, metrics = materialize(
        texts.select("node", _minhash_sketch(settings).alias("sketch"))
    )
    sketches = sketches.withColumns(
        {"checksum": col("sketch")[0], "band": col("sketch")[1]}
    )
    duplicate_groups = sketches.groupBy("checksum", "band").agg(
        F.min("node").alias("original"), F.max("node").alias("last_copy")
    )
    duplicate_groups = saved(
        duplicate_groups.filter("original != last_copy"), metrics["rows"]
    ).broadcast_if_few()
    members = lookup(sketches, duplicate_groups, ["checksum", "band"])
    members = members.selectExpr(
        "node as member", "coalesce(original, node) as node", "last_copy", "sketch"
    )
    members = saved(members, metrics["rows"] * settings.bands).rows
    return members, _cluster_distinct_texts(
        texts, members.filter("member = node"), metrics["rows"], settings
    )


def find_near_duplicate_clusters(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the lowest id in its connected component) and a `kept` flag.

    `partner_id` is an exact duplicate if one exists, otherwise the most similar match found, and
    `similarity` is the score for that pair. Both are null for singleton clusters.

    Words are split on ASCII whitespace and lowercased. Shingles are weighted by frequency. Every match
    is verified against the shingles of the full texts.

    A text shorter than one shingle is treated as a single shingle, so it matches only exact duplicates;
    null and empty texts are duplicates of each other. Duplicate rows count as one document, but distinct
    texts with the same id each get an output row. Rows with a null id and all other columns are ignored.
    """
    docs, node_id = _assign_node_ids(docs.select("doc_id", "text"))
    members, clusters = _cluster_texts(docs.select(node_id, "text"), settings)
    best_matches = (
        clusters.links()
        .groupBy("node")
        .agg(F.max(struct("similarity", "partner")).alias("link"))
    )
    exact_match = expr(
        "struct(1D as similarity, if(member = node, last_copy, node) as partner)"
    )
    labeled_members = lookup(clusters.label(members), best_matches, "node")
    labeled_members = labeled_members.withColumn(
        "link", when(col("last_copy").isNotNull(), exact_match).otherwise(col("link"))
    )
    id_suffix = (
        ".doc_id" if isinstance(members.schema["node"].dataType, StructType) else ""
    )
    return labeled_members.selectExpr(
        f"member{id_suffix} as doc_id",
        f"class_id{id_suffix} as class_id",
        "member = class_id as kept",
        f"link.partner{id_suffix} as partner_id",
        "link.similarity",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster (see `find_near_duplicate_clusters`), with all its columns.

    Rows with a null id are always retained.
    """
    docs, node_id = _assign_node_ids(docs)
    members, clusters = _cluster_texts(docs.select(node_id, "text"), settings)
    duplicates = materialize(
        clusters.label(members)
        .filter("member != class_id")
        .selectExpr("member as node")
    )
    return unpack_with_results(
        lookup(
            docs.select(carried(), node_id),
            duplicates.broadcast_if_few(),
            "node",
            "anti",
        ),
        {},
    )
