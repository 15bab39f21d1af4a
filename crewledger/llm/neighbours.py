"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

Only the centroids and their graph are held in memory. The posting lists are stored in a DataFrame, with
vectors near a boundary replicated across several lists. A query probes the lists whose centroid distance
is within a pruning ratio of the nearest; the ratio is calibrated against brute-force search at build time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    exists,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.batches import to_list_array, to_matrix, expand_counts
from crewledger.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    build_graph_edges,
    squared_distances,
)
from crewledger.operators.keyed import lookup, union_all
from crewledger.session import materialize, create_small_df

_CANDIDATE_SCHEMA = "query_id bigint, vector_id bigint, first_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_TILE_KEYS = ("list_id", "query_block", "vector_block")
_SAMPLE_PER_LIST = 16
# Each pass reassigns all vectors. The second corrects imbalance left by sampling error in the first.
_SPLIT_PASSES = 2


class IndexSettings(NamedTuple):
    """Settings for building an index.

    Centroids are fitted on a sample of about `sample_size` vectors or `sample_bytes`, whichever is smaller,
    with at least 16 vectors per centroid. Each vector is assigned to up to `max_replicas` lists within
    `replica_ratio` of its nearest centroid. The pruning ratio is the smallest that achieves `target_recall`
    at `k` on a sample of about `trial_queries` indexed vectors. A task compares about `block_rows` queries
    with `block_rows` vectors at a time.

    When the data outgrows the sample, lists longer than twice `list_rows` are split into lists of about
    `list_rows` vectors, provided the centroids stay within `max_lists` and `sample_bytes`.
    """

    k: int = 10
    target_recall: float = 0.98
    sample_size: int = 65_536
    trial_queries: int = 256
    max_replicas: int = 4
    replica_ratio: float = 1.05
    block_rows: int = 1024
    sample_bytes: int = 1 << 27
    list_rows: int = 1024
    max_lists: int = 1 << 18


class PostingIndex(NamedTuple):
    """A posting list index over the valid vectors of one dimension.

    Identical vectors are deduplicated and stored under a `vector_id` with their lowest id; `copies` holds
    their other ids. `home_sizes` is the size of each list, counting each vector only in its nearest list.
    `recall` is measured on the calibration queries.
    """

    settings: IndexSettings
    graph: CentroidGraph
    postings: DataFrame
    copies: DataFrame
    home_sizes: np.ndarray
    probe_ratio: float = 1.0
    recall: float = 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("embedding", isnull)
    )
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_df.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, sample_size: int, seed: int
) -> DataFrame:
    return vectors.filter(
        pmod(xxhash64(lit(seed), "digest"), lit(n_vectors)) < sample_size
    )


def _assign_lists(
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> Column:
    @arrow_udf("array<int>")
    def compute_list_ids(vectors: pa.Array) -> pa.Array:
        list_ids, counts = select_lists(to_matrix(vectors))
        return to_list_array(list_ids.astype(np.int32), counts)

    return compute_list_ids("vector")


def _nearest_in_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest postings per query, shortlisting by matrix product and reranking by exact distance."""
    query_idx = posting_idx = np.empty(0, np.int64)
    scores = np.empty(0)
    if len(queries) and len(postings):
        query_vectors = to_matrix(queries["vector"])
        posting_vectors = to_matrix(postings["vector"])
        shifted_queries = query_vectors - posting_vectors[0]
        shifted_postings = posting_vectors - posting_vectors[0]
        approx_distances = squared_distances(shifted_queries, shifted_postings)
        kth = min(k, len(posting_vectors)) - 1
        tolerance = 1e-12 * (
            np.square(shifted_queries).sum(axis=1)
            + np.square(shifted_postings).sum(axis=1).max()
        )
        query_idx, posting_idx = np.nonzero(
            ~(
                approx_distances
                > (np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance)[
                    :, None
                ]
            )
        )
        chunks = np.array_split(np.arange(len(query_idx)), len(query_idx) // 4096 + 1)
        scores = np.concatenate(
            [
                np.linalg.norm(
                    query_vectors[query_idx[chunk]]
                    - posting_vectors[posting_idx[chunk]],
                    axis=1,
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort(
            (postings["first_id"].to_numpy()[posting_idx], scores, query_idx)
        )
        top_k = order[expand_counts(np.bincount(query_idx))[1] < k]
        query_idx, posting_idx, scores = (
            query_idx[top_k],
            posting_idx[top_k],
            scores[top_k],
        )
    id_columns = {
        name: postings[name].take(posting_idx) for name in ("vector_id", "first_id")
    }
    return pa.table(
        {"query_id": queries["query_id"].take(query_idx), **id_columns, "score": scores}
    )


def _top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], k: int
) -> DataFrame:
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    )
    return ranked.filter(col("rank") <= k)


def _count_list_sizes(df: DataFrame, n_lists: int) -> np.ndarray:
    sizes = np.zeros(n_lists, np.int64)
    for list_id, size in df.groupBy("list_id").count().collect():
        sizes[list_id] = size
    return sizes


def _scan_postings(
    probes: DataFrame, postings: DataFrame, index: PostingIndex
) -> DataFrame:
    """Return the `k` + 1 nearest distinct vectors for each query from the posting lists it probes.

    The queries and postings of each list are split into blocks, and each pair of blocks (a tile) is
    processed in one call. This handles skew: neither a long list nor a heavily probed one has to fit
    in a single task.
    """

    def count_blocks(df: DataFrame) -> Column:
        return lit(
            -(
                -_count_list_sizes(df, len(index.home_sizes))
                // index.settings.block_rows
            )
        )[col("list_id")]

    def assign_tiles(
        df: DataFrame, block_col: str, other_block_col: str, columns: list[str]
    ) -> DataFrame:
        df = df.withColumn(
            block_col, pmod(xxhash64(columns[0]), block_counts[block_col])
        )
        df = df.withColumn(
            other_block_col,
            explode(
                when(
                    block_counts[other_block_col] > 0,
                    sequence(lit(0), block_counts[other_block_col] - 1),
                )
            ),
        )
        # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return df.select(*(col(name).alias(name) for name in (*_TILE_KEYS, *columns)))

    block_counts = {
        "query_block": count_blocks(probes),
        "vector_block": count_blocks(postings),
    }
    n_candidates = index.settings.k + 1
    tiled_queries = assign_tiles(
        probes, "query_block", "vector_block", ["query_id", "vector"]
    )
    tiled_postings = assign_tiles(
        postings, "vector_block", "query_block", ["vector_id", "first_id", "vector"]
    )
    tiles = tiled_queries.groupBy(*_TILE_KEYS).cogroup(
        tiled_postings.groupBy(*_TILE_KEYS)
    )
    candidates = tiles.applyInArrow(
        lambda queries, vectors: _nearest_in_tile(queries, vectors, n_candidates),
        _CANDIDATE_SCHEMA,
    )
    distance_rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "first_id")
    )
    return (
        candidates.withColumn("place", distance_rank)
        .filter(col("place") <= n_candidates)
        .drop("place")
        .distinct()
    )


def _scan_brute_force(queries: DataFrame, index: PostingIndex) -> DataFrame:
    single_list_inputs = [
        df.withColumn("list_id", lit(0))
        for df in (queries, index.postings.filter("replica = 0"))
    ]
    return _scan_postings(*single_list_inputs, index)


def _calibrate_pruning(
    index: PostingIndex, calibration_queries: DataFrame
) -> PostingIndex:
    """Binary search for the smallest pruning ratio that reaches the target recall on the calibration queries."""
    ground_truth = _scan_brute_force(calibration_queries, index).filter(
        "query_id != vector_id"
    )
    neighbour_postings = index.postings.select("vector_id", "list_id").join(
        materialize(ground_truth).broadcast_if_few(), "vector_id"
    )
    neighbour_lists = (
        neighbour_postings.groupBy("query_id", "vector_id")
        .agg(collect_list("list_id"))
        .collect()
    )
    if not neighbour_lists:
        return index
    query_table = calibration_queries.toArrow()
    query_ids = query_table["query_id"].to_pylist()
    query_vectors = to_matrix(query_table["vector"])

    def compute_recall(ratio: float) -> float:
        probed_lists = index.graph.probe(
            query_vectors, ratio, index.home_sizes, index.settings.k + 1
        )
        lists_by_query = {
            query_id: set(list_ids.tolist())
            for query_id, list_ids in zip(query_ids, probed_lists)
        }
        return sum(
            not lists_by_query[query_id].isdisjoint(list_ids)
            for query_id, _, list_ids in neighbour_lists
        ) / len(neighbour_lists)

    low, high = -10.0, 22.0
    for _ in range(9):
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if compute_recall(1 + 2**middle) >= index.settings.target_recall
            else (middle, high)
        )
    return index._replace(probe_ratio=1 + 2**high, recall=compute_recall(1 + 2**high))


def _build_postings(
    vectors: DataFrame, graph: CentroidGraph, settings: IndexSettings
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to lists, and return the postings and the size of each list excluding secondary replicas."""
    list_ids = _assign_lists(
        lambda points: graph.assign(
            points, settings.replica_ratio, settings.max_replicas
        )
    )
    postings = vectors.select(
        "vector_id",
        "first_id",
        "vector",
        posexplode(list_ids).alias("replica", "list_id"),
    )
    postings = materialize(postings).rows
    return postings, _count_list_sizes(
        postings.filter("replica = 0"), len(graph.centroids)
    )


def _plan_list_splits(
    list_sizes: np.ndarray, list_rows: int, max_splits: int, max_lists: int
) -> np.ndarray:
    """Return how many lists to split each list into, scaling down proportionally to stay within `max_lists`."""
    extra_lists = np.where(
        list_sizes > 2 * list_rows,
        np.minimum(-(-list_sizes // list_rows), max_splits) - 1,
        0,
    )
    spare_capacity = max(max_lists - len(list_sizes), 0)
    return 1 + (
        extra_lists
        if extra_lists.sum() <= spare_capacity
        else extra_lists * spare_capacity // extra_lists.sum()
    )


def _split_centroids(
    graph: CentroidGraph,
    postings: DataFrame,
    list_sizes: np.ndarray,
    split_counts: np.ndarray,
) -> CentroidGraph:
    """Rebuild the graph, replacing each split list's centroid with `split_counts` centroids fitted on a sample of that list."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = to_matrix(
            sample.sort_by([("draw", "ascending"), ("first_id", "ascending")])["vector"]
        )
        new_centroids = fit_balanced_centroids(
            points, min(sample["pieces"][0].as_py(), len(points))
        )
        vectors = to_list_array(
            new_centroids, np.full(len(new_centroids), points.shape[1])
        )
        return pa.table(
            {"list_id": sample["list_id"][: len(new_centroids)], "vector": vectors}
        )

    @arrow_udf("array<bigint>")
    def compute_edges(nodes: pa.Array) -> pa.Array:
        adjacency = build_graph_edges(centroids, nodes.to_pylist())
        return to_list_array(adjacency, np.full(len(adjacency), adjacency.shape[1]))

    spark = postings.sparkSession
    oversized_lists = np.flatnonzero(split_counts > 1)
    plan = np.column_stack(
        [oversized_lists, list_sizes[oversized_lists], split_counts[oversized_lists]]
    ).tolist()
    plan = create_small_df(spark, "list_id int, size bigint, pieces int", plan)
    members = postings.filter("replica = 0").join(broadcast(plan), "list_id")
    members = members.withColumn("draw", pmod(xxhash64(lit(2), "vector"), "size"))
    sampled = members.filter(col("draw") < col("pieces") * _SAMPLE_PER_LIST)
    new_centroids = (
        sampled.groupBy("list_id")
        .applyInArrow(fit_centroids, "list_id int, vector array<double>")
        .toArrow()
    )
    parent_ids = np.append(
        np.flatnonzero(split_counts == 1), new_centroids["list_id"].to_numpy()
    )
    centroids = np.vstack(
        [graph.centroids[split_counts == 1], to_matrix(new_centroids["vector"])]
    )
    # Keep nearby centroids adjacent so the graph's evenly spaced entry points still cover all regions.
    centroids = centroids[np.argsort(parent_ids, kind="stable")]
    edges = (
        spark.range(len(centroids))
        .withColumn("links", compute_edges("id"))
        .toArrow()
        .sort_by("id")
    )
    return CentroidGraph(centroids, to_matrix(edges["links"]).astype(np.int64))


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> dict[int, PostingIndex]:
    """Build one index per vector dimension from the `vec_id` and `embedding` columns.

    Rows are skipped as invalid if the id or vector is null, or if the vector is all zeros or has a null or
    non-finite component. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(df)
    dimensions = valid_df.agg(collect_set(F.size("vector"))).first()[0]
    return {
        dimension: _build_index_for_dimension(valid_df, dimension, settings)
        for dimension in sorted(dimensions)
    }


def _build_index_for_dimension(
    valid_df: DataFrame, dimension: int, settings: IndexSettings
) -> PostingIndex:
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    valid_df = valid_df.filter(F.size("vector") == dimension).withColumn(
        "digest", digest
    )
    vectors = valid_df.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        F.max("vec_id").alias("last_id"),
        first("vector").alias("vector"),
    )
    vectors, metrics = materialize(
        vectors.withColumn("vector_id", monotonically_increasing_id())
    )
    duplicate_groups = vectors.filter("first_id != last_id").select(
        "digest", "vector_id", "first_id"
    )
    duplicates = lookup(
        valid_df.drop("vector"), duplicate_groups, "digest", "inner"
    ).filter("vec_id != first_id")

    max_vectors_in_memory = settings.sample_bytes // (8 * dimension)
    sample_size = min(settings.sample_size, max_vectors_in_memory)
    max_lists = min(settings.max_lists, max_vectors_in_memory)
    sample_table = (
        _sample_vectors(vectors, metrics["rows"], sample_size, 0)
        .select("digest.high", "vector")
        .toArrow()
    )
    sample = to_matrix(
        (
            sample_table.sort_by("high")
            if len(sample_table)
            else vectors.limit(1).toArrow()
        )["vector"]
    )
    n_lists = max(
        min(round(2 * math.sqrt(metrics["rows"])), len(sample) // _SAMPLE_PER_LIST), 1
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, n_lists))

    postings, list_sizes = _build_postings(vectors, graph, settings)
    for _ in range(_SPLIT_PASSES):
        split_counts = _plan_list_splits(
            list_sizes,
            settings.list_rows,
            max(sample_size // _SAMPLE_PER_LIST, 2),
            max_lists,
        )
        if split_counts.max() == 1:
            break
        graph = _split_centroids(graph, postings, list_sizes, split_counts)
        postings, list_sizes = _build_postings(vectors, graph, settings)

    duplicates = materialize(duplicates.select("vector_id", "vec_id").distinct()).rows
    calibration_queries = _sample_vectors(
        vectors, metrics["rows"], settings.trial_queries, 1
    ).selectExpr("vector_id as query_id", "vector")
    return _calibrate_pruning(
        PostingIndex(settings, graph, postings, duplicates, list_sizes),
        calibration_queries,
    )


def _prepare_queries(queries: DataFrame, index: PostingIndex) -> DataFrame:
    distinct_queries = (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    return distinct_queries.filter(F.size("vector") == index.graph.centroids.shape[1])


def _resolve_and_rank_ids(candidates: DataFrame, index: PostingIndex) -> DataFrame:
    """Expand deduplicated vectors to their original ids and return the top `k` per query.

    Ties are broken by lowest id, so only the `k` lowest duplicate ids of each vector are needed.
    """
    k = index.settings.k
    duplicates = _top_k_per_group(index.copies, "vector_id", ["vec_id"], k)
    duplicates = duplicates.groupBy("vector_id").agg(
        collect_list("vec_id").alias("more_ids")
    )
    vec_ids = array_append(coalesce("more_ids", array()), col("first_id"))
    neighbours = lookup(candidates, duplicates, "vector_id").select(
        "query_id", explode(vec_ids).alias("vec_id"), "score"
    )
    neighbours = (
        neighbours.filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return _top_k_per_group(neighbours, "query_id", ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_lists(index: PostingIndex, queries: DataFrame) -> DataFrame:
    graph = index.graph
    probe_ratio = index.probe_ratio
    list_sizes = index.home_sizes
    n_candidates = index.settings.k + 1

    def select_lists(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probed_lists = graph.probe(points, probe_ratio, list_sizes, n_candidates)
        return np.concatenate(probed_lists), np.array(list(map(len, probed_lists)))

    routed_queries = materialize(
        _prepare_queries(queries, index).withColumn(
            "lists", _assign_lists(select_lists)
        )
    ).rows
    probes = routed_queries.select(
        "query_id", "vector", explode("lists").alias("list_id")
    )
    return _resolve_and_rank_ids(_scan_postings(probes, index.postings, index), index)


def search(indexes: Mapping[int, PostingIndex], queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, one-based `rank`, `vec_id` and exact distance `score`.

    Queries have `vec_id` and `embedding` columns and never match their own id. Ties are broken by lowest
    id. Each query returns `k` rows, or all rows of its dimension if there are fewer. Invalid queries (see
    `build_index`) return no rows, and duplicate query ids are deduplicated by keeping the minimum vector.
    """
    results = [_search_lists(index, queries) for index in indexes.values()]
    return union_all(
        [create_small_df(queries.sparkSession, _RESULT_SCHEMA, []), *results]
    )


def search_exact(indexes: Mapping[int, PostingIndex], queries: DataFrame) -> DataFrame:
    """Run a brute-force version of `search`, comparing each query with every vector. Intended for measuring recall."""
    results = [
        _resolve_and_rank_ids(
            _scan_brute_force(_prepare_queries(queries, index), index), index
        )
        for index in indexes.values()
    ]
    return union_all(
        [create_small_df(queries.sparkSession, _RESULT_SCHEMA, []), *results]
    )
