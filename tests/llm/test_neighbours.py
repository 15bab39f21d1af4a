import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from crewledger.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from crewledger.llm.neighbours import IndexSettings, build_index, search, search_exact
from crewledger.llm.queries import nearest_neighbours
from tests.llm.support import documents
from tests.support import values

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids):
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, pytest.approx(distance))
            for rank, (distance, vec_id) in enumerate(ranked[:10], 1)
        )


def recall(actual, vectors, query_ids):
    expected = list(brute_force_knn(vectors, query_ids))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        distance == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, distance in actual
    )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_points(count):
    """Generate skewed points: a third in one dense cluster and the rest spread over 40 clusters."""
    rng = np.random.default_rng(12)
    points = (
        rng.normal(size=(40, 12))[rng.integers(40, size=count)]
        + rng.normal(size=(count, 12)) * 0.3
    )
    points[::3] = 1 + rng.normal(size=points[::3].shape) * 0.001
    return points


def test_embeddings_meet_recall_target(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert (
        recall(
            values(nearest_neighbours(spark, folder)),
            vectors,
            sorted(n for n in vectors if n % 100 == 0),
        )
        >= 0.9
    )


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = make_clustered_points(6000)
    graph = CentroidGraph(fit_balanced_centroids(points, 150))
    primary_list_ids = graph.nearest(points)[0][:, 0]
    assert (
        np.mean(
            primary_list_ids
            == squared_distances(points, graph.centroids).argmin(axis=1)
        )
        > 0.98
    )
    assert np.bincount(primary_list_ids).max() < 4 * 6000 / 150
    list_ids, counts = graph.assign(points, 1.05, 3)
    assert set(counts) == {1, 2, 3} and np.array_equal(
        list_ids[np.cumsum(counts) - counts], primary_list_ids
    )


def test_sampled_index_contains_every_row_and_probes_few_lists(spark):
    points = make_clustered_points(3000)
    vectors = dict(enumerate(points.tolist()))
    rows = documents(spark, vectors.items(), VECTOR_SCHEMA)
    index = (
        indexes_by_dim := build_index(
            rows, IndexSettings(sample_size=1500, block_rows=64)
        )
    )[12]
    assert values(index.postings.filter("replica = 0"), "first_id") == list(vectors)
    assert index.postings.count() > len(vectors) and index.recall >= 0.98
    probed = index.graph.probe(points[::50], index.probe_ratio, index.home_sizes, 11)
    assert np.mean(list(map(len, probed))) < len(index.home_sizes) / 4
    assert (
        recall(
            values(search(indexes_by_dim, rows.filter("vec_id % 50 = 0"))),
            vectors,
            range(0, 3000, 50),
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [1500, 6000])
def test_posting_lists_stay_short_when_input_exceeds_sample_size(spark, count):
    vectors = dict(enumerate(make_clustered_points(count).tolist()))
    rows = documents(spark, vectors.items(), VECTOR_SCHEMA)
    index = (
        indexes_by_dim := build_index(
            rows, IndexSettings(sample_size=160, list_rows=40)
        )
    )[12]
    assert (
        index.home_sizes.sum() == count
        and 20 < index.home_sizes.mean() < 60
        and index.home_sizes.max() < 4 * 40
    )
    assert (
        recall(
            values(search(indexes_by_dim, rows.filter("vec_id % 50 = 0"))),
            vectors,
            range(0, count, 50),
        )
        >= 0.9
    )


def test_posting_lists_grow_once_max_lists_is_reached(spark):
    rows = documents(
        spark, enumerate(make_clustered_points(1500).tolist()), VECTOR_SCHEMA
    )
    sizes = build_index(
        rows, IndexSettings(sample_size=160, list_rows=10, max_lists=30)
    )[12].home_sizes
    assert 20 < len(sizes) <= 30 and sizes.sum() == 1500


def test_duplicate_vectors_break_ties_by_id_and_invalid_rows_are_ignored(spark):
    vectors = {
        n: [1.0, 1.0] if n % 3 == 0 else [float(n % 7), 1.0 + n % 5] for n in range(150)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 200),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (1, vectors[1]),
    ]
    rows = documents(spark, rows, VECTOR_SCHEMA)
    index = build_index(rows, IndexSettings(block_rows=16))
    assert values(search_exact(index, rows)) == list(brute_force_knn(vectors, vectors))
    assert recall(values(search(index, rows)), vectors, vectors) >= 0.9


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_neighbours(spark, count):
    vectors = {n: [n + 1.0] for n in range(count)}
    rows = documents(spark, vectors.items(), VECTOR_SCHEMA)
    assert values(search(build_index(rows), rows)) == list(
        brute_force_knn(vectors, vectors)
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = {n: [1.0, float(n)] for n in range(3)}
    vectors_3d = {100: [1.0, 2.0, 3.0], 101: [1.0, 2.0, 5.0]}
    rows = documents(spark, (vectors_2d | vectors_3d).items(), VECTOR_SCHEMA)
    expected = [
        *brute_force_knn(vectors_2d, vectors_2d),
        *brute_force_knn(vectors_3d, vectors_3d),
    ]
    assert values(search(build_index(rows), rows)) == expected
