"""Balanced k-means clustering and an in-memory proximity graph for nearest-centroid search within tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16
_CHUNK_ROWS = 512
# A replica is redundant if its centroid's distance to a selected centroid is at most this fraction of that to the vector.
_SAME_DIRECTION_THRESHOLD = 0.25


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows. Uses one matrix product, so expect rounding error."""
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T,
        0,
    )


def _split_into_chunks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))


def _bisecting_kmeans(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Return the centroids of `n_clusters` equal-sized clusters, using recursive balanced 2-means splits."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = points[-1] - points[0]
    for _ in range(4):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisecting_kmeans(left, n_clusters // 2) + _bisecting_kmeans(
        right, n_clusters - n_clusters // 2
    )


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit `n_clusters` centroids with roughly equal cluster sizes. Dense regions get more centroids."""
    centroids = np.array(_bisecting_kmeans(sample, n_clusters))
    for _ in range(3):
        labels = np.concatenate(
            [
                squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in _split_into_chunks(sample)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, sample)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _select_neighbours(centroids: np.ndarray, node: int) -> list[int]:
    distances = np.square(centroids - centroids[node]).sum(axis=1)
    candidates = np.argsort(distances, kind="stable")[1 : 8 * _GRAPH_DEGREE]
    is_occluded = (
        squared_distances(centroids[candidates], centroids[candidates])
        < distances[candidates]
    )
    is_eligible = np.ones(len(candidates), bool)
    selected = []
    while is_eligible.any() and len(selected) < _GRAPH_DEGREE // 2:
        selected.append(is_eligible.argmax())
        is_eligible &= ~is_occluded[selected[-1]]
        is_eligible[selected[-1]] = False
    neighbours = dict.fromkeys(
        [
            (node + 1) % len(centroids),
            *candidates[selected],
            *candidates,
            *range(len(candidates) + 1),
        ]
    )
    return list(neighbours)[:_GRAPH_DEGREE]


def build_graph_edges(centroids: np.ndarray, nodes: Iterable[int]) -> np.ndarray:
    """Build the adjacency lists for `nodes`, with one row of neighbour indices per node."""
    return np.array([_select_neighbours(centroids, node) for node in nodes], np.int64)


class CentroidGraph:
    """Proximity graph linking each centroid to neighbours in diverse directions, and to the next index for connectivity."""

    def __init__(self, centroids: np.ndarray, edges: np.ndarray | None = None):
        self.centroids = centroids
        self.edges = (
            build_graph_edges(centroids, range(len(centroids)))
            if edges is None
            else edges
        )
        self.entries = np.unique(
            np.linspace(0, len(centroids) - 1, _BEAM_WIDTH).astype(int)
        )

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        differences = self.centroids[nodes] - points[..., None, :]
        return np.sqrt(np.einsum("...i,...i->...", differences, differences))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's approximate nearest centroids by beam search. Return indices and distances, nearest first."""
        nodes, distances = zip(*map(self._beam_search, _split_into_chunks(points)))
        return np.concatenate(nodes), np.concatenate(distances)

    def _beam_search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.tile(self.entries, (len(points), 1))
        distances = self._distances(points, nodes)
        is_unexpanded = np.ones(nodes.shape, bool)
        while len(rows := np.flatnonzero(is_unexpanded.any(axis=1))):
            best = is_unexpanded[rows].argmax(axis=1)
            is_unexpanded[rows, best] = False
            neighbours = self.edges[nodes[rows, best]]
            is_new = (neighbours[:, :, None] != nodes[rows][:, None, :]).all(axis=2)
            new_distances = np.where(
                is_new, self._distances(points[rows], neighbours), np.inf
            )
            order = np.argsort(
                np.hstack([distances[rows], new_distances]), axis=1, kind="stable"
            )[:, : nodes.shape[1]]
            for beam, candidates in (
                (nodes, neighbours),
                (distances, new_distances),
                (is_unexpanded, is_new),
            ):
                beam[rows] = np.take_along_axis(
                    np.hstack([beam[rows], candidates]), order, axis=1
                )
        return nodes, distances

    def assign(
        self, points: np.ndarray, ratio: float, max_lists: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists. Return the flattened list ids, nearest first per point, and the count per point.

        A boundary point is also replicated to lists whose centroids are within `ratio` times its nearest distance.
        """
        nodes, distances = self.nearest(points)
        selected = distances <= ratio * distances[:, :1]
        for rank in range(nodes.shape[1] - 1):
            selected[selected[:, : rank + 1].sum(axis=1) >= max_lists, rank + 1 :] = (
                False
            )
            for rows in _split_into_chunks(
                np.flatnonzero(selected[:, rank] & selected[:, rank + 1 :].any(axis=1))
            ):
                centroid_distances = self._distances(
                    self.centroids[nodes[rows, rank]], nodes[rows, rank + 1 :]
                )
                selected[rows, rank + 1 :] &= (
                    centroid_distances
                    > _SAME_DIRECTION_THRESHOLD * distances[rows, rank + 1 :]
                )
        return nodes[selected], selected.sum(axis=1)

    def probe(
        self, points: np.ndarray, ratio: float, list_sizes: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return each point's posting lists within `ratio` times the smallest radius whose lists hold `k` vectors."""
        seed_nodes, _ = self.nearest(points)
        return [
            self._flood(point, seeds, ratio, list_sizes, k)
            for point, seeds in zip(points, seed_nodes)
        ]

    def _flood(
        self,
        point: np.ndarray,
        visited: np.ndarray,
        ratio: float,
        list_sizes: np.ndarray,
        k: int,
    ) -> np.ndarray:
        distances = self._distances(point, visited)
        is_unexpanded = np.ones(len(visited), bool)
        while True:
            order = np.argsort(distances)
            cutoff = np.searchsorted(np.cumsum(list_sizes[visited[order]]), k)
            in_radius = distances <= (
                ratio * distances[order[cutoff]] if cutoff < len(visited) else np.inf
            )
            if not (in_radius & is_unexpanded).any():
                return visited[in_radius]
            new_nodes = np.setdiff1d(
                self.edges[visited[in_radius & is_unexpanded]], visited
            )
            visited = np.append(visited, new_nodes)
            distances = np.append(distances, self._distances(point, new_nodes))
            is_unexpanded = np.append(
                is_unexpanded & ~in_radius, np.ones(len(new_nodes), bool)
            )
