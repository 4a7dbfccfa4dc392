"""Balanced clustering of a sample of points, and a small in-memory proximity graph for searching the centroids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NEAR_EDGES, _FAR_EDGES = 18, 4
_SPLIT_STEPS, _SETTLING_STEPS = 4, 2
_BATCH_ROWS = 1024


class CentroidGraph(NamedTuple):
    """Graph linking each centroid to its cosine nearest neighbors, a few random nodes, and its successor in a ring."""

    centroids: np.ndarray
    edges: np.ndarray

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's `beam_width` approximate nearest centroids and distances, using best-first search."""
        beam_width = min(beam_width, len(self.centroids))
        beam = np.tile(
            np.arange(beam_width) * len(self.centroids) // beam_width, (len(points), 1)
        )
        visited = np.zeros((len(points), len(self.centroids)), bool)
        rows = np.arange(len(points))
        distances = self._visit(points, rows, beam, visited)
        unexpanded = np.ones(beam.shape, bool)
        while len(rows):
            best = np.where(unexpanded[rows], distances[rows], np.inf).argmin(axis=1)
            unexpanded[rows, best] = False
            neighbors = self.edges[beam[rows, best]]
            new_distances = self._visit(points, rows, neighbors, visited)
            order = np.argsort(
                np.hstack([distances[rows], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for current, new in (
                (beam, neighbors),
                (distances, new_distances),
                (unexpanded, np.isfinite(new_distances)),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), order, axis=1
                )
            rows = rows[unexpanded[rows].any(axis=1)]
        return beam, distances

    def within(
        self, points: np.ndarray, start_nodes: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return a per-point mask of the centroids reachable from `start_nodes` without leaving the point's radius."""
        visited = np.zeros((len(points), len(self.centroids)), bool)
        in_radius = np.zeros_like(visited)
        stack = [(np.arange(len(points)), start_nodes)]
        while stack:
            rows, frontier = stack.pop()
            row, column = np.nonzero(
                np.nan_to_num(radius[rows, None])
                >= self._visit(points, rows, frontier, visited)
            )
            flat_indices = np.ravel_multi_index(
                (rows[row], frontier[row, column]), in_radius.shape
            )
            rows, nodes = np.unravel_index(np.unique(flat_indices), in_radius.shape)
            in_radius[rows, nodes] = True
            for start in range(0, len(rows), _BATCH_ROWS):
                stack.append(
                    (
                        rows[start : start + _BATCH_ROWS],
                        self.edges[nodes[start : start + _BATCH_ROWS]],
                    )
                )
        return in_radius

    def _visit(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Mark `nodes` as visited and return their distances to each row's point, or infinity if already visited."""
        row, column = np.nonzero(~visited[rows[:, None], nodes])
        point, node = rows[row], nodes[row, column]
        visited[point, node] = True
        diffs = points.take(point, axis=0) - self.centroids.take(node, axis=0)
        distances = np.full(nodes.shape, np.inf, np.float32)
        distances[row, column] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        return distances


def build_graph(sample: np.ndarray, n_lists: int) -> CentroidGraph:
    """Split the sample into `n_lists` equal-sized clusters, refine the centroids with k-means, and link them."""
    centroids = np.array(
        [cluster.mean(axis=0) for cluster in _balanced_clusters(sample, n_lists)]
    )
    for _ in range(_SETTLING_STEPS):
        _, labels, sizes = np.unique(
            _nearest_centroids(sample, centroids, 1),
            return_inverse=True,
            return_counts=True,
        )
        sums = [np.bincount(labels.ravel(), column) for column in sample.T]
        centroids = (np.transpose(sums) / sizes[:, None]).astype(np.float32, order="C")

    n_nodes = len(centroids)
    rng = np.random.default_rng(0)
    degree = min(n_nodes, 1 + _NEAR_EDGES + _FAR_EDGES)
    # Use cosine similarity: a tight cluster's centroid is an outlier and would get no inbound edges by distance.
    normalized = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-6
    )
    edges = [
        list(
            dict.fromkeys(
                [
                    (node + 1) % n_nodes,
                    *knn[knn != node],
                    *rng.choice(n_nodes, degree, replace=False),
                ]
            )
        )
        for node, knn in enumerate(
            _nearest_centroids(normalized, normalized, min(n_nodes, _NEAR_EDGES + 1))
        )
    ]
    return CentroidGraph(centroids, np.array([targets[:degree] for targets in edges]))


def _balanced_clusters(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Cluster by bisecting k-means, sizing each side of a split in proportion to its number of clusters."""
    if n_clusters == 1:
        return [points]
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = points[-1] - points.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_clusters(left, n_left) + _balanced_clusters(
        right, n_clusters - n_left
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    results = []
    for start in range(0, len(points), _BATCH_ROWS):
        distances = half_sq_norms - points[start : start + _BATCH_ROWS] @ centroids.T
        nearest = (
            distances.argmin(axis=1, keepdims=True)
            if k == 1
            else np.argpartition(distances, k - 1)
        )
        results.append(nearest[:, :k].copy())
    return np.vstack(results)
