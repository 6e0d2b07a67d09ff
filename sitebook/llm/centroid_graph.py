"""The in-memory part of the vector index: balanced centroids and their search graph.

All points and centroids are unit vectors, and all distances are squared Euclidean.
"""

from typing import NamedTuple

import numpy as np

from sitebook.llm.blocks import run_starts

_NEIGHBOURS_PER_NODE = 20
_BEAM_WIDTH = 16
_SPLIT_PASSES = 5
_REFINING_PASSES = 4
_POINTS_PER_BATCH = 512

# Number of coordinates gathered per batch when computing distances.
_GATHER_BATCH_VALUES = 2**17


class Visits(NamedTuple):
    """Centroid search results as parallel arrays, sorted by point and then by distance."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def select(self, indexer: np.ndarray) -> "Visits":
        return Visits(*(values[indexer] for values in self))

    def nth_distance(self, n: int) -> np.ndarray:
        """Return, per visit, its point's ``n``-th smallest distance (the largest if it has fewer)."""
        starts = run_starts(self.point)
        counts = np.diff(starts, append=len(self.point))
        return np.repeat(self.distance[starts + np.minimum(counts, n) - 1], counts)


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.maximum(norms, np.finfo(float).tiny)


def balanced_centroids(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Compute up to ``max_centroids`` centroids with roughly equal cluster sizes.

    The points are recursively bisected by 2-means with a fixed size for each side. A few
    iterations of standard k-means then reassign points across the earlier split boundaries.
    """
    leaves = []
    stack = [(points, min(max_centroids, len(points)))]
    while stack:
        cluster, k = stack.pop()
        if k == 1:
            leaves.append(cluster.mean(axis=0))
            continue
        split = len(cluster) * (k // 2) // k
        direction = cluster[0] - cluster[(cluster @ cluster[0]).argmin()]
        for _ in range(_SPLIT_PASSES):
            cluster = cluster[np.argpartition(cluster @ direction, split)]
            direction = cluster[split:].mean(axis=0) - cluster[:split].mean(axis=0)
        stack += [(cluster[:split], k // 2), (cluster[split:], k - k // 2)]

    centroids = unit(np.array(leaves))
    for _ in range(_REFINING_PASSES):
        labels = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in iter_chunks(points)]
        )
        order = np.argsort(labels, kind="stable")
        centroids = unit(np.add.reduceat(points[order], run_starts(labels[order])))
    return centroids


def iter_chunks(values, size: int = _POINTS_PER_BATCH):
    return (values[start : start + size] for start in range(0, len(values), size))


class CentroidGraph:
    """A nearest-neighbour graph of centroids, with a few long-range edges to keep it connected."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n_centroids = len(centroids)
        k = min(_NEIGHBOURS_PER_NODE + 1, n_centroids)
        nearest_links = [
            np.argpartition(-(chunk @ centroids.T), k - 1)[:, :k].copy()
            for chunk in iter_chunks(centroids)
        ]
        long_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        self._links = np.hstack((np.concatenate(nearest_links), long_links))
        self._entries = np.unique(
            np.linspace(0, n_centroids - 1, _BEAM_WIDTH).astype(int)
        )

    def search(self, points: np.ndarray, ratio: float = 1.0, k: int = 1) -> Visits:
        """Find each point's ``k`` nearest centroids and all within ``ratio`` times the k-th distance.

        Runs a beam search for all points at once. Each step expands the centroids in the beam and
        those within the ratio, until no unvisited neighbours remain.
        """
        n_centroids = len(self.centroids)
        is_visited = np.zeros(len(points) * n_centroids, bool)
        to_visit = (
            np.arange(len(points))[:, None] * n_centroids + self._entries
        ).ravel()
        beam = Visits(np.empty(0, int), np.empty(0, int), np.empty(0))
        while len(to_visit):
            is_visited[to_visit] = True
            point_ids, centroid_ids = np.divmod(to_visit, n_centroids)
            new_visits = Visits(
                point_ids,
                centroid_ids,
                self._distances(points, point_ids, centroid_ids),
            )
            candidates = Visits(*map(np.concatenate, zip(beam, new_visits)))
            order = np.lexsort((candidates.distance, candidates.point))
            ranked = candidates.select(order)
            order = order[
                _is_within_ratio(ranked, ratio, k)
                | _is_within_ratio(ranked, 1.0, _BEAM_WIDTH)
            ]
            frontier = candidates.select(order[order >= len(beam.point)])
            beam = candidates.select(order)
            neighbours = (
                frontier.point[:, None] * n_centroids + self._links[frontier.centroid]
            ).ravel()
            neighbours = np.sort(neighbours[~is_visited[neighbours]])
            to_visit = neighbours[run_starts(neighbours)]
        return beam.select(_is_within_ratio(beam, ratio, k))

    def closure(self, points: np.ndarray, ratio: float, max_replicas: int) -> Visits:
        """Assign each point to its nearest centroid and up to ``max_replicas`` - 1 almost as close.

        A centroid is pruned if it is closer to an already selected centroid than to the point,
        since the same queries would read both posting lists.
        """
        candidates = self.search(points, ratio)
        selected = []
        for _ in range(max_replicas):
            nearest_idx = np.searchsorted(candidates.point, candidates.point)
            is_nearest = nearest_idx == np.arange(len(nearest_idx))
            selected.append(candidates.select(is_nearest))
            dist_to_selected = self._distances(
                self.centroids, candidates.centroid[nearest_idx], candidates.centroid
            )
            candidates = candidates.select(
                ~is_nearest & (dist_to_selected > candidates.distance)
            )
        merged = Visits(*map(np.concatenate, zip(*selected)))
        return merged.select(np.argsort(merged.point, kind="stable"))

    def _distances(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        batch_size = _GATHER_BATCH_VALUES // points.shape[1] + 1
        pairs = zip(
            iter_chunks(point_ids, batch_size), iter_chunks(centroid_ids, batch_size)
        )
        dot_products = [
            np.einsum("ij,ij->i", points[a], self.centroids[b]) for a, b in pairs
        ]
        return np.maximum(2 - 2 * np.concatenate([[], *dot_products]), 0)


def _is_within_ratio(visits: Visits, ratio: float, n: int) -> np.ndarray:
    return visits.distance <= ratio * visits.nth_distance(n)
