"""The in-memory part of the index: balanced centroids and a proximity graph for searching them.

All points are unit vectors, so the nearest centroid is the one with the largest inner product.
"""

from dataclasses import dataclass

import numpy as np

_CHUNK_ROWS = 512
_BALANCING_STEPS = 10
_REFINEMENT_STEPS = 3
_MAX_LIST_SIZE_RATIO = 1.6
_SPLIT_PERTURBATION = 0.05
_NEAR_LINKS = 14
_FAR_LINKS = 2
_ENTRY_POINTS = 16


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of centroids, each with links to its nearest neighbours and a few long-range links."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "CentroidGraph":
        """Cluster a shuffled sample into up to ``num_lists`` balanced lists and build the graph."""
        centroids = _fit_balanced_kmeans(sample, num_lists)
        return cls(centroids, _build_centroid_graph(centroids))

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``k`` nearest centroids and distances, nearest first."""
        k = min(k, len(self.centroids))
        chunk_results = [
            self._beam_search(chunk, k) for chunk in _split_into_chunks(points)
        ]
        list_ids, distances = (np.concatenate(arrays) for arrays in zip(*chunk_results))
        return list_ids, distances

    def homes(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's candidate posting lists, nearest first, and an assignment mask.

        A point is assigned to its nearest list, and a boundary point is also replicated to lists at
        most ``ratio`` times as far away. A list is pruned if it is closer to an already selected
        list than to the point, because queries would probe both anyway.
        """
        list_ids, distances = (
            array[:, : 2 * replicas] for array in self.nearest(points, 4 * replicas)
        )
        candidate_centroids = self.centroids[list_ids]
        pairwise_distances = _unit_vector_distance(
            candidate_centroids @ candidate_centroids.transpose(0, 2, 1)
        )
        is_selected = distances <= ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            already_selected = is_selected[:, :rank]
            is_pruned = (
                already_selected
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_pruned & (
                already_selected.sum(axis=1) < replicas
            )
        return list_ids, is_selected

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first search until no point's beam has an unexpanded centroid."""
        rows = np.arange(len(points))[:, None]
        visited = np.zeros((len(points), len(self.centroids)), bool)
        beam = np.zeros((len(points), beam_width), np.int32)
        distances = np.full(beam.shape, np.inf, np.float32)
        pending = np.zeros(beam.shape, bool)
        entry_points = np.arange(
            min(_ENTRY_POINTS, len(self.centroids)), dtype=np.int32
        )
        candidates = np.tile(entry_points, (len(points), 1))
        while True:
            is_new = ~visited[rows, candidates]
            visited[rows, candidates] = True
            candidate_distances = _unit_vector_distance(
                (self.centroids[candidates] @ points[:, :, None])[:, :, 0]
            )
            distances = np.hstack(
                [distances, np.where(is_new, candidate_distances, np.inf)]
            )
            top_indices = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = np.hstack([beam, candidates])[rows, top_indices]
            distances = distances[rows, top_indices]
            pending = np.hstack([pending, is_new])[rows, top_indices]
            if not pending.any():
                return beam, distances
            expand_indices = pending.argmax(axis=1)[:, None]
            pending[rows, expand_indices] = False
            candidates = self.links[beam[rows, expand_indices][:, 0]]


def project_to_unit_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map vectors to the unit sphere, so that maximum inner product becomes minimum distance.

    Indexed vectors are divided by ``max_norm``, the largest norm among them, and padded to unit
    length with an extra coordinate. For queries, pass None: they are normalized and the extra
    coordinate is 0 (Bachrach et al., 2014).
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = norms if max_norm is None else max_norm
    extra_coordinate = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
    return np.hstack([vectors / scale, extra_coordinate]).astype(np.float32)


def _fit_balanced_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm. Early steps reseed the smallest clusters to split oversized ones."""
    centroids = sample[:num_clusters].copy()
    for step in range(_BALANCING_STEPS + _REFINEMENT_STEPS):
        assignments = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in _split_into_chunks(sample)
            ]
        )
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in sample.T
            ]
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
        size_order = np.argsort(sizes, kind="stable")
        num_oversized = (
            (sizes > _MAX_LIST_SIZE_RATIO * sizes.mean()).sum()
            if step < _BALANCING_STEPS
            else 0
        )
        for smallest, largest in zip(size_order[:num_oversized], size_order[::-1]):
            centroids[smallest] = (
                centroids[largest]
                + _SPLIT_PERTURBATION * sample[(assignments == largest).argmax()]
            )
            centroids[smallest] /= np.linalg.norm(centroids[smallest])
    return centroids[sizes > 0]


def _build_centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Build the adjacency lists. Long-range links form a ring by index, so all are reachable."""
    num_centroids, links = len(centroids), []
    for indices in _split_into_chunks(np.arange(num_centroids)):
        similarities = centroids[indices] @ centroids.T
        for offset in range(1, _FAR_LINKS + 1):
            similarities[
                np.arange(len(indices)), (indices + offset) % num_centroids
            ] = np.inf
        links.append(np.argsort(-similarities, axis=1)[:, : _NEAR_LINKS + _FAR_LINKS])
    return np.concatenate(links).astype(np.int32)


def _unit_vector_distance(inner_products: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors, clamped above 0 so ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * inner_products, 1e-6))


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))
