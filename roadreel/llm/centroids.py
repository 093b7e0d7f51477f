"""Balanced clustering on the unit sphere, with a graph index for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

_NEAR_EDGES = 12
_ENTRY_POINTS = 8
_SPLIT_STEPS = 8
_CELLS_PER_BATCH = 1 << 22
_POINTS_PER_BATCH = 256
_VISITS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of unit-length centroids with nearest-neighbor edges and a few long-range edges.

    Uses cosine distance, which for unit vectors is half the squared Euclidean distance.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Partition unit vectors into ``num_clusters`` clusters whose sizes differ by about one."""
        centroids = np.array(
            _fit_balanced_centroids(sample.astype(np.float32), num_clusters)
        )
        k = min(_NEAR_EDGES, num_clusters - 1)
        batch_size = max(1, _CELLS_PER_BATCH // num_clusters)
        near_edges = [
            np.argpartition(-centroids[start : start + batch_size] @ centroids.T, k)[
                :, : k + 1
            ]
            for start in range(0, num_clusters, batch_size)
        ]
        # Centroids are stored in bisection order, so the long-range edges cross every split. The
        # shortest hops form a ring, which keeps the graph connected.
        hops = np.outer([1, -1], 1 << np.arange(num_clusters.bit_length())).ravel()
        far_edges = (np.arange(num_clusters)[:, None] + hops) % num_clusters
        return cls(centroids, np.hstack([np.vstack(near_edges), far_edges]))

    def search(
        self, points: np.ndarray, beam: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Beam-search for each point's ``beam`` nearest centroids, plus any within ``ratio`` times
        its minimum distance. Return point indices, centroid ids and distances, nearest first.
        """
        batch_size = min(
            _POINTS_PER_BATCH, max(1, _CELLS_PER_BATCH // len(self.centroids))
        )
        results = []
        for start in range(0, len(points), batch_size):
            rows, *rest = self._walk(
                points[start : start + batch_size].astype(np.float32), beam, ratio
            )
            results.append((rows + start, *rest))
        return tuple(map(np.concatenate, zip(*results)))

    def assign(
        self, points: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Assign points to their nearest centroid, replicating boundary points to nearby ones.

        Returns point indices and centroid ids. An extra centroid must be within ``ratio`` times the
        minimum distance. It is skipped if it is closer to an already selected centroid than to the
        point, since their posting lists are searched together.
        """
        beam = min(2 * max_replicas, len(self.centroids))
        rows, *results = self.search(points, beam, 0)
        nodes, distances = (values.reshape(len(points), beam) for values in results)
        vectors = self.centroids[nodes]
        pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
        selected = distances <= ratio * distances[:, :1]
        selected[:, 0] = True
        for rank in range(1, beam):
            redundant = selected[:, :rank] & (
                pairwise_distances[:, rank, :rank] < distances[:, rank, None]
            )
            selected[:, rank] &= ~redundant.any(axis=1) & (
                selected[:, :rank].sum(axis=1) < max_replicas
            )
        return rows[selected.ravel()], nodes[selected]

    def _walk(
        self, points: np.ndarray, beam: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        num_nodes = len(self.centroids)
        entry_points = np.arange(0, num_nodes, -(-num_nodes // _ENTRY_POINTS))
        # Each visit is encoded as ``point_index * num_nodes + centroid_id``.
        frontier = (np.arange(len(points))[:, None] * num_nodes + entry_points).ravel()
        seen = np.zeros(len(points) * num_nodes, bool)
        candidates = frontier[:0]
        distances = np.zeros(0, np.float32)
        while len(frontier):
            seen[frontier] = True
            frontier_distances = [
                1
                - np.einsum(
                    "ij,ij->i",
                    points[batch // num_nodes],
                    self.centroids[batch % num_nodes],
                )
                for batch in np.array_split(
                    frontier, -(-len(frontier) // _VISITS_PER_BATCH)
                )
            ]
            num_expanded = len(candidates)
            candidates = np.concatenate([candidates, frontier])
            distances = np.concatenate([distances, *frontier_distances]).clip(min=1e-7)

            order = np.lexsort((distances, candidates // num_nodes))
            rows = candidates[order] // num_nodes
            nearest_idx = rows.searchsorted(rows)
            within_ratio = distances[order] <= ratio * distances[order][nearest_idx]
            order = order[within_ratio | (np.arange(len(order)) - nearest_idx < beam)]
            candidates = candidates[order]
            distances = distances[order]

            rows, nodes = np.divmod(candidates[order >= num_expanded], num_nodes)
            frontier = (rows[:, None] * num_nodes + self.edges[nodes]).ravel()
            frontier = np.unique(frontier[~seen[frontier]])
        return *np.divmod(candidates, num_nodes), distances


def _fit_balanced_centroids(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Fit ``k`` centroids by recursive 2-means, sizing each side in proportion to its cluster count."""
    if k == 1:
        total = points.sum(axis=0)
        return [total / norm if (norm := np.linalg.norm(total)) > 0 else points[0]]
    split_idx = len(points) * (k // 2) // k
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        lower, upper = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _fit_balanced_centroids(lower, k // 2) + _fit_balanced_centroids(
        upper, k - k // 2
    )
