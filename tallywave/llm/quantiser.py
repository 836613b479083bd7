"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

The codes and asymmetric distances follow Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011).
Each inverted list is a cell in the product of two coarse codebooks, one per vector half (Babenko and Lempitsky, "The
Inverted Multi-Index", 2012). A bounded sample can therefore define millions of lists, which keeps lists short as the
data grows.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_SUBSPACE_WIDTH = 4
_CODES_PER_SUBSPACE = 64
_KMEANS_ITERATIONS = 6
_POINTS_PER_CENTROID = 128
_PROBE_TRIALS = 2000
_POINT_BATCH_SIZE = 2048


def index_width(dimensions: int) -> int:
    """Round ``dimensions`` up to the smallest width whose halves split evenly into subspaces."""
    return 2 * _SUBSPACE_WIDTH * math.ceil(dimensions / (2 * _SUBSPACE_WIDTH))


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids for each vector half (``halves``) and residual centroids for each subspace (``codebooks``)."""

    halves: np.ndarray
    codebooks: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, lists: float) -> "Quantiser":
        """Train a coarse quantiser with about ``lists`` inverted lists, then train codebooks on its residuals."""
        num_centroids = max(1, round(math.sqrt(lists)))
        coarse = cls(
            np.stack(
                [_fit_kmeans(half, num_centroids) for half in np.hsplit(sample, 2)]
            )
        )
        residuals = sample - coarse.centres(coarse.nearest_list(sample))
        return replace(
            coarse,
            codebooks=np.stack(
                [
                    _fit_kmeans(subvectors, _CODES_PER_SUBSPACE)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )

    @property
    def width(self) -> int:
        return 2 * self.halves.shape[2]

    def centres(self, lists: np.ndarray) -> np.ndarray:
        first_ids, second_ids = np.divmod(lists, self.halves.shape[1])
        return np.hstack([self.halves[0][first_ids], self.halves[1][second_ids]])

    def nearest_list(self, points: np.ndarray) -> np.ndarray:
        first_ids, second_ids = map(
            _nearest_centroids, np.hsplit(points, 2), self.halves
        )
        return first_ids * self.halves.shape[1] + second_ids

    def nearest_lists(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest inverted lists for each point, nearest first."""
        num_centroids = self.halves.shape[1]
        # The cell pairing the i-th and j-th nearest centroids has i * j cells at least as near,
        # so only pairs with i * j <= num_probes need to be checked.
        ranks = np.arange(1, min(num_centroids, num_probes) + 1)
        list_ids, distances = 0, 0
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= num_probes)
        for half, centres, rank_indices in zip(
            np.hsplit(points, 2), self.halves, rank_pairs
        ):
            scores = _distance_scores(half, centres)
            centroid_ids = np.argsort(scores, axis=1, kind="stable")[:, rank_indices]
            list_ids = list_ids * num_centroids + centroid_ids
            distances = distances + np.take_along_axis(scores, centroid_ids, axis=1)
        return np.take_along_axis(
            list_ids,
            np.argsort(distances, axis=1, kind="stable")[:, :num_probes],
            axis=1,
        )

    def sufficient_probes(
        self, sample: np.ndarray, min_cosine: float, target_recall: float
    ) -> int:
        """Estimate the probes needed to reach ``target_recall`` for worst-case neighbours, at exactly ``min_cosine``.

        Neighbours are simulated by rotating sample points by that angle, along directions in which the sample varies.
        """
        rng = np.random.default_rng(0)
        points, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _PROBE_TRIALS))
        ]
        directions = sample_a - sample_b + rng.normal(scale=1e-4, size=points.shape)
        directions -= (directions * points).sum(axis=1, keepdims=True) * points
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        neighbour_lists = self.nearest_list(
            min_cosine * points + math.sqrt(1 - min_cosine**2) * directions
        )
        num_probes = 1
        while (self.nearest_lists(points, num_probes) == neighbour_lists[:, None]).any(
            axis=1
        ).mean() < target_recall:
            num_probes = math.ceil(1.25 * num_probes)
        return num_probes

    def encode(
        self, points: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ codes, one per subspace, and its L2 reconstruction error."""
        subvectors = _split_subspaces(points - self.centres(lists))
        codes = np.column_stack(
            list(map(_nearest_centroids, subvectors, self.codebooks))
        ).astype(np.int8)
        return codes, np.linalg.norm(points - self.decode(lists, codes), axis=1)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.centres(lists) + self.codebooks[
            np.arange(len(self.codebooks)), codes
        ].reshape(len(codes), -1)

    def squared_distances(
        self, lists: np.ndarray, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances between encoded vectors (rows) and raw queries (columns).

        Each distance takes one table lookup for the inverted list and one per subspace.
        """
        unique_lists, inverse_indices = np.unique(lists, return_inverse=True)
        distances = (
            self.centres(unique_lists) @ (-2 * queries.T) + (queries**2).sum(axis=1)
        )[inverse_indices]
        lookup_tables = self.codebooks @ (-2 * queries.T).reshape(
            len(self.codebooks), _SUBSPACE_WIDTH, len(queries)
        )
        for table, subspace_codes in zip(lookup_tables, codes.T):
            distances += table[subspace_codes]
        return distances + (self.decode(lists, codes) ** 2).sum(axis=1, keepdims=True)


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(points, points.shape[1] // _SUBSPACE_WIDTH)


def _distance_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return points @ (-2 * centres.T) + (centres**2).sum(axis=1)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [_distance_scores(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(shuffled_points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids with k-means. The points must already be in random order."""
    points = np.ascontiguousarray(
        shuffled_points[: num_centroids * _POINTS_PER_CENTROID]
    )
    centres = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centres)
        cluster_sizes = np.bincount(assignments, minlength=len(centres))
        cluster_sums = np.column_stack(
            [np.bincount(assignments, values, len(centres)) for values in points.T]
        )
        centres[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centres
