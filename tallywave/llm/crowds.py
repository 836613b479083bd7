"""Dense clusters: vectors close enough to one centroid that every pair meets a cosine similarity threshold.

Two vectors that each lie within half the threshold angle of a centroid lie within the full angle of each other. A
cluster's links can therefore be counted from its size, avoiding a quadratic pairwise comparison.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_DENSE_CLUSTER = -1

_MIN_SAMPLED = 8
_TRIALS_PER_LIST = 256
# Prevents rounding error from including a vector just outside the cluster radius.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Dense clusters, defined by unit-length ``centres`` and the minimum cosine similarity for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, assignments: np.ndarray, link_cosine: float
    ) -> "Crowds":
        """Find dense clusters in a sample of unit vectors, using the densest neighbourhood of each inverted list."""
        min_cosine = math.sqrt((1 + link_cosine) / 2) + _MARGIN
        centroids = sample[:0]
        list_ids, sizes = np.unique(assignments, return_counts=True)
        for list_id in list_ids[np.argsort(-sizes, kind="stable")][
            : np.count_nonzero(sizes >= _MIN_SAMPLED)
        ]:
            points = sample[assignments == list_id][:_TRIALS_PER_LIST]
            is_neighbour = points @ points.T >= min_cosine
            members = points[is_neighbour[is_neighbour.sum(axis=1).argmax()]]
            if len(members) >= _MIN_SAMPLED:
                centroid = members.sum(axis=0) / np.linalg.norm(members.sum(axis=0))
                if not (centroids @ centroid >= min_cosine).any():
                    centroids = np.vstack([centroids, centroid])
        return cls(centroids, min_cosine)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each unit vector, or ``NO_DENSE_CLUSTER``."""
        if not len(self.centres) or unit_vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(unit_vectors), NO_DENSE_CLUSTER)
        is_member = unit_vectors @ self.centres.T >= self.min_cosine
        return np.where(
            is_member.any(axis=1), is_member.argmax(axis=1), NO_DENSE_CLUSTER
        )
