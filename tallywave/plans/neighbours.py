"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index with bounded cell size.

Each vector is assigned to the region of its nearest centroid. Large regions are split into cells by second-nearest
centroid, so k broadcast centroids can address k * k cells, and cells stay small as the dataset grows.
Each query probes its few nearest cells, and the number of probes is tuned on the data. Centroids are only used to
select candidates: every returned similarity is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.functions.sparse import dot_products, to_hashed_dense
from tallywave.plans.joins import LookupTable
from tallywave.plans.ranking import top_rows
from tallywave.plans.tiles import compare_in_blocks
from tallywave.shipping import ship_package
from tallywave.sources.workspace import materialize

_KMEANS_PASSES = 2
_VECTORS_PER_BLOCK = 2000
_VECTORS_AT_ONCE = 256
_VECTOR = ["id", "features", "weights"]
_MATCH_SCHEMA = "id string, neighbour string, cell bigint, similarity double"


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the nearest-neighbour search.

    A brute-force search for ``trial_queries`` sampled vectors provides the ground truth, and the number of probes is
    chosen to reach the target ``recall`` on it. Regions with more than ``cell_size`` vectors are split. Centroids use
    features hashed into ``centroid_width`` dimensions. They are broadcast, so their total size is capped at
    ``centroid_bytes``.
    """

    recall: float = 0.9
    trial_queries: int = 400
    cell_size: int = 64
    centroid_width: int = 2048
    centroid_bytes: int = 2**27


@dataclass(frozen=True)
class _Cells:
    """Coarse quantizer: the region ``centroids`` and the number of cells (``parts``) in each region."""

    centroids: np.ndarray
    parts: np.ndarray

    def nearest(
        self, features: pd.Series, weights: pd.Series, num_probes: int
    ) -> list[np.ndarray]:
        """Return up to ``num_probes`` nearest cells for each vector, starting with its assigned cell."""
        num_regions = len(self.centroids)
        ranks = np.arange(1, min(num_regions, 2 * num_probes) + 1)
        first, second = np.nonzero(
            (np.outer(ranks, ranks) <= 2 * num_probes)
            & (np.eye(len(ranks)) == (num_regions == 1))
        )
        nearest_cells = []
        for start in range(0, len(features), _VECTORS_AT_ONCE):
            batch = slice(start, start + _VECTORS_AT_ONCE)
            scores = (
                to_hashed_dense(
                    features.iloc[batch], weights.iloc[batch], self.centroids.shape[1]
                )
                @ self.centroids.T
            )
            order = np.argsort(-scores, axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, axis=1)
            cells = (
                order[:, first] * num_regions
                + order[:, second] % self.parts[order[:, first]]
            )
            cell_order = np.argsort(
                -2 * scores[:, first] - scores[:, second], axis=1, kind="stable"
            )
            nearest_cells += [
                pd.unique(row)[:num_probes]
                for row in np.take_along_axis(cells, cell_order, axis=1)
            ]
        return nearest_cells

    def column(self, vectors: DataFrame, num_probes: int) -> Column:
        """Return a column that applies :meth:`nearest` to ``vectors`` through a pandas UDF."""
        broadcast_cells = vectors.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("array<bigint>")
        def nearest(features: pd.Series, weights: pd.Series) -> pd.Series:
            return pd.Series(
                broadcast_cells.value.nearest(features, weights, num_probes)
            )

        return nearest("features", "weights")


def _build_regions(assignments: DataFrame, width: int) -> _Cells:
    """Build one unsplit region per ``cell``, with the normalized mean of its vectors as the centroid."""
    feature_sums = (
        assignments.select("cell", F.inline(F.arrays_zip("features", "weights")))
        .groupBy("cell", F.pmod("features", width).cast("int").alias("feature"))
        .agg(F.sum("weights").cast("float").alias("weight"))
        .groupBy("cell")
        .agg(F.collect_list(F.struct("feature", "weight")).alias("sums"))
    )
    sums_pdf = (
        feature_sums.select("cell", "sums.feature", "sums.weight")
        .toArrow()
        .sort_by("cell")
        .to_pandas()
    )
    centroids = to_hashed_dense(sums_pdf["feature"], sums_pdf["weight"], width)
    return _Cells(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True),
        np.ones(len(sums_pdf), np.int64),
    )


def _best_matches(
    queries: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    similarity = dot_products(queries, members)
    # Keep one extra candidate, since a query may match itself.
    top_k = min(count + 1, len(members))
    member_idx = np.argpartition(-similarity, top_k - 1, axis=1)[:, :top_k].ravel()
    query_idx = np.repeat(np.arange(len(queries)), top_k)
    matches = (
        members[["id", "cell"]].iloc[member_idx].rename(columns={"id": "neighbour"})
    )
    return matches.assign(
        id=queries["id"].to_numpy()[query_idx],
        similarity=similarity[query_idx, member_idx],
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    candidates = matches.where("id <> neighbour AND similarity > 0")
    return top_rows(
        candidates, ["id"], [F.desc("similarity"), "neighbour"], count, "rank"
    )


class NeighbourIndex:
    """IVF index for top-``count`` search. ``members`` holds the cell assignments and ``visits`` the query probes."""

    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        settings: SearchSettings = SearchSettings(),
    ):
        ship_package(vectors.sparkSession)
        self._vectors = vectors
        self._count = count
        self._settings = settings
        # Cap identical vectors at count + 1: enough to supply all neighbours without letting duplicates skew a cell.
        deduplicated = materialize(
            top_rows(vectors, ["features", "weights"], ["id"], count + 1, "copy").drop(
                "copy"
            )
        )
        cells = self._train(deduplicated)
        self.members = materialize(
            deduplicated.withColumn("cell", cells.column(vectors, 1)[0])
        )
        queries = materialize(
            vectors.withColumn(
                "cells", cells.column(vectors, self._sufficient_probes(cells))
            )
        )
        self.visits = queries.select(*_VECTOR, F.explode("cells").alias("cell"))

    def search(self) -> DataFrame:
        """Score each cell's queries against its members by block matrix multiplication and rank the top matches."""
        cell_rows = self.visits.selectExpr("cell", "true AS visits").union(
            self.members.selectExpr("cell", "false")
        )
        block_counts = cell_rows.groupBy("cell").agg(
            F.expr(f"ceil(count_if(visits) / {_VECTORS_PER_BLOCK}) AS left_blocks"),
            F.expr(
                f"ceil(count_if(NOT visits) / {_VECTORS_PER_BLOCK}) AS right_blocks"
            ),
        )
        lookup = LookupTable(
            block_counts.where("left_blocks > 0 AND right_blocks > 0"), ["cell"]
        )
        count = self._count
        left = lookup.join(self.visits)
        right = lookup.join(self.members)
        matches = compare_in_blocks(
            left,
            right,
            "cell",
            lambda *blocks: _best_matches(*blocks, count),
            _MATCH_SCHEMA,
        )
        return _rank_matches(matches, count).select(
            "id", "rank", "neighbour", "similarity"
        )

    def _train(self, vectors: DataFrame) -> _Cells:
        size = vectors.count()
        width = self._settings.centroid_width
        cell_size = self._settings.cell_size
        # Regions are well below cell_size on small inputs and grow with the data to keep centroid assignment cheap.
        num_regions = min(
            4 * size // cell_size,
            4 * math.isqrt(size),
            self._settings.centroid_bytes // (4 * width),
        )
        cells = _build_regions(
            _sample_vectors(vectors, max(num_regions, 1), "seeds").withColumn(
                "cell", F.xxhash64("id")
            ),
            width,
        )
        for _ in range(_KMEANS_PASSES):
            cells = _build_regions(
                vectors.withColumn("cell", cells.column(vectors, 1)[0]), width
            )

        cells_per_region = cells.parts.copy()
        assignments = vectors.select(cells.column(vectors, 1)[0].alias("cell"))
        for cell, num_members in assignments.groupBy("cell").count().collect():
            cells_per_region[cell // len(cells_per_region)] = math.ceil(
                num_members / cell_size
            )
        return _Cells(cells.centroids, cells_per_region)

    def _sufficient_probes(self, cells: _Cells) -> int:
        queries = (
            _sample_vectors(self._vectors, self._settings.trial_queries, "trial")
            .toArrow()
            .to_pandas()
        )
        count = self._count
        broadcast_queries = self._vectors.sparkSession.sparkContext.broadcast(queries)

        def find_exact_matches(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _VECTORS_PER_BLOCK):
                    yield _best_matches(
                        broadcast_queries.value,
                        batch.iloc[start : start + _VECTORS_PER_BLOCK],
                        count,
                    )

        ground_truth = (
            _rank_matches(
                self.members.mapInPandas(find_exact_matches, _MATCH_SCHEMA), count
            )
            .select("id", "cell")
            .collect()
        )
        num_probes = 1
        while num_probes < len(cells.centroids) ** 2:
            probed = dict(
                zip(
                    queries["id"],
                    cells.nearest(queries["features"], queries["weights"], num_probes),
                )
            )
            if sum(
                cell in probed[query] for query, cell in ground_truth
            ) >= self._settings.recall * len(ground_truth):
                break
            num_probes = math.ceil(1.1 * num_probes)
        return num_probes


def _sample_vectors(vectors: DataFrame, count: int, salt: str) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(salt), "id"), "id").limit(count)


def nearest_neighbours(
    vectors: DataFrame, count: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return up to ``count`` rows of ``neighbour``, positive ``similarity`` and ``rank`` for each ``id``.

    ``vectors`` must have a string ``id``, a sorted array of hashed ``features``, and an array of non-negative,
    L2-normalized ``weights``.
    """
    vectors = materialize(vectors.select(_VECTOR))
    if vectors.isEmpty():
        return vectors.selectExpr(
            "id", "1 AS rank", "id AS neighbour", "0D AS similarity"
        )
    return NeighbourIndex(vectors, count, settings).search()
