"""Test the quantised index, and check near-duplicate embedding groups against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tallywave.llm import embedding_duplicates
from tallywave.llm.embedding_duplicates import IndexSettings, near_duplicate_vectors
from tallywave.llm.quantiser import Quantiser
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, points: np.ndarray, cosine: float
) -> np.ndarray:
    directions = rng.normal(size=points.shape)
    directions -= (directions * points).sum(axis=1, keepdims=True) * points
    return cosine * points + (1 - cosine**2) ** 0.5 * normalize_vectors(directions)


def expected_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, component_id == vec_id)
        for vec_id, component_id in component_ids.items()
    ]


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(3)


def test_lookup_distances_match_decoded_vector_distances(random):
    points = normalize_vectors(random.normal(size=(600, 16))).astype(np.float32)
    quantiser = Quantiser.fit(points, lists=25)
    members = points[quantiser.nearest_list(points) == 7]
    codes, errors = quantiser.encode(members, 7)
    lookup_distances = quantiser.squared_distances(
        np.full(len(codes), 7), codes, points
    )
    assert np.allclose(
        lookup_distances,
        ((quantiser.decode(7, codes)[:, None] - points) ** 2).sum(axis=2),
        atol=1e-5,
    )
    assert (
        errors.mean()
        < 0.5 * np.linalg.norm(members - quantiser.centres(7), axis=1).mean()
    )

    lists_by_distance = np.argsort(
        ((points[:, None] - quantiser.centres(np.arange(25))) ** 2).sum(axis=2), axis=1
    )
    assert (
        quantiser.nearest_lists(points, 6) == lists_by_distance[:, :6]
    ).mean() > 0.999


def test_recall_on_pairs_just_above_threshold(spark, random):
    points = normalize_vectors(random.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            points,
            rotate_vectors(random, points[:1500], 0.9001),
            rotate_vectors(random, points[1500:], 0.8999),
        ]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result = collect_by_id(
        near_duplicate_vectors(
            df, settings=IndexSettings(sample_size=1500, list_size=16)
        )
    )
    expected = expected_groups(vectors)
    assert all(
        result[vec_id]["n_links"] <= n_links for vec_id, n_links, _, _ in expected
    )
    assert sum(n_links for _, n_links, _, _ in expected) == 3000
    assert sum(row["n_links"] for row in result.values()) >= 0.97 * 3000


def test_links_are_counted_once_across_tiles(spark, random):
    points = normalize_vectors(random.normal(size=(300, 20)))
    # A cluster with a dense core, plus outer points where only some pairs meet the similarity threshold.
    cluster = np.vstack(
        [
            rotate_vectors(random, points[[0] * 100], cosine)
            for cosine in (0.995, 0.98, 0.95)
        ]
    )
    angles = 0.3 * np.arange(8)[:, None]
    chain = np.cos(angles) * np.eye(20)[0] + np.sin(angles) * np.eye(20)[1]
    vectors = random.permutation(
        np.vstack([points, cluster, cluster[[0] * 60], 7 * points[5:9], chain])
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = IndexSettings(list_size=8, block_size=40, recall=1.0)
    assert_rows(near_duplicate_vectors(df, settings=settings), expected_groups(vectors))


def test_dominant_cluster_is_counted_without_pairwise_block_comparison(
    spark, random, monkeypatch
):
    points = normalize_vectors(random.normal(size=(500, 64)))
    tile_sizes = []
    original_tiles = embedding_duplicates._tiles

    def tiles_spy(*args):
        grouped = original_tiles(*args)
        tile_sizes.extend(row["count"] for row in grouped.count().collect())
        return grouped

    monkeypatch.setattr(embedding_duplicates, "_tiles", tiles_spy)
    vectors = np.vstack([rotate_vectors(random, points[[0] * 4000], 0.995), points])
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    groups = near_duplicate_vectors(df, settings=IndexSettings(block_size=100))
    assert (
        groups.where("n_links = 4000 AND component_id = 0").count()
        == groups.where("n_links > 0").count()
        == 4001
    )
    # Comparing the cluster's 40 blocks pairwise would replicate each of its vectors at least 80 times.
    assert sum(tile_sizes) < 20 * 4500


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    valid_rows.append((23, [-1.0, 0.1]))
    high_dim_rows = [(30, [1.0] * 40), (31, [2.0] * 39 + [1.0])]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, *high_dim_rows, (None, [1.0, 1.0])],
        SCHEMA,
    )
    assert_rows(
        near_duplicate_vectors(
            with_conflicting_columns(df, "n_links", "kept", "usable", "digest", "node")
        ),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
        + [(20, 1, 20, True), (21, 1, 20, False), *[(23, 2, 23, True)] * 3]
        + [(30, 1, 30, True), (31, 1, 30, False)],
    )


def test_single_vector(spark):
    assert_rows(
        near_duplicate_vectors(spark.createDataFrame([(4, [0.5])], SCHEMA)),
        [(4, 0, 4, True)],
    )
