"""Test baselines, effects, neighbours, fleets, segments and anomaly scores against brute-force implementations."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from statistics import mean, pstdev, pvariance

import numpy as np
import pandas as pd
import pytest

from tallywave.models.effects import smoothed_usage_effects
from tallywave.models.fleets import lockstep_subscriber_groups
from tallywave.models.lookalikes import lookalike_subscribers, usage_vectors
from tallywave.models.segments import segment_subscribers
from tallywave.models.unusual_days import unusual_day_scores
from tallywave.operators.deviations import robust_usage_baselines
from tallywave.plans import neighbours
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize
from tests.awkward_tables import record, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    as_pandas,
    assert_rows,
    configured,
    rome,
    select_records,
)

START = rome("2025-11-01T10:00")


def _expected_baselines(data_dir: str) -> list[tuple]:
    """Compute the expected baselines by sigma clipping in exact arithmetic."""
    daily_usage = select_records(
        data_dir,
        "SELECT number, sum(usage) AS total FROM positive GROUP BY number, event_date",
    )
    baselines = []
    for number, totals in daily_usage.groupby("number").total:
        values, iterations = list(map(Fraction, totals)), 0
        while True:
            mean_usage, variance = mean(values), pvariance(values)
            inliers = [
                value for value in values if (value - mean_usage) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(values):
                break
            values, iterations = inliers, iterations + 1
        baselines.append(
            (
                number,
                len(totals),
                len(values),
                iterations,
                float(mean_usage),
                pstdev(values),
            )
        )
    return baselines


def _expected_fleets(data_dir: str) -> list[tuple]:
    """Compare all subscriber pairs and return the connected components of the similarity graph."""
    records = select_records(
        data_dir, "SELECT number, signature, event_ts FROM records"
    ).dropna()
    events = {
        number: set(zip(group.signature, group.event_ts))
        for number, group in records.groupby("number")
    }
    components = {number: {number} for number in events}
    degrees = dict.fromkeys(events, 0)
    for a, b in combinations(events, 2):
        overlap = len(events[a] & events[b])
        if overlap >= 5 and 5 * overlap >= 2 * len(events[a] | events[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (number, min(members), len(members), degrees[number])
        for number, members in components.items()
        if degrees[number]
    ]


def _build_usage_matrix(data_dir: str, feature_expr: str) -> pd.DataFrame:
    sql = f"SELECT number, {feature_expr} AS feature, sum(usage) AS total FROM positive GROUP BY ALL"
    return (
        select_records(data_dir, sql)
        .dropna()
        .pivot(index="number", columns="feature", values="total")
        .fillna(0)
    )


def _assert_close_neighbours(spark, data_dir: str) -> None:
    vectors = np.sqrt(
        _build_usage_matrix(data_dir, "event_hour || ':' || hex(signature)")
    )
    unit_vectors = vectors.values / np.linalg.norm(
        vectors.values, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    exact_top_k = -np.sort(-similarities, axis=1)[:, :5]

    result = as_pandas(lookalike_subscribers(spark, data_dir)).sort_values("match_rank")
    query_idx = vectors.index.get_indexer(result.number)
    match_idx = vectors.index.get_indexer(result.similar_number)
    assert (result.similarity > 0).all() and np.allclose(
        result.similarity, similarities[query_idx, match_idx], rtol=0, atol=1e-9
    )
    assert (result.similarity >= exact_top_k[query_idx, -1] - 1e-9).sum() >= 0.85 * (
        exact_top_k > 0
    ).sum()
    for _, matches in result.groupby("number"):
        assert list(matches.match_rank) == [1, 2, 3, 4, 5][: len(matches)]
        assert (
            matches.similar_number.is_unique
            and matches.similarity.is_monotonic_decreasing
        )


def test_baselines_match_exact_sigma_clipping(spark, data_dir):
    assert_rows(robust_usage_baselines(spark, data_dir), _expected_baselines(data_dir))


def test_sigma_clipping_runs_to_convergence_and_keeps_boundary_values(spark, tmp_path):
    daily_usage = {
        "staircase": [1.0] * 30 + [4.0**step for step in range(1, 16)],
        "on the limit": [0.1] * 9 + [700.3],
        "single day": [5.0],
    }
    records = [
        record(number, "web", usage, START + timedelta(days=day))
        for number, usages in daily_usage.items()
        for day, usage in enumerate(usages)
    ]
    data_dir = write_tables(tmp_path, usage_records=records)
    expected = _expected_baselines(data_dir)
    assert [iterations for _, _, _, iterations, _, _ in expected] == [0, 0, 15]
    assert_rows(robust_usage_baselines(spark, data_dir), expected)


def test_effects_satisfy_optimality_conditions(spark, data_dir):
    observations = select_records(
        data_dir,
        """SELECT number, signature, event_hour::VARCHAR AS hour, event_date, ln(1 + sum(usage)) AS observed
           FROM positive WHERE signature NOTNULL GROUP BY ALL""",
    )
    result = as_pandas(smoothed_usage_effects(spark, data_dir))
    factors = {
        factor: group.set_index("member") for factor, group in result.groupby("factor")
    }
    intercept = factors.pop("overall").loc["overall"]
    assert (intercept.observations, intercept.effect) == pytest.approx(
        (len(observations), observations.observed.mean())
    )

    fitted = intercept.effect + sum(
        observations[factor].map(group.effect.to_dict())
        for factor, group in factors.items()
    )
    residuals = observations.observed - fitted
    for factor in ("number", "signature", "hour"):
        assert sorted(factors[factor].index) == sorted(set(observations[factor]))
        level_idx = factors[factor].index.get_indexer(observations[factor])
        counts = np.bincount(level_idx)
        negative_gradient = np.bincount(level_idx, residuals) - factors[factor].effect
        assert (counts == factors[factor].observations).all()
        assert (negative_gradient.abs() <= 0.001 * (counts + 1)).all()


def test_lookalikes_have_high_nearest_neighbour_recall(spark, data_dir):
    _assert_close_neighbours(spark, data_dir)


def test_lookalikes_handle_duplicate_vectors_and_multi_block_cells(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "_VECTORS_PER_BLOCK", 7)
    rng = random.Random(3)
    records = [record(f"copy {n}", "web", 5.0, START) for n in range(40)] + [
        record("alone", "rare", 1.0, START)
    ]
    records += [
        record(
            f"other {n}",
            rng.choice(["web", "video"]),
            rng.random(),
            START + timedelta(hours=rng.randrange(4)),
        )
        for n in range(80)
        for _ in range(4)
    ]
    _assert_close_neighbours(spark, write_tables(tmp_path, usage_records=records))


def test_candidate_pairs_scale_roughly_linearly_with_subscribers(
    spark, sample_dir, large_sample_dir
):
    def count_candidate_pairs(data_dir: str) -> int:
        index = neighbours.NeighbourIndex(
            materialize(usage_vectors(load_table(spark, data_dir, "usage_records"))), 5
        )
        return (
            index.visits.select("cell")
            .join(index.members.select("cell"), "cell")
            .count()
        )

    assert count_candidate_pairs(large_sample_dir) < 20 * count_candidate_pairs(
        sample_dir
    )
    _assert_close_neighbours(spark, large_sample_dir)


def test_cells_stay_small_when_broadcast_size_limits_centroids(spark, large_sample_dir):
    vectors_df = materialize(
        usage_vectors(load_table(spark, large_sample_dir, "usage_records"))
    )
    index = neighbours.NeighbourIndex(
        vectors_df,
        5,
        neighbours.SearchSettings(cell_size=16, centroid_bytes=20 * 4 * 2048),
    )
    assert index.members.count() / index.members.select("cell").distinct().count() < 32
    total_similarity = as_pandas(index.search()).similarity.sum()
    baseline_similarity = as_pandas(
        neighbours.nearest_neighbours(vectors_df, 5)
    ).similarity.sum()
    assert total_similarity > 0.99 * baseline_similarity


def test_fleets_match_all_pairs_comparison(spark, data_dir):
    assert_rows(lockstep_subscriber_groups(spark, data_dir), _expected_fleets(data_dir))


def test_fleets_handle_identical_sets_transitive_matches_and_hot_keys(spark, tmp_path):
    event_offsets = {f"twin {n}": range(100, 110) for n in range(30)}
    event_offsets |= {f"chain {n}": range(200 + 3 * n, 210 + 3 * n) for n in range(25)}
    event_offsets |= {
        f"crowd {n}": [0, 1, 2, 3, 1000 + n // 2, 2000 + (n + 1) // 2]
        for n in range(30)
    }
    event_offsets |= {
        f"too far apart {n}": [*range(400, 405), *range(410 + 4 * n, 414 + 4 * n)]
        for n in range(2)
    }
    event_offsets["exactly 40% of the twins"] = range(100, 125)
    records = [
        record(number, "meter", None, START + timedelta(seconds=offset))
        for number, offsets in event_offsets.items()
        for offset in [*offsets, offsets[0]]
    ]
    data_dir = write_tables(tmp_path, usage_records=records)
    expected = _expected_fleets(data_dir)
    assert {size for _, _, size, _ in expected} == {25, 30, 31}
    with configured(spark, LARGE_DATA_CONF):
        assert_rows(lockstep_subscriber_groups(spark, data_dir), expected)


def test_segments_are_compact_clusters_around_centroids(spark, data_dir):
    usage = _build_usage_matrix(data_dir, "event_hour")
    shares = usage.div(usage.sum(axis=1), axis=0)
    result = as_pandas(segment_subscribers(spark, data_dir)).set_index("number")
    assert (
        sorted(result.index) == sorted(shares.index)
        and result.segment.between(0, 4).all()
    )

    result = result.loc[shares.index]
    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values[None], axis=2)
    assert np.allclose(
        result.distance,
        distances[np.arange(len(shares)), centroids.index.get_indexer(result.segment)],
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.85 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


def test_fewer_distinct_subscribers_than_segments(spark, tmp_path):
    records = [
        record(number, "web", 1.0, START + timedelta(hours=number == "c"))
        for number in "abc"
    ]
    a, b, c = sorted(
        segment_subscribers(
            spark, write_tables(tmp_path, usage_records=records)
        ).collect()
    )
    assert (
        a.segment == b.segment != c.segment
        and a.distance == b.distance == c.distance == 0
    )


def test_every_active_day_has_finite_anomaly_score(spark, awkward_dir):
    daily_totals_sql = (
        "SELECT number, event_date, count(*), sum(usage) FROM positive GROUP BY ALL"
    )
    scores_df = unusual_day_scores(spark, awkward_dir)
    expected = list(
        select_records(awkward_dir, daily_totals_sql).itertuples(index=False)
    )
    assert_rows(
        scores_df.select("number", "event_date", "records", "total_usage"), expected
    )
    assert np.isfinite(as_pandas(scores_df).score).all()


def test_injected_anomalies_score_highest_and_report_their_cause(spark, tmp_path):
    rng = random.Random(1)
    causes = ["volume", "hour", "signature"]
    records = []
    for number in [*causes, "steady"]:
        for day in range(25):
            anomaly_type = number if day == 12 else None
            for _ in range(12):
                signature = (
                    "games"
                    if anomaly_type == "signature"
                    else rng.choice(["web", "video"])
                )
                usage = rng.uniform(500, 1500) * (50 if anomaly_type == "volume" else 1)
                hour_offset = -7 if anomaly_type == "hour" else rng.randrange(3)
                records.append(
                    record(
                        number,
                        signature,
                        usage,
                        START + timedelta(days=day, hours=hour_offset),
                    )
                )
    scores = as_pandas(
        unusual_day_scores(spark, write_tables(tmp_path, usage_records=records))
    )
    top_anomalies = scores.nlargest(3, "score")
    assert set(top_anomalies.event_date) == {(START + timedelta(days=12)).date()}
    assert (
        sorted(top_anomalies.number) == sorted(causes)
        and (top_anomalies.number == top_anomalies.main_cause).all()
    )
