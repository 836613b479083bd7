"""Test that forecasts and scores beat naive baselines on holdout data, without data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallywave.models.load_forecast import forecast_signature_load
from tallywave.models.offer_response import campaign_response_scores
from tallywave.models.outlook import forecast_subscriber_usage, inactivity_risk_scores
from tallywave.models.recommendations import recommend_signatures
from tests.awkward_tables import write_tables
from tests.support import as_pandas, to_sorted_rows, run_sql, select_records


def _mean_squared_log_error(predicted, actual) -> float:
    return float(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2))


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _join_one_to_one(result: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Join on all shared columns and assert that every row has exactly one match."""
    joined = result.merge(expected, validate="1:1")
    assert len(joined) == len(result) == len(expected) > 0
    return joined


def _join_forecasts_with_actuals(spark, data_dir: str) -> pd.DataFrame:
    weekly_usage = select_records(
        data_dir,
        """SELECT number,
                  sum(if(event_date BETWEEN '2025-11-17' AND '2025-11-23', usage, 0)) AS last_week_usage,
                  sum(if(event_date BETWEEN '2025-11-24' AND '2025-11-30', usage, 0)) AS actual
           FROM positive GROUP BY number HAVING min(event_date) < '2025-11-24'""",
    )
    return _join_one_to_one(
        as_pandas(forecast_subscriber_usage(spark, data_dir)), weekly_usage
    )


def _join_inactivity_scores_with_outcomes(spark, data_dir: str) -> pd.DataFrame:
    outcomes = select_records(
        data_dir,
        """SELECT number,
                  count(DISTINCT event_date) FILTER (event_date BETWEEN '2025-11-03' AND '2025-11-16') AS active_days,
                  NOT bool_or(event_date BETWEEN '2025-11-17' AND '2025-11-30') AS went_idle
           FROM positive GROUP BY number HAVING active_days > 0""",
    )
    return _join_one_to_one(
        as_pandas(inactivity_risk_scores(spark, data_dir)), outcomes
    )


def _join_campaign_scores_with_offers(spark, data_dir: str) -> pd.DataFrame:
    holdout_sql = "SELECT offer_id, accepted FROM campaign_offers WHERE offered_at >= '2025-11-17 00:00:00+01'"
    return _join_one_to_one(
        as_pandas(campaign_response_scores(spark, data_dir)),
        select_records(data_dir, holdout_sql),
    )


def _get_categories_by_subscriber(
    data_dir: str, date_filter: str
) -> dict[str, set[str]]:
    sql = f"SELECT number, list(signature) FROM positive WHERE signature NOTNULL AND {date_filter} GROUP BY number"
    return {
        number: set(signatures)
        for number, signatures in select_records(data_dir, sql).values
    }


def _assert_beats_signature_means(spark, data_dir: str) -> None:
    loads = select_records(
        data_dir,
        """SELECT signature, event_date AS forecast_date, event_hour, sum(usage) AS load,
                  event_date BETWEEN '2025-10-01' AND '2025-11-23' AS is_training
           FROM positive WHERE signature NOTNULL GROUP BY ALL""",
    )
    training = loads[loads.is_training]
    training_hours = 54 * 24
    means = np.expm1(
        np.log1p(training.load).groupby(training.signature).sum() / training_hours
    )
    holdout = (
        as_pandas(forecast_signature_load(spark, data_dir))
        .merge(loads, how="left")
        .fillna({"load": 0})
    )
    assert _mean_squared_log_error(
        holdout.forecast_usage, holdout.load
    ) <= 0.95 * _mean_squared_log_error(holdout.signature.map(means), holdout.load)


def test_load_forecast_beats_category_mean_baseline(
    spark, sample_dir, large_sample_dir
):
    _assert_beats_signature_means(spark, sample_dir)
    _assert_beats_signature_means(spark, large_sample_dir)


def test_load_forecast_covers_every_hour_of_every_known_category(spark, awkward_dir):
    known_categories = set().union(
        *_get_categories_by_subscriber(
            awkward_dir, "event_date BETWEEN '2025-10-01' AND '2025-11-23'"
        ).values()
    )
    forecasts = forecast_signature_load(spark, awkward_dir).collect()
    assert Counter(row.signature for row in forecasts) == dict.fromkeys(
        known_categories, 7 * 24
    )
    assert len({row[:3] for row in forecasts}) == len(forecasts)
    assert all(0 <= row.forecast_usage < np.inf for row in forecasts)


def test_weekly_forecast_beats_constant_and_last_week_baselines(
    spark, large_sample_dir
):
    forecasts = _join_forecasts_with_actuals(spark, large_sample_dir)
    error = _mean_squared_log_error(forecasts.forecast_usage, forecasts.actual)
    assert error <= 0.7 * np.log1p(forecasts.actual).var(ddof=0)
    assert error < _mean_squared_log_error(forecasts.last_week_usage, forecasts.actual)


def test_inactivity_scores_rank_churned_subscribers_higher(spark, large_sample_dir):
    scored = _join_inactivity_scores_with_outcomes(spark, large_sample_dir)
    assert _roc_auc(scored.score, scored.went_idle) >= 0.8


def test_offer_scores_rank_accepted_offers_higher_and_match_acceptance_rate(
    spark, large_sample_dir
):
    labeled_offers = _join_campaign_scores_with_offers(spark, large_sample_dir).dropna()
    accepted = labeled_offers.accepted.astype(bool)
    assert _roc_auc(labeled_offers.score, accepted) >= 0.7
    assert abs(labeled_offers.score.mean() - accepted.mean()) <= 0.08


def test_edge_case_rows_get_valid_predictions(spark, awkward_dir):
    assert (
        _join_forecasts_with_actuals(spark, awkward_dir)
        .forecast_usage.between(0, np.inf, inclusive="left")
        .all()
    )
    assert (
        _join_inactivity_scores_with_outcomes(spark, awkward_dir)
        .score.between(0, 1)
        .all()
    )
    assert (
        _join_campaign_scores_with_offers(spark, awkward_dir).score.between(0, 1).all()
    )


def test_recommendations_are_unused_categories_ranked_by_score(spark, awkward_dir):
    categories_by_subscriber = _get_categories_by_subscriber(
        awkward_dir, "event_date < '2025-11-01'"
    )
    known_categories = set().union(*categories_by_subscriber.values())
    recommendations = sorted(
        recommend_signatures(spark, awkward_dir).collect(),
        key=lambda row: row.pick_rank,
    )
    assert recommendations and {row.number for row in recommendations} <= set(
        categories_by_subscriber
    )
    for number, used_categories in categories_by_subscriber.items():
        subscriber_rows = [row for row in recommendations if row.number == number]
        assert [row.pick_rank for row in subscriber_rows] == [1, 2, 3][
            : len(known_categories - used_categories)
        ]
        assert len(
            {row.signature for row in subscriber_rows}
            & (known_categories - used_categories)
        ) == len(subscriber_rows)
        assert [row.score for row in subscriber_rows] == sorted(
            (row.score for row in subscriber_rows), reverse=True
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recommendations_beat_popularity_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training, holdout = (
        _get_categories_by_subscriber(data_dir, f"event_date {op} '2025-11-01'")
        for op in ("<", ">=")
    )
    subscriber_counts = Counter(
        signature
        for used_categories in training.values()
        for signature in used_categories
    )
    popular_categories = sorted(
        subscriber_counts,
        key=lambda signature: (-subscriber_counts[signature], signature),
    )
    baseline_hits = sum(
        signature in holdout.get(number, ())
        for number, used_categories in training.items()
        for signature in [
            signature
            for signature in popular_categories
            if signature not in used_categories
        ][:3]
    )
    hits = sum(
        row.signature in holdout.get(row.number, ())
        for row in recommend_signatures(spark, data_dir).collect()
    )
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    "query, cutoff",
    [
        (forecast_signature_load, "2025-11-24"),
        (forecast_subscriber_usage, "2025-11-24"),
        (inactivity_risk_scores, "2025-11-17"),
        (recommend_signatures, "2025-11-01"),
    ],
)
def test_records_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, cutoff
):
    training_records = run_sql(
        awkward_dir,
        f"SELECT * FROM usage_records WHERE event_ts < '{cutoff} 00:00:00+01'",
    )
    expected = to_sorted_rows(
        query(
            spark,
            write_tables(tmp_path, usage_records=to_sorted_rows(training_records)),
        )
    )
    assert to_sorted_rows(query(spark, awkward_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_holdout_labels_do_not_leak_into_offer_scores(spark, awkward_dir, tmp_path):
    flipped_sql = "SELECT * REPLACE (accepted = (offered_at < '2025-11-17 00:00:00+01') AS accepted) FROM campaign_offers"
    flipped_dir = write_tables(
        tmp_path,
        usage_records=to_sorted_rows(
            run_sql(awkward_dir, "SELECT * FROM usage_records")
        ),
        campaign_offers=to_sorted_rows(run_sql(awkward_dir, flipped_sql)),
    )
    flipped_label_scores = to_sorted_rows(campaign_response_scores(spark, flipped_dir))
    assert to_sorted_rows(campaign_response_scores(spark, awkward_dir)) == [
        pytest.approx(row) for row in flipped_label_scores
    ]
