"""Test that estimates from sketches and summaries stay within their error bounds of the exact values."""

import math
from datetime import timedelta

import pandas as pd

from tallywave.jobs.active_subscribers import approx_active_subscribers
from tallywave.operators.backtests import approx_alert_thresholds
from tallywave.operators.feed_health import approx_delay_quantiles
from tallywave.schema import ARRIVAL_DAY
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.streaming.heavy_hitters import (
    approx_heavy_subscribers,
    heavy_subscriber_job,
    summary_table,
)
from tallywave.streaming.job import play
from tests.support import as_pandas, select_records


def _group_by_signature(pdf: pd.DataFrame) -> dict[str | None, pd.DataFrame]:
    signatures = list(pdf.signature)
    return {
        group_key: pdf[[signature == group_key for signature in signatures]]
        for group_key in set(signatures)
    }


def _get_exact_daily_counts(data_dir: str) -> pd.DataFrame:
    return select_records(
        data_dir,
        """SELECT arrival_year, arrival_month, arrival_day, number, count(*) AS exact,
                  (sum(count(*)) OVER (PARTITION BY arrival_year, arrival_month, arrival_day))::BIGINT AS day_total
           FROM records WHERE number IS NOT NULL GROUP BY arrival_year, arrival_month, arrival_day, number""",
    )


def test_active_subscriber_estimates_are_close_to_exact_distinct_counts(
    spark, data_dir
):
    activity = select_records(
        data_dir,
        "SELECT DISTINCT signature, arrival_date, number FROM records WHERE number NOTNULL",
    )
    exact_counts = {
        (signature, day, window_days): len(
            set(
                group.number[
                    group.arrival_date.between(day - timedelta(window_days - 1), day)
                ]
            )
        )
        for signature, group in _group_by_signature(activity).items()
        for day in set(group.arrival_date)
        for window_days in (1, 7, 30)
    }
    estimates = approx_active_subscribers(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for *key, estimate in estimates:
        exact_count = exact_counts.pop(tuple(key))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_day = (
        select_records(data_dir, "SELECT * FROM records WHERE event_ts NOTNULL")
        .groupby(ARRIVAL_DAY)
        .delay
    )
    quantiles = approx_delay_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * delays_by_day.ngroups
    for *day, percentile, record_count, estimate in quantiles:
        delays = delays_by_day.get_group(tuple(day))
        assert record_count == len(delays) and estimate in delays.values
        assert (delays <= estimate).sum() >= math.floor(
            (percentile / 100 - 0.005) * record_count
        )
        assert (delays < estimate).sum() <= math.ceil(
            (percentile / 100 + 0.005) * record_count
        )


def test_proposed_thresholds_alert_on_one_percent_of_windows(spark, data_dir):
    totals_sql = "SELECT signature, sum(usage) AS total FROM kept GROUP BY number, signature, floor(epoch(event_ts) / 900)"
    windows_by_signature = _group_by_signature(select_records(data_dir, totals_sql))
    proposals = approx_alert_thresholds(spark, data_dir).collect()
    assert len(proposals) == len(windows_by_signature)
    for signature, window_count, threshold, alert_count in proposals:
        totals = windows_by_signature[signature].total
        assert window_count == len(totals) and threshold in totals.values
        assert (totals <= threshold).sum() >= math.floor(0.988 * window_count)
        assert (totals < threshold).sum() <= math.ceil(0.992 * window_count)
        assert alert_count == (totals > threshold).sum()


def test_reports_all_heavy_hitters_and_no_low_volume_subscribers(spark, data_dir):
    estimates = as_pandas(approx_heavy_subscribers(spark, data_dir))
    counts = _get_exact_daily_counts(data_dir).merge(
        estimates, how="outer", validate="1:1"
    )
    reported = counts[counts.estimated_records.notna()]
    unreported = counts[counts.estimated_records.isna()]
    assert len(reported) and (reported.day_records == reported.day_total).all()
    assert (reported.exact >= 0.01 * reported.day_total).all()
    assert (
        (reported.estimated_records - reported.exact).abs() <= 0.01 * reported.day_total
    ).all()
    assert (unreported.exact < 0.02 * unreported.day_total).all()


def test_summary_with_few_counters_keeps_size_and_error_bounds_across_restarts(
    spark, awkward_dir
):
    num_counters = 3
    workspace = Workspace(spark, "test")
    replay = Replay(
        workspace,
        (load_table(spark, awkward_dir, "usage_records"), "event_ts"),
        at_least=3,
    )
    table = summary_table(spark, workspace.path("summaries"))
    play(
        replay,
        heavy_subscriber_job(
            replay.stream, table, workspace.path("checkpoint"), num_counters
        ),
    )

    summaries = as_pandas(table.read().where("number IS NOT NULL"))
    assert summaries.groupby(ARRIVAL_DAY).size().max() == num_counters
    counts = (
        _get_exact_daily_counts(awkward_dir)
        .merge(summaries, how="left")
        .fillna({"records": 0})
    )
    assert (
        (counts.exact - counts.records)
        .between(0, counts.day_total / (num_counters + 1))
        .all()
    )
