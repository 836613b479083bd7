"""Test reports on small synthetic datasets against manually calculated results."""

import math
from datetime import date, datetime, timedelta

from tallywave.defaults import DAY, HOUR
from tallywave.functions.wire import HEADER
from tallywave.operators import heavy_usage, lake_audit, network, privacy, subscribers
from tallywave.operators.plan_advice import Price, cheapest_plans
from tallywave.operators.uplift import uplift_by_category
from tallywave.schema import ARRIVAL_MONTH, RECORD_SCHEMA
from tallywave.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import record
from tests.support import assert_rows, md5, rome

FIRST_DAY = date(2025, 11, 10)


def at(offset_seconds: float) -> datetime:
    return rome("2025-11-10T10:00") + timedelta(seconds=offset_seconds)


def records(spark, *rows: tuple):
    """Build a DataFrame of on-time records from (number, signature, usage, offset in seconds) tuples."""
    data = [
        record(number, signature, usage and float(usage), at(offset))
        for number, signature, usage, offset in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1)


def table(spark, name: str, *rows: tuple):
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]).coalesce(1)


def test_constant_usage_has_no_uplift_at_data_boundaries(spark):
    hourly_df = records(
        spark,
        *((number, "web", 10, hour * HOUR) for number in "ab" for hour in range(240)),
    )
    accepted_offers = [
        (0, "a", "web", at(days * DAY), True)
        for days in (0.5, 1.01, 5, 7.7, 8.9, 9.5, 30)
    ]
    offers_df = table(
        spark, "campaign_offers", *accepted_offers, (0, "b", "web", at(5 * DAY), False)
    )
    assert_rows(
        uplift_by_category(offers_df, hourly_df), [("web", 4, 0.0, 1, 0.0, 3, 3, 0.0)]
    )


def test_uplift_is_difference_in_differences_between_accepted_and_declined_offers(
    spark,
):
    rows = [
        ("a", "web", 1, 4 * DAY),
        ("a", "web", 7, 5 * DAY),
        ("b", "web", 1, 6 * DAY),
        ("b", "web", 9, 8 * DAY),
    ]
    usage_df = records(spark, *rows, ("c", "web", 1, 0), ("c", "web", 1, 9 * DAY))
    offers_df = table(
        spark,
        "campaign_offers",
        (1, "a", "web", at(5 * DAY), True),
        (2, "b", "web", at(5 * DAY), False),
    )
    assert_rows(
        uplift_by_category(offers_df, usage_df),
        [("web", 1, math.log(4), 1, math.log(2), 0, 0, math.log(2))],
    )


def test_usage_after_withdrawal_counts_records_with_null_usage(spark):
    snapshot_df = spark.sql(
        "VALUES ('a', true), ('b', false) AS answers(number, granted)"
    )
    change_rows = [
        ("a", False, 1, at(10)),
        ("a", True, 2, at(30)),
        ("b", False, 3, at(10)),
    ]
    changes_df = spark.createDataFrame(
        change_rows, ["number", "granted", "update_id", "changed_at"]
    )
    usage_df = records(
        spark,
        *(
            (n, "web", u, s)
            for n in "ab"
            for u, s in [(1, 9), (2, 10), (None, 20), (4, 30)]
        ),
    )
    assert_rows(
        privacy.usage_after_withdrawal(usage_df, snapshot_df, changes_df),
        [("a", 2, 2.0, at(10), at(20))],
    )


def test_short_masks_collide(spark):
    usage_df = records(
        spark,
        *((number, "web", 1, 0) for number in ("aax", "aax", "abx", "acy", "adx")),
    )
    snapshot_df = spark.sql(
        "VALUES ('aax', true), ('abx', true), ('acy', true), ('adx', false) AS t(number, granted)"
    )
    assert_rows(
        privacy.mask_collision_stats(usage_df, snapshot_df, [1, 2]),
        [(1, 3, 2, 1, 2), (2, 3, 3, 3, 1)],
    )


def test_trailing_window_excludes_lower_bound(spark):
    usage_df = records(
        spark,
        *(
            ("a", "web", u, offset)
            for u, offset in [(6, 0), (5, 60), (6, 119), (1, 119.5)]
        ),
    )
    expected = [
        ("a", "web", at(119), 11.0, 2, True),
        ("a", "web", at(119.5), 12.0, 3, False),
    ]
    assert_rows(
        heavy_usage.trailing_alerts(usage_df, length=60, threshold=10), expected
    )


def test_episode_spans_alert_windows_and_reports_earliest_peak(spark):
    usage_df = records(
        spark,
        ("a", "web", 6, 0),
        ("a", "web", 6, 30),
        ("a", "web", 7, 60),
        ("a", "web", 11, 600),
    )
    assert_rows(
        heavy_usage.heavy_usage_episodes(
            usage_df, length=60, slide=30, threshold=10
        ).drop("number", "signature"),
        [(at(0), at(90), 2, 13.0, at(30)), (at(570), at(660), 2, 11.0, at(570))],
    )


def test_rollup_counts_distinct_subscribers_per_subtotal(spark):
    usage_df = records(
        spark,
        ("a", "film", 1, 0),
        ("a", "clip", 2, HOUR),
        ("b", "clip", 4, 0),
        ("b", "odd", 8, 0),
    )
    rules_df = table(
        spark, "signature_rules", ("film", "video", None), ("clip", "video", None)
    )
    assert_rows(
        network.rollup_by_category(usage_df, rules_df)
        .where("event_hour IS NULL")
        .drop(*ARRIVAL_MONTH, "event_hour"),
        [
            ("signature", "video", "film", 1, 1.0, 1),
            ("signature", "video", "clip", 2, 6.0, 2),
            ("signature", "unlisted", "odd", 1, 8.0, 1),
            ("family", "video", None, 3, 7.0, 2),
            ("family", "unlisted", None, 1, 8.0, 1),
            ("network", None, None, 4, 15.0, 2),
        ],
    )


def test_busiest_window_is_earliest_with_max_usage(spark):
    usage_df = records(
        spark, ("a", "web", 5, 0), ("b", "web", 5, 1800), ("c", "web", 9, 3 * HOUR)
    )
    assert_rows(
        network.busiest_windows(usage_df), [("web", FIRST_DAY, at(-1500), 10.0, 2)]
    )


def test_small_categories_are_pooled_and_small_pools_are_suppressed(spark):
    first_day_rows = [
        ("a", "web", 1, 0),
        ("b", "web", 2, 0),
        ("a", "x", 4, 0),
        ("b", "y", 8, 0),
    ]
    usage_df = records(spark, *first_day_rows, ("a", "x", 9, DAY))
    expected = [
        (FIRST_DAY, False, "web", 2, 2, 3.0),
        (FIRST_DAY, True, None, 2, 2, 12.0),
    ]
    assert_rows(network.suppress_small_groups(usage_df, min_subscribers=2), expected)


def test_lift_is_ratio_of_observed_to_expected_same_day_cooccurrence(spark):
    signatures = {"a": "xy", "b": "xy", "c": "x", "d": "z"}
    usage_df = records(
        spark,
        *(
            (number, signature, 1, 0)
            for number, used in signatures.items()
            for signature in used
        ),
    )
    assert_rows(
        network.same_day_affinity(usage_df, min_days=2), [("x", "y", 2, 3, 2, 4 / 3)]
    )


def test_monthly_summaries_top_subscribers_and_concentration_bands(spark):
    usage_df = records(
        spark, ("a", "web", 3, 0), ("a", "film", 3, DAY + HOUR), ("b", "web", 1, 0)
    )
    allowances_df = table(spark, "allowances", ("a", "small", 4))
    assert_rows(
        subscribers.monthly_summaries(usage_df, allowances_df).drop(
            "event_year", "event_month"
        ),
        [
            ("a", 6.0, 2, "film", 10, "small", 4, 2.0),
            ("b", 1.0, 1, "web", 10, None, None, 0.0),
        ],
    )
    top_subscribers_df = subscribers.top_subscribers(usage_df, count=1).drop(
        *ARRIVAL_MONTH
    )
    assert_rows(
        top_subscribers_df, [("web", 1, "a", 3.0, 0.75), ("film", 1, "a", 3.0, 1.0)]
    )
    bands_df = subscribers.concentration_bands(usage_df, bands=2).drop(*ARRIVAL_MONTH)
    assert_rows(bands_df, [(1, 1, 6.0, 6.0, 6 / 7), (2, 1, 1.0, 1.0, 1.0)])


def test_cheapest_plans_prices_per_month_and_breaks_ties_by_name(spark):
    prices = {"small": Price(10, 5, 2), "flat": Price(20)}
    usage_df = records(
        spark,
        ("a", "web", 1, 0),
        ("a", "web", 9, 30 * DAY),
        ("b", "web", 10, 0),
        ("c", "web", 99, 0),
    )
    allowances_df = table(spark, "allowances", ("a", "flat", None), ("b", "retired", 1))
    assert_rows(
        cheapest_plans(usage_df, allowances_df, prices),
        [
            ("a", "flat", "small", 28.0, 12.0),
            ("b", "retired", "flat", 20.0, None),
            ("c", None, "flat", 20.0, None),
        ],
    )


def test_audits_file_lines_and_infers_field_types(spark):
    lines = [
        HEADER,
        f"{md5('1')},web,1.5,10/11/2025-10:00:00",
        "007,,2,09/11/2025-23:59:59",
        "",
        HEADER,
        "torn,li",
    ]
    path = "year=2025/month=11/day=10/a.csv"
    lines_df = table(
        spark,
        "lake_lines",
        *((path, line_number, line) for line_number, line in enumerate(lines, 1)),
    )
    assert_rows(
        lake_audit.audit_files(lines_df).drop("file_path"),
        [(6, True, 2, 1, 2, 1, 1, 1)],
    )
    assert_rows(
        lake_audit.infer_field_types(lines_df).drop("file_path"),
        [
            ("number", 0, 1, 0, 1, "string"),
            ("signature", 1, 0, 0, 1, "string"),
            ("usage", 0, 1, 1, 0, "double"),
            ("timestamp", 0, 0, 0, 2, "string"),
        ],
    )
