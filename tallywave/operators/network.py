"""Aggregate reports on network traffic by category, without subscriber identifiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import HOUR, MINUTE, TIME_ZONE
from tallywave.functions.clock import local_date, slot, window_start_time
from tallywave.operators.records import (
    add_event_date,
    add_hour,
    filter_positive_usage,
    usable,
)
from tallywave.plans.cooccurrence import cooccurrence
from tallywave.plans.joins import lookup_join
from tallywave.plans.ranking import top_rows
from tallywave.schema import ARRIVAL_MONTH, PROFILE_ENTRY
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize
from tallywave.sql_fragments import RECORDS, window_start_sql


def _count_and_sum() -> list:
    return [F.count("*").alias("records"), F.sum("usage").alias("total_usage")]


def _sum_partial_totals() -> list:
    return [F.sum(name).alias(name) for name in ("records", "total_usage")]


def rollup_by_category(
    records: DataFrame, rules: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Roll up monthly record counts, usage and exact distinct subscribers by signature, family and network.

    Each ``grain`` has one row per hour of the day, plus an all-hours subtotal with a null ``event_hour``.
    """
    partial_totals = (
        add_hour(usable(records), tz)
        .groupBy(*ARRIVAL_MONTH, *PROFILE_ENTRY)
        .agg(*_count_and_sum())
    )
    enriched_totals = lookup_join(
        partial_totals, rules.select("signature", "family_name"), ["signature"], "left"
    )
    grouping_sets = [
        [*ARRIVAL_MONTH, *grain_cols, *hour_cols]
        for grain_cols in (["family_name", "signature"], ["family_name"], [])
        for hour_cols in (["event_hour"], [])
    ]
    grain = (
        F.when(F.grouping("signature") == 0, "signature")
        .when(F.grouping("family_name") == 0, "family")
        .otherwise("network")
    )
    dimensions = ["family_name", "signature", "event_hour"]
    return (
        enriched_totals.fillna({"family_name": "unlisted"})
        .groupingSets(grouping_sets, *ARRIVAL_MONTH, *dimensions)
        .agg(
            grain.alias("grain"),
            *_sum_partial_totals(),
            F.count_distinct("number").alias("subscribers"),
        )
        .select(
            *ARRIVAL_MONTH,
            "grain",
            *dimensions,
            "records",
            "total_usage",
            "subscribers",
        )
    )


def busiest_windows(
    records: DataFrame, length: int = HOUR, slide: int = 5 * MINUTE, tz: str = TIME_ZONE
) -> DataFrame:
    """Return the highest-usage sliding window per category and local start date; ties go to the earliest.

    Windows are ranked using only pane totals. Distinct subscribers are then counted for the peak windows only.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    max_offset = length // slide - 1
    positive_records = filter_positive_usage(records).withColumn(
        "pane", slot("event_ts", slide)
    )
    # Sum panes in time order so that windows with the same panes get identical floating-point totals.
    ordered_sum_sql = " + ".join(
        f"sum(if(pane = first_pane + {offset}, usage, 0))"
        for offset in range(max_offset + 1)
    )
    window_totals = (
        positive_records.groupBy("signature", "pane")
        .agg(F.sum("usage").alias("usage"))
        .withColumn(
            "first_pane", F.explode(F.sequence(F.col("pane") - max_offset, "pane"))
        )
        .groupBy("signature", "first_pane")
        .agg(F.expr(ordered_sum_sql).alias("total_usage"))
        .withColumn("window_start", window_start_time(F.col("first_pane"), slide))
        .withColumn("busy_date", local_date("window_start", tz))
    )
    peak_windows = top_rows(
        window_totals,
        ["signature", "busy_date"],
        [F.desc("total_usage"), "first_pane"],
        1,
        "rank",
    )
    peak_cols = ["signature", "busy_date", "window_start", "total_usage"]
    panes = F.explode(F.sequence("first_pane", F.col("first_pane") + max_offset)).alias(
        "pane"
    )
    return (
        lookup_join(
            positive_records,
            materialize(peak_windows.select(*peak_cols, panes)),
            ["signature", "pane"],
        )
        .groupBy(peak_cols)
        .agg(F.count_distinct("number").alias("subscribers"))
    )


def suppress_small_groups(
    records: DataFrame, min_subscribers: int = 5, tz: str = TIME_ZONE
) -> DataFrame:
    """Aggregate usage per day and category so that every row covers at least ``min_subscribers`` subscribers.

    Categories below the minimum are merged into one ``pooled`` row per day, which is suppressed if still too small.
    """
    group_cols = ["event_date", "signature"]
    subscriber_totals = (
        add_event_date(usable(records), tz)
        .groupBy(*group_cols, "number")
        .agg(*_count_and_sum())
    )
    group_totals = subscriber_totals.groupBy(group_cols).agg(
        F.count("*").alias("subscribers"), *_sum_partial_totals()
    )
    # The first min_subscribers rows are enough to detect a small group, so large groups are never gathered in full.
    pooled_totals = (
        top_rows(
            subscriber_totals, group_cols, ["number"], min_subscribers, "member_no"
        )
        .withColumn("members", F.count("*").over(Window.partitionBy(group_cols)))
        .where(F.col("members") < min_subscribers)
        .groupBy("event_date")
        .agg(F.count_distinct("number").alias("subscribers"), *_sum_partial_totals())
    )
    return (
        group_totals.withColumn("pooled", F.lit(False))
        .unionByName(
            pooled_totals.withColumn("pooled", F.lit(True)), allowMissingColumns=True
        )
        .where(F.col("subscribers") >= min_subscribers)
        .select(
            "event_date", "pooled", "signature", "subscribers", "records", "total_usage"
        )
    )


def same_day_affinity(
    records: DataFrame, min_days: int = 5, tz: str = TIME_ZONE
) -> DataFrame:
    """Return category pairs that co-occur on at least ``min_days`` subscriber-days, with their ``lift``.

    A lift above 1 means that subscribers use both on the same day more often than expected by chance.
    """
    basket_cols = ["number", "event_date"]
    positive_records = add_event_date(
        filter_positive_usage(records).where("signature IS NOT NULL"), tz
    )
    basket_items = materialize(
        positive_records.select(*basket_cols, "signature").distinct()
    )
    basket_count = basket_items.select(basket_cols).distinct().count()
    pairs = cooccurrence(basket_items, basket_cols, "signature", min_days)
    return pairs.toDF(
        "signature_a", "signature_b", "days_both", "days_a", "days_b"
    ).withColumn("lift", F.expr("days_both / days_a / days_b") * basket_count)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of monthly usage and subscribers by category, family and hour, with subtotals."""
    rules = load_table(spark, data_dir, "signature_rules")
    return rollup_by_category(load_table(spark, data_dir, "usage_records"), rules)


def daily_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute window per category and day, for capacity planning."""
    return busiest_windows(load_table(spark, data_dir, "usage_records"))


def shareable_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage per category for external sharing; every row covers at least five subscribers."""
    return suppress_small_groups(load_table(spark, data_dir, "usage_records"))


def signature_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day co-occurrence lift of category pairs, to identify candidates for bundles."""
    return same_day_affinity(load_table(spark, data_dir, "usage_records"))


USAGE_ROLLUP_SQL = f"""
WITH {RECORDS},
named AS (
    SELECT usable.*, coalesce(family_name, 'unlisted') AS family_name
    FROM usable LEFT JOIN signature_rules USING (signature))
SELECT arrival_year, arrival_month,
       CASE grouping(family_name, signature) WHEN 0 THEN 'signature' WHEN 1 THEN 'family'
            ELSE 'network' END AS grain,
       family_name, signature, event_hour, count(*) AS records, sum(usage) AS total_usage,
       count(DISTINCT number) AS subscribers
FROM named GROUP BY arrival_year, arrival_month, ROLLUP (family_name, signature), ROLLUP (event_hour)
"""

DAILY_BUSY_HOUR_SQL = f"""
WITH {RECORDS},
covered AS (
    SELECT *, {window_start_sql(300)} - to_minutes(5 * unnest(range(12))) AS window_start FROM positive),
windows AS (
    SELECT signature, timezone('Europe/Rome', window_start)::DATE AS busy_date, window_start,
           sum(usage) AS total_usage, count(DISTINCT number) AS subscribers
    FROM covered GROUP BY ALL)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY signature, busy_date ORDER BY total_usage DESC, window_start) = 1
"""

SHAREABLE_USAGE_REPORT_SQL = f"""
WITH {RECORDS},
sized AS (SELECT *, count(DISTINCT number) OVER (PARTITION BY event_date, signature) < 5 AS pooled FROM usable),
report AS (
    SELECT event_date, pooled, if(pooled, NULL, sized.signature) AS signature,
           count(DISTINCT number) AS subscribers, count(*) AS records, sum(usage) AS total_usage
    FROM sized GROUP BY ALL)
SELECT * FROM report WHERE subscribers >= 5
"""

SIGNATURE_AFFINITY_SQL = f"""
WITH {RECORDS},
days AS (
    SELECT *, count(*) OVER (PARTITION BY signature) AS signature_days
    FROM (SELECT DISTINCT number, event_date, signature FROM positive WHERE signature IS NOT NULL)),
pairs AS (
    SELECT a.signature AS signature_a, b.signature AS signature_b, count(*) AS days_both,
           a.signature_days AS days_a, b.signature_days AS days_b
    FROM days a JOIN days b USING (number, event_date) WHERE a.signature < b.signature GROUP BY ALL)
SELECT *, days_both * (SELECT count(DISTINCT (number, event_date)) FROM days) / (days_a * days_b) AS lift
FROM pairs WHERE days_both >= 5
"""
