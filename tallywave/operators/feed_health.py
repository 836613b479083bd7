"""Usage feed health checks: daily data quality, duplicates, outages, late arrivals and clock skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import DAY, HOUR, LATE_AFTER, MICROS_PER_SECOND, MINUTE
from tallywave.functions.clock import delay_seconds, slot, window_start
from tallywave.functions.pseudonyms import is_hashed
from tallywave.functions.usage import finite_usage
from tallywave.operators.records import usable
from tallywave.plans.joins import aggregate_small_groups, lookup_join
from tallywave.plans.running import max_before, running_sum, with_running_aggregates
from tallywave.schema import ARRIVAL_DAY, RECORD_FIELDS
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize
from tallywave.sql_fragments import RECORDS, window_start_sql


def quality_by_day(
    records: DataFrame, rules: DataFrame, max_unusable_percent: float = 5
) -> DataFrame:
    """Count data quality violations per arrival day.

    A day has ``passed`` if at most ``max_unusable_percent`` percent of its rows are unusable.
    """
    bad_number = ~is_hashed(F.col("number")).eqNullSafe(True)
    bad_usage = finite_usage().isNull()
    missing_time = F.isnull("event_ts")
    checks = {
        "bad_number": bad_number,
        "unlisted_signature": F.isnull("is_listed"),
        "bad_usage": bad_usage,
        "negative_usage": finite_usage() < 0,
        "missing_time": missing_time,
        "future_time": F.expr("event_ts > arrival_ts"),
        "unusable": bad_number | bad_usage | missing_time,
    }
    known_signatures = rules.where("signature IS NOT NULL").selectExpr(
        "signature", "true AS is_listed"
    )
    return (
        lookup_join(records, known_signatures, ["signature"], "left")
        .groupBy(ARRIVAL_DAY)
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(check).alias(name) for name, check in checks.items()],
        )
        .withColumn(
            "passed", F.col("unusable") * 100 <= F.col("records") * max_unusable_percent
        )
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return duplicate records and the usage that is overcounted if the duplicates are resends."""
    record_counts = aggregate_small_groups(
        usable(records).select(*RECORD_FIELDS, "arrival_ts"),
        RECORD_FIELDS,
        F.count("*").alias("copies"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    return record_counts.where("copies > 1").withColumn(
        "excess_usage", F.expr("usage * (copies - 1)")
    )


def find_arrival_gaps(records: DataFrame, min_gap: int) -> DataFrame:
    """Return gaps of more than ``min_gap`` seconds between consecutive arrivals."""
    # Such a gap cannot fit in a min_gap-second bucket, so only each bucket's first and last arrival are needed.
    buckets = records.groupBy(slot("arrival_ts", min_gap)).agg(
        F.min("arrival_ts").alias("gap_end"), F.max("arrival_ts").alias("last_arrival")
    )
    return (
        with_running_aggregates(
            buckets,
            [],
            ["gap_end"],
            slot("gap_end", DAY),
            gap_start=max_before("last_arrival"),
        )
        .where(
            F.unix_micros("gap_end") - F.unix_micros("gap_start")
            > min_gap * MICROS_PER_SECOND
        )
        .select("gap_start", "gap_end")
    )


def detect_outages(records: DataFrame, min_gap: int = 20 * MINUTE) -> DataFrame:
    """Return each feed-wide gap with its backlog: events that occurred during the gap and arrived after it."""
    gaps = materialize(find_arrival_gaps(records, min_gap))
    gap_days = gaps.withColumn(
        "day", F.explode(F.sequence(slot("gap_start", DAY), slot("gap_end", DAY)))
    )
    delayed = records.where("event_ts < arrival_ts").withColumn(
        "day", slot("event_ts", DAY)
    )
    backlog = (
        lookup_join(delayed, gap_days, ["day"])
        .where("gap_start < event_ts AND event_ts < gap_end AND gap_end <= arrival_ts")
        .select("gap_start", "gap_end", "number", "arrival_ts")
    )
    return (
        backlog.unionByName(gaps, allowMissingColumns=True)
        .groupBy("gap_start", "gap_end")
        .agg(
            F.count("arrival_ts").alias("held_records"),
            F.count_distinct("number").alias("held_subscribers"),
            F.max("arrival_ts").alias("cleared_at"),
        )
    )


def lateness_by_hour(records: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Count late and future-dated records per arrival hour, with the exact median, p95 and maximum delay.

    Percentiles are computed from a histogram with one-second bins to avoid sorting each hour's records.
    """
    delay = F.col("delay")
    delay_counts = materialize(
        records.where("event_ts IS NOT NULL")
        .withColumn("delay", delay_seconds())
        .groupBy(
            window_start("arrival_ts", HOUR).alias("hour_start"),
            "delay",
            F.when(delay > late_after, F.col("number")).alias("late_number"),
        )
        .agg(F.count("*").alias("copies"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("records") * percent, delay)
        )

    hourly_counts = delay_counts.groupBy("hour_start").agg(
        F.sum("copies").alias("records"),
        count_where(delay > late_after).alias("late_records"),
        F.count_distinct("late_number").alias("late_subscribers"),
        count_where(delay < 0).alias("future_records"),
    )
    histogram = delay_counts.groupBy("hour_start", "delay").agg(
        F.sum("copies").alias("copies")
    )
    return (
        with_running_aggregates(
            histogram,
            ["hour_start"],
            ["delay"],
            F.floor(delay / DAY),
            reached=running_sum("copies"),
        )
        .join(hourly_counts, "hour_start")
        .groupBy(hourly_counts.columns)
        .agg(
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def delay_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate delay percentiles per arrival day with a mergeable sketch (relative rank error ``1 / accuracy``)."""
    quantiles = F.percentile_approx(
        delay_seconds(), [percentile / 100 for percentile in percentiles], accuracy
    )
    delay_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        records.where("event_ts IS NOT NULL")
        .groupBy(ARRIVAL_DAY)
        .agg(F.count("*").alias("records"), quantiles.alias("quantiles"))
        .select(
            "*", F.explode(delay_by_percentile).alias("percent_point", "delay_seconds")
        )
        .select(*ARRIVAL_DAY, "percent_point", "records", "delay_seconds")
    )


def detect_clock_faults(
    records: DataFrame, max_lead: int = LATE_AFTER, max_delay: int = 7 * DAY
) -> DataFrame:
    """Return subscribers with event times over ``max_lead`` seconds after arrival or ``max_delay`` before it.

    A single future-dated record advances the monitor's watermark and closes windows early for all subscribers.
    """
    delay = delay_seconds()
    is_ahead = delay < -max_lead
    is_reset = delay > max_delay
    fault_at = F.when(is_ahead | is_reset, F.col("arrival_ts"))
    return (
        records.dropna(subset=["number", "event_ts"])
        .groupBy("number")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_ahead).alias("ahead_records"),
            F.count_if(is_reset).alias("reset_records"),
            F.max(F.when(is_ahead, -delay)).alias("max_lead_seconds"),
            F.min(fault_at).alias("first_fault_at"),
            F.max(fault_at).alias("last_fault_at"),
        )
        .where("ahead_records + reset_records > 0")
    )


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each arrival day's data quality violations and whether it is suitable for building profiles."""
    rules = load_table(spark, data_dir, "signature_rules")
    return quality_by_day(load_table(spark, data_dir, "usage_records"), rules)


def repeated_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate records. The data lake is not deduplicated, since identical records can be distinct events."""
    return find_duplicate_records(load_table(spark, data_dir, "usage_records"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of over 20 minutes with no arrivals, and the backlog that each one caused."""
    return detect_outages(load_table(spark, data_dir, "usage_records"))


def hourly_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late record counts and delay statistics per arrival hour."""
    return lateness_by_hour(load_table(spark, data_dir, "usage_records"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost estimate of each day's delay distribution, for tuning the lateness threshold."""
    return delay_quantiles(load_table(spark, data_dir, "usage_records"))


def faulty_clock_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers whose clocks run ahead or were reset, causing the monitor to drop records."""
    return detect_clock_faults(load_table(spark, data_dir, "usage_records"))


DAILY_FEED_QUALITY_SQL = """
WITH flagged AS (
    SELECT *, NOT coalesce(regexp_full_match(number, '[0-9a-f]{32}'), false) AS no_number,
           NOT coalesce(isfinite(usage), false) AS no_usage,
           NOT coalesce(signature IN (SELECT signature FROM signature_rules), false) AS no_rule
    FROM usage_records),
days AS (
    SELECT arrival_year, arrival_month, arrival_day, count(*) AS records,
           count(*) FILTER (no_number) AS bad_number, count(*) FILTER (no_rule) AS unlisted_signature,
           count(*) FILTER (no_usage) AS bad_usage,
           count(*) FILTER (NOT no_usage AND usage < 0) AS negative_usage,
           count(*) FILTER (event_ts IS NULL) AS missing_time,
           count(*) FILTER (event_ts > arrival_ts) AS future_time,
           count(*) FILTER (no_number OR no_usage OR event_ts IS NULL) AS unusable
    FROM flagged GROUP BY ALL)
SELECT *, unusable * 20 <= records AS passed FROM days
"""

REPEATED_RECORDS_REPORT_SQL = f"""
WITH {RECORDS}
SELECT number, signature, usage, event_ts, count(*) AS copies, min(arrival_ts) AS first_arrival_ts,
       max(arrival_ts) AS last_arrival_ts, usage * (count(*) - 1) AS excess_usage
FROM usable GROUP BY number, signature, usage, event_ts HAVING count(*) > 1
"""

FEED_OUTAGES_SQL = """
WITH gaps AS (
    SELECT lag(arrival_ts) OVER (ORDER BY arrival_ts) AS gap_start, arrival_ts AS gap_end
    FROM usage_records QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 1200000000)
SELECT gap_start, gap_end, count(arrival_ts) AS held_records, count(DISTINCT number) AS held_subscribers,
       max(arrival_ts) AS cleared_at
FROM gaps LEFT JOIN usage_records ON event_ts > gap_start AND event_ts < gap_end AND arrival_ts >= gap_end
GROUP BY ALL
"""

HOURLY_LATENESS_REPORT_SQL = f"""
WITH {RECORDS}
SELECT {window_start_sql(3600, 'arrival_ts')} AS hour_start, count(*) AS records,
       count(*) FILTER (delay > 100) AS late_records,
       count(DISTINCT number) FILTER (delay > 100) AS late_subscribers,
       count(*) FILTER (delay < 0) AS future_records,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM records WHERE event_ts IS NOT NULL GROUP BY ALL
"""

FAULTY_CLOCK_SUBSCRIBERS_SQL = f"""
WITH {RECORDS},
counted AS (SELECT *, count(event_ts) OVER (PARTITION BY number) AS dated FROM records WHERE number IS NOT NULL)
SELECT number, dated AS records, count(*) FILTER (delay < 0) AS ahead_records,
       count(*) FILTER (delay > 0) AS reset_records, max(-delay) FILTER (delay < 0) AS max_lead_seconds,
       min(arrival_ts) AS first_fault_at, max(arrival_ts) AS last_fault_at
FROM counted WHERE delay NOT BETWEEN -100 AND 604800 GROUP BY ALL
"""
