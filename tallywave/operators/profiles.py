"""Monthly profiles: a subscriber's average usage per traffic category and hour of the day.

Days and months are those of arrival, as the lake files them; the hour is that of the event. No profile
checks consent, so filter the records first where it is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.records import add_arrival_partitions, add_hour, usable
from tallywave.schema import ARRIVAL_DAY, ARRIVAL_MONTH, PROFILE_ENTRY
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import RECORDS, profile_sql

PROFILE_KEY = [*ARRIVAL_MONTH, *PROFILE_ENTRY]


def daily_hourly_sums(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Aggregate usage and record counts per arrival day, subscriber, category and event hour."""
    return (
        add_hour(usable(records), tz)
        .groupBy(*ARRIVAL_DAY, *PROFILE_ENTRY)
        .agg(F.sum("usage").alias("total_usage"), F.count("*").alias("records"))
    )


def profile_totals(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute each profile entry's ``total_usage`` and ``day_mask``, a bitmask of the days with records.

    The mean of daily sums is the monthly total divided by the number of active days. With a bitmask, that
    takes a single aggregation, and the totals of separate batches can be merged exactly.
    """
    return (
        add_hour(usable(records), tz)
        .groupBy(PROFILE_KEY)
        .agg(
            F.sum("usage").alias("total_usage"),
            F.expr("bit_or(shiftleft(1L, arrival_day)) AS day_mask"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge the :func:`profile_totals` of several batches. A day present in multiple batches is counted once."""
    return totals.groupBy(PROFILE_KEY).agg(
        F.sum("total_usage").alias("total_usage"),
        F.bit_or("day_mask").alias("day_mask"),
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Add ``active_days`` and the ``average_usage`` over those days to :func:`profile_totals`."""
    active_days = F.bit_count("day_mask")
    return totals.withColumns(
        {
            "active_days": active_days,
            "average_usage": F.col("total_usage") / active_days,
        }
    )


def hourly_usage_profile(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Build the profile for each arrival month, averaged over the days on which an entry has records."""
    return with_averages(profile_totals(records, tz)).select(
        *PROFILE_KEY, "average_usage"
    )


def hourly_usage_profile_calendar(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Build the profile averaged over all calendar days, with inactive days as zero. Understates partial months."""
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date("arrival_year", "arrival_month", F.lit(1)))
    )
    return with_averages(profile_totals(records, tz)).select(
        *PROFILE_KEY,
        days_in_month.alias("month_days"),
        "active_days",
        (F.col("total_usage") / days_in_month).alias("average_usage"),
    )


def hourly_usage_profile_by_event_day(
    records: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Build the profile by event day and month, so the result does not depend on when records arrive."""
    records_by_event_date = add_arrival_partitions(records, "event_ts", tz)
    return (
        with_averages(profile_totals(records_by_event_date, tz))
        .select(*PROFILE_KEY, "active_days", "average_usage")
        .withColumnsRenamed(
            {"arrival_year": "event_year", "arrival_month": "event_month"}
        )
    )


def signature_hour_totals(profile: DataFrame) -> DataFrame:
    """Sum subscriber averages per month, category and hour to estimate network load on an active day."""
    return profile.sparkSession.sql(
        """
        SELECT arrival_year, arrival_month, signature, event_hour,
               sum(average_usage) AS total_average_usage, count(*) AS subscribers
        FROM {profile}
        GROUP BY ALL
        """,
        profile=profile,
    )


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's average usage per category and hour, over the month's days with such usage."""
    return hourly_usage_profile(load_table(spark, data_dir, "usage_records"))


def calendar_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly profile averaged over all calendar days, counting inactive days as zero."""
    return hourly_usage_profile_calendar(load_table(spark, data_dir, "usage_records"))


def event_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly profile by event date rather than arrival date."""
    return hourly_usage_profile_by_event_day(
        load_table(spark, data_dir, "usage_records")
    )


MONTHLY_PROFILE_SQL = f"WITH {RECORDS}, {profile_sql('usable')} SELECT * FROM profile"

CALENDAR_DAY_PROFILE_SQL = f"""
WITH {RECORDS}
SELECT arrival_year, arrival_month, number, signature, event_hour,
       max(day(last_day(arrival_date)))::INT AS month_days, count(DISTINCT arrival_day)::INT AS active_days,
       sum(usage) / max(day(last_day(arrival_date))) AS average_usage
FROM usable GROUP BY ALL
"""

EVENT_DAY_PROFILE_SQL = f"""
WITH {RECORDS},
daily AS (SELECT event_date, number, signature, event_hour, sum(usage) AS total FROM usable GROUP BY ALL)
SELECT year(event_date)::INT AS event_year, month(event_date)::INT AS event_month, number, signature,
       event_hour, count(*)::INT AS active_days, avg(total) AS average_usage
FROM daily GROUP BY ALL
"""
