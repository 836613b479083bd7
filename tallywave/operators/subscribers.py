"""Subscriber reports: monthly summaries, top subscribers by usage, and usage concentration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.profiles import profile_totals
from tallywave.operators.records import (
    add_arrival_partitions,
    filter_positive_usage,
    pseudonymize,
)
from tallywave.plans.joins import null_safe_join
from tallywave.plans.ranking import top_rows, with_position
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import RECORDS


def monthly_summaries(
    records: DataFrame, allowances: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute total usage, active days, top category, peak hour and overage per subscriber and event month.

    ``allowances`` must have hashed numbers. Ties go to the category that sorts first and the earliest hour.
    """
    keys = ["number", "event_year", "event_month"]
    totals = profile_totals(
        add_arrival_partitions(records, "event_ts", tz), tz
    ).withColumnsRenamed({"arrival_year": "event_year", "arrival_month": "event_month"})
    subtotals = totals.groupingSets(
        [[*keys, "signature"], [*keys, "event_hour"]], *keys, "signature", "event_hour"
    )
    is_hourly_subtotal = F.isnotnull("event_hour")

    def argmax_by_usage(name: str) -> Column:
        return F.min_by(
            name, F.when(F.isnotnull(name), F.struct(-F.col("usage"), name))
        )

    return (
        subtotals.agg(
            F.sum("total_usage").alias("usage"), F.bit_or("day_mask").alias("days")
        )
        .groupBy(keys)
        .agg(
            F.sum(F.when(is_hourly_subtotal, F.col("usage"))).alias("total_usage"),
            F.bit_count(F.bit_or("days")).alias("active_days"),
            argmax_by_usage("signature").alias("top_signature"),
            argmax_by_usage("event_hour").alias("peak_hour"),
        )
        .join(allowances, "number", "left")
        .withColumn("overage", F.expr("greatest(total_usage - allowance, 0D)"))
    )


def top_subscribers(records: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` subscribers by usage per arrival month and category, with their usage share."""
    keys = [*ARRIVAL_MONTH, "signature"]
    subscriber_totals = (
        filter_positive_usage(records)
        .groupBy(*keys, "number")
        .agg(F.sum("usage").alias("total_usage"))
    )
    category_totals = subscriber_totals.groupBy(keys).agg(
        F.sum("total_usage").alias("category_usage")
    )
    top_ranked = top_rows(
        subscriber_totals, keys, [F.desc("total_usage"), "number"], count, "usage_rank"
    )
    return null_safe_join(top_ranked, category_totals, keys).selectExpr(
        *keys,
        "usage_rank",
        "number",
        "total_usage",
        "total_usage / category_usage AS usage_share",
    )


def concentration_bands(records: DataFrame, bands: int = 100) -> DataFrame:
    """Split each arrival month's subscribers into ``bands`` quantiles by descending usage, and aggregate each band."""
    totals = (
        filter_positive_usage(records)
        .groupBy(*ARRIVAL_MONTH, "number")
        .agg(F.sum("usage").alias("usage"))
    )
    month_window = Window.partitionBy(ARRIVAL_MONTH)
    cumulative_usage = F.sum("total_usage").over(month_window.orderBy("band"))
    return (
        with_position(totals, ARRIVAL_MONTH, [F.desc("usage"), "number"])
        .groupBy(
            *ARRIVAL_MONTH,
            F.expr(f"int({bands} * (position - 1) div group_size + 1) AS band"),
        )
        .agg(
            F.count("*").alias("subscribers"),
            F.sum("usage").alias("total_usage"),
            F.min("usage").alias("min_usage"),
        )
        .withColumn(
            "cumulative_share",
            cumulative_usage / F.sum("total_usage").over(month_window),
        )
    )


def load_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscribers' plan allowances and hash their numbers."""
    return pseudonymize(load_table(spark, data_dir, "allowances"))


def subscriber_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's monthly total usage, active days, top category, peak hour and overage."""
    return monthly_summaries(
        load_table(spark, data_dir, "usage_records"), load_allowances(spark, data_dir)
    )


def top_subscribers_by_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten subscribers by usage per category and month, with their share of its traffic."""
    return top_subscribers(load_table(spark, data_dir, "usage_records"))


def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of each month's traffic by subscriber percentile, highest usage first."""
    return concentration_bands(load_table(spark, data_dir, "usage_records"))


SUBSCRIBER_MONTHLY_SUMMARY_SQL = f"""
WITH {RECORDS},
summed AS (
    SELECT *, year(event_date)::INT AS event_year, month(event_date)::INT AS event_month,
           sum(usage) OVER (PARTITION BY number, last_day(event_date), signature) AS by_signature,
           sum(usage) OVER (PARTITION BY number, last_day(event_date), event_hour) AS by_hour
    FROM usable),
months AS (
    SELECT number, event_year, event_month, sum(usage) AS total_usage,
           count(DISTINCT event_date)::INT AS active_days,
           any_value(signature ORDER BY by_signature DESC, signature) AS top_signature,
           first(event_hour ORDER BY by_hour DESC, event_hour) AS peak_hour
    FROM summed GROUP BY ALL)
SELECT m.*, plan_name, allowance, coalesce(greatest(total_usage - allowance, 0), 0) AS overage
FROM months m LEFT JOIN allowances a ON md5(a.number) = m.number
"""

TOP_SUBSCRIBERS_BY_SIGNATURE_SQL = f"""
WITH {RECORDS},
sums AS (
    SELECT arrival_year, arrival_month, signature, number, sum(usage) AS total_usage
    FROM positive GROUP BY ALL)
SELECT arrival_year, arrival_month, signature,
       row_number() OVER (category ORDER BY total_usage DESC, number)::INT AS usage_rank,
       number, total_usage, total_usage / sum(total_usage) OVER category AS usage_share
FROM sums WINDOW category AS (PARTITION BY arrival_year, arrival_month, signature) QUALIFY usage_rank <= 10
"""

USAGE_CONCENTRATION_SQL = f"""
WITH {RECORDS},
sums AS (SELECT arrival_year, arrival_month, number, sum(usage) AS usage FROM positive GROUP BY ALL),
banded AS (
    SELECT *, (100 * (row_number() OVER (m ORDER BY usage DESC) - 1) // count(*) OVER m + 1)::INT AS band
    FROM sums WINDOW m AS (PARTITION BY arrival_year, arrival_month)),
bands AS (
    SELECT arrival_year, arrival_month, band, count(*) AS subscribers, sum(usage) AS total_usage,
           min(usage) AS min_usage
    FROM banded GROUP BY ALL)
SELECT *, sum(total_usage) OVER (m ORDER BY band) / sum(total_usage) OVER m AS cumulative_share
FROM bands WINDOW m AS (PARTITION BY arrival_year, arrival_month)
"""
