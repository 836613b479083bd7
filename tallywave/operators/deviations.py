"""Per-subscriber usage baselines, deviations and drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import arrival_month_index
from tallywave.operators.profiles import daily_hourly_sums
from tallywave.operators.records import add_event_date, add_hour, filter_positive_usage
from tallywave.schema import ARRIVAL_DAY, PROFILE_ENTRY
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import RECORDS, profile_sql

HIGH_RATIO = 4.0
LOW_RATIO = 0.1
MIN_BASELINE_DAYS = 3

# Keeps floating-point error from clipping a day exactly at the limit, e.g. one outlier with nine equal days.
_ROUNDING_MARGIN = 1 + 1e-12


def detect_hourly_deviations(
    records: DataFrame,
    high_ratio: float = HIGH_RATIO,
    low_ratio: float = LOW_RATIO,
    min_days: int = MIN_BASELINE_DAYS,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Return hourly totals above ``high_ratio`` or below ``low_ratio`` times their previous month's average.

    Only profile entries with at least ``min_days`` days and a positive average in that month are evaluated.
    """
    # A profile entry has one row per day, so this window stays small regardless of the subscriber's record count.
    previous_month = (
        Window.partitionBy(PROFILE_ENTRY).orderBy("month_index").rangeBetween(-1, -1)
    )
    ratio = F.try_divide("total_usage", "average_usage")
    return (
        daily_hourly_sums(records, tz)
        .withColumn("month_index", arrival_month_index())
        .select(
            *ARRIVAL_DAY,
            *PROFILE_ENTRY,
            "total_usage",
            F.count("*").over(previous_month).cast("int").alias("baseline_days"),
            F.avg("total_usage").over(previous_month).alias("average_usage"),
        )
        .where((F.col("baseline_days") >= min_days) & (F.col("average_usage") > 0))
        .where((ratio > high_ratio) | (ratio < low_ratio))
        .withColumns(
            {
                "ratio": ratio,
                "direction": F.when(ratio > high_ratio, "high").otherwise("low"),
            }
        )
    )


def month_to_month_drift(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compare each subscriber's arrival month with the previous month, where both have usage.

    ``hour_drift`` and ``signature_drift`` are the share of usage that moved to other hours or categories,
    from 0 to 1 (the total variation distance). ``usage_ratio`` compares the volumes.
    """
    monthly_totals = (
        add_hour(filter_positive_usage(records), tz)
        .groupBy(arrival_month_index().alias("month"), *PROFILE_ENTRY)
        .agg(F.sum("usage").alias("usage"))
    )
    # Unpivot by hour and category, then emit each total for its own month and as the next month's baseline.
    paired_totals = (
        monthly_totals.selectExpr(
            "*",
            "stack(2, true, string(event_hour), false, signature) AS (by_hour, member)",
        )
        .selectExpr(
            "*",
            "stack(2, month, usage, 0D, month + 1, 0D, usage) AS (judged, now, before)",
        )
        .groupBy("number", "judged", "by_hour", "member")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    dimension_window = Window.partitionBy("number", "judged", "by_hour")
    drift = F.expr("abs(now / total_now - before / total_before) / 2")
    return (
        paired_totals.repartition("number", "judged")
        .withColumns(
            {
                "total_now": F.sum("now").over(dimension_window),
                "total_before": F.sum("before").over(dimension_window),
            }
        )
        .where("total_now > 0 AND total_before > 0")
        .groupBy("number", "judged")
        .agg(
            F.sum(F.when(F.col("by_hour"), drift)).alias("hour_drift"),
            F.sum(F.when(~F.col("by_hour"), drift)).alias("signature_drift"),
            F.expr("max(total_now / total_before) AS usage_ratio"),
        )
        .selectExpr(
            "int(judged div 12) AS arrival_year",
            "judged % 12 + 1 AS arrival_month",
            "*",
        )
        .drop("judged")
    )


def _daily_usage_stats(daily_totals: Column, iterations: Column) -> Column:
    """Return a struct of the daily totals, iteration count, mean and population stddev (Welford's algorithm)."""

    def update(acc: Column, value: Column) -> Column:
        count, delta = acc["n"] + 1, value - acc["mean"]
        sum_squares = acc["squares"] + delta * delta * acc["n"] / count
        return F.struct(
            count.alias("n"),
            (acc["mean"] + delta / count).alias("mean"),
            sum_squares.alias("squares"),
        )

    def finalize(acc: Column) -> Column:
        stddev = F.sqrt(acc["squares"] / acc["n"]).alias("stddev")
        return F.struct(
            daily_totals.alias("days"),
            iterations.alias("passes"),
            acc["mean"].alias("mean"),
            stddev,
        )

    return F.aggregate(
        daily_totals,
        F.expr("struct(0 AS n, 0D AS mean, 0D AS squares)"),
        update,
        finalize,
    )


def sigma_clipped_baselines(
    records: DataFrame, num_stddevs: float = 3.0, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute each subscriber's baseline daily usage by iterative sigma clipping.

    Each iteration removes days more than ``num_stddevs`` standard deviations from the mean. A subscriber has
    only one total per calendar day, so all iterations run on an array within a single row.
    """

    def clip_outliers(state: Column, _: Column) -> Column:
        max_deviation = state["stddev"] * (num_stddevs * _ROUNDING_MARGIN)

        def is_inlier(usage: Column) -> Column:
            return F.abs(usage - state["mean"]) <= max_deviation

        clipped = _daily_usage_stats(
            F.filter(state["days"], is_inlier), state["passes"] + 1
        )
        return F.when(
            is_inlier(state["days"][0]) & is_inlier(F.element_at(state["days"], -1)),
            state,
        ).otherwise(clipped)

    return (
        add_event_date(filter_positive_usage(records), tz)
        .groupBy("number", "event_date")
        .agg(F.sum("usage").alias("usage"))
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("usage")).alias("days"))
        # Each iteration removes at least one day until convergence, so one iteration per day always suffices.
        .withColumn(
            "usual",
            F.aggregate(
                "days", _daily_usage_stats(F.col("days"), F.lit(0)), clip_outliers
            ),
        )
        .selectExpr(
            "number",
            "size(days) AS active_days",
            "size(usual.days) AS kept_days",
            "usual.passes AS rounds",
            "usual.mean AS baseline_mean",
            "usual.stddev AS baseline_stddev",
        )
    )


def profile_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a subscriber's usage deviated sharply from their previous month's profile."""
    return detect_hourly_deviations(load_table(spark, data_dir, "usage_records"))


def profile_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each subscriber's volume and hour and category distributions."""
    return month_to_month_drift(load_table(spark, data_dir, "usage_records"))


def robust_usage_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's baseline daily usage, excluding past outliers that would mask new ones."""
    return sigma_clipped_baselines(load_table(spark, data_dir, "usage_records"))


PROFILE_DEVIATIONS_SQL = f"""
WITH {RECORDS}, {profile_sql('usable')},
baseline AS (
    SELECT arrival_year * 12 + arrival_month + 1 AS judged, number, signature, event_hour,
           count(*)::INT AS baseline_days, avg(total_usage) AS average_usage
    FROM daily GROUP BY ALL)
SELECT d.* EXCLUDE (records), baseline_days, average_usage, total_usage / average_usage AS ratio,
       CASE WHEN ratio > 4 THEN 'high' ELSE 'low' END AS direction
FROM daily d JOIN baseline b
  ON b.judged = d.arrival_year * 12 + d.arrival_month AND b.number = d.number
 AND b.signature IS NOT DISTINCT FROM d.signature AND b.event_hour = d.event_hour
WHERE baseline_days >= 3 AND average_usage > 0 AND (ratio > 4 OR ratio < 0.1::DOUBLE)
"""

PROFILE_SHAPE_DRIFT_SQL = f"""
WITH {RECORDS},
used AS (SELECT *, arrival_year * 12 + arrival_month AS m FROM positive),
months AS (SELECT arrival_year, arrival_month, m, number, sum(usage) AS total FROM used GROUP BY ALL),
signed AS (
    SELECT a.arrival_year, a.arrival_month, a.number, u.signature, u.event_hour,
           a.total / b.total AS usage_ratio,
           CASE WHEN u.m = a.m THEN usage / a.total ELSE -usage / b.total END AS share
    FROM months a JOIN months b ON a.number = b.number AND a.m = b.m + 1
    JOIN used u ON u.number = a.number AND u.m BETWEEN b.m AND a.m),
moved AS (
    SELECT arrival_year, arrival_month, number, usage_ratio, grouping(signature) = 1 AS by_hour,
           abs(sum(share)) / 2 AS drift
    FROM signed
    GROUP BY arrival_year, arrival_month, number, usage_ratio, GROUPING SETS (event_hour, signature))
SELECT arrival_year, arrival_month, number, sum(drift) FILTER (by_hour) AS hour_drift,
       sum(drift) FILTER (NOT by_hour) AS signature_drift, usage_ratio
FROM moved GROUP BY ALL
"""
