"""Backtests of alternative monitor settings on historical records.

These operators expect the same input as the monitor, so apply the consent filter first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    DAY,
    FLUSH_INTERVAL,
    LATE_AFTER,
    LONG_ALERT_WINDOW,
)
from tallywave.functions.clock import delay_seconds, slot, window_start
from tallywave.functions.usage import sum_or_zero
from tallywave.operators.consent import consenting_records
from tallywave.operators.records import usable
from tallywave.plans.joins import lookup_join
from tallywave.plans.running import max_before, with_running_aggregates
from tallywave.sources.workspace import materialize
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql

CANDIDATE_WINDOWS = (1, 30, 300, 900)
CANDIDATE_THRESHOLDS = (4000, 8000, 16000, 32000, 64000)
CANDIDATE_WATERMARKS = (30, 100, 600, 3600, 86400)


def _parameter_grid(spark: SparkSession, **parameters: Sequence) -> DataFrame:
    """Build one row per parameter combination, so that combinations with no results are still reported."""
    grid = spark.range(1).drop("id")
    for name, values in parameters.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid


def alert_volumes(
    records: DataFrame,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Aggregate alerts, alerted subscribers and alerted usage per window length and threshold in one scan."""
    parameter_cols = ["window_seconds", "threshold"]
    alerts_by_subscriber = (
        usable(records)
        .withColumn("window_seconds", F.explode(F.lit(list(windows))))
        .groupBy(
            "window_seconds",
            "number",
            "signature",
            slot("event_ts", F.col("window_seconds")),
        )
        .agg(F.sum("usage").alias("total_usage"))
        .where(F.col("total_usage") > min(thresholds))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .where("total_usage > threshold")
        .groupBy(*parameter_cols, "number")
        .agg(F.count("*").alias("alerts"), F.sum("total_usage").alias("alerted_usage"))
    )
    grid = _parameter_grid(
        records.sparkSession, window_seconds=windows, threshold=thresholds
    )
    return (
        alerts_by_subscriber.unionByName(grid, allowMissingColumns=True)
        .groupBy(parameter_cols)
        .agg(
            sum_or_zero("alerts").alias("alerts"),
            F.count("number").alias("subscribers"),
            sum_or_zero("alerted_usage").alias("alerted_usage"),
        )
    )


def watermark_losses(
    records: DataFrame,
    delays: Sequence[int] = CANDIDATE_WATERMARKS,
    batch_seconds: int = FLUSH_INTERVAL,
    window: int = ALERT_WINDOW,
) -> DataFrame:
    """Compute the records and usage that each watermark delay would drop, batching by arrival time.

    A batch's watermark is the maximum event time of earlier batches minus the delay. In the ``guarded`` rows, events
    timestamped after their arrival do not advance the watermark, which shows the loss caused by forward clock skew.
    """
    event_seconds = F.unix_seconds("event_ts")
    # Subscriber and category are not grouping keys, so this aggregate grows only with the time range.
    window_totals = materialize(
        usable(records)
        .groupBy(
            slot("arrival_ts", batch_seconds).alias("batch"),
            ((slot("event_ts", window) + 1) * window).alias("window_end"),
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("usage").alias("usage"),
            F.max(event_seconds).alias("newest"),
            F.max(F.when(F.expr("event_ts <= arrival_ts"), event_seconds)).alias(
                "newest_plausible"
            ),
        )
    )
    batches = window_totals.groupBy("batch").agg(
        *[F.max(name).alias(name) for name in ("newest", "newest_plausible")]
    )
    max_event_times = with_running_aggregates(
        batches,
        keys=[],
        order=["batch"],
        bucket=F.floor(F.col("batch") * batch_seconds / DAY),
        clock=max_before("newest"),
        guarded_clock=max_before("newest_plausible"),
    )
    scenarios = (
        window_totals.join(
            max_event_times.select("batch", "clock", "guarded_clock"), "batch"
        )
        .selectExpr(
            "*", "stack(2, false, clock, true, guarded_clock) AS (guarded, batch_clock)"
        )
        .withColumn("delay_seconds", F.explode(F.lit(list(delays))))
    )
    is_dropped = F.expr("window_end <= batch_clock - delay_seconds")
    grid = _parameter_grid(
        records.sparkSession, delay_seconds=delays, guarded=[False, True]
    )
    return (
        scenarios.unionByName(grid, allowMissingColumns=True)
        .groupBy("delay_seconds", "guarded")
        .agg(
            sum_or_zero("records").alias("records"),
            sum_or_zero(F.when(is_dropped, F.col("records"))).alias("lost_records"),
            sum_or_zero(F.when(is_dropped, F.col("usage"))).alias("lost_usage"),
        )
    )


def reconcile_alerts(
    records: DataFrame,
    window: int = ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
    late_after: int = LATE_AFTER,
) -> DataFrame:
    """Return the windows whose alert status changes when late records are included.

    The ``outcome`` is ``missed`` if only the complete sum exceeds the threshold, and ``retracted`` if only the
    on-time sum does, which can happen after a late correction.
    """
    is_late = delay_seconds() > late_after
    total_exceeds_threshold = F.col("total_usage") > threshold
    return (
        usable(records)
        .groupBy(
            "number",
            "signature",
            window_start("event_ts", window).alias("window_start"),
        )
        .agg(
            F.sum("usage").alias("total_usage"),
            sum_or_zero(F.when(~is_late, F.col("usage"))).alias("on_time_usage"),
            F.count_if(is_late).alias("late_records"),
        )
        .where(total_exceeds_threshold != (F.col("on_time_usage") > threshold))
        .withColumn(
            "outcome", F.when(total_exceeds_threshold, "missed").otherwise("retracted")
        )
    )


def propose_thresholds(
    records: DataFrame,
    window: int = LONG_ALERT_WINDOW,
    quantile: float = 0.99,
    accuracy: int = 10_000,
) -> DataFrame:
    """Propose a threshold per category at ``quantile`` of the window totals, with its exact alert count.

    The quantile comes from a mergeable sketch with a relative rank error of at most ``1 / accuracy``.
    """
    window_totals = materialize(
        usable(records)
        .groupBy("number", "signature", slot("event_ts", window))
        .agg(F.sum("usage").alias("total_usage"))
        .select("signature", "total_usage")
    )
    threshold_expr = F.percentile_approx("total_usage", quantile, accuracy).alias(
        "threshold"
    )
    thresholds = materialize(window_totals.groupBy("signature").agg(threshold_expr))
    return (
        lookup_join(window_totals, thresholds, ["signature"])
        .groupBy("signature")
        .agg(
            F.count("*").alias("window_count"),
            F.max("threshold").alias("threshold"),
            F.expr("count_if(total_usage > threshold) AS alerts"),
        )
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert volume for each candidate window length and threshold."""
    return alert_volumes(consenting_records(spark, data_dir))


def watermark_delay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the usage dropped by each candidate watermark delay, with and without a clock skew guard."""
    return watermark_losses(consenting_records(spark, data_dir))


def alerts_changed_by_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missed and false alerts caused by ignoring late records."""
    return reconcile_alerts(consenting_records(spark, data_dir))


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a threshold per category at which about 1% of 15-minute windows would alert."""
    return propose_thresholds(consenting_records(spark, data_dir))


THRESHOLD_BACKTEST_SQL = f"""
WITH {CONSENTING_RECORDS},
copies AS (SELECT *, unnest([1, 30, 300, 900]) AS window_seconds FROM kept),
sums AS (
    SELECT window_seconds, number, signature, {window_start_sql('window_seconds')}, sum(usage) AS total
    FROM copies GROUP BY ALL),
settings AS (
    SELECT window_seconds, unnest([4000, 8000, 16000, 32000, 64000]) AS threshold
    FROM (SELECT unnest([1, 30, 300, 900]) AS window_seconds))
SELECT g.window_seconds, threshold, count(total) AS alerts, count(DISTINCT number) AS subscribers,
       coalesce(sum(total), 0) AS alerted_usage
FROM settings g LEFT JOIN sums s ON s.window_seconds = g.window_seconds AND total > threshold GROUP BY ALL
"""

WATERMARK_DELAY_BACKTEST_SQL = f"""
WITH {CONSENTING_RECORDS},
clocked AS (
    SELECT usage, {window_start_sql(30)} + INTERVAL 30 SECOND AS window_end,
           max(event_ts) OVER earlier AS clock,
           max(CASE WHEN event_ts <= arrival_ts THEN event_ts END) OVER earlier AS guarded_clock
    FROM kept
    WINDOW earlier AS (ORDER BY floor(epoch_us(arrival_ts) / 120e6)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
settings AS (
    SELECT delay_seconds, unnest([false, true]) AS guarded
    FROM (SELECT unnest([30, 100, 600, 3600, 86400]) AS delay_seconds)),
judged AS (
    SELECT *, window_end <= if(guarded, guarded_clock, clock) - to_seconds(delay_seconds) AS lost
    FROM settings LEFT JOIN clocked ON true)
SELECT delay_seconds, guarded, count(usage) AS records, count(*) FILTER (lost) AS lost_records,
       coalesce(sum(usage) FILTER (lost), 0) AS lost_usage
FROM judged GROUP BY ALL
"""

ALERTS_CHANGED_BY_LATE_RECORDS_SQL = f"""
WITH {CONSENTING_RECORDS},
sums AS (
    SELECT number, signature, {window_start_sql(30)} AS window_start, sum(usage) AS total_usage,
           coalesce(sum(usage) FILTER (delay <= 100), 0) AS on_time_usage,
           count(*) FILTER (delay > 100) AS late_records
    FROM kept GROUP BY ALL)
SELECT *, if(total_usage > 8000, 'missed', 'retracted') AS outcome
FROM sums WHERE (total_usage > 8000) <> (on_time_usage > 8000)
"""
