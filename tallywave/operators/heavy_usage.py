"""Batch detection of heavy usage over sliding 15-minute windows, including bursts that span tumbling windows.

Both operators partition each subscriber and category into short time buckets, replicating rows from adjacent
buckets as overlap. This mitigates skew: a subscriber with a third of all records is still spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    DAY,
    LONG_ALERT_WINDOW,
    MICROS_PER_SECOND,
)
from tallywave.functions.clock import slot, window_start_time
from tallywave.operators.consent import consenting_records
from tallywave.operators.records import usable
from tallywave.plans.joins import aggregate_small_groups, repartition_by_row_count
from tallywave.sql_fragments import CONSENTING_RECORDS

_SERIES_KEY = ["number", "signature"]


def trailing_alerts(
    records: DataFrame,
    length: int = LONG_ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the event times at which trailing usage per subscriber and category exceeds ``threshold``.

    The window covers the last ``length`` seconds and excludes usage exactly that old. ``is_crossing`` flags the
    timestamps whose own records take the sum over the threshold.

    Time is bucketed into blocks of that length, so each window is a suffix of one block plus a prefix of the
    next. Both are running sums. A sliding frame would recompute every window, which is quadratic for a hot key,
    and subtracting running sums would let floating-point error affect the threshold comparison.

    The input is scanned more than once, because its row count determines the number of partitions.
    """
    records = usable(records)
    row_count = records.count()
    agg_exprs = [F.sum("usage").alias("usage"), F.count("*").alias("records")]
    bucketed_totals = (
        aggregate_small_groups(
            records, [*_SERIES_KEY, "event_ts"], *agg_exprs, count=row_count
        )
        .withColumn("is_copy", F.explode(F.lit([False, True])))
        .withColumn("block", slot("event_ts", length) + F.col("is_copy").cast("int"))
        .withColumn(
            "offset", F.pmod(F.unix_micros("event_ts"), length * MICROS_PER_SECOND)
        )
    )
    block_window = Window.partitionBy("block", *_SERIES_KEY).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(name: str) -> Column:
        suffix_sum = F.sum(F.when(F.col("is_copy"), F.col(name))).over(
            block_window.orderBy(F.desc("offset"))
        )
        prefix_sum = F.sum(F.when(~F.col("is_copy"), F.col(name))).over(
            block_window.orderBy("offset")
        )
        return F.zeroifnull(suffix_sum) + F.zeroifnull(prefix_sum)

    return (
        repartition_by_row_count(
            bucketed_totals, ["block", *_SERIES_KEY], 2 * row_count
        )
        .withColumns(
            {
                "earlier_usage": sum_preceding("usage"),
                "earlier_records": sum_preceding("records"),
            }
        )
        .where("NOT is_copy")
        .select(
            *_SERIES_KEY,
            "event_ts",
            F.expr("earlier_usage + usage AS trailing_usage"),
            F.expr("earlier_records + records AS trailing_records"),
            (F.col("earlier_usage") <= threshold).alias("is_crossing"),
        )
        .where(F.col("trailing_usage") > threshold)
    )


def _constant_usage_runs(
    records: DataFrame, panes_per_window: int, slide: int, panes_per_day: int
) -> DataFrame:
    """Return runs ``first``..``last`` of consecutive windows with equal ``total_usage``, split at day boundaries.

    Windows are indexed by their first pane. The sum changes only when a pane enters or leaves the window, so
    each pane yields two runs instead of one row for every window that covers it.
    """
    pane = F.col("pane")
    day_start = F.col("day") * panes_per_day
    first_window = pane - (panes_per_window - 1)
    pane_totals = (
        usable(records)
        .groupBy(*_SERIES_KEY, slot("event_ts", slide).alias("pane"))
        .agg(F.sum("usage").alias("pane_usage"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.floor(first_window / panes_per_day), F.floor(pane / panes_per_day)
                )
            ),
        )
    )

    def make_marker(position: Column, usage: Column) -> Column:
        return F.struct(position.alias("first"), usage.cast("double").alias("usage"))

    # Each pane emits its usage, plus null-usage boundary markers at the two windows where the sum changes.
    markers = F.array(
        make_marker(pane, F.col("pane_usage")),
        make_marker(F.greatest(first_window, day_start), F.lit(None)),
        make_marker(pane + 1, F.lit(None)),
    )
    day_window = Window.partitionBy(*_SERIES_KEY, "day").orderBy("first")
    day_end = day_start + panes_per_day
    return (
        pane_totals.select(*_SERIES_KEY, "day", F.inline(markers))
        .withColumn(
            "total_usage",
            F.sum("usage").over(day_window.rangeBetween(0, panes_per_window - 1)),
        )
        .where(F.isnull("usage") & (F.col("first") < day_end))
        .withColumn("last", F.coalesce(F.lead("first").over(day_window), day_end) - 1)
        .where("first <= last")
    )


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge contiguous runs per key (gaps and islands), keeping the highest ``peak``."""
    key_window = Window.partitionBy(*keys).orderBy("first")
    starts_run = ~(F.lag("last").over(key_window) + 1).eqNullSafe(F.col("first"))
    return (
        runs.withColumn("starts_run", starts_run)
        .withColumn("run", F.count_if("starts_run").over(key_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("peak").alias("peak"),
        )
    )


def heavy_usage_episodes(
    records: DataFrame,
    length: int = LONG_ALERT_WINDOW,
    slide: int = ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return one row per run of consecutive sliding windows above the threshold, with its earliest peak."""
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    alert_runs = (
        _constant_usage_runs(records, length // slide, slide, max(DAY, length) // slide)
        .where(F.col("total_usage") > threshold)
        .withColumn("peak", F.expr("struct(total_usage, -first AS earliness)"))
    )
    # Merge runs within each day first, so the second pass only processes a few rows per day.
    episodes = _merge_adjacent_runs(
        _merge_adjacent_runs(alert_runs, [*_SERIES_KEY, "day"]), _SERIES_KEY
    )
    return episodes.select(
        *_SERIES_KEY,
        window_start_time(F.col("first"), slide).alias("episode_start"),
        window_start_time(F.col("last") + length // slide, slide).alias("episode_end"),
        F.expr("last - first + 1 AS alert_windows"),
        F.col("peak.total_usage").alias("peak_usage"),
        window_start_time(-F.col("peak.earliness"), slide).alias("peak_start"),
    )


def trailing_15_minute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts on consenting subscribers' usage in the exact 15-minute window ending at each record."""
    return trailing_alerts(consenting_records(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping 15-minute alerts into one episode per continuous period of heavy usage."""
    return heavy_usage_episodes(consenting_records(spark, data_dir))


TRAILING_15_MINUTE_ALERTS_SQL = f"""
WITH {CONSENTING_RECORDS},
sums AS (
    SELECT DISTINCT number, signature, event_ts, sum(usage) OVER quarter AS trailing_usage,
           count(*) OVER quarter AS trailing_records,
           sum(usage) OVER (PARTITION BY number, signature, event_ts) AS own_usage
    FROM kept
    WINDOW quarter AS (PARTITION BY number, signature ORDER BY epoch_us(event_ts)
                       RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW))
SELECT * EXCLUDE (own_usage), trailing_usage - own_usage <= 8000 AS is_crossing
FROM sums WHERE trailing_usage > 8000
"""

ALERT_EPISODES_SQL = f"""
WITH {CONSENTING_RECORDS},
covered AS (SELECT *, floor(epoch_us(event_ts) / 30e6)::BIGINT - unnest(range(30)) AS w FROM kept),
sums AS (SELECT number, signature, w, sum(usage) AS total FROM covered GROUP BY ALL),
runs AS (
    SELECT *, w - row_number() OVER (PARTITION BY number, signature ORDER BY w) AS run
    FROM sums WHERE total > 8000)
SELECT number, signature, to_timestamp(min(w) * 30) AS episode_start,
       to_timestamp(max(w) * 30 + 900) AS episode_end, count(*) AS alert_windows, max(total) AS peak_usage,
       to_timestamp(first(w ORDER BY total DESC, w) * 30) AS peak_start
FROM runs GROUP BY number, signature, run
"""
