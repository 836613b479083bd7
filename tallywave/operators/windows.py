"""Transformations for the monitor: record delays, windowed aggregations and message encoding.

Each accepts a batch or streaming DataFrame, so a backfill computes exactly what the live job does.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallywave.defaults import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    DAY,
    LATE_AFTER,
    LATE_COUNT_WINDOW,
    LONG_ALERT_WINDOW,
    MICROS_PER_SECOND,
    MINUTE,
    TIME_ZONE,
)
from tallywave.functions.clock import delay_seconds, format_local_time
from tallywave.functions.usage import finite_usage
from tallywave.functions.wire import format_usage, join_fields
from tallywave.operators.consent import consenting_records
from tallywave.operators.records import mask_number
from tallywave.schema import SOURCE_DISORDER
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql

# Spark copies a record into every window that contains it. Above this overlap, pre-aggregating into panes is cheaper.
_MAX_DIRECT_OVERLAP = 4
# Batch panes are partitioned into blocks of this many window lengths, so no task gets a hot key's entire history.
_LENGTHS_PER_BLOCK = 64
# Large enough to shift any four-digit year past the Unix epoch.
_WATERMARK_OFFSET_SECONDS = 2000 * 365 * DAY


def add_delay(records: DataFrame, observed_at: Column | str | None = None) -> DataFrame:
    """Add ``delay_seconds`` from the event to ``observed_at`` (current time by default, ``arrival_ts`` in a replay)."""
    observed_at = F.current_timestamp() if observed_at is None else observed_at
    return records.withColumn("delay_seconds", delay_seconds(observed_at))


def filter_late(records: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Keep the records delayed by more than ``late_after`` seconds."""
    return records.where(F.col("delay_seconds") > late_after)


def add_route(records: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Add a ``route`` column: late, undated or on_time. Future-dated records count as on time."""
    delay = F.col("delay_seconds")
    route = (
        F.when(delay.isNull(), "undated")
        .when(delay > late_after, "late")
        .otherwise("on_time")
    )
    return records.withColumn("route", route)


def event_time_watermark(records: DataFrame, seconds: int = LATE_AFTER) -> DataFrame:
    """Set a watermark that finalizes windows and evicts their state once the latest event is ``seconds`` past them.

    The source's declared out-of-order delay is added, so reordering by the source cannot make an on-time record late.
    """
    out_of_order_seconds = records.schema["event_ts"].metadata.get(SOURCE_DISORDER, 0)
    return records.withWatermark(
        "event_ts", f"{seconds + out_of_order_seconds} seconds"
    )


def aggregate_watermarked_windows(
    records: DataFrame,
    agg_fn: Callable[..., DataFrame],
    length: int,
    slide: int | None,
    seconds: int = LATE_AFTER,
) -> DataFrame:
    """``summed(records, length, slide)`` under an :func:`event_time_watermark` that starts before every event.

    Spark's watermark starts at the epoch, and would drop the records of a clock that was reset to 1970. So time is
    moved ahead by a whole number of slides for the sums, and moved back afterwards.
    """
    offset = _WATERMARK_OFFSET_SECONDS - _WATERMARK_OFFSET_SECONDS % (slide or length)
    return _shift_timestamps(
        agg_fn(
            event_time_watermark(_shift_timestamps(records, offset), seconds),
            length,
            slide,
        ),
        -offset,
    )


def _shift_timestamps(df: DataFrame, seconds: int) -> DataFrame:
    def shift_column(field: StructField) -> Column:
        shifted = F.timestamp_micros(
            F.unix_micros(field.name) + seconds * MICROS_PER_SECOND
        )
        return shifted.alias(
            field.name,
            metadata={SOURCE_DISORDER: field.metadata.get(SOURCE_DISORDER, 0)},
        )

    timestamp_cols = ("event_ts", "window_start", "window_end")
    return df.select(
        [
            shift_column(field) if field.name in timestamp_cols else field.name
            for field in df.schema
        ]
    )


def _window(column: str, length: int, slide: int | None = None) -> Column:
    return F.window(column, f"{length} seconds", f"{slide or length} seconds")


def _flatten_window(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def late_counts(late_records: DataFrame, length: int = LATE_COUNT_WINDOW) -> DataFrame:
    """Compute the ``late_count`` and ``max_delay`` of late records per subscriber and event-time window."""
    counts = late_records.groupBy(_window("event_ts", length), "number").agg(
        F.count("*").alias("late_count"), F.max("delay_seconds").alias("max_delay")
    )
    return _flatten_window(counts)


def usage_per_window(
    records: DataFrame,
    length: int = ALERT_WINDOW,
    slide: int | None = None,
    also_sum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum finite usage as ``total_usage``, and any ``also_sum`` columns, per subscriber, category and window.

    Windows are tumbling unless ``slide`` is given. Records without a finite usage value are
    not filtered out, so they still advance the streaming watermark.
    """
    measures = {"total_usage": finite_usage(), **(also_sum or {})}
    sum_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
    if slide and length % slide == 0 and length > _MAX_DIRECT_OVERLAP * slide:
        panes = records.groupBy(_window("event_ts", slide), "number", "signature").agg(
            *sum_exprs
        )
        if not records.isStreaming:
            return _sliding_sums_from_panes(panes, list(measures), length, slide)
        windows = panes.groupBy(_window("window", length, slide), "number", "signature")
        return _flatten_window(
            windows.agg(*[F.sum(name).alias(name) for name in measures])
        )
    windows = records.groupBy(_window("event_ts", length, slide), "number", "signature")
    return _flatten_window(windows.agg(*sum_exprs))


def _sliding_sums_from_panes(
    panes: DataFrame, sum_cols: Sequence[str], length: int, slide: int
) -> DataFrame:
    """Sum ``sum_cols`` per sliding window from batch panes, without shuffling a copy of each pane per window.

    Totals change only at window starts where a pane enters or leaves. They are computed at these change points and
    forward-filled to the next one. Spark pushes filters on the totals below the explode that generates the windows.
    """
    block_length = _LENGTHS_PER_BLOCK * length
    pane_start = F.col("_pane")
    change_point = F.col("_first")
    enters_at = pane_start - (length - slide)
    block_start = F.col("_block") * block_length
    block_end = block_start + block_length
    blocks = F.sequence(
        F.floor(enters_at / block_length), F.floor(pane_start / block_length)
    )
    block_window = Window.partitionBy("number", "signature", "_block").orderBy("_first")
    sliding_frame = block_window.rangeBetween(slide - length, Window.currentRow)
    segment_cols = {
        "_from": F.greatest(change_point, block_start),
        "_until": F.least(F.lead("_first").over(block_window), block_end),
        "_has_panes": F.bool_or("_enters").over(sliding_frame),
        **{
            name: F.sum(F.when(F.col("_enters"), F.col(name))).over(sliding_frame)
            for name in sum_cols
        },
    }
    return (
        panes.select(
            "number",
            "signature",
            F.unix_seconds("window.start").alias("_pane"),
            *sum_cols,
        )
        .withColumn("_block", F.explode(blocks))
        .repartition("number", "signature", "_block")
        .withColumn("_enters", F.explode(F.lit([True, False])))
        .withColumn(
            "_first", F.when(F.col("_enters"), enters_at).otherwise(pane_start + slide)
        )
        .withColumns(segment_cols)
        .where("_has_panes AND _from < _until")
        .withColumn(
            "_start",
            F.explode(F.sequence("_from", F.col("_until") - slide, F.lit(slide))),
        )
        .select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + length).alias("window_end"),
            "number",
            "signature",
            *sum_cols,
        )
    )


def usage_per_instant(
    records: DataFrame, length: int = ALERT_WINDOW, slide: int | None = None
) -> DataFrame:
    """Sum finite usage as ``total_usage`` per subscriber, category and ``event_ts``, to detect single bursts.

    Only records with the same timestamp are summed. The window labels the sum and lets a stream finalize it.
    """
    # A stream cannot group by both a window and its watermarked column, so group by epoch microseconds instead.
    event_micros = F.unix_micros("event_ts").alias("instant")
    totals = records.groupBy(
        _window("event_ts", length, slide), "number", "signature", event_micros
    ).agg(F.sum(finite_usage()).alias("total_usage"))
    return _flatten_window(
        totals.withColumn("event_ts", F.timestamp_micros("instant")).drop("instant")
    )


def filter_over_threshold(
    totals: DataFrame, threshold: float | Column = ALERT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``total_usage`` is strictly above the threshold."""
    return totals.where(F.col("total_usage") > threshold)


def _encode_messages(df: DataFrame, tz: str, *fields: Column) -> DataFrame:
    bounds = [
        format_local_time(bound, "yyyy-MM-dd", " ", tz)
        for bound in ("window_start", "window_end")
    ]
    return mask_number(df).select(
        join_fields(*bounds, F.col("number"), *fields).alias("value")
    )


def encode_late_message(counts: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Encode late counts as ``start,end,mask,count`` messages in local time."""
    return _encode_messages(counts, tz, F.col("late_count"))


def encode_alert_message(alerts: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Encode alerts as ``start,end,mask,signature,sum`` messages in local time."""
    return _encode_messages(
        alerts, tz, F.col("signature"), format_usage(F.col("total_usage"))
    )


def late_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the monitor's late counts per consenting subscriber and minute over all history."""
    return late_counts(
        filter_late(add_delay(consenting_records(spark, data_dir), "arrival_ts"))
    )


def burst_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all bursts where a consenting subscriber's usage for one category and timestamp exceeded the threshold."""
    return filter_over_threshold(usage_per_instant(consenting_records(spark, data_dir)))


def sliding_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute alerts over all history using a 15-minute window that slides every minute."""
    return filter_over_threshold(
        usage_per_window(consenting_records(spark, data_dir), LONG_ALERT_WINDOW, MINUTE)
    )


LATE_COUNT_HISTORY_SQL = f"""
WITH {CONSENTING_RECORDS},
late AS (SELECT *, {window_start_sql(60)} AS window_start FROM consenting WHERE delay > 100)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, number,
       count(*) AS late_count, max(delay) AS max_delay
FROM late GROUP BY ALL
"""

BURST_ALERT_HISTORY_SQL = f"""
WITH {CONSENTING_RECORDS},
sums AS (SELECT number, signature, sum(usage) AS total_usage, event_ts FROM kept GROUP BY ALL)
SELECT {window_start_sql(30)} AS window_start, window_start + INTERVAL 30 SECOND AS window_end, *
FROM sums WHERE total_usage > 8000
"""

SLIDING_ALERT_HISTORY_SQL = f"""
WITH {CONSENTING_RECORDS},
covered AS (SELECT *, {window_start_sql(60)} - to_minutes(unnest(range(15))) AS window_start FROM kept),
sums AS (SELECT window_start, number, signature, sum(usage) AS total_usage FROM covered GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, number, signature, total_usage
FROM sums WHERE total_usage > 8000
"""
