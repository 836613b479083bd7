"""Measure the records that the live monitor's watermark drops when they are processed in arrival order.

Spark advances its watermark between micro-batches, so what it drops depends on how a backlog is split into batches.
This monitor advances its watermark once per flush interval of *arrival* time, regardless of batch boundaries. It
therefore matches a live run even while catching up on a backlog, and it accounts for every dropped record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import DAY, FLUSH_INTERVAL
from tallywave.functions.clock import slot, utc_date, window_start
from tallywave.functions.usage import sum_or_zero
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.records import usable
from tallywave.operators.windows import (
    encode_alert_message,
    filter_over_threshold,
    usage_per_window,
)
from tallywave.plans.joins import null_safe_join, lookup_join
from tallywave.plans.running import max_before, with_running_aggregates
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql
from tallywave.streaming.hold_back import ordered_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.monitor import (
    WINDOW_METRICS_SCHEMA,
    HALF_MINUTE_SETTINGS,
    MonitorSettings,
)
from tallywave.streaming.sinks import BatchLog, Sink, file_topic_sink

_WINDOW_KEYS = ["number", "signature", "window_start", "window_end"]
_WINDOW_METRIC_COLUMNS = [*_WINDOW_KEYS, "total_usage", "records"]


def open_window_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the open-window state table, partitioned by UTC ``day``; ``newest`` is the latest event's epoch second."""
    return MergeTable(
        spark, root, f"{WINDOW_METRICS_SCHEMA}, newest bigint, day date", ["day"]
    )


def arrival_watermark_monitor_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    open_windows: MergeTable,
    alert_sink: Sink,
    metrics_sink: Sink,
    drops_sink: Sink,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
    flush_seconds: int = FLUSH_INTERVAL,
) -> StreamJob:
    """Build a job that publishes masked alerts and writes metrics for closed windows and dropped late records.

    The stream must be in arrival order. A record is dropped if an event from an earlier flush interval was already
    ``late_after`` seconds past the end of the record's window.
    """
    window_duration, slide_duration = (
        f"{seconds} seconds"
        for seconds in (settings.window, settings.slide or settings.window)
    )
    aggregations = [
        *(F.sum(name).alias(name) for name in ("total_usage", "records")),
        F.max("newest").alias("newest"),
    ]
    closes_at = F.unix_seconds("window_end") + settings.late_after

    def process_batch(batch_df: DataFrame, step: int) -> None:
        # State is committed last, so if this step is already applied, its output has been written too.
        if open_windows.has_applied(step):
            return
        # The latest event's window is always open, so the state also preserves the max event time between steps.
        state_df = open_windows.read()
        windowed_df = batch_df.withColumn(
            "window", F.window("event_ts", window_duration, slide_duration)
        ).selectExpr(
            "* EXCEPT (window, usage, event_ts)",
            "window.start AS window_start",
            "window.end AS window_end",
            "usage AS total_usage",
            "1L AS records",
            "unix_seconds(event_ts) AS newest",
        )
        combined_df = windowed_df.unionByName(
            state_df.drop("day"), allowMissingColumns=True
        )
        flush_max_df = combined_df.groupBy("flush").agg(F.max("newest").alias("newest"))
        prior_max_df = with_running_aggregates(
            flush_max_df, [], ["flush"], slot("flush", DAY), clock=max_before("newest")
        ).drop("newest")
        is_dropped = F.coalesce(closes_at <= F.col("clock"), F.lit(False)).alias(
            "is_dropped"
        )
        totals_df = materialize(
            lookup_join(combined_df, prior_max_df, ["flush"])
            .groupBy(*_WINDOW_KEYS, is_dropped)
            .agg(*aggregations)
        )

        (max_event_time,) = totals_df.agg(F.max("newest")).first()
        on_time_df = totals_df.where("NOT is_dropped").withColumn(
            "day", utc_date("window_start")
        )
        closed_df = on_time_df.where(closes_at <= max_event_time).select(
            _WINDOW_METRIC_COLUMNS
        )
        open_df = on_time_df.where(closes_at > max_event_time)
        alert_sink(
            encode_alert_message(
                filter_over_threshold(closed_df, settings.threshold), settings.tz
            ),
            step,
        )
        metrics_sink(closed_df, step)
        drops_sink(totals_df.where("is_dropped").select(_WINDOW_METRIC_COLUMNS), step)
        affected_partitions = open_windows.partitions_of(
            state_df.select("day").union(open_df.select("day"))
        )
        open_windows.rewrite(open_df, affected_partitions, step)

    flush = window_start("arrival_ts", flush_seconds).alias("flush")
    stream = consent_filter.admit(usable(records)).select(*RECORD_FIELDS, flush)
    return ordered_job(
        "paced monitor",
        stream,
        "flush",
        process_batch,
        checkpoint,
        interval=flush_seconds,
    )


def reconcile_watermark_drops(
    records: DataFrame,
    metrics: DataFrame,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
) -> DataFrame:
    """Reconcile the ``metrics`` of a monitor that uses Spark's built-in watermark with all of its input records.

    Returns one row per closed window, with what the monitor counted (``records``, ``total_usage``, ``is_alert``)
    and exactly what it dropped as late (``dropped_records``, ``dropped_usage``).
    """
    (max_event_time,) = records.agg(F.max(F.unix_seconds("event_ts"))).first()
    full_totals_df = (
        usage_per_window(
            records, settings.window, settings.slide, also_sum={"all_records": F.lit(1)}
        )
        .withColumnRenamed("total_usage", "all_usage")
        .where(F.unix_seconds("window_end") + settings.late_after <= max_event_time)
    )
    return (
        null_safe_join(full_totals_df, metrics, _WINDOW_KEYS, "left")
        .fillna(0, ["records", "total_usage"])
        .select(
            *_WINDOW_KEYS,
            "records",
            "total_usage",
            (F.col("total_usage") > settings.threshold).alias("is_alert"),
            F.expr("all_records - records AS dropped_records"),
            F.expr(
                "if(all_records > records, all_usage - total_usage, 0D) AS dropped_usage"
            ),
        )
    )


def live_watermark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30-second alerts in arrival order with a 100-second watermark, and report the dropped records.

    Replays the records through :func:`arrival_watermark_monitor_job` and returns the windows with alerts or drops.
    """
    workspace = Workspace(spark, "watermark-drops")
    records = usable(load_table(spark, data_dir, "usage_records")).select(
        *RECORD_FIELDS, "arrival_ts"
    )
    replay = Replay(workspace, (records, "arrival_ts"))
    consent_filter = load_consent_filter(spark, data_dir)
    open_windows = open_window_table(spark, workspace.path("open"))
    alert_sink = file_topic_sink(spark, workspace.path("alerts"))
    metrics_log, drops_log = (
        BatchLog(spark, workspace.path(name), WINDOW_METRICS_SCHEMA)
        for name in ("figures", "drops")
    )
    play(
        replay,
        arrival_watermark_monitor_job(
            replay.stream,
            consent_filter,
            open_windows,
            alert_sink,
            metrics_log,
            drops_log,
            workspace.path("checkpoint"),
        ),
    )

    dropped_df = drops_log.read().withColumnsRenamed(
        {"records": "dropped_records", "total_usage": "dropped_usage"}
    )
    on_time_columns = ["records", "total_usage"]
    dropped_columns = ["dropped_records", "dropped_usage"]
    return (
        metrics_log.read()
        .unionByName(dropped_df, allowMissingColumns=True)
        .groupBy(_WINDOW_KEYS)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in on_time_columns + dropped_columns
            ]
        )
        .select(
            *_WINDOW_KEYS,
            *on_time_columns,
            (F.col("total_usage") > HALF_MINUTE_SETTINGS.threshold).alias("is_alert"),
            *dropped_columns,
        )
        .where("is_alert OR dropped_records > 0")
    )


LIVE_WATERMARK_DROPS_SQL = f"""
WITH {CONSENTING_RECORDS},
judged AS (
    SELECT *, {window_start_sql(30)} AS window_start, window_start + INTERVAL 130 SECOND AS closes_at,
           coalesce(closes_at <= max(event_ts) OVER earlier, false) AS lost
    FROM kept
    WINDOW earlier AS (ORDER BY floor(epoch_us(arrival_ts) / 120e6)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
windows AS (
    SELECT number, signature, window_start, window_start + INTERVAL 30 SECOND AS window_end,
           count(*) FILTER (NOT lost) AS records, coalesce(sum(usage) FILTER (NOT lost), 0) AS total_usage,
           total_usage > 8000 AS is_alert,
           count(*) FILTER (lost) AS dropped_records, coalesce(sum(usage) FILTER (lost), 0) AS dropped_usage
    FROM judged WHERE closes_at <= (SELECT max(event_ts) FROM kept) GROUP BY number, signature, window_start)
SELECT * FROM windows WHERE is_alert OR dropped_records > 0
"""
