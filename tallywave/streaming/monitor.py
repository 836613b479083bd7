"""Streaming monitors that alert on consenting subscribers' heavy usage and report their late records.

* :func:`usage_monitor` publishes masked alerts and late-record counts. Late records still count toward the sums.
* :func:`on_time_monitor` aggregates only on-time records and publishes late records in full.
* :func:`window_monitor_job` publishes masked alerts and writes metrics for every closed window.
* :func:`routing_job` only splits the stream by lateness.

Each reads its consent snapshot once, at startup.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    LATE_AFTER,
    LATE_COUNT_WINDOW,
    LONG_ALERT_WINDOW,
    MINUTE,
    TIME_ZONE,
)
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.records import usable
from tallywave.operators.windows import (
    add_delay,
    add_route,
    aggregate_watermarked_windows,
    encode_alert_message,
    encode_late_message,
    filter_late,
    late_counts,
    filter_over_threshold,
    usage_per_instant,
    usage_per_window,
)
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.replay import LakeReplay
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql
from tallywave.streaming.counts import CountLog
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import (
    BatchLog,
    Sink,
    console_sink,
    fan_out,
    file_topic_sink,
    publish,
    through,
)

ALERT_SCHEMA = "number string, signature string, window_start timestamp, window_end timestamp, usage double"
LATE_RECORD_SCHEMA = "number string, signature string, event_ts timestamp, usage double"
WINDOW_METRICS_SCHEMA = (
    "number string, signature string, window_start timestamp, window_end timestamp, total_usage double, "
    "records bigint"
)
ROUTED_SCHEMA = (
    "number string, signature string, usage double, event_ts timestamp, arrival_ts timestamp, "
    "delay_seconds bigint, route string"
)


@dataclass(frozen=True)
class MonitorSettings:
    """Window and threshold settings for a monitor, in seconds and usage units.

    Windows are tumbling unless ``slide`` is set. ``late_after`` is both the lateness threshold and the watermark
    delay. Record delay is measured against processing time or, in a replay, the ``observed_at`` column.
    Console output includes every row of a batch unless ``console_rows`` limits it.
    """

    window: int = ALERT_WINDOW
    slide: int | None = None
    threshold: float = ALERT_THRESHOLD
    late_after: int = LATE_AFTER
    late_count_window: int = LATE_COUNT_WINDOW
    observed_at: str | None = None
    tz: str = TIME_ZONE
    console_rows: int | None = None

    def closed(
        self,
        records: DataFrame,
        aggregate_fn: Callable[..., DataFrame] = usage_per_window,
    ) -> DataFrame:
        """Aggregate a stream by window. Each result is final once the watermark closes its window."""
        return aggregate_watermarked_windows(
            records, aggregate_fn, self.window, self.slide, self.late_after
        )


HALF_MINUTE_SETTINGS = MonitorSettings()
LAST_15_MINUTES_SETTINGS = MonitorSettings(window=LONG_ALERT_WINDOW, slide=5 * MINUTE)


def usage_monitor(
    records: DataFrame,
    consent_filter: ConsentGate,
    alert_topic: Sink,
    late_topic: Sink,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
    per_instant: bool = True,
    console: bool = False,
) -> StreamJob:
    """Publish usage alerts and late-record counts as masked text messages, and optionally print both.

    Each alert is emitted once, when the watermark closes its window. Usage is summed per event timestamp, or
    per window if ``per_instant`` is false. Late counts are emitted in complete mode once per count window, and
    their state is never evicted; see :mod:`tallywave.streaming.upserts` for a version suited to long-running jobs.
    """
    consented = consent_filter.admit(records.where("event_ts IS NOT NULL"))
    window_sums = settings.closed(
        consented, usage_per_instant if per_instant else usage_per_window
    )
    late_records = filter_late(
        add_delay(consented, settings.observed_at), settings.late_after
    )

    alert_sinks = [through(partial(encode_alert_message, tz=settings.tz), alert_topic)]
    late_sinks = [through(partial(encode_late_message, tz=settings.tz), late_topic)]
    if console:
        alert_sinks.append(console_sink("alerts", settings.console_rows))
        late_sinks.append(console_sink("late counts", settings.console_rows))

    alert_branch = publish(
        filter_over_threshold(window_sums, settings.threshold),
        fan_out(*alert_sinks),
        f"{checkpoint}/alerts",
    )
    late_branch = publish(
        late_counts(late_records, settings.late_count_window),
        fan_out(*late_sinks),
        f"{checkpoint}/late",
        mode="complete",
        interval=settings.late_count_window,
    )
    return StreamJob(
        "usage monitor",
        [alert_branch, late_branch],
        count_log=CountLog(records.sparkSession, checkpoint),
    )


def on_time_monitor(
    records: DataFrame,
    consent_filter: ConsentGate,
    alert_topic: Sink,
    late_topic: Sink,
    checkpoint: str,
    settings: MonitorSettings = LAST_15_MINUTES_SETTINGS,
) -> StreamJob:
    """Alert on the window sums of on-time records, and publish late records in full.

    Both outputs come from one query, so they share a single processing timestamp per batch and no record
    can be classified as both late and on time.
    """
    consented = consent_filter.admit(usable(records))
    routed = add_route(add_delay(consented, settings.observed_at), settings.late_after)
    alerts = filter_over_threshold(
        settings.closed(routed.where("route = 'on_time'")), settings.threshold
    )
    alerts = alerts.withColumnRenamed("total_usage", "usage")
    late_records = routed.where("route = 'late'").select(RECORD_FIELDS)

    sink = fan_out(
        through(
            lambda df: df.where("event_ts IS NULL").select(alerts.columns), alert_topic
        ),
        through(
            lambda df: df.where("event_ts IS NOT NULL").select(late_records.columns),
            late_topic,
        ),
    )
    combined = alerts.unionByName(late_records, allowMissingColumns=True)
    count_log = CountLog(records.sparkSession, checkpoint)
    return StreamJob(
        "on-time monitor", [publish(combined, sink, checkpoint)], count_log=count_log
    )


def window_monitor_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    alert_topic: Sink,
    metrics_sink: Sink,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
) -> StreamJob:
    """Write the usage and record count of each closed window to ``metrics_sink``, and publish masked alerts.

    Records for closed windows are dropped. Spark counts them after partial aggregation, so the job's
    ``sums_dropped_by_watermark`` is a lower bound on the number of dropped records.
    """
    window_metrics = settings.closed(
        consent_filter.admit(usable(records)),
        partial(usage_per_window, also_sum={"records": F.lit(1)}),
    )

    def build_alert_messages(window_sums: DataFrame) -> DataFrame:
        return encode_alert_message(
            filter_over_threshold(window_sums, settings.threshold), settings.tz
        )

    sink = fan_out(metrics_sink, through(build_alert_messages, alert_topic))
    count_log = CountLog(records.sparkSession, checkpoint)
    return StreamJob(
        "window monitor",
        [publish(window_metrics, sink, checkpoint)],
        count_log=count_log,
    )


def routed_records_log(spark: SparkSession, root: str) -> BatchLog:
    """Return a batch log partitioned into ``route=on_time``, ``route=late`` and ``route=undated``."""
    return BatchLog(spark, root, ROUTED_SCHEMA, ["route"])


def routing_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    sink: Sink,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
) -> StreamJob:
    """Write every consented record to ``sink`` in full, with its delay and route added."""
    routed = add_route(
        add_delay(consent_filter.admit(records), settings.observed_at),
        settings.late_after,
    )
    return StreamJob("routing", [publish(routed, sink, checkpoint)])


def _replay_through_lake(workspace: Workspace, data_dir: str) -> LakeReplay:
    """Build a replay in event-time order. Each slice is read as one batch, so the watermark drops no records."""
    return LakeReplay(
        workspace,
        (load_table(workspace.spark, data_dir, "usage_records"), "event_ts"),
        at_least=1,
    )


def monitor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's masked messages: usage spike alerts and per-minute late-record counts.

    Replays the lake through :func:`usage_monitor` and returns all alerts and the final late counts as published.
    """
    workspace = Workspace(spark, "usage-monitor")
    replay = _replay_through_lake(workspace, data_dir)
    alert_topic = file_topic_sink(spark, workspace.path("alerts"))
    late_topic = file_topic_sink(spark, workspace.path("late"))
    settings = replace(HALF_MINUTE_SETTINGS, observed_at="arrival_ts")
    consent_filter = load_consent_filter(spark, data_dir)
    play(
        replay,
        usage_monitor(
            replay.stream,
            consent_filter,
            alert_topic,
            late_topic,
            workspace.path("checkpoint"),
            settings,
        ),
    )
    alert_messages = alert_topic.read().selectExpr(
        "'alert' AS topic", "value AS message"
    )
    return alert_messages.union(late_topic.read_latest().selectExpr("'late'", "value"))


def monitor_usage_last_15_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts on 15-minute sums of on-time records, plus the late records excluded from those sums.

    Replays the lake through :func:`on_time_monitor` and returns both topics.
    """
    workspace = Workspace(spark, "on-time-monitor")
    replay = _replay_through_lake(workspace, data_dir)
    alert_topic = BatchLog(spark, workspace.path("alerts"), ALERT_SCHEMA)
    late_topic = BatchLog(spark, workspace.path("late"), LATE_RECORD_SCHEMA)
    settings = replace(LAST_15_MINUTES_SETTINGS, observed_at="arrival_ts")
    consent_filter = load_consent_filter(spark, data_dir)
    play(
        replay,
        on_time_monitor(
            replay.stream,
            consent_filter,
            alert_topic,
            late_topic,
            workspace.path("checkpoint"),
            settings,
        ),
    )
    return (
        alert_topic.read()
        .withColumn("topic", F.lit("alert"))
        .unionByName(
            late_topic.read().withColumn("topic", F.lit("late")),
            allowMissingColumns=True,
        )
        .select(
            "topic",
            "number",
            "signature",
            "window_start",
            "window_end",
            "event_ts",
            "usage",
        )
    )


def route_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route consented records as on-time, late or undated, and return all three outputs."""
    workspace = Workspace(spark, "routing")
    sink = routed_records_log(spark, workspace.path("routes"))
    records = stream_table(spark, data_dir, "usage_records")
    settings = replace(HALF_MINUTE_SETTINGS, observed_at="arrival_ts")
    routing_job(
        records,
        load_consent_filter(spark, data_dir),
        sink,
        workspace.path("checkpoint"),
        settings,
    ).catch_up()
    return sink.read()


def _window_bounds_sql(window_seconds: int) -> str:
    return ", ".join(
        f"strftime(timezone('Europe/Rome', window_start + to_seconds({offset})), '%Y-%m-%d %H:%M:%S')"
        for offset in (0, window_seconds)
    )


MONITOR_USAGE_SQL = f"""
WITH {CONSENTING_RECORDS},
late AS (
    SELECT number, {window_start_sql(60)} AS window_start, count(*) AS late_count
    FROM consenting WHERE delay > 100 GROUP BY ALL),
sums AS (
    SELECT number, signature, event_ts, {window_start_sql(30)} AS window_start, sum(usage) AS total
    FROM kept GROUP BY ALL)
SELECT 'late' AS topic, concat_ws(',', {_window_bounds_sql(60)}, right(number, 4), late_count) AS message FROM late
UNION ALL
SELECT 'alert', concat_ws(',', {_window_bounds_sql(30)}, right(number, 4), coalesce(signature, ''), total)
FROM sums WHERE total > 8000 AND window_start + INTERVAL 130 SECOND <= (SELECT max(event_ts) FROM consenting)
"""

MONITOR_USAGE_LAST_15_MINUTES_SQL = f"""
WITH {CONSENTING_RECORDS},
covered AS (
    SELECT *, {window_start_sql(300)} - to_minutes(5 * unnest(range(3))) AS window_start
    FROM kept WHERE delay <= 100),
sums AS (SELECT number, signature, window_start, sum(usage) AS usage FROM covered GROUP BY ALL)
SELECT 'alert' AS topic, number, signature, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       NULL::TIMESTAMPTZ AS event_ts, usage
FROM sums WHERE usage > 8000 AND window_start + INTERVAL 1000 SECOND <= (SELECT max(event_ts) FROM covered)
UNION ALL
SELECT 'late', number, signature, NULL, NULL, event_ts, usage FROM kept WHERE delay > 100
"""

ROUTE_LATE_RECORDS_SQL = f"""
WITH {CONSENTING_RECORDS}
SELECT number, signature, usage, event_ts, arrival_ts, delay AS delay_seconds,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay > 100 THEN 'late' ELSE 'on_time' END AS route
FROM consenting
"""
