"""Streaming usage alerts over an exact trailing 15-minute window, which fixed windows can only approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import ALERT_THRESHOLD, LATE_AFTER, LONG_ALERT_WINDOW
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.heavy_usage import (
    TRAILING_15_MINUTE_ALERTS_SQL,
    trailing_alerts,
)
from tallywave.operators.records import usable
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.streaming.hold_back import is_not_future_event, ordered_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import BatchLog, Sink

CROSSING_SCHEMA = "number string, signature string, event_ts timestamp, trailing_usage double, trailing_records bigint"


def trailing_alert_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    topic: Sink,
    checkpoint: str,
    window_seconds: int = LONG_ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
    grace_seconds: int = LATE_AFTER,
) -> StreamJob:
    """Alert whenever a consenting subscriber's usage over the trailing ``window_seconds`` rises above the threshold.

    Input must be in event-time order to within ``grace_seconds``. A record later than that still counts toward
    subsequent alerts, but may not trigger its own. Future-dated records are buffered until event time catches up.
    """

    def emit_alerts(batch_df: DataFrame, step: int) -> None:
        (processed_until,) = (
            batch_df.where("is_context").agg(F.max(F.unix_micros("event_ts"))).first()
        )
        crossings = (
            trailing_alerts(consent_filter.admit(batch_df), window_seconds, threshold)
            .where("is_crossing")
            .drop("is_crossing")
        )
        topic(
            (
                crossings
                if processed_until is None
                else crossings.where(F.unix_micros("event_ts") > processed_until)
            ),
            step,
        )

    stream = usable(records).select(
        *RECORD_FIELDS, is_not_future_event(records).alias("moves_clock")
    )
    return ordered_job(
        "trailing alerts",
        stream,
        "event_ts",
        emit_alerts,
        checkpoint,
        grace_seconds,
        context=window_seconds,
    )


def stream_trailing_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold crossings of trailing 15-minute usage per subscriber and category.

    Replays the records in event-time order through :func:`trailing_alert_job`.
    """
    workspace = Workspace(spark, "trailing-alerts")
    records = load_table(spark, data_dir, "usage_records").select(
        *RECORD_FIELDS, "arrival_ts"
    )
    replay = Replay(workspace, (records, "event_ts"))
    alert_topic = BatchLog(spark, workspace.path("alerts"), CROSSING_SCHEMA)
    play(
        replay,
        trailing_alert_job(
            replay.stream,
            load_consent_filter(spark, data_dir),
            alert_topic,
            workspace.path("checkpoint"),
        ),
    )
    return alert_topic.read()


STREAM_TRAILING_CROSSINGS_SQL = f"""
SELECT * EXCLUDE (is_crossing) FROM ({TRAILING_15_MINUTE_ALERTS_SQL}) WHERE is_crossing
"""
