"""End-to-end pipelines from raw messages to the monthly report and to live alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.errors import VerificationError
from tallywave.functions.wire import parse_time
from tallywave.jobs.month_tables import month_tables, refresh_month
from tallywave.operators.consent import ConsentGate, load_consents
from tallywave.operators.profiles import signature_hour_totals
from tallywave.operators.records import decode_records, pseudonymize
from tallywave.operators.windows import filter_over_threshold
from tallywave.sources.lake import filter_record_lines, scan_lake_lines, stream_lake_csv
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import (
    CONSENTS,
    PARSED_MESSAGES,
    profile_sql,
    window_start_sql,
)
from tallywave.streaming.ingest import ingest_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.monitor import (
    WINDOW_METRICS_SCHEMA,
    HALF_MINUTE_SETTINGS,
    MonitorSettings,
    window_monitor_job,
)
from tallywave.streaming.sinks import BatchLog, Sink, file_topic_sink


def run_historical_path(
    spark: SparkSession,
    data_dir: str,
    lake_path: str,
    output_path: str,
    checkpoint: str,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Ingest new messages from ``data_dir``, rebuild the monthly tables from the lake, and return the report.

    Raises ``VerificationError`` unless the lake row count plus the reject count equals the message count. Ingestion
    resumes from its checkpoint and tables are overwritten, so rerunning after any interruption is idempotent.
    """
    ingest_job(
        stream_table(spark, data_dir, "usage_messages"), lake_path, checkpoint, tz=tz
    ).catch_up()

    decoded = decode_records(load_table(spark, data_dir, "usage_messages"), tz=tz)
    message_count, reject_count = decoded.agg(
        F.count("*"), F.count("reject_reason")
    ).first()
    monthly_counts = (
        filter_record_lines(scan_lake_lines(spark, lake_path))
        .groupBy("year", "month")
        .count()
        .collect()
    )
    stored_count = sum(row_count for _, _, row_count in monthly_counts)
    if stored_count + reject_count != message_count:
        raise VerificationError(
            f"{stored_count} lake rows and {reject_count} rejects are not {message_count} messages"
        )

    for year, month, _ in sorted(monthly_counts):
        refresh_month(spark, lake_path, output_path, (year, month), tz=tz)
    return signature_hour_totals(month_tables(spark, output_path).read())


def live_path(
    messages: DataFrame,
    consent_filter: ConsentGate,
    lake_path: str,
    alert_topic: Sink,
    metrics_sink: Sink,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
) -> tuple[StreamJob, StreamJob]:
    """Return a job that ingests ``messages`` into the lake and a monitor job that reads it in complete flushes.

    The jobs share only the lake, so each can run, fail and restart independently.
    """
    ingest = ingest_job(messages, lake_path, f"{checkpoint}/ingest", tz=settings.tz)
    records = stream_lake_csv(
        messages.sparkSession, lake_path, files_per_batch=None, tz=settings.tz
    ).where("NOT malformed")
    return ingest, window_monitor_job(
        records,
        consent_filter,
        alert_topic,
        metrics_sink,
        f"{checkpoint}/monitor",
        settings,
    )


def messages_to_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages into the lake, build the monthly tables, and return the category-by-hour report."""
    workspace = Workspace(spark, "historical-path")
    return run_historical_path(
        spark, data_dir, *map(workspace.path, ("lake", "profiles", "checkpoint"))
    )


def messages_to_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through the ingest and monitor jobs and return the 30-second window alerts.

    Messages are replayed in event-time order (the last payload field), so the watermark drops none as late.
    """
    workspace = Workspace(spark, "live-path")
    event_ts = parse_time(
        F.substring_index(F.try_validate_utf8(F.col("payload").cast("string")), ",", -1)
    )
    messages = load_table(spark, data_dir, "usage_messages")
    replay = Replay(workspace, (messages, event_ts))
    topic = file_topic_sink(spark, workspace.path("alerts"))
    metrics_log = BatchLog(spark, workspace.path("figures"), WINDOW_METRICS_SCHEMA)
    consent_filter = ConsentGate(
        load_consents(spark, data_dir), history=pseudonymize(decode_records(messages))
    )
    play(
        replay,
        *live_path(
            replay.stream,
            consent_filter,
            workspace.path("lake"),
            topic,
            metrics_log,
            workspace.path("checkpoint"),
        ),
    )
    return filter_over_threshold(metrics_log.read()).drop("records")


MESSAGES_TO_MONTHLY_REPORT_SQL = f"""
WITH {PARSED_MESSAGES}, {profile_sql('valid')}
SELECT arrival_year, arrival_month, signature, event_hour, sum(average_usage) AS total_average_usage,
       count(*) AS subscribers
FROM profile GROUP BY ALL
"""

MESSAGES_TO_LIVE_ALERTS_SQL = f"""
WITH {PARSED_MESSAGES}, {CONSENTS},
kept AS (SELECT * FROM (SELECT * REPLACE (md5(number) AS number) FROM valid) SEMI JOIN agreed USING (number)),
sums AS (
    SELECT number, signature, {window_start_sql(30)} AS window_start, sum(usage) AS total_usage
    FROM kept GROUP BY ALL)
SELECT number, signature, window_start, window_start + INTERVAL 30 SECOND AS window_end, total_usage
FROM sums WHERE total_usage > 8000 AND window_start + INTERVAL 130 SECOND <= (SELECT max(event_ts) FROM kept)
"""
