"""Upsert changed window aggregates into tables so that late records correct earlier results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import ALERT_THRESHOLD, DAY, LONG_ALERT_WINDOW, STEP_INTERVAL
from tallywave.functions.clock import utc_date
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.records import usable
from tallywave.operators.windows import (
    add_delay,
    event_time_watermark,
    filter_late,
    late_counts,
    usage_per_window,
)
from tallywave.plans.joins import LookupTable
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.merge_tables import UpsertTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql
from tallywave.streaming.counts import CountLog
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.monitor import HALF_MINUTE_SETTINGS, MonitorSettings
from tallywave.streaming.sinks import publish

MAX_COUNTED_DELAY = 7 * DAY

_WINDOW_KEYS = ["number", "signature", "window_start"]


def late_count_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of late-record counts per subscriber and window, partitioned by UTC ``day``."""
    schema = "number string, window_start timestamp, window_end timestamp, late_count bigint, max_delay bigint"
    return UpsertTable(
        spark, root, f"{schema}, day date", ["number", "window_start"], ["day"]
    )


def alert_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of active alerts per subscriber, category and window, partitioned by UTC ``day``."""
    schema = "number string, signature string, window_start timestamp, threshold bigint, total_usage double"
    return UpsertTable(spark, root, f"{schema}, day date", _WINDOW_KEYS, ["day"])


def window_sum_table(
    spark: SparkSession, root: str, fold_every: int = 60
) -> UpsertTable:
    """Return the table of running usage totals per subscriber, category and window, partitioned by UTC ``day``."""
    schema = "number string, signature string, window_start timestamp, total_usage double, day date"
    return UpsertTable(spark, root, schema, _WINDOW_KEYS, ["day"], fold_every)


def _with_day(windows: DataFrame) -> DataFrame:
    return windows.withColumn("day", utc_date("window_start"))


def late_count_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    table: UpsertTable,
    checkpoint: str,
    settings: MonitorSettings = HALF_MINUTE_SETTINGS,
    max_delay: int = MAX_COUNTED_DELAY,
) -> StreamJob:
    """Count consenting subscribers' late records per window, for a stream in arrival order.

    Records delayed by more than ``max_delay`` only increment the ``too_old`` metric, so state for older
    windows can be evicted. Only late records advance the watermark, and their event times are always in the
    past, so clock skew cannot close a window early.
    """
    records_with_delay = add_delay(consent_filter.admit(records), settings.observed_at)
    is_too_old = F.col("delay_seconds") > max_delay
    late_records = filter_late(records_with_delay, settings.late_after)
    within_max_delay = late_records.observe(
        "lateness", F.count(F.when(is_too_old, 1)).alias("too_old")
    ).where(~is_too_old)
    window = settings.late_count_window
    counts = late_counts(
        event_time_watermark(within_max_delay, max_delay + window), window
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark commits state while evaluating a batch, so force evaluation even though the output is not needed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    branch = publish(
        _with_day(counts), upsert_batch, checkpoint, mode="update", interval=window
    )
    return StreamJob(
        "late counts", [branch], count_log=CountLog(records.sparkSession, checkpoint)
    )


def signature_threshold_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    rules: DataFrame,
    window_sums: UpsertTable,
    alerts: UpsertTable,
    checkpoint: str,
    window: int = LONG_ALERT_WINDOW,
    default_threshold: int = ALERT_THRESHOLD,
    interval: int = STEP_INTERVAL,
) -> StreamJob:
    """Maintain a table of windows whose usage exceeds their category's ``threshold`` in ``rules``.

    An alert is inserted as soon as its sum exceeds the threshold, updated as records arrive, and deleted if a
    correction brings the sum back within it. Allowed lateness is unbounded, so ``window_sums`` is kept in a table
    rather than the state store. Each batch reads only the affected day partitions and writes the changed windows.
    """
    thresholds = LookupTable(rules.select("signature", "threshold"), ["signature"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Window sums are committed last, so an applied batch has already written its alerts.
        if window_sums.has_applied(batch_id):
            return
        increments = materialize(
            consent_filter.admit_summaries(
                _with_day(usage_per_window(batch_df, window)).drop("window_end")
            )
        )
        existing_sums = window_sums.lookup(
            LookupTable(increments, _WINDOW_KEYS),
            window_sums.settled.partitions_of(increments),
        )
        updated_sums = materialize(
            increments.unionByName(
                existing_sums.withColumn("before", F.col("total_usage")),
                allowMissingColumns=True,
            )
            .groupBy(*_WINDOW_KEYS, "day")
            .agg(
                F.sum("total_usage").alias("total_usage"),
                F.max("before").alias("before"),
            )
        )
        sums_with_threshold = thresholds.join(updated_sums, "left").fillna(
            {"threshold": default_threshold}
        )
        changed_alerts = sums_with_threshold.where(
            "greatest(before, total_usage) > threshold"
        )
        alerts.upsert(
            changed_alerts, batch_id, remove_where=F.expr("total_usage <= threshold")
        )
        window_sums.upsert(updated_sums, batch_id)

    return StreamJob(
        "category thresholds",
        [publish(usable(records), merge_batch, checkpoint, interval=interval)],
    )


def stream_late_count_upserts(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Return late-record counts per subscriber and minute, using bounded state suited to long-running streams.

    Replays the records in arrival order through :func:`late_count_job`.
    """
    workspace = Workspace(spark, "late-counts")
    records = load_table(spark, data_dir, "usage_records").select(
        "number", "event_ts", "arrival_ts"
    )
    replay = Replay(workspace, (records, "arrival_ts"), at_least=min_batches)
    table = late_count_table(spark, workspace.path("counts"))
    settings = MonitorSettings(observed_at="arrival_ts")
    consent_filter = load_consent_filter(spark, data_dir)
    play(
        replay,
        late_count_job(
            replay.stream, consent_filter, table, workspace.path("checkpoint"), settings
        ),
    )
    return table.read().drop("day")


def stream_signature_threshold_alerts(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Return active 15-minute alerts using per-category thresholds, including corrections from late records.

    Replays the records in arrival order through :func:`signature_threshold_job`.
    """
    workspace = Workspace(spark, "category-thresholds")
    records = load_table(spark, data_dir, "usage_records").select(
        *RECORD_FIELDS, "arrival_ts"
    )
    replay = Replay(workspace, (records, "arrival_ts"), at_least=min_batches)
    window_sums = window_sum_table(spark, workspace.path("sums"))
    alerts = alert_table(spark, workspace.path("alerts"))
    consent_filter = load_consent_filter(spark, data_dir)
    rules = load_table(spark, data_dir, "signature_rules")
    play(
        replay,
        signature_threshold_job(
            replay.stream,
            consent_filter,
            rules,
            window_sums,
            alerts,
            workspace.path("checkpoint"),
        ),
    )
    return alerts.read().drop("day")


STREAM_LATE_COUNT_UPSERTS_SQL = f"""
WITH {CONSENTING_RECORDS},
late AS (
    SELECT *, {window_start_sql(60)} AS window_start FROM consenting WHERE delay > 100 AND delay <= 604800)
SELECT number, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS late_count,
       max(delay) AS max_delay
FROM late GROUP BY ALL
"""

STREAM_SIGNATURE_THRESHOLD_ALERTS_SQL = f"""
WITH {CONSENTING_RECORDS},
sums AS (
    SELECT number, signature, {window_start_sql(900)} AS window_start,
           coalesce(threshold, 8000) AS threshold, sum(usage) AS total_usage
    FROM kept LEFT JOIN signature_rules USING (signature) GROUP BY ALL)
SELECT * FROM sums WHERE total_usage > threshold
"""
