"""Streaming campaign jobs: offer triggers and post-offer usage attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    DAY,
    LATE_AFTER,
    MERGE_INTERVAL,
)
from tallywave.functions.clock import utc_date, window_start
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.records import usable
from tallywave.operators.windows import filter_over_threshold
from tallywave.plans.intervals import usage_after
from tallywave.plans.joins import null_safe_join
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.merge_tables import MergeTable, SubscriberTable
from tallywave.sources.partitioned import Partition
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace, cached
from tallywave.sql_fragments import CONSENTING_RECORDS, window_start_sql
from tallywave.streaming.hold_back import is_not_future_event, ordered_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import BatchLog, Sink, publish

TRIGGER_SCHEMA = "number string, trigger_no int, window_start timestamp, signature string, total_usage double"

_SERIES_KEY = ["number", "signature"]
_OFFER_COLUMNS = ["offer_id", *_SERIES_KEY, "offered_at"]


def cooldown_table(
    spark: SparkSession, root: str, num_buckets: int = 8
) -> SubscriberTable:
    """Return the state table of each subscriber's trigger count and cooldown end time (epoch seconds)."""
    return SubscriberTable(
        spark, root, "number string, triggers int, paused_until bigint", num_buckets
    )


def _apply_cooldown(
    alerts: DataFrame, cooldowns: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return the alerts that fire a trigger, given the ``cooldowns`` started by earlier triggers.

    Whether an alert fires depends on the preceding alerts, so they are folded in time order. A subscriber has
    at most one candidate per window, so the batch's time range bounds the size of the collected array.
    """
    precedence = F.struct(-F.col("total_usage"), F.isnull("signature"), "signature")

    def append_if_eligible(acc: Column, alert: Column) -> Column:
        previous = F.unix_seconds(F.try_element_at(acc, F.lit(-1))["window_start"])
        in_cooldown = F.unix_seconds(alert["window_start"]) < F.coalesce(
            previous + cooldown_seconds, "paused_until"
        )
        return F.when(in_cooldown, acc).otherwise(F.concat(acc, F.array(alert)))

    return (
        alerts.groupBy("number", "window_start")
        .agg(
            F.min_by(
                F.struct("window_start", "signature", "total_usage"), precedence
            ).alias("alert")
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("alert")).alias("alerts"))
        .join(cooldowns, "number", "left")
        .select(
            "number",
            "triggers",
            F.posexplode(
                F.aggregate("alerts", F.slice("alerts", 1, 0), append_if_eligible)
            ),
        )
        .selectExpr("number", "coalesce(triggers, 0) + pos + 1 AS trigger_no", "col.*")
    )


def _update_cooldowns(
    table: SubscriberTable, triggers: DataFrame, cooldown_seconds: int, step: int
) -> None:
    paused_until = F.unix_seconds("window_start") + cooldown_seconds
    updates = table.with_bucket(triggers).select(
        "number", "trigger_no", paused_until, "bucket"
    )
    if buckets := table.partitions_of(updates):
        max_aggs = [F.max(name).alias(name) for name in ("triggers", "paused_until")]
        table.rewrite(
            table.read(buckets)
            .union(updates)
            .groupBy("number", "bucket")
            .agg(*max_aggs),
            buckets,
            step,
        )


def campaign_trigger_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    cooldowns: SubscriberTable,
    sink: Sink,
    checkpoint: str,
    window: int = ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
    cooldown_seconds: int = DAY,
    grace_seconds: int = LATE_AFTER,
) -> StreamJob:
    """Turn consenting subscribers' window alerts into campaign triggers, at most one per ``cooldown_seconds``.

    Input must be in event-time order to within ``grace_seconds``. Only a subscriber's largest alert per window is
    considered, and suppressed alerts do not extend the cooldown. A record whose event time is after its arrival
    time is buffered until the stream reaches that event time.
    """
    start = window_start("event_ts", window)
    advances_watermark = is_not_future_event(records)
    stream = usable(records).select(
        *_SERIES_KEY,
        "usage",
        start.alias("window_start"),
        advances_watermark.alias("moves_clock"),
    )

    def emit_triggers(batch: DataFrame, step: int) -> None:
        # Cooldowns are committed last, so an applied step has already written its triggers.
        if cooldowns.has_applied(step):
            return
        totals = consent_filter.admit_summaries(
            batch.groupBy(*_SERIES_KEY, "window_start").agg(
                F.sum("usage").alias("total_usage")
            )
        )
        with cached(
            _apply_cooldown(
                filter_over_threshold(totals, threshold),
                cooldowns.read(),
                cooldown_seconds,
            )
        ) as triggers:
            sink(triggers, step)
            _update_cooldowns(cooldowns, triggers, cooldown_seconds, step)

    return ordered_job(
        "campaign triggers",
        stream,
        "window_start",
        emit_triggers,
        checkpoint,
        window + grace_seconds,
    )


def followup_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table of post-offer usage, with one row per offer, partitioned by the offer's UTC ``day``."""
    schema = (
        "offer_id bigint, number string, signature string, offered_at timestamp, records bigint, "
        "total_usage double, first_event_ts timestamp, day date"
    )
    return MergeTable(spark, root, schema, ["day"])


def usage_log(spark: SparkSession, root: str) -> BatchLog:
    """Return the usage history for matching late-arriving offers, partitioned by UTC ``day``.

    A batch reads only the partitions in its new offers' follow-up windows. The caller may delete partitions
    that predate every offer still to arrive.
    """
    return BatchLog(
        spark,
        root,
        "number string, signature string, usage double, event_ts timestamp, day date",
        ["day"],
    )


def _add_usage(offers: DataFrame, records: DataFrame, followup_days: int) -> DataFrame:
    """Update each offer's usage metrics with the ``records`` in the ``followup_days`` after it."""
    starts = offers.withColumnRenamed("offered_at", "start_ts")
    matched_usage = usage_after(
        starts, records, _SERIES_KEY, followup_days * DAY
    ).selectExpr(
        *_SERIES_KEY,
        "start_ts AS offered_at",
        "struct(records, total_usage, first_event_ts) AS found",
    )
    metrics = {
        "records": F.expr("records + coalesce(found.records, 0)"),
        "total_usage": F.expr("total_usage + coalesce(found.total_usage, 0)"),
        "first_event_ts": F.least("first_event_ts", "found.first_event_ts"),
    }
    return (
        null_safe_join(offers, matched_usage, [*_SERIES_KEY, "offered_at"], "left")
        .withColumns(metrics)
        .drop("found")
    )


def _shift_partitions(partitions: set[Partition], offsets: range) -> set[Partition]:
    return {
        (day + timedelta(days=offset),) for (day,) in partitions for offset in offsets
    }


def offer_followup_job(
    offers: DataFrame,
    records: DataFrame,
    consent_filter: ConsentGate,
    table: MergeTable,
    usage_history: BatchLog,
    checkpoint: str,
    followup_days: int = 3,
    interval: int = MERGE_INTERVAL,
) -> StreamJob:
    """Measure consenting subscribers' usage of the offered category in the ``followup_days`` after each offer.

    Either stream may lag the other by any amount: new offers are joined to historical usage, and all offers
    are joined to new usage. Only day partitions that can match are read. A stream-stream join would need
    unbounded state for both streams and would pair every offer with every record of a high-volume subscriber.
    """
    combined = offers.select(_OFFER_COLUMNS).unionByName(
        usable(records).where("signature IS NOT NULL").select(RECORD_FIELDS),
        allowMissingColumns=True,
    )
    stream = consent_filter.admit(combined).withColumn(
        "day", utc_date(F.coalesce("offered_at", "event_ts"))
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_usage = batch.where("offered_at IS NULL")
        new_offers = batch.where("offered_at IS NOT NULL").selectExpr(
            *_OFFER_COLUMNS,
            "0L AS records",
            "0D AS total_usage",
            "timestamp(NULL) AS first_event_ts",
            "day",
        )
        dates = batch.select("day", F.isnull("offered_at")).distinct().collect()
        offer_days = {(day,) for day, is_usage in dates if not is_usage}
        usage_days = {(day,) for day, is_usage in dates if is_usage}
        usage_history(new_usage, batch_id)

        if offer_days and batch_id > 0:
            earlier_usage = usage_history.read_before(
                batch_id, _shift_partitions(offer_days, range(followup_days + 1))
            )
            new_offers = _add_usage(new_offers, earlier_usage, followup_days)
        affected_partitions = offer_days | _shift_partitions(
            usage_days, range(-followup_days, 1)
        )
        with cached(
            table.read(affected_partitions).unionByName(new_offers)
        ) as candidate_offers:
            table.rewrite(
                _add_usage(candidate_offers, new_usage, followup_days),
                affected_partitions,
                batch_id,
            )

    return StreamJob(
        "offer follow-up", [publish(stream, merge_batch, checkpoint, interval=interval)]
    )


def stream_campaign_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign triggers derived from usage alerts, at most one per subscriber in 24 hours.

    Replays the records in event-time order through :func:`campaign_trigger_job`.
    """
    workspace = Workspace(spark, "campaign-triggers")
    records = load_table(spark, data_dir, "usage_records").select(
        *RECORD_FIELDS, "arrival_ts"
    )
    replay = Replay(workspace, (records, "event_ts"))
    cooldowns = cooldown_table(spark, workspace.path("pauses"))
    trigger_log = BatchLog(spark, workspace.path("campaign"), TRIGGER_SCHEMA)
    consent_filter = load_consent_filter(spark, data_dir)
    play(
        replay,
        campaign_trigger_job(
            replay.stream,
            consent_filter,
            cooldowns,
            trigger_log,
            workspace.path("checkpoint"),
        ),
    )
    return trigger_log.read()


def stream_offer_followup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage of the offered category in the three days after each campaign offer.

    Streams offers and records through :func:`offer_followup_job`.
    """
    workspace = Workspace(spark, "offer-followup")
    offers, records = (
        stream_table(spark, data_dir, name)
        for name in ("campaign_offers", "usage_records")
    )
    table = followup_table(spark, workspace.path("followups"))
    usage_history = usage_log(spark, workspace.path("usage"))
    consent_filter = load_consent_filter(spark, data_dir)
    offer_followup_job(
        offers,
        records,
        consent_filter,
        table,
        usage_history,
        workspace.path("checkpoint"),
    ).catch_up()
    return table.read().drop("day")


STREAM_CAMPAIGN_TRIGGERS_SQL = f"""
WITH RECURSIVE {CONSENTING_RECORDS},
sums AS (
    SELECT number, {window_start_sql(30)} AS window_start, signature, sum(usage) AS total_usage
    FROM kept GROUP BY ALL),
alerts AS (
    SELECT * FROM sums WHERE total_usage > 8000
    QUALIFY row_number() OVER (PARTITION BY number, window_start ORDER BY total_usage DESC, signature) = 1),
chain AS (
    SELECT number, 1 AS trigger_no, min(window_start) AS window_start FROM alerts GROUP BY number
    UNION ALL
    SELECT a.number, c.trigger_no + 1, min(a.window_start)
    FROM chain c JOIN alerts a ON a.number = c.number AND a.window_start >= c.window_start + INTERVAL 24 HOUR
    GROUP BY a.number, c.trigger_no)
SELECT number, trigger_no, window_start, signature, total_usage
FROM chain JOIN alerts USING (number, window_start)
"""

STREAM_OFFER_FOLLOWUP_USAGE_SQL = f"""
WITH {CONSENTING_RECORDS}, offers AS (SELECT * FROM campaign_offers SEMI JOIN agreed USING (number))
SELECT offer_id, o.number, o.signature, offered_at, count(event_ts) AS records,
       coalesce(sum(usage), 0) AS total_usage, min(event_ts) AS first_event_ts
FROM offers o LEFT JOIN kept k
  ON k.number = o.number AND k.signature = o.signature
 AND event_ts >= offered_at AND event_ts < offered_at + INTERVAL 72 HOUR
GROUP BY ALL
"""
