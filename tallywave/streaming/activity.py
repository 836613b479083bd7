"""Subscriber activity jobs: sessionization and detection of multi-day inactivity.

Both jobs pre-aggregate each batch to one row per subscriber and time slot before the shuffle, so the data
sorted per subscriber grows with the time range rather than with traffic volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import DAY, MERGE_INTERVAL, MICROS_PER_SECOND, MINUTE
from tallywave.functions.clock import slot, utc_date
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.records import usable
from tallywave.sources.merge_tables import MergeTable, SubscriberTable, UpsertTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace, cached
from tallywave.sql_fragments import CONSENTING_RECORDS
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import publish

SESSION_GAP = 5 * MINUTE
INACTIVITY_THRESHOLD = 3 * DAY


def session_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the session table, partitioned by UTC start ``day`` (null for sessions longer than a day).

    A session that overlaps a timestamp is therefore in the partition for that day, the previous day, or null.
    """
    schema = (
        "number string, session_start timestamp, session_end timestamp, records bigint, total_usage double, "
        "signature_set array<string>, day date"
    )
    return MergeTable(spark, root, schema, ["day"])


def merge_activity_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each subscriber's activity spans that overlap or are at most ``gap`` seconds apart."""
    window = Window.partitionBy("number").orderBy("session_start", "session_end")
    start = F.unix_micros("session_start")
    end = F.unix_micros("session_end")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap", start - max_previous_end > gap * MICROS_PER_SECOND
        )
        .withColumn("session_no", F.count_if("follows_gap").over(window))
        .groupBy("number", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
            F.sum("total_usage").alias("total_usage"),
            F.array_distinct(F.flatten(F.collect_list("signature_set"))).alias(
                "signature_set"
            ),
        )
        .withColumn(
            "day",
            F.when(end - start <= DAY * MICROS_PER_SECOND, utc_date("session_start")),
        )
        .drop("session_no")
    )


def session_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    table: MergeTable,
    checkpoint: str,
    gap: int = SESSION_GAP,
    interval: int = MERGE_INTERVAL,
) -> StreamJob:
    """Maintain a table of consenting subscribers' sessions, which end after more than ``gap`` idle seconds.

    The table also serves as the job's state. Sessions are never finalized, so an arbitrarily late record can
    extend one or merge two. Spark's ``session_window`` supports this only if state is never evicted.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        # Slots are `gap` seconds long, so a subscriber's records in one slot always belong to the same session.
        spans = batch_df.groupBy("number", slot("event_ts", gap).alias("slot")).agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("records"),
            F.sum("usage").alias("total_usage"),
            F.collect_set("signature").alias("signature_set"),
        )
        with cached(consent_filter.admit_summaries(spans)) as spans:
            first_day = utc_date(F.col("session_start") - timedelta(seconds=DAY + gap))
            last_day = utc_date(F.col("session_end") + timedelta(seconds=gap))
            days = table.partitions_of(
                spans.select(F.explode(F.sequence(first_day, last_day)).alias("day"))
            )
            if days:
                partitions = days | {(None,)}
                existing = table.read(partitions).drop("day")
                table.rewrite(
                    merge_activity_spans(existing.unionByName(spans.drop("slot")), gap),
                    partitions,
                    batch_id,
                )

    return StreamJob(
        "sessions",
        [publish(usable(records), merge_batch, checkpoint, interval=interval)],
    )


def last_seen_table(
    spark: SparkSession, root: str, n_buckets: int = 8
) -> SubscriberTable:
    """Return the table of each subscriber's last-seen timestamp."""
    return SubscriberTable(
        spark, root, "number string, last_seen_at timestamp", n_buckets
    )


def inactivity_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of inactivity periods, partitioned by UTC start ``month``; ``resumed_at`` is null if ongoing."""
    schema = "number string, last_seen_at timestamp, resumed_at timestamp, month date"
    return UpsertTable(spark, root, schema, ["number", "last_seen_at"], ["month"])


def inactivity_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    state: SubscriberTable,
    output: UpsertTable,
    checkpoint: str,
    threshold: int = INACTIVITY_THRESHOLD,
    interval: int = MERGE_INTERVAL,
) -> StreamJob:
    """Report consenting subscribers with no records for more than ``threshold`` seconds.

    The stream must be in arrival order; its latest arrival time acts as the watermark. An inactivity period is
    written in the batch where the watermark passes its deadline, and is updated when the subscriber resumes.
    """
    last_seen = F.unix_micros("last_seen_at")
    deadline = last_seen + threshold * MICROS_PER_SECOND

    def detect_inactivity(batch_df: DataFrame, batch_id: int) -> None:
        # The state table is written last, so if it has this batch, the output table has it too.
        if state.has_applied(batch_id):
            return
        existing = state.read().selectExpr(
            "number", "last_seen_at AS arrival_ts", "true AS is_known"
        )
        # An inactivity period is longer than a slot, so only each slot's first and last arrivals are needed.
        slots = (
            existing.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("number", slot("arrival_ts", threshold).alias("slot"))
            .agg(
                F.min("arrival_ts").alias("first_seen_at"),
                F.max("arrival_ts").alias("last_seen_at"),
                F.max(F.when(F.col("is_known"), F.unix_micros("arrival_ts"))).alias(
                    "known_micros"
                ),
            )
        )
        resumed_at = F.lead("first_seen_at").over(
            Window.partitionBy("number").orderBy("slot")
        )
        with cached(
            consent_filter.admit_summaries(slots).withColumn("resumed_at", resumed_at)
        ) as spans:
            previous_watermark, watermark = spans.agg(
                F.max("known_micros"), F.max(last_seen)
            ).first()
            ended = F.unix_micros("resumed_at") > deadline
            started = (
                F.isnull("resumed_at")
                & (deadline < watermark)
                & ~(deadline < previous_watermark).eqNullSafe(True)
            )
            updates = spans.where(ended | started).withColumn(
                "month", F.trunc(utc_date("last_seen_at"), "month")
            )
            output.upsert(updates, batch_id)
            latest = state.with_bucket(spans.where("resumed_at IS NULL"))
            state.rewrite(latest, state.all_buckets, batch_id)

    arrivals = records.select("number", "arrival_ts")
    return StreamJob(
        "silent subscribers",
        [publish(arrivals, detect_inactivity, checkpoint, interval=interval)],
    )


def stream_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consenting subscriber's usage sessions with their time range, volume and signature count.

    Streams the records through :func:`session_job`.
    """
    workspace = Workspace(spark, "sessions")
    table = session_table(spark, workspace.path("sessions"))
    records = stream_table(spark, data_dir, "usage_records")
    session_job(
        records,
        load_consent_filter(spark, data_dir),
        table,
        workspace.path("checkpoint"),
    ).catch_up()
    return (
        table.read()
        .withColumn("signatures", F.size("signature_set"))
        .drop("signature_set", "day")
    )


def stream_silent_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consenting subscribers' inactivity periods longer than three days, and when each ended.

    Replays the records in arrival order through :func:`inactivity_job`.
    """
    workspace = Workspace(spark, "silences")
    records = load_table(spark, data_dir, "usage_records").select(
        "number", "arrival_ts"
    )
    replay = Replay(workspace, (records, "arrival_ts"))
    state = last_seen_table(spark, workspace.path("sightings"))
    output = inactivity_table(spark, workspace.path("silences"))
    consent_filter = load_consent_filter(spark, data_dir)
    play(
        replay,
        inactivity_job(
            replay.stream, consent_filter, state, output, workspace.path("checkpoint")
        ),
    )
    return output.read().drop("month")


STREAM_USAGE_SESSIONS_SQL = f"""
WITH {CONSENTING_RECORDS},
gaps AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY number ORDER BY event_ts) AS gap
    FROM kept),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY number ORDER BY event_ts) AS session_no
    FROM gaps)
SELECT number, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS records,
       sum(usage) AS total_usage, count(DISTINCT signature)::INT AS signatures
FROM numbered GROUP BY number, session_no
"""

STREAM_SILENT_SUBSCRIBERS_SQL = f"""
WITH {CONSENTING_RECORDS},
sightings AS (
    SELECT number, arrival_ts AS last_seen_at,
           lead(arrival_ts) OVER (PARTITION BY number ORDER BY arrival_ts) AS resumed_at
    FROM (SELECT DISTINCT number, arrival_ts FROM consenting))
SELECT * FROM sightings
WHERE coalesce(resumed_at, (SELECT max(arrival_ts) FROM consenting)) > last_seen_at + INTERVAL 72 HOUR
"""
