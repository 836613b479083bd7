"""Deduplicate broker redeliveries before ingestion, keeping identical records sent as separate messages."""

from pyspark.sql import DataFrame, SparkSession

from tallywave.functions.clock import utc_date
from tallywave.sources.tables import TABLE_SCHEMAS, stream_table
from tallywave.sources.workspace import Workspace, cached
from tallywave.streaming.counts import CountLog
from tallywave.streaming.job import StreamJob
from tallywave.streaming.sinks import BatchLog, publish


def deduplicated_message_log(spark: SparkSession, root: str) -> BatchLog:
    """Return the log of deduplicated messages, partitioned by UTC date of arrival at the broker."""
    return BatchLog(
        spark, root, f"{TABLE_SCHEMAS['usage_messages']}, taken_on date", ["taken_on"]
    )


def message_deduplication_job(
    messages: DataFrame, message_log: BatchLog, checkpoint: str
) -> StreamJob:
    """Append each ``message_id`` to ``message_log`` once, regardless of the time between deliveries.

    A redelivery has the same arrival time as the original, so only that date's partition needs to be checked.
    This avoids keeping unbounded state for every ID ever seen.
    The job records ``deliveries`` and ``dropped`` counters.
    """
    count_log = CountLog(messages.sparkSession, checkpoint)

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        counts_by_date = dict(batch_df.groupBy("taken_on").count().collect())
        existing_ids = message_log.read_before(
            batch_id, [(day,) for day in counts_by_date]
        ).select("message_id")
        with cached(
            batch_df.distinct().join(existing_ids, "message_id", "left_anti")
        ) as new_messages:
            message_log(new_messages, batch_id)
            duplicate_count = sum(counts_by_date.values()) - new_messages.count()
        count_log.record(
            batch_id,
            {"deliveries": sum(counts_by_date.values()), "dropped": duplicate_count},
        )

    messages_with_date = messages.withColumn("taken_on", utc_date("arrival_ts"))
    return StreamJob(
        "redelivery filter",
        [publish(messages_with_date, append_new_messages, checkpoint)],
        count_log=count_log,
    )


def drop_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove broker redeliveries from the message feed to avoid double-counting usage.

    Returns each remaining message's ID, arrival time, payload digest and payload size.
    """
    workspace = Workspace(spark, "redeliveries")
    message_log = deduplicated_message_log(spark, workspace.path("feed"))
    messages = stream_table(spark, data_dir, "usage_messages")
    message_deduplication_job(
        messages, message_log, workspace.path("checkpoint")
    ).catch_up()
    return message_log.read().selectExpr(
        "message_id",
        "arrival_ts",
        "md5(payload) AS payload_md5",
        "octet_length(payload) AS payload_bytes",
    )


DROP_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT message_id, arrival_ts, md5(payload) AS payload_md5,
       octet_length(payload)::INT AS payload_bytes
FROM usage_messages
"""
