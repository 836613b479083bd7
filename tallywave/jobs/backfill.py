"""Batch equivalents of the streaming jobs, for backfilling historical data and stream outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import ALERT_THRESHOLD, ALERT_WINDOW, LATE_AFTER, TIME_ZONE
from tallywave.errors import VerificationError
from tallywave.functions.clock import arrival_date, delay_seconds
from tallywave.operators.consent import consenting_records
from tallywave.operators.records import (
    add_arrival_partitions,
    decode_records,
    pseudonymize,
    usable,
)
from tallywave.operators.windows import usage_per_window
from tallywave.schema import ARRIVAL_DAY, RECORD_FIELDS
from tallywave.sources.appends import append_once
from tallywave.sources.archive import append_archive, scan_archive
from tallywave.sources.partitioned import cluster_if_scattered, replace_table
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import (
    CONSENTING_RECORDS,
    DELAY,
    PARSED_MESSAGES,
    window_start_sql,
)


def backfill_messages(
    messages: DataFrame, archive: str, late_after: int = LATE_AFTER, tz: str = TIME_ZONE
) -> DataFrame:
    """Pseudonymize valid messages, append them to an archive lake and reconcile the row counts.

    Returns the ``messages`` and ``rejected`` counts for each ``arrival_date`` in this load, along with the archive's
    current totals for that day. No other partitions are scanned. Raises ``VerificationError`` if the rows written
    do not match the valid message count. Loads are identified by a hash of their messages, so reruns are idempotent.
    However, records have no id, so a message included in two different loads is duplicated in the archive.
    """
    spark = messages.sparkSession
    decoded = pseudonymize(
        decode_records(add_arrival_partitions(messages, tz=tz), tz=tz)
    )
    digest = F.xxhash64("payload", "arrival_ts").alias("digest")
    decoded = materialize(
        decoded.select(
            *RECORD_FIELDS, "arrival_ts", *ARRIVAL_DAY, "reject_reason", digest
        )
    )
    input_stats = materialize(
        decoded.groupBy(ARRIVAL_DAY).agg(
            F.count("*").alias("messages"),
            F.count("reject_reason").alias("rejected"),
            F.sum(F.col("digest").cast("decimal(38, 0)")).alias("digest"),
        )
    )
    days = input_stats.collect()
    load_id = f"load-{sum(int(day.digest) for day in days) % 2**64:016x}"
    valid = decoded.where("reject_reason IS NULL")
    append_once(
        spark,
        archive,
        load_id,
        lambda path: append_archive(cluster_if_scattered(valid, ARRIVAL_DAY), path),
    )

    archive_stats = (
        scan_archive(spark, archive, [day[:3] for day in days], file_names=True)
        .groupBy(ARRIVAL_DAY)
        .agg(
            F.count_if(F.col("file_name").startswith(load_id)).alias("own"),
            F.count("*").alias("loaded"),
            F.count_distinct("number").alias("subscribers"),
            F.sum("usage").alias("total_usage"),
            F.count_if(delay_seconds() > late_after).alias("late_records"),
        )
    )
    reconciliation = materialize(
        input_stats.drop("digest").join(archive_stats, ARRIVAL_DAY, "left").fillna(0)
    )
    if mismatches := reconciliation.where("own <> messages - rejected").collect():
        raise VerificationError(
            f"these days do not hold the load's valid messages: {mismatches}"
        )
    return reconciliation.select(arrival_date().alias("arrival_date"), "*").drop(
        *ARRIVAL_DAY, "own"
    )


def backfill_windows(
    records: DataFrame,
    target: str,
    window: int = ALERT_WINDOW,
    threshold: float = ALERT_THRESHOLD,
    late_after: int = LATE_AFTER,
) -> DataFrame:
    """Overwrite the table at ``target`` with the monitor's metrics for every window of ``records``."""
    counts = {
        "records": F.lit(1),
        "late_records": (delay_seconds() > late_after).cast("int"),
    }
    window_metrics = usage_per_window(usable(records), window, also_sum=counts).select(
        "number",
        "signature",
        "window_start",
        "window_end",
        "records",
        "total_usage",
        "late_records",
        (F.col("total_usage") > threshold).alias("is_alert"),
    )
    return replace_table(window_metrics, target)


def backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored messages into a dedicated archive lake and return the reconciliation per arrival date."""
    archive = Workspace(spark, "backfill-lake").path("archive")
    return backfill_messages(load_table(spark, data_dir, "usage_messages"), archive)


def window_usage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the monitor's 30-second window metrics for consenting subscribers over the full history."""
    target = Workspace(spark, "window-backfill").path("figures")
    return backfill_windows(consenting_records(spark, data_dir), target)


BACKFILL_LAKE_SQL = f"""
WITH {PARSED_MESSAGES}, judged AS (SELECT *, reject_reason IS NULL AS is_valid FROM parsed)
SELECT arrival_date, count(*) AS messages, count(reject_reason) AS rejected,
       count(*) FILTER (is_valid) AS loaded, count(DISTINCT number) FILTER (is_valid) AS subscribers,
       coalesce(sum(usage) FILTER (is_valid), 0) AS total_usage,
       count(*) FILTER (is_valid AND {DELAY} > 100) AS late_records
FROM judged GROUP BY ALL
"""

WINDOW_USAGE_BACKFILL_SQL = f"""
WITH {CONSENTING_RECORDS}, placed AS (SELECT *, {window_start_sql(30)} AS window_start FROM kept)
SELECT number, signature, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS records,
       sum(usage) AS total_usage, count(*) FILTER (delay > 100) AS late_records, sum(usage) > 8000 AS is_alert
FROM placed GROUP BY ALL
"""
