"""Ingest broker messages into the CSV lake, with deduplication and delivery reconciliation."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import FLUSH_INTERVAL, TIME_ZONE
from tallywave.functions.clock import arrival_date, local_date
from tallywave.operators.records import (
    add_arrival_partitions,
    decode_records,
    pseudonymize,
)
from tallywave.sources.appends import append_once
from tallywave.sources.files import Files
from tallywave.sources.lake import scan_lake_csv, write_lake
from tallywave.sources.messages import read_broker_stream
from tallywave.sources.workspace import cached
from tallywave.streaming.job import StreamJob
from tallywave.streaming.sinks import BatchLog, publish

_COUNTS = ["deliveries", "redeliveries", "rejected"]


def _delivery_counts(spark: SparkSession, checkpoint: str) -> BatchLog:
    schema = ", ".join(["arrival_date date", *(f"{name} bigint" for name in _COUNTS)])
    return BatchLog(spark, f"{checkpoint}/deliveries", schema)


def _consumer_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create an ID unique to this checkpoint, since a new checkpoint restarts batch IDs at 0."""
    files = Files(spark)
    marker_path = f"{checkpoint}/consumer"
    if not files.exists(marker_path):
        files.write_marker(marker_path, uuid.uuid4().hex[:12])
    return files.read_marker(marker_path)


def broker_ingest_job(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str],
    lake: str,
    checkpoint: str,
    flush_seconds: int = FLUSH_INTERVAL,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Consume a broker ``source`` and append each valid message, with its number hashed, to the CSV lake exactly once.

    Redeliveries keep the original broker timestamp, so seen IDs are partitioned by day and each batch reads only
    its own days. Rows, IDs and counts are all stored by batch ID, which makes batch retries idempotent.
    """
    Files(spark).make_folder(lake)
    seen_log = BatchLog(
        spark,
        f"{checkpoint}/seen",
        "message_id string, arrival_date date",
        ["arrival_date"],
    )
    counts_log = _delivery_counts(spark, checkpoint)
    consumer_id = _consumer_id(spark, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("deliveries"))
        ) as messages:
            days = messages.select("arrival_date").distinct().collect()
            seen_ids = seen_log.read_before(batch_id, days).selectExpr(
                "message_id", "true AS is_known"
            )
            decoded = pseudonymize(
                decode_records(messages.join(seen_ids, "message_id", "left"), tz=tz)
            )
            with cached(
                decoded.drop("payload").withColumn("is_new", F.isnull("is_known"))
            ) as flagged:
                valid = add_arrival_partitions(
                    flagged.where("is_new AND reject_reason IS NULL"), tz=tz
                )
                append_once(
                    spark,
                    lake,
                    f"{consumer_id}-{batch_id}",
                    partial(write_lake, valid, tz=tz),
                )
                seen_log(flagged.where("is_new"), batch_id)
                counts_log(_count(flagged), batch_id)

    deliveries = read_broker_stream(spark, source, options).withColumn(
        "arrival_date", local_date("arrival_ts", tz)
    )
    return StreamJob(
        "broker ingest",
        [
            publish(
                deliveries, write_batch, f"{checkpoint}/query", interval=flush_seconds
            )
        ],
    )


def _count(messages: DataFrame) -> DataFrame:
    return messages.groupBy("arrival_date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.expr("sum(deliveries) - count_if(is_new) AS redeliveries"),
        F.expr("count_if(is_new AND reject_reason IS NOT NULL) AS rejected"),
    )


def reconcile_deliveries(
    spark: SparkSession, lake: str, checkpoint: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Join daily delivery counts with lake totals. Expect ``deliveries = redeliveries + rejected + loaded``."""
    counts_by_day = _delivery_counts(spark, checkpoint).read().groupBy("arrival_date")
    lake_totals = (
        scan_lake_csv(spark, lake, tz)
        .groupBy(arrival_date().alias("arrival_date"))
        .agg(
            F.count("*").alias("loaded"),
            F.count_distinct("number").alias("subscribers"),
            F.sum("usage").alias("total_usage"),
        )
    )
    return (
        counts_by_day.agg(*[F.sum(name).alias(name) for name in _COUNTS])
        .join(lake_totals, "arrival_date", "left")
        .fillna(0)
    )
