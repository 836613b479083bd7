"""Streaming ingestion of raw messages into the CSV lake, and of new lake files into typed records."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import FILES_PER_BATCH, FLUSH_INTERVAL, TIME_ZONE
from tallywave.operators.records import (
    REJECT_REASONS,
    add_arrival_partitions,
    decode_records,
    pseudonymize,
)
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.files import Files
from tallywave.sources.lake import (
    LAKE_COLUMNS,
    lake_writer,
    restore_lake,
    scan_lake_csv,
    stream_lake_csv,
)
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import PARSED_LAKE_LINES, PARSED_MESSAGES
from tallywave.streaming.counts import CountLog
from tallywave.streaming.job import Branch, StreamJob

_TYPED_SCHEMA = (
    "number string, signature string, usage double, event_ts timestamp, arrival_year int, arrival_month int, "
    "arrival_day int, malformed boolean"
)


def _decode_with_metrics(messages: DataFrame, tz: str) -> DataFrame:
    """Decode messages and attach observed metrics: ``messages``, ``rejected`` and a count per reject reason."""
    reason = F.col("reject_reason")
    return decode_records(messages, tz=tz).observe(
        "validation",
        F.count("*").alias("messages"),
        F.count(reason).alias("rejected"),
        *[F.count(F.when(reason == name, 1)).alias(name) for name in REJECT_REASONS],
    )


def ingest_job(
    messages: DataFrame,
    lake_path: str,
    checkpoint: str,
    flush_seconds: int = FLUSH_INTERVAL,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Validate a stream of ``payload`` and ``arrival_ts``, hash the subscriber numbers and append to the CSV lake.

    Each message is written to its arrival date partition exactly once across restarts. Identical messages are not
    deduplicated because records have no ID. Rejects are only counted; :func:`quarantine_job` persists them.
    """
    Files(messages.sparkSession).make_folder(lake_path)
    valid_records = _decode_with_metrics(messages, tz).where("reject_reason IS NULL")
    writer = lake_writer(
        add_arrival_partitions(pseudonymize(valid_records), tz=tz),
        lake_path,
        checkpoint,
        tz,
    )
    return StreamJob(
        "ingest",
        [Branch(writer, flush_seconds)],
        count_log=CountLog(messages.sparkSession, checkpoint),
    )


def quarantine_job(
    messages: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    flush_seconds: int = FLUSH_INTERVAL,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Append invalid messages, unmodified and with their ``reject_reason``, to a Parquet table.

    Payloads contain plaintext subscriber numbers, so keep the quarantine outside the lake and restrict access to it.
    """
    rejects = _decode_with_metrics(messages, tz).where("reject_reason IS NOT NULL")
    writer = rejects.select(*messages.columns, "reject_reason").writeStream.format(
        "parquet"
    )
    writer = writer.options(path=quarantine_path, checkpointLocation=checkpoint)
    count_log = CountLog(messages.sparkSession, checkpoint)
    return StreamJob("quarantine", [Branch(writer, flush_seconds)], count_log=count_log)


def typed_records_job(
    spark: SparkSession,
    lake_path: str,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Stream new CSV lake lines into a Parquet table as typed records with a ``malformed`` flag."""
    Files(spark).make_folder(output_path)
    writer = stream_lake_csv(spark, lake_path, files_per_batch, tz).writeStream.format(
        "parquet"
    )
    writer = writer.options(
        path=output_path, checkpointLocation=checkpoint
    ).partitionBy(ARRIVAL_MONTH)
    return StreamJob("typed records", [Branch(writer)])


def read_typed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`typed_records_job`."""
    return (
        spark.read.schema(_TYPED_SCHEMA)
        .parquet(path)
        .select(*LAKE_COLUMNS, "malformed")
    )


def ingest_messages_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into a pseudonymized CSV lake and return its contents."""
    workspace = Workspace(spark, "ingest")
    messages = stream_table(spark, data_dir, "usage_messages")
    ingest_job(
        messages, workspace.path("lake"), workspace.path("checkpoint")
    ).catch_up()
    return scan_lake_csv(spark, workspace.path("lake")).select(LAKE_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return their IDs, arrival times and reject reasons."""
    workspace = Workspace(spark, "quarantine")
    messages = stream_table(spark, data_dir, "usage_messages")
    quarantine_job(
        messages, workspace.path("rejects"), workspace.path("checkpoint")
    ).catch_up()
    reader = spark.read.schema(
        "message_id bigint, arrival_ts timestamp, reject_reason string"
    )
    return reader.parquet(workspace.path("rejects"))


def stream_lake_files(
    spark: SparkSession, data_dir: str, max_batches: int = 3
) -> DataFrame:
    """Stream the CSV lake's backlog in up to ``max_batches`` micro-batches and return the typed records."""
    workspace = Workspace(spark, "typed-records")
    lake_path = workspace.path("lake")
    output_path = workspace.path("records")
    restore_lake(load_table(spark, data_dir, "lake_lines"), lake_path)
    file_count = Files(spark).count_matches(f"{lake_path}/year=*/month=*/day=*/*")
    files_per_batch = max(FILES_PER_BATCH, math.ceil(file_count / max_batches))
    typed_records_job(
        spark, lake_path, output_path, workspace.path("checkpoint"), files_per_batch
    ).catch_up()
    workspace.remove(lake_path)
    return read_typed_records(spark, output_path)


INGEST_MESSAGES_TO_LAKE_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT md5(number) AS number, signature, usage, event_ts, arrival_year, arrival_month, arrival_day FROM valid
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT message_id, arrival_ts, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

STREAM_LAKE_FILES_SQL = f"""
WITH {PARSED_LAKE_LINES}
SELECT number, signature, usage, event_ts, arrival_year, arrival_month, arrival_day,
       reject_reason IS NOT NULL AS malformed
FROM parsed WHERE line_text <> '' AND NOT is_header
"""
