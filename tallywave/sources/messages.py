"""Sources of raw usage messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.sources.tables import TABLE_SCHEMAS

# Record schema of Spark's Kafka source.
BROKER_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
# Source format for broker records that were dumped to Parquet files.
TOPIC_DUMP = "topic-dump"


def read_message_stream(
    spark: SparkSession, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a stream of messages as a binary ``payload`` and its ``arrival_ts``.

    ``format`` is ``parquet`` for files with these columns, ``text`` for files with one message per line (the
    file modification time is used as the arrival time), or any format supported by :func:`read_broker_stream`.
    """
    if format == "parquet":
        return spark.readStream.schema(TABLE_SCHEMAS["usage_messages"]).load(
            format=format, **options
        )
    if format == "text":
        lines = spark.readStream.load(format=format, **options)
        return lines.selectExpr(
            "binary(value) AS payload", "_metadata.file_modification_time AS arrival_ts"
        )
    return read_broker_stream(spark, format, options)


def read_broker_stream(
    spark: SparkSession, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a broker stream as ``message_id``, ``payload`` and ``arrival_ts`` (the broker timestamp).

    ``format`` is ``kafka``, another connector with the same schema, or ``TOPIC_DUMP``. The message ID is the
    record key, falling back to the topic, partition and offset when the key is null.
    """
    reader = spark.readStream.options(**options)
    records = (
        reader.schema(BROKER_SCHEMA).format("parquet")
        if format == TOPIC_DUMP
        else reader.format(format)
    ).load()
    message_id = F.coalesce(
        F.hex("key"), F.concat_ws("/", "topic", "partition", "offset")
    )
    return records.select(
        message_id.alias("message_id"),
        F.col("value").cast("binary").alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
    )
