"""Streaming output sinks. A sink is any callable that takes a micro-batch and its batch ID.

An error in a sink fails the batch, and Spark retries it with the same batch ID after a restart.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.sources.partitioned import Partition, PartitionedTable
from tallywave.sources.workspace import cached
from tallywave.streaming.job import Branch

Sink = Callable[[DataFrame, int], None]


class BatchLog:
    """An append-only table partitioned by batch ID. Retries overwrite their own output, so writes are exactly-once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ):
        self._table = PartitionedTable(
            spark, root, f"{schema}, batch bigint", [*partition_by, "batch"], format
        )
        self._columns = self._table.schema.names[:-1]
        self._is_partitioned = bool(partition_by)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(self._columns)
        if self._is_partitioned:
            self._table.replace_partitions(rows.withColumn("batch", F.lit(batch_id)))
        else:
            rows.write.format(self._table.format).mode("overwrite").save(
                self._table.folder((batch_id,))
            )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._table.read().drop("batch")

    def read_before(self, batch_id: int, partitions: Iterable[Partition]) -> DataFrame:
        """Read the rows that earlier batches wrote to ``partitions``, excluding any failed attempt at ``batch_id``."""
        return (
            self._table.read(partitions).where(F.col("batch") < batch_id).drop("batch")
        )

    def read_latest(self) -> DataFrame:
        """Read the latest non-empty batch. Intended for streams in complete output mode."""
        rows = self._table.read()
        (latest_batch_id,) = rows.agg(F.max("batch")).first()
        return rows.where(F.col("batch") == latest_batch_id).drop("batch")


def file_topic_sink(spark: SparkSession, root: str, format: str = "json") -> BatchLog:
    """Return a file-backed topic with a ``value`` column. Use ``text`` only if messages cannot contain line breaks."""
    return BatchLog(spark, root, "value string", format=format)


def broker_topic_sink(options: Mapping[str, str], format: str = "kafka") -> Sink:
    """Return a sink that writes ``value`` to a broker topic. The Spark connector must be on the classpath.

    Delivery is at-least-once: if a batch fails partway through, its messages are sent again.
    """

    def write_batch(messages: DataFrame, _batch_id: int) -> None:
        messages.select("value").write.format(format).options(**options).mode(
            "append"
        ).save()

    return write_batch


def as_json(rows: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message in a ``value`` column."""
    return rows.select(F.to_json(F.struct("*")).alias("value"))


def print_rows(rows: DataFrame, max_rows: int | None = None) -> None:
    """Print all rows, or the first ``max_rows``, without truncating values. Fetches one partition at a time."""
    display_rows = rows if max_rows is None else rows.limit(max_rows + 1)
    print(*rows.columns, sep=" | ")
    string_rows = display_rows.select(
        [display_rows[name].cast("string") for name in rows.columns]
    )
    for index, row in enumerate(string_rows.toLocalIterator()):
        print(*(["... and more rows"] if index == max_rows else row), sep=" | ")


def console_sink(title: str, max_rows: int | None = None) -> Sink:
    """Return a sink that prints each batch, optionally limited to ``max_rows``."""

    def print_batch(rows: DataFrame, batch_id: int) -> None:
        print(f"{title}, batch {batch_id}: {rows.count()} rows")
        print_rows(rows, max_rows)

    return print_batch


def through(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform`` to each batch before passing it to ``sink``."""
    return lambda rows, batch_id: sink(transform(rows), batch_id)


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that computes each batch once and writes it to all ``sinks``."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            for sink in sinks:
                sink(rows, batch_id)

    return write_batch if len(sinks) > 1 else sinks[0]


def publish(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    mode: str = "append",
    interval: int = 0,
) -> Branch:
    """Build a branch that writes the micro-batches of ``stream`` to ``sink``."""
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return Branch(writer, interval)
