"""Buffering that makes the results of a time-ordered stream independent of micro-batch boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.defaults import MICROS_PER_SECOND, STEP_INTERVAL
from tallywave.sources.files import Files
from tallywave.sources.workspace import cached
from tallywave.streaming.job import StreamJob
from tallywave.streaming.sinks import Sink, publish

_MIN_TIME = -(2**62)


class _ReorderBuffer:
    """Emits the rows older than the watermark and buffers the rest for the next batch.

    The buffer alternates between two directories, so a retried batch can still read the previous batch's
    buffered rows. Batch ``n`` is emitted as step ``2n``, and a flush after it as step ``2n + 1``.
    """

    def __init__(
        self,
        stream: DataFrame,
        time_col: str,
        sink: Sink,
        buffer_dir: str,
        grace_seconds: int,
        context: int,
    ):
        self._reader = stream.sparkSession.read.schema(stream.schema)
        self._files = Files(stream.sparkSession)
        self._micros = F.unix_micros(time_col)
        self._process = sink
        self._slots = [f"{buffer_dir}/even", f"{buffer_dir}/odd"]
        self._grace_micros = grace_seconds * MICROS_PER_SECOND
        self._context_micros = context * MICROS_PER_SECOND

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        slot_dir = self._slots[batch_id % 2]
        previous_dir = self._slots[(batch_id - 1) % 2]
        with cached(
            batch.unionByName(self._held(previous_dir)) if batch_id > 0 else batch
        ) as rows:
            (max_micros,) = rows.where("moves_clock").agg(F.max(self._micros)).first()
            watermark = (
                _MIN_TIME if max_micros is None else max_micros
            ) - self._grace_micros
            should_emit = (self._micros < watermark) | F.col("is_context")
            self._pass_on(rows.where(should_emit), 2 * batch_id)

            buffered = rows.where(self._micros >= watermark - self._context_micros)
            buffered.withColumn("is_context", should_emit).write.mode(
                "overwrite"
            ).parquet(slot_dir)
        self._files.write_marker(f"{slot_dir}/_batch", str(batch_id))

    def flush(self) -> None:
        """Emit the rows buffered by the last batch, unless they have already been flushed."""
        batch_id = max(
            int(self._files.read_marker(f"{slot_dir}/_batch") or -1)
            for slot_dir in self._slots
        )
        slot_dir = self._slots[batch_id % 2]
        if batch_id >= 0 and not self._files.exists(f"{slot_dir}/_flushed"):
            self._pass_on(self._held(slot_dir), 2 * batch_id + 1)
            self._files.write_marker(f"{slot_dir}/_flushed")

    def _held(self, slot_dir: str) -> DataFrame:
        buffered = self._reader.parquet(slot_dir)
        return (
            buffered.withColumn("is_context", F.lit(True))
            if self._files.exists(f"{slot_dir}/_flushed")
            else buffered
        )

    def _pass_on(self, rows: DataFrame, step: int) -> None:
        rows = rows.drop("moves_clock")
        self._process(
            (
                rows
                if self._context_micros
                else rows.where("NOT is_context").drop("is_context")
            ),
            step,
        )


def is_not_future_event(records: DataFrame) -> Column:
    """Check that ``event_ts`` is no later than ``arrival_ts``, or the current time if that column is absent."""
    return F.col("event_ts") <= (
        F.col("arrival_ts")
        if "arrival_ts" in records.columns
        else F.current_timestamp()
    )


def ordered_job(
    name: str,
    stream: DataFrame,
    time_col: str,
    sink: Sink,
    checkpoint: str,
    grace_seconds: int = 0,
    context: int = 0,
    interval: int = STEP_INTERVAL,
) -> StreamJob:
    """Build a job that calls ``sink`` with consecutive ranges of ``time_col``, never splitting equal timestamps.

    Rows are buffered until the watermark (the latest time seen minus ``grace_seconds``) passes them, so the source
    may be out of order by up to ``grace_seconds``. Later rows are emitted with the next range rather than dropped.

    If the stream has a ``moves_clock`` column, only rows where it is true advance the watermark. Other rows, such
    as those future-dated by clock skew, wait for the watermark without causing any rows to be emitted early.

    If ``context`` is set, each range includes that many seconds of lookback rows, flagged as ``is_context``.
    """
    advances_watermark = (
        F.col("moves_clock") if "moves_clock" in stream.columns else F.lit(True)
    )
    stream = stream.withColumns(
        {"moves_clock": advances_watermark, "is_context": F.lit(False)}
    )
    buffer = _ReorderBuffer(
        stream, time_col, sink, f"{checkpoint}/held", grace_seconds, context
    )
    return StreamJob(
        name,
        [publish(stream, buffer, f"{checkpoint}/query", interval=interval)],
        buffer.flush,
    )
