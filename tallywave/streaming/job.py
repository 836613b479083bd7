"""Run groups of streaming queries continuously, until they catch up, or over replayed input."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallywave.streaming.counts import CountLog

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Branch:
    """One query of a job and its trigger interval in seconds; 0 runs micro-batches back to back."""

    writer: DataStreamWriter
    interval: int = 0


@dataclass
class StreamJob:
    """A group of streaming queries that start together and all stop if one fails.

    ``count_log`` records observed metrics and watermark drop counts after each batch.
    ``flush`` emits rows that are buffered waiting for later input; call it when a bounded input has ended.
    """

    name: str
    branches: list[Branch]
    flush: Callable[[], None] = lambda: None
    count_log: CountLog | None = None

    @property
    def counts(self) -> Counter:
        """The job's cumulative counters since its checkpoint was created."""
        return self.count_log.totals() if self.count_log else Counter()

    def run(self, until: Callable[[], bool] = lambda: False) -> None:
        """Run continuously, stopping when ``until`` returns true. If a branch fails, stop the others and raise."""
        writers = [
            b.writer.trigger(processingTime=f"{b.interval} seconds")
            for b in self.branches
        ]
        self._supervise(writers, until)

    def catch_up(self) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._supervise(
            [branch.writer.trigger(availableNow=True) for branch in self.branches],
            lambda: False,
        )

    def _supervise(
        self, writers: list[DataStreamWriter], until: Callable[[], bool]
    ) -> None:
        queries, last_reported = [], {}
        try:
            queries.extend(writer.start() for writer in writers)
            while (
                not all([query.awaitTermination(_POLL_SECONDS) for query in queries])
                and not until()
            ):
                self._report(queries, last_reported)
        finally:
            for query in queries:
                query.stop()
            self._report(queries, last_reported)

    def _report(self, queries: list[StreamingQuery], last_reported: dict) -> None:
        """Record metrics for batches newer than each branch's timestamp in ``last_reported``."""
        for branch_index, query in enumerate(queries if self.count_log else []):
            since = last_reported.get(branch_index, "")
            last_progress = query.lastProgress
            for progress in (
                query.recentProgress
                if last_progress and last_progress.timestamp > since
                else []
            ):
                last_reported[branch_index] = progress.timestamp
                if progress.numInputRows and progress.timestamp > since:
                    self.count_log.record(
                        progress.batchId, self._counts_of(progress), branch_index
                    )

    def _counts_of(self, progress: StreamingQueryProgress) -> Counter:
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped:
            log.warning(
                "%s, batch %d: dropped %d sums of closed windows",
                self.name,
                progress.batchId,
                dropped,
            )
        counts = Counter(sums_dropped_by_watermark=dropped)
        for metrics in progress.observedMetrics.values():
            counts.update(metrics.asDict())
        return counts


def play(replay: Iterable, *jobs: StreamJob) -> None:
    """Run ``jobs`` in order from their checkpoints after each replay step, then flush them at the end."""
    for _ in replay:
        for job in jobs:
            job.catch_up()
    for job in jobs:
        job.flush()
