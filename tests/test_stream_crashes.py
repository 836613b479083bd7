"""Check that results stay exact when a stream crashes after writing a batch but before Spark commits it."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallywave.sizing import ROWS_PER_SLICE
from tallywave.streaming.job import StreamJob
from tests.support import Interrupted, assert_matches_sql, discover_queries_with_sql

QUERIES = discover_queries_with_sql()
STREAMING_QUERIES = [
    "drop_redelivered_messages",
    "live_watermark_drops",
    "merge_consent_updates",
    "merge_profile_increments",
    "messages_to_live_alerts",
    "monitor_usage",
    "monitor_usage_last_15_minutes",
    "route_late_records",
    *(
        name
        for name in QUERIES
        if name.startswith("stream_") and name != "stream_lake_files"
    ),
]


@pytest.fixture(scope="module")
def comparisons(spark, awkward_dir):
    """Run the streams concurrently. Every stream crashes and restarts after each of its first two batches."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = StreamJob.catch_up
    restarts = []

    def foreach_batch_with_crashes(writer, sink):
        batches_to_fail = {0, 1}

        def write_and_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id in batches_to_fail:
                batches_to_fail.remove(batch_id)
                raise Interrupted

        return original_foreach_batch(writer, write_and_crash)

    def catch_up_with_restarts(job):
        try:
            original_catch_up(job)
        except StreamingQueryException as error:
            if f"{Interrupted.__module__}.{Interrupted.__name__}" not in str(error):
                raise
            restarts.append(job.name)
            catch_up_with_restarts(job)

    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        assert assert_matches_sql(query(session, awkward_dir), awkward_dir, sql)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_SLICE, "1100")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crashes)
        patch.setattr(StreamJob, "catch_up", catch_up_with_restarts)
        yield {name: pool.submit(compare, name) for name in STREAMING_QUERIES}
    assert len(restarts) > len(STREAMING_QUERIES)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_matches_reference_sql_after_crashes(comparisons, name):
    comparisons[name].result()
