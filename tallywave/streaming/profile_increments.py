"""Update the monthly profile incrementally by merging new records instead of recomputing the month."""

from pyspark.sql import DataFrame, SparkSession

from tallywave.defaults import MERGE_INTERVAL, TIME_ZONE
from tallywave.operators.profiles import merge_totals, profile_totals, with_averages
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, cached
from tallywave.sql_fragments import RECORDS, profile_sql
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import publish

_SCHEMA = (
    "arrival_year int, arrival_month int, number string, signature string, event_hour int, active_days int, "
    "total_usage double, average_usage double, day_mask bigint"
)


def running_profile_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the profile table, partitioned by arrival month, with the totals and active-day bitmask for merging."""
    return MergeTable(spark, root, _SCHEMA, ARRIVAL_MONTH)


def profile_merge_job(
    records: DataFrame,
    table: MergeTable,
    checkpoint: str,
    interval: int = MERGE_INTERVAL,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Merge each batch into the affected month partitions. The result matches a full refresh."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        with cached(profile_totals(batch_df, tz)) as increments:
            if months := table.partitions_of(increments):
                totals = merge_totals(
                    table.read(months).select(increments.columns).union(increments)
                )
                table.rewrite(with_averages(totals), months, batch_id)

    return StreamJob(
        "profile merge", [publish(records, merge_batch, checkpoint, interval=interval)]
    )


def merge_profile_increments(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Build the monthly profile incrementally, merging each batch instead of recomputing the month.

    Replays the records through :func:`profile_merge_job` and returns the stored profile.
    """
    workspace = Workspace(spark, "profile-merge")
    replay = Replay(
        workspace,
        (load_table(spark, data_dir, "usage_records"), "arrival_ts"),
        at_least=min_batches,
    )
    table = running_profile_table(spark, workspace.path("profile"))
    play(replay, profile_merge_job(replay.stream, table, workspace.path("checkpoint")))
    return table.read().drop("day_mask")


MERGE_PROFILE_INCREMENTS_SQL = f"""
WITH {RECORDS}, {profile_sql('usable')}
SELECT arrival_year, arrival_month, number, signature, event_hour, count(*)::INT AS active_days,
       sum(daily.total_usage) AS total_usage, avg(daily.total_usage) AS average_usage
FROM daily GROUP BY ALL
"""
