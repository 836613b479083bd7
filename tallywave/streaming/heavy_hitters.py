"""Heavy-hitter subscriber detection using a fixed-size Misra-Gries summary per day.

Batches are merged as in Agarwal et al., "Mergeable Summaries" (2012): add the counts, then subtract the
(k+1)-th largest from each. At most k counters stay positive, and regardless of row order and batch size,
each underestimates the true count by at most 1/(k+1) of the day's records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.plans.ranking import top_rows
from tallywave.schema import ARRIVAL_DAY, ARRIVAL_MONTH
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.tables import stream_table
from tallywave.sources.workspace import Workspace, cached
from tallywave.streaming.job import StreamJob
from tallywave.streaming.sinks import publish

COUNTERS = 200


def summary_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the table of counters per arrival day, with the day's exact record count under a null ``number``."""
    schema = "arrival_year int, arrival_month int, arrival_day int, number string, records bigint"
    return MergeTable(spark, root, schema, ARRIVAL_MONTH)


def _prune_counters(counts: DataFrame, max_counters: int) -> DataFrame:
    top_counts = top_rows(
        counts, ARRIVAL_DAY, [F.desc("records"), "number"], max_counters + 1, "rank"
    )
    decrement = F.max(
        F.when(F.col("rank") > max_counters, F.col("records")).otherwise(0)
    )
    reduced_count = F.col("records") - decrement.over(Window.partitionBy(ARRIVAL_DAY))
    return (
        top_counts.withColumn("records", reduced_count)
        .where("records > 0")
        .drop("rank")
    )


def heavy_subscriber_job(
    records: DataFrame, table: MergeTable, checkpoint: str, max_counters: int = COUNTERS
) -> StreamJob:
    """Merge each batch's record counts into a summary of at most ``max_counters`` subscribers per day."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        with cached(batch.groupBy(*ARRIVAL_DAY, "number").count()) as batch_counts:
            months = table.partitions_of(batch_counts)
            with_day_totals = batch_counts.selectExpr(
                *ARRIVAL_DAY, "explode(array(number, NULL))", "count"
            )
            counts = (
                table.read(months)
                .union(with_day_totals)
                .groupBy(*ARRIVAL_DAY, "number")
            )
            counts = counts.agg(F.sum("records").alias("records"))
            summaries = _prune_counters(
                counts.where("number IS NOT NULL"), max_counters
            )
            table.rewrite(
                summaries.union(counts.where("number IS NULL")), months, batch_id
            )

    stream = records.where("number IS NOT NULL").select(*ARRIVAL_DAY, "number")
    return StreamJob("heavy subscribers", [publish(stream, merge_batch, checkpoint)])


def heavy_subscribers(
    summaries: DataFrame, min_percent: float = 2, max_counters: int = COUNTERS
) -> DataFrame:
    """Return every subscriber with at least ``min_percent`` of a day's records.

    May include false positives that are below the threshold by no more than the summary's error bound.
    """
    day_records = F.max(F.when(F.isnull("number"), F.col("records"))).over(
        Window.partitionBy(ARRIVAL_DAY)
    )
    upper_bound = F.col("estimated_records") + F.col("day_records") / (max_counters + 1)
    return summaries.select(
        *ARRIVAL_DAY,
        "number",
        day_records.alias("day_records"),
        F.col("records").alias("estimated_records")
    ).where(
        F.isnotnull("number")
        & (upper_bound * 100 >= F.col("day_records") * min_percent)
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers with about 2% or more of a day's records, using a fixed-size streaming summary."""
    workspace = Workspace(spark, "heavy-subscribers")
    table = summary_table(spark, workspace.path("summaries"))
    records = stream_table(spark, data_dir, "usage_records")
    heavy_subscriber_job(records, table, workspace.path("checkpoint")).catch_up()
    return heavy_subscribers(table.read())
