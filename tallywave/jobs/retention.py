"""Enforce a retention period by rolling up old arrival days into totals without subscriber identifiers."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.clock import arrival_date
from tallywave.functions.usage import finite_usage, sum_or_zero
from tallywave.schema import ARRIVAL_DAY
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.partitioned import Partition, PartitionedTable
from tallywave.sources.record_lake import working_copy
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import RECORDS

RETENTION_DAYS = 30

_TOTALS_SCHEMA = (
    "arrival_year int, arrival_month int, arrival_day int, signature string, records bigint, "
    "total_usage double"
)


def expired_totals(spark: SparkSession, root: str) -> MergeTable:
    """Return the rollup table for expired days, with record counts and usage per day and category."""
    return MergeTable(spark, root, _TOTALS_SCHEMA, ["arrival_year"])


def _daily_totals(records: DataFrame) -> DataFrame:
    return records.groupBy(*ARRIVAL_DAY, "signature").agg(
        F.count("*").alias("records"), sum_or_zero(finite_usage()).alias("total_usage")
    )


def expire_days(
    lake: PartitionedTable,
    totals: MergeTable,
    remove_folder: Callable[[str], None],
    keep_days: int = RETENTION_DAYS,
    as_of_date: date | None = None,
) -> list[Partition]:
    """Persist totals for day partitions more than ``keep_days`` before ``as_of_date``, then remove those partitions.

    ``as_of_date`` defaults to the latest day with records in the lake.

    This library only deletes data it created, so the lake's owner must supply ``remove_folder``. It is called
    on a partition only after its totals are persisted. Totals are never recomputed: if removal is interrupted,
    the next run removes the rest of the partition without aggregating it again.
    """
    days = lake.partitions_of(lake.read())
    as_of_date = as_of_date or max((date(*day) for day in days), default=date.max)
    expired_days = sorted(
        day for day in days if as_of_date - date(*day) > timedelta(days=keep_days)
    )

    totals.recover()
    unsummarized_days = set(expired_days) - lake.partitions_of(totals.read())
    if unsummarized_days:
        years = {(year,) for year, _, _ in unsummarized_days}
        totals.rewrite(
            totals.read(years).unionByName(_daily_totals(lake.read(unsummarized_days))),
            years,
        )
    for day in expired_days:
        remove_folder(lake.folder(day))
    return expired_days


def usage_by_tier(lake: PartitionedTable, totals: PartitionedTable) -> DataFrame:
    """Return record counts and usage per day and category for expired (``summary``) and recent (``detail``) days."""
    summary = totals.read().withColumn("tier", F.lit("summary"))
    detail = _daily_totals(lake.read()).withColumn("tier", F.lit("detail"))
    return summary.unionByName(detail).select(
        arrival_date().alias("arrival_date"),
        "signature",
        "tier",
        "records",
        "total_usage",
    )


def expire_old_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 30-day retention period to a copy of the lake and return the resulting totals by tier."""
    workspace = Workspace(spark, "retention")
    lake = working_copy(workspace, load_table(spark, data_dir, "usage_records"))
    totals = expired_totals(spark, workspace.path("totals"))
    expire_days(lake, totals, workspace.remove)
    return usage_by_tier(lake, totals)


EXPIRE_OLD_PARTITIONS_SQL = f"""
WITH {RECORDS}
SELECT arrival_date, signature,
       if(arrival_date < (SELECT max(arrival_date) FROM records) - 30, 'summary', 'detail') AS tier,
       count(*) AS records, coalesce(sum(usage) FILTER (isfinite(usage)), 0) AS total_usage
FROM records GROUP BY arrival_date, signature
"""
