"""Maintain a copy of the lake partitioned by event date, with incremental loads for late-arriving records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import arrival_date
from tallywave.functions.usage import finite_usage, sum_or_zero
from tallywave.operators.records import add_event_date
from tallywave.schema import ARRIVAL_MONTH, RECORD_SCHEMA
from tallywave.sources.partitioned import PartitionedTable, cluster_by_partition
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import RECORDS


def event_date_lake(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the lake table partitioned by ``event_date``, then by arrival month."""
    return PartitionedTable(
        spark, root, f"{RECORD_SCHEMA}, event_date date", ["event_date", *ARRIVAL_MONTH]
    )


def load_arrival_month(
    records: DataFrame,
    lake: PartitionedTable,
    year: int,
    month: int,
    tz: str = TIME_ZONE,
) -> None:
    """Load one arrival month's records into their event date partitions.

    Only that arrival month's partitions are overwritten. Rows loaded for other months are neither read nor
    rewritten, and reloading a month is idempotent.
    """
    month_records = records.where(
        (F.col("arrival_year") == year) & (F.col("arrival_month") == month)
    )
    lake.replace_partitions(
        cluster_by_partition(add_event_date(month_records, tz), ["event_date"])
    )


def compute_completeness_by_lag(records: DataFrame) -> DataFrame:
    """Compute record count, usage and cumulative completeness per ``event_date`` and arrival lag in days."""
    date_window = Window.partitionBy("event_date")
    cumulative_share = F.sum("records").over(date_window.orderBy("lag_days")) / F.sum(
        "records"
    ).over(date_window)
    return (
        records.groupBy(
            "event_date", F.datediff(arrival_date(), "event_date").alias("lag_days")
        )
        .agg(
            F.count("*").alias("records"),
            sum_or_zero(finite_usage()).alias("total_usage"),
        )
        .withColumn(
            "complete_share", F.when(F.isnotnull("event_date"), cumulative_share)
        )
    )


def repartition_lake_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the lake by event date, one arrival month at a time, and return completeness by arrival lag."""
    records = load_table(spark, data_dir, "usage_records")
    lake = event_date_lake(spark, Workspace(spark, "event-date-lake").path("lake"))
    for year, month in sorted(records.select(ARRIVAL_MONTH).distinct().collect()):
        load_arrival_month(records, lake, year, month)
    return compute_completeness_by_lag(lake.read())


REPARTITION_LAKE_BY_EVENT_DATE_SQL = f"""
WITH {RECORDS},
lags AS (
    SELECT event_date, (arrival_date - event_date)::INT AS lag_days, count(*) AS records,
           coalesce(sum(usage) FILTER (isfinite(usage)), 0) AS total_usage
    FROM records GROUP BY ALL)
SELECT *, if(event_date IS NULL, NULL, sum(records) OVER (d ORDER BY lag_days) / sum(records) OVER d)
              AS complete_share
FROM lags WINDOW d AS (PARTITION BY event_date)
"""
