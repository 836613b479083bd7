"""Refresh the month tables incrementally on a schedule, including records that arrive just before month end."""

from datetime import datetime, timezone
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.jobs.month_tables import month_tables, write_month_tables
from tallywave.operators.records import usable
from tallywave.sources.files import Files
from tallywave.sources.partitioned import Partition
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import RECORDS

# One run on each side of a month boundary, where refreshing only the current month would miss records.
MONTH_END_RUNS = (
    datetime(2025, 10, 31, 23, 30, tzinfo=ZoneInfo(TIME_ZONE)),
    datetime(2025, 11, 1, 0, 30, tzinfo=ZoneInfo(TIME_ZONE)),
)
_AFTER_ALL_ARRIVALS = datetime(9999, 12, 31, tzinfo=timezone.utc)


def _previous_run_micros(spark: SparkSession, run_log: str) -> int | None:
    if not Files(spark).exists(run_log):
        return None
    runs = spark.read.schema("run_time timestamp").parquet(run_log)
    return runs.agg(F.max(F.unix_micros("run_time"))).first()[0]


def refresh_changed_months(
    records: DataFrame,
    target: str,
    run_log: str,
    run_time: datetime,
    snapshot: DataFrame | None = None,
    tz: str = TIME_ZONE,
) -> set[Partition]:
    """Overwrite the table for each month with new usable records since the last run, and return those months.

    Only ``records`` with an ``arrival_ts`` before ``run_time`` are processed, so choose a time up to which the
    lake is complete. The run is logged only after its tables are written, so a failed run is safe to retry.
    """
    spark = records.sparkSession
    tables = month_tables(spark, target)
    eligible = usable(records).where(F.col("arrival_ts") < run_time)
    watermark = _previous_run_micros(spark, run_log)
    new_records = (
        eligible
        if watermark is None
        else eligible.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(watermark)))
    )

    changed_months = tables.partitions_of(new_records)
    if changed_months:
        write_month_tables(
            eligible.where(tables.within(changed_months)),
            target,
            changed_months,
            snapshot,
            tz,
        )
    log_entry = spark.range(1, numPartitions=1).select(
        F.lit(run_time).alias("run_time")
    )
    log_entry.write.mode("append").parquet(run_log)
    return changed_months


def scheduled_profile_refresh(
    spark: SparkSession, data_dir: str, run_times: tuple[datetime, ...] = MONTH_END_RUNS
) -> DataFrame:
    """Return the month tables written by successive scheduled runs, each overwriting only months with new records.

    Replays a run at each of ``run_times``, followed by a final run that covers all records.
    """
    workspace = Workspace(spark, "scheduled-refresh")
    records = load_table(spark, data_dir, "usage_records")
    tables = month_tables(spark, workspace.path("profiles"))
    versions = []
    for run_no, run_time in enumerate([*run_times, _AFTER_ALL_ARRIVALS], start=1):
        changed_months = refresh_changed_months(
            records, tables.root, workspace.path("runs"), run_time
        )
        versions.append(
            materialize(
                tables.read(changed_months).select(F.lit(run_no).alias("run_no"), "*")
            )
        )
    return reduce(DataFrame.union, versions)


SCHEDULED_PROFILE_REFRESH_SQL = f"""
WITH {RECORDS},
first_seen AS (
    SELECT *, CASE WHEN arrival_ts < TIMESTAMPTZ '2025-10-31 23:30:00+01' THEN 1
                   WHEN arrival_ts < TIMESTAMPTZ '2025-11-01 00:30:00+01' THEN 2 ELSE 3 END AS first_run
    FROM usable),
seen AS (SELECT *, unnest(range(first_run, 4))::INT AS run_no FROM first_seen),
rewritten AS (
    SELECT * FROM seen
    QUALIFY bool_or(first_run = run_no) OVER (PARTITION BY run_no, arrival_year, arrival_month)),
daily AS (
    SELECT run_no, arrival_year, arrival_month, arrival_day, number, signature, event_hour,
           sum(usage) AS total
    FROM rewritten GROUP BY ALL)
SELECT run_no, arrival_year, arrival_month, number, signature, event_hour, avg(total) AS average_usage
FROM daily GROUP BY ALL
"""
