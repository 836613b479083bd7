"""Maintain the month tables: one usage profile per arrival month, fully overwritten on each refresh."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallywave.defaults import TIME_ZONE
from tallywave.operators.consent import filter_summaries_by_consent, load_consents
from tallywave.operators.profiles import (
    daily_hourly_sums,
    hourly_usage_profile,
    signature_hour_totals,
)
from tallywave.schema import ARRIVAL_MONTH, PROFILE_SCHEMA
from tallywave.sources.lake import current_month, lake_months, restore_lake, scan_month
from tallywave.sources.partitioned import Partition, PartitionedTable
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import (
    CONSENTING_RECORDS,
    PARSED_LAKE_LINES,
    RECORDS,
    profile_sql,
)

DAILY_SUMMARY_SCHEMA = (
    "arrival_year int, arrival_month int, arrival_day int, number string, signature string, event_hour int, "
    "total_usage double, records bigint"
)


def month_tables(
    spark: SparkSession, target: str, format: str = "parquet"
) -> PartitionedTable:
    """Return the month tables under ``target``. SQL can query them by path, as in ``FROM parquet.`<target>```."""
    return PartitionedTable(spark, target, PROFILE_SCHEMA, ARRIVAL_MONTH, format)


def write_month_tables(
    records: DataFrame,
    target: str,
    months: Iterable[Partition],
    snapshot: DataFrame | None = None,
    tz: str = TIME_ZONE,
    format: str = "parquet",
) -> None:
    """Overwrite the tables for ``months`` with the profile of ``records``, the full input for those months.

    A month without usable records ends up empty. The profile covers every subscriber, unless a consent
    ``snapshot`` restricts it to those who granted consent.
    """
    profile = hourly_usage_profile(records, tz)
    if snapshot is not None:
        profile = filter_summaries_by_consent(profile, snapshot)
    month_tables(records.sparkSession, target, format).replace_partitions(
        profile, including=months
    )


def refresh_month(
    spark: SparkSession,
    lake_path: str,
    target: str,
    month: tuple[int, int] | None = None,
    snapshot: DataFrame | None = None,
    tz: str = TIME_ZONE,
    format: str = "parquet",
) -> None:
    """Rebuild one month's table from the CSV lake. Defaults to the current month in ``tz``.

    Reads only that month's partitions and skips malformed lines. The refresh is idempotent.
    """
    month = month or current_month(tz)
    records = scan_month(spark, lake_path, *month, tz).where("NOT malformed")
    write_month_tables(records, target, [month], snapshot, tz, format)


def write_daily_summary(
    records: DataFrame, target: str, tz: str = TIME_ZONE
) -> PartitionedTable:
    """Write usage per day, subscriber, category and hour, overwriting the affected arrival month partitions."""
    table = PartitionedTable(
        records.sparkSession, target, DAILY_SUMMARY_SCHEMA, ARRIVAL_MONTH
    )
    table.replace_partitions(daily_hourly_sums(records, tz))
    return table


def refresh_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every month's profile from the CSV lake and return the month tables."""
    workspace = Workspace(spark, "refresh-monthly-profile")
    lake_path = workspace.path("lake")
    target = workspace.path("profiles")
    restore_lake(load_table(spark, data_dir, "lake_lines"), lake_path)
    for month in lake_months(spark, lake_path):
        refresh_month(spark, lake_path, target, month)
    workspace.remove(lake_path)
    return month_tables(spark, target).read()


def consented_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the month tables for consenting subscribers only, and return them."""
    tables = month_tables(spark, Workspace(spark, "consented-profile").path("profiles"))
    records = load_table(spark, data_dir, "usage_records")
    write_month_tables(
        records,
        tables.root,
        tables.partitions_of(records),
        load_consents(spark, data_dir),
    )
    return tables.read()


def signature_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month tables and sum the subscriber averages per month, category and hour of day."""
    tables = month_tables(
        spark, Workspace(spark, "signature-hour-report").path("profiles")
    )
    tables.create(hourly_usage_profile(load_table(spark, data_dir, "usage_records")))
    return signature_hour_totals(tables.read()).drop("subscribers")


def daily_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of usage per subscriber, category, arrival day and hour for downstream analysis."""
    target = Workspace(spark, "daily-hourly-usage").path("summary")
    return write_daily_summary(
        load_table(spark, data_dir, "usage_records"), target
    ).read()


REFRESH_MONTHLY_PROFILE_SQL = (
    f"WITH {PARSED_LAKE_LINES}, {profile_sql('valid')} SELECT * FROM profile"
)

CONSENTED_MONTHLY_PROFILE_SQL = (
    f"WITH {CONSENTING_RECORDS}, {profile_sql('kept')} SELECT * FROM profile"
)

SIGNATURE_HOUR_REPORT_SQL = f"""
WITH {RECORDS}, {profile_sql('usable')}
SELECT arrival_year, arrival_month, signature, event_hour, sum(average_usage) AS total_average_usage
FROM profile GROUP BY ALL
"""

DAILY_HOURLY_USAGE_SQL = f"WITH {RECORDS}, {profile_sql('usable')} SELECT * FROM daily"
