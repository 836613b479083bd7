"""Publish monthly profiles as tables in the session catalog so analysts can query each month by name."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.profiles import hourly_usage_profile
from tallywave.operators.records import usable
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import RECORDS, profile_sql

# Name prefix for all month tables. Analysts' queries depend on it.
TABLE_PREFIX = "batch_kpi"


def month_table_name(year: int, month: int) -> str:
    """Build the table name from the prefix, year and month, without zero padding."""
    return f"{TABLE_PREFIX}{year}{month}"


def _select_published_columns(profile: DataFrame) -> DataFrame:
    return profile.selectExpr(
        "number", "signature", "event_hour AS hour", "average_usage"
    )


def publish_month(
    records: DataFrame,
    namespace: str,
    month: tuple[int, int],
    tz: str = TIME_ZONE,
    format: str = "parquet",
) -> str:
    """Overwrite one arrival month's table in ``namespace`` and return its qualified name.

    Creates the namespace if needed. Other months' records are not read, and their tables are left unchanged.
    The table is empty if the month has no usable records.
    """
    name = f"{namespace}.{month_table_name(*month)}"
    month_records = records.where(
        (F.col("arrival_year") == month[0]) & (F.col("arrival_month") == month[1])
    )
    records.sparkSession.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace]
    )
    _select_published_columns(hourly_usage_profile(month_records, tz)).write.format(
        format
    ).mode("overwrite").saveAsTable(name)
    return name


def publish_named_month_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's profile as a catalog table, republish the earliest, and read them all back by name."""
    records = load_table(spark, data_dir, "usage_records")
    namespace = f"profiles_{uuid.uuid4().hex}"
    location = Workspace(spark, "named-tables").path("warehouse")
    spark.sql("CREATE NAMESPACE IDENTIFIER(?) LOCATION ?", [namespace, location])
    months = sorted(usable(records).select(ARRIVAL_MONTH).distinct().collect())
    for month in months + months[:1]:
        publish_month(records, namespace, month)

    table_names = [month_table_name(*month) for month in months]
    tables = [
        spark.sql(f"SELECT '{name}' AS table_name, * FROM {namespace}.{name}")
        for name in table_names
    ]
    empty_df = (
        _select_published_columns(hourly_usage_profile(records))
        .limit(0)
        .selectExpr("'' AS table_name", "*")
    )
    return reduce(DataFrame.union, tables, empty_df)


PUBLISH_NAMED_MONTH_TABLES_SQL = f"""
WITH {RECORDS}, {profile_sql('usable')}
SELECT concat('batch_kpi', arrival_year, arrival_month) AS table_name, number, signature, event_hour AS hour,
       average_usage
FROM profile
"""
