"""Export the monthly profile as CSV with headers, partitioned by ``year=/month=/hour=``, for non-warehouse users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.operators.profiles import PROFILE_KEY, hourly_usage_profile
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.exact_csv import READ_OPTIONS, WRITE_OPTIONS
from tallywave.sources.files import Files
from tallywave.sources.partitioned import cluster_by_partition
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import RECORDS, profile_sql

_EXPORT_SCHEMA = "number string, signature string, average_usage double, year int, month int, hour int"
_PARTITION_COLUMN_MAP = {
    "year": "arrival_year",
    "month": "arrival_month",
    "hour": "event_hour",
}


def export_month(profile: DataFrame, root: str, year: int, month: int) -> None:
    """Overwrite one month of the export, dropping hour partitions that are now empty. Other months are unchanged."""
    rows = profile.where(
        (F.col("arrival_year") == year) & (F.col("arrival_month") == month)
    )
    df = cluster_by_partition(
        rows.selectExpr("number", "signature", "average_usage", "event_hour AS hour"),
        ["hour"],
    )
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **WRITE_OPTIONS
    )
    writer.partitionBy("hour").csv(f"{root}/year={year}/month={month}")


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the exported months back into a profile DataFrame."""
    df = spark.read.schema(_EXPORT_SCHEMA).options(**READ_OPTIONS).csv(root)
    return df.withColumnsRenamed(_PARTITION_COLUMN_MAP).select(
        *PROFILE_KEY, "average_usage"
    )


def export_profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every month's profile as CSV, then read the export back and return it.

    Empty category strings are treated as null, since most CSV readers cannot distinguish the two.
    """
    root = Workspace(spark, "profile-export").path("export")
    Files(spark).make_folder(root)
    records = load_table(spark, data_dir, "usage_records")
    profile = hourly_usage_profile(
        records.withColumn("signature", F.expr("nullif(signature, '')"))
    )
    for year, month in records.select(ARRIVAL_MONTH).distinct().collect():
        export_month(profile, root, year, month)
    return read_export(spark, root)


EXPORT_PROFILE_CSV_SQL = f"""
WITH {RECORDS},
named AS (SELECT * REPLACE (nullif(signature, '') AS signature) FROM usable), {profile_sql('named')}
SELECT * FROM profile
"""
