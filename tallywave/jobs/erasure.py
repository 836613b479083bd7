"""Erase all lake records of subscribers who have withdrawn consent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.errors import VerificationError
from tallywave.functions.usage import finite_usage
from tallywave.operators.consent import consent_changes, latest_changes
from tallywave.plans.joins import LookupTable, lookup_join
from tallywave.schema import ARRIVAL_DAY
from tallywave.sources.files import Files
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.record_lake import working_copy
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import CHANGES


def withdrawn_numbers(updates: DataFrame) -> DataFrame:
    """Return the hashed numbers whose latest update does not explicitly grant consent."""
    return (
        latest_changes(consent_changes(updates)).where("NOT granted").select("number")
    )


def erase_subscribers(lake: MergeTable, numbers: DataFrame) -> DataFrame:
    """Delete rows matching ``numbers``, which must be distinct, by rewriting the affected day partitions.

    Returns ``records_before`` and ``records_erased`` per day. Retained rows are staged before a partition is
    overwritten, so an interrupted run loses no data, and the next run completes the pending rewrite first. The
    whole lake is then rescanned, and ``VerificationError`` is raised if any matching row remains.
    """
    lake.recover()
    lookup = LookupTable(
        numbers.where("number IS NOT NULL").selectExpr("number", "true AS is_erased"),
        ["number"],
    )
    erasure_counts = materialize(
        lookup.join(lake.read(), "left")
        .groupBy(ARRIVAL_DAY)
        .agg(
            F.count("*").alias("records_before"),
            F.count("is_erased").alias("records_erased"),
        )
    )
    affected_days = lake.partitions_of(erasure_counts.where("records_erased > 0"))
    if any(None in day for day in affected_days):
        raise ValueError(f"{lake.root} has rows that are not filed by arrival day")
    if affected_days:
        lake.rewrite(
            lookup.join(lake.read(affected_days), "left_anti"),
            affected_days,
            regroup=False,
        )
        verify_erased(lake.read(), numbers, lake.root)
    lake.clear_staging()
    return erasure_counts


def verify_erased(df: DataFrame, numbers: DataFrame, location: str) -> None:
    """Raise ``VerificationError`` if any row of ``df``, read from ``location``, matches one of ``numbers``."""
    if count := lookup_join(
        df.select("number"),
        numbers.where("number IS NOT NULL"),
        ["number"],
        "left_semi",
    ).count():
        raise VerificationError(
            f"{count} rows of erased subscribers are still in {location}"
        )


def verify_csv_erased(lake_path: str, numbers: DataFrame) -> None:
    """Run :func:`verify_erased` on every file in a CSV lake's partitions, including files not listed in its log."""
    spark = numbers.sparkSession
    lines = spark.read.text(
        Files(spark).matches(f"{lake_path}/year=*"), recursiveFileLookup=True
    )
    verify_erased(
        lines.selectExpr("substring_index(value, ',', 1) AS number"), numbers, lake_path
    )


def erase_withdrawn_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase withdrawn subscribers from a copy of the lake and return daily before-and-after metrics."""
    lake = working_copy(
        Workspace(spark, "erasure"), load_table(spark, data_dir, "usage_records")
    )
    erasure_counts = erase_subscribers(
        lake, withdrawn_numbers(load_table(spark, data_dir, "consent_updates"))
    )
    remaining_totals = (
        lake.read()
        .groupBy(ARRIVAL_DAY)
        .agg(
            F.count("*").alias("records_after"),
            F.count_distinct("number").alias("subscribers_after"),
            F.sum(finite_usage()).alias("usage_after"),
        )
    )
    return erasure_counts.join(remaining_totals, ARRIVAL_DAY, "left").fillna(0)


ERASE_WITHDRAWN_SUBSCRIBERS_SQL = f"""
WITH {CHANGES},
newest AS (
    SELECT number, first(granted ORDER BY changed_at DESC, update_id DESC) AS granted FROM changes GROUP BY ALL),
judged AS (SELECT *, coalesce(granted, true) AS stays FROM usage_records LEFT JOIN newest USING (number))
SELECT arrival_year, arrival_month, arrival_day, count(*) AS records_before,
       count(*) FILTER (NOT stays) AS records_erased, count(*) FILTER (stays) AS records_after,
       count(DISTINCT number) FILTER (stays) AS subscribers_after,
       coalesce(sum(usage) FILTER (stays AND isfinite(usage)), 0) AS usage_after
FROM judged GROUP BY ALL
"""
