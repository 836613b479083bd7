"""Estimate active subscribers over any date range from daily HyperLogLog sketches, without rescanning the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.clock import arrival_date
from tallywave.schema import ARRIVAL_DAY, ARRIVAL_MONTH
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14
_SKETCH_SCHEMA = "arrival_year int, arrival_month int, arrival_day int, signature string, sketch binary"


def sketch_table(spark: SparkSession, root: str) -> MergeTable:
    """Open the table that stores one subscriber sketch per arrival day and category."""
    return MergeTable(spark, root, _SKETCH_SCHEMA, ARRIVAL_MONTH)


def store_daily_sketches(records: DataFrame, table: MergeTable) -> None:
    """Build daily sketches and overwrite any for the same days. ``records`` must contain complete arrival days."""
    # Hash first so that an empty number is counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("number"), _LOG_REGISTERS).alias("sketch")
    updates = materialize(
        records.where("number IS NOT NULL")
        .groupBy(*ARRIVAL_DAY, "signature")
        .agg(sketch)
    )
    months = table.partitions_of(updates)
    table.recover()
    unchanged = table.read(months).join(
        updates.select(ARRIVAL_DAY).distinct(), ARRIVAL_DAY, "left_anti"
    )
    table.rewrite(unchanged.unionByName(updates), months)


def active_subscribers(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct subscribers over trailing windows of ``spans`` days, for each category and day with data."""
    day = arrival_date()
    return (
        sketches.withColumn("span_days", F.explode(F.lit(list(spans))))
        .withColumn(
            "arrival_date",
            F.explode(F.sequence(day, F.date_add(day, F.col("span_days") - 1))),
        )
        .groupBy("signature", "arrival_date", "span_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subscribers"),
            F.max(day).alias("last_day"),
        )
        .where("last_day = arrival_date")
        .drop("last_day")
    )


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active subscribers per category from stored daily sketches."""
    table = sketch_table(spark, Workspace(spark, "active-subscribers").path("sketches"))
    store_daily_sketches(load_table(spark, data_dir, "usage_records"), table)
    return active_subscribers(table.read())
