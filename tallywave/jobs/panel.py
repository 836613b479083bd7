"""Sample a deterministic subscriber panel, stratified by plan, for analyses that do not need a full lake scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.operators.records import usable
from tallywave.operators.subscribers import load_allowances
from tallywave.plans.joins import lookup_join
from tallywave.plans.ranking import with_position
from tallywave.schema import ARRIVAL_MONTH, RECORD_SCHEMA
from tallywave.sources.partitioned import PartitionedTable
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import RECORDS


def sample_panel(
    records: DataFrame, allowances: DataFrame, downsample_factor: int = 10
) -> DataFrame:
    """Sample the first ``1 / downsample_factor`` of each plan's subscribers by hashed number, with sampling weights.

    Ordering by hash is pseudorandom but deterministic. Subscribers without a plan form their own stratum,
    so the weights sum to the total subscriber count.
    """
    subscribers = records.select("number").distinct().join(allowances, "number", "left")
    sample_size = F.ceil(F.col("group_size") / downsample_factor)
    return (
        with_position(
            subscribers.select("number", "plan_name"), ["plan_name"], ["number"]
        )
        .where(F.col("position") <= sample_size)
        .select(
            "number", "plan_name", (F.col("group_size") / sample_size).alias("weight")
        )
    )


def write_panel(
    records: DataFrame, allowances: DataFrame, target: str, downsample_factor: int = 10
) -> DataFrame:
    """Write the panel's usable records and sampling weights to a new table and return it."""
    usable_records = usable(records)
    panel = materialize(sample_panel(usable_records, allowances, downsample_factor))
    schema = f"{RECORD_SCHEMA}, plan_name string, weight double"
    table = PartitionedTable(records.sparkSession, target, schema, ARRIVAL_MONTH)
    table.create(lookup_join(usable_records, panel, ["number"]))
    return table.read()


def subscriber_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records for a 10% sample of each plan's subscribers and return each member's weight and totals."""
    target = Workspace(spark, "panel").path("records")
    panel = write_panel(
        load_table(spark, data_dir, "usage_records"),
        load_allowances(spark, data_dir),
        target,
    )
    return panel.groupBy("number", "plan_name", "weight").agg(
        F.count("*").alias("records"), F.sum("usage").alias("total_usage")
    )


SUBSCRIBER_PANEL_SAMPLE_SQL = f"""
WITH {RECORDS},
subscribers AS (
    SELECT u.number, plan_name, count(*) AS records, sum(usage) AS total_usage
    FROM usable u LEFT JOIN allowances a ON md5(a.number) = u.number GROUP BY ALL)
SELECT number, plan_name, count(*) OVER plan / ceil(count(*) OVER plan / 10) AS weight, records, total_usage
FROM subscribers WINDOW plan AS (PARTITION BY plan_name)
QUALIFY row_number() OVER (plan ORDER BY number) <= ceil(count(*) OVER plan / 10)
"""
