"""Check that the number of tasks computing trailing sums scales with the number of records."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.operators.heavy_usage import trailing_alerts
from tallywave.sizing import GROUPS_PER_TASK
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    configured,
    get_physical_plan,
    to_sorted_rows,
)


def _create_records_df(spark, count: int, record: str = "id") -> DataFrame:
    ids_df = spark.range(count).selectExpr(f"{record} AS record")
    return ids_df.selectExpr(
        "string(record % 50) AS number",
        "if(record % 4 = 0, NULL, 'web') AS signature",
        "double(record % 9 + 1) AS usage",
        "timestamp_seconds(record * 5) AS event_ts",
    )


@pytest.mark.parametrize("count", [2000, 6000])
def test_partition_size_stays_bounded_as_input_grows(spark, count):
    with configured(spark, {GROUPS_PER_TASK: "250"}):
        alerts_df = trailing_alerts(_create_records_df(spark, count), threshold=0)
        first_operator = re.search(
            r"^\(\d+\) (Exchange|HashAggregate|Sort)",
            get_physical_plan(alerts_df),
            re.MULTILINE,
        )[1]
        partition_sizes = [
            size
            for _, size in alerts_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert first_operator == "Exchange"
    assert sum(partition_sizes) == count and max(partition_sizes) < 250


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["no hot instant", "a hot instant"]
)
def test_alerts_are_independent_of_task_count(spark, settings):
    records_df = _create_records_df(spark, 3000, record="if(id % 3 = 0, 0, id % 2501)")
    expected = to_sorted_rows(trailing_alerts(records_df, threshold=10))
    with configured(spark, {**settings, GROUPS_PER_TASK: "250"}):
        assert_rows(trailing_alerts(records_df, threshold=10), expected)
    assert expected
