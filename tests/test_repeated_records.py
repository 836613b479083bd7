"""Check that duplicate records are counted with a bounded number of records per task."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.operators.feed_health import find_duplicate_records
from tallywave.schema import RECORD_FIELDS
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    configured,
    get_physical_plan,
    to_sorted_rows,
)


def _create_records_df(spark, count: int) -> DataFrame:
    """Create records where a third are copies of one record and some others repeat. Usage is 0.0 or -0.0."""
    ids_df = spark.range(count).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 2501) AS record"
    )
    return ids_df.selectExpr(
        "string(record) AS number",
        "if(record % 2 = 0, NULL, 'web') AS signature",
        "(id % 2 - 0.5D) * 0D AS usage",
        "timestamp_seconds(record) AS event_ts",
        "timestamp_seconds(id) AS arrival_ts",
    )


@pytest.mark.parametrize("count", [3000, 9000])
def test_shuffle_is_sized_by_row_count_and_precedes_aggregation(spark, count):
    with configured(spark, {"spark.tallywave.groupsPerTask": "100"}):
        plan = get_physical_plan(
            find_duplicate_records(_create_records_df(spark, count))
        )
    operators = re.findall(r"^\(\d+\) (Exchange|HashAggregate)", plan, re.MULTILINE)
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
    assert re.search(rf"hashpartitioning\(.*, {count // 100}\)", plan)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["no hot record", "a hot record"]
)
def test_duplicates_match_plain_group_by(spark, settings):
    records_df = _create_records_df(spark, 3000)
    counts_df = records_df.groupBy(RECORD_FIELDS).agg(
        F.count("*").alias("n"), F.min("arrival_ts"), F.max("arrival_ts")
    )
    with configured(spark, settings):
        assert_rows(
            find_duplicate_records(records_df),
            to_sorted_rows(counts_df.where("n > 1").withColumn("excess", F.lit(0.0))),
        )
