"""Check that running totals for deviation alerts and allowance notices scale their task count with batch size."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.sizing import GROUPS_PER_TASK, ROWS_PER_TASK
from tallywave.sources.workspace import materialize
from tallywave.streaming import crossings
from tests.support import assert_rows, configured, to_sorted_rows


@pytest.mark.parametrize(
    "settings", [{}, {ROWS_PER_TASK: "500"}], ids=["no hot line", "a hot line"]
)
def test_minute_aggregates_per_task_are_bounded(spark, tmp_path, monkeypatch, settings):
    partition_sizes, notices = [], []

    def spy_materialize(df: DataFrame) -> DataFrame:
        df = materialize(df)
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    def collect_notices(df: DataFrame, _batch_id: int) -> None:
        notices.extend(
            to_sorted_rows(
                df.select("number", F.unix_seconds("crossed_at"), "usage_so_far")
            )
        )

    # 1,000 subscribers use one unit per minute for five minutes. Subscriber 0 has 2,000 extra records in the first.
    records_df = spark.range(7000).selectExpr(
        "string(if(id < 5000, id % 1000, 0)) AS number",
        "1970 AS event_year",
        "1 AS event_month",
        "timestamp_seconds(if(id < 5000, id div 1000 * 60, 0)) AS arrival_ts",
        "1D AS usage",
    )
    limits_df = spark.range(1000).selectExpr("string(id) AS number", "3 AS allowance")
    totals = crossings.monthly_totals(spark, str(tmp_path))
    monitor = crossings._ThresholdMonitor(
        totals,
        lambda _: limits_df,
        [1],
        lambda total: total >= F.col("allowance"),
        collect_notices,
    )
    monkeypatch.setattr(crossings, "materialize", spy_materialize)
    with configured(spark, {**settings, GROUPS_PER_TASK: "1000"}):
        monitor(records_df, 0)
    assert max(partition_sizes) <= 1000
    assert sorted(notices) == sorted(
        [("0", 0, 2001.0), *((str(number), 120, 3.0) for number in range(1, 1000))]
    )
    assert_rows(
        totals.read(),
        [(str(number), 1970, 1, 5.0 if number else 2005.0) for number in range(1000)],
    )
