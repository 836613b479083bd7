"""Tests for sliding window aggregation over historical records."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallywave.functions.usage import finite_usage
from tallywave.operators.windows import sliding_alert_history, usage_per_window
from tests.support import assert_rows, get_physical_plan, to_sorted_rows


@pytest.mark.parametrize("length, slide", [(900, 60), (35, 7)])
def test_sums_match_builtin_window_aggregation(spark, length, slide):
    rng = random.Random(5)
    amounts = [None, float("nan"), float("inf"), -3.0, 0.5, 1e18, 700.0]
    seconds = [rng.randrange(-140 * length, 140 * length) for _ in range(1500)]
    seconds += [
        index * length + offset for index in range(-130, 130) for offset in (-1, 0)
    ]
    rows = [
        (rng.choice(["a", None]), rng.choice(["web", None]), rng.choice(amounts), ts)
        for ts in [*seconds, None]
    ]
    records_df = spark.createDataFrame(
        rows + rows[:50], "number string, signature string, usage double, at bigint"
    )
    records_df = records_df.withColumn("event_ts", F.timestamp_seconds("at"))
    grouped = records_df.groupBy(
        F.window("event_ts", f"{length} seconds", f"{slide} seconds"),
        "number",
        "signature",
    )
    expected_df = grouped.agg(F.sum(finite_usage()), F.count("*")).selectExpr(
        "window.*", "* EXCEPT (window)"
    )
    assert_rows(
        usage_per_window(records_df, length, slide, also_sum={"records": F.lit(1)}),
        to_sorted_rows(expected_df),
    )


def test_windows_are_exploded_after_last_shuffle_and_threshold_filter(
    spark, awkward_dir
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(sliding_alert_history(spark, awkward_dir)),
        re.MULTILINE,
    )
    assert "Expand" not in operators
    assert [op for op in operators if op in ("Exchange", "Filter", "Generate")][
        -1
    ] == "Generate"
