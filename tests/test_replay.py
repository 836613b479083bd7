"""Check that a replay writes its slices without a partitioned write, which makes each task sort all its rows."""

import inspect
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallywave.catalog import all_queries
from tallywave.operators.records import add_arrival_partitions
from tallywave.sizing import GROUPS_PER_TASK
from tallywave.sources.archive import scan_archive
from tallywave.sources.replay import LakeReplay, Replay
from tallywave.sources.workspace import Workspace
from tests.support import assert_rows, configured, to_sorted_rows

REPLAYING_QUERIES = [
    "live_watermark_drops",
    "stream_live_consent_filter",
    "stream_trailing_crossings",
    "merge_profile_increments",
    "stream_profile_deviation_alerts",
]


@pytest.mark.parametrize("name", REPLAYING_QUERIES)
def test_slices_are_written_without_sorting(spark, awkward_dir, monkeypatch, name):
    query = all_queries()[name]
    original_partition_by = DataFrameWriter.partitionBy
    partition_cols = []
    slices = []

    def spy_partition_by(writer: DataFrameWriter, *columns) -> DataFrameWriter:
        partition_cols.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr(
        inspect.getmodule(query), "play", lambda replay, _job: slices.extend(replay)
    )
    query(spark, awkward_dir)
    assert len(slices) > 1 and "slice" not in partition_cols


@pytest.mark.parametrize("slices", [1, 3, 12])
def test_every_row_is_delivered_once_and_in_order(spark, slices):
    source_df = spark.range(600).selectExpr(
        "id % 300 AS id", "timestamp_seconds(nullif(id * 7 % 100, 0)) AS at"
    )
    workspace = Workspace(spark, "replay")
    delivery_dir = workspace.path("replay/0/delivered")
    batches = []
    for index in Replay(workspace, (source_df, "at"), at_least=slices):
        batches.append(to_sorted_rows(spark.read.parquet(f"{delivery_dir}/{index}")))
    assert_rows(source_df, [row for batch in batches for row in batch])
    times = [[ts.timestamp() if ts else 0 for _, ts in batch] for batch in batches]
    assert len(times) == slices and all(
        max(earlier) < min(later) for earlier, later in zip(times, times[1:])
    )


@pytest.mark.parametrize(
    ("kind", "slices"), [(Replay, 12), (LakeReplay, 1)], ids=["long", "through a lake"]
)
def test_large_input_split_is_not_sorted_by_single_task(spark, kind, slices):
    field_exprs = [
        "string(id % 7) AS number",
        "'web' AS signature",
        "double(id) AS usage",
    ]
    ts_exprs = [
        f"timestamp_seconds(id * 60) AS {name}" for name in ("event_ts", "arrival_ts")
    ]
    records_df = add_arrival_partitions(
        spark.range(0, 2400, numPartitions=1).selectExpr(*field_exprs, *ts_exprs)
    )
    workspace = Workspace(spark, "replay")
    delivery_dir = workspace.path("replay/0/delivered")
    delivered_rows = []
    rows_per_task = Counter()
    with configured(spark, {GROUPS_PER_TASK: "200"}):
        replay = kind(workspace, (records_df, "arrival_ts"), at_least=slices)
    for index in replay:
        slice_dir = f"{delivery_dir}/{index}"
        slice_df = (
            scan_archive(spark, slice_dir)
            if kind is LakeReplay
            else spark.read.parquet(slice_dir)
        )
        task_id_col = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
        for task_id, *row in to_sorted_rows(
            slice_df.select(task_id_col, *records_df.columns)
        ):
            rows_per_task[task_id] += 1
            delivered_rows.append(tuple(row))
    assert_rows(records_df, delivered_rows)
    assert max(rows_per_task.values()) < 2 * 200
