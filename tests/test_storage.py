"""Check that lakes, tables and scratch space preserve their data, even when a write is interrupted."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywave.operators.consent import current_consents
from tallywave.plans.joins import LookupTable
from tallywave.schema import RECORD_SCHEMA
from tallywave.sources.archive import append_archive, scan_archive
from tallywave.sources.consent_file import read_consent_file
from tallywave.sources.lake import (
    LAKE_COLUMNS,
    scan_lake_csv,
    scan_lake_inferred,
    write_lake,
)
from tallywave.sources.merge_tables import MergeTable, UpsertTable
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, shared_folder
from tallywave.streaming.live_consent import ConsentTable
from tests.awkward_tables import record
from tests.support import (
    Interrupted,
    assert_rows,
    configured,
    list_data_files,
    inject_failure_once,
    md5,
    rome,
    to_sorted_rows,
)


def test_archive_round_trips_edge_case_values(spark, awkward_dir, tmp_path):
    records_df = load_table(spark, awkward_dir, "usage_records")
    append_archive(records_df, str(tmp_path))
    assert_rows(scan_archive(spark, str(tmp_path)), to_sorted_rows(records_df))


def test_explicit_schema_preserves_leading_zeros_lost_by_inference(spark, tmp_path):
    records_df = spark.createDataFrame(
        [record("007", ' "web', 1e7, rome("2025-11-02T00:00:05"))], RECORD_SCHEMA
    )
    write_lake(records_df, str(tmp_path))
    assert_rows(
        scan_lake_csv(spark, str(tmp_path)).select(LAKE_COLUMNS),
        to_sorted_rows(records_df.select(LAKE_COLUMNS)),
    )
    assert_rows(
        scan_lake_inferred(spark, str(tmp_path)),
        [(7, ' "web', 1e7, "02/11/2025-00:00:05", 2025, 11, 2)],
    )


def test_last_consent_row_takes_precedence_across_input_splits(spark, tmp_path):
    lines = ["number,consent", *(f"0{n % 3},answer {n}" for n in range(900))]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        snapshot_df = current_consents(
            read_consent_file(spark, f"{tmp_path}/upload.csv")
        )
        assert_rows(
            snapshot_df,
            [(md5(f"0{n % 3}"), f"answer {n}", False) for n in (897, 898, 899)],
        )


def test_rewrite_recovers_from_failure_after_deleting_old_files(
    spark, tmp_path, monkeypatch
):
    def open_table() -> MergeTable:
        return MergeTable(spark, str(tmp_path), "id bigint, part bigint", ["part"])

    def delete_files_and_fail(*_args, **_kwargs):
        for file in list_data_files(tmp_path / "part=0"):
            file.unlink()
        raise Interrupted

    table = open_table()
    changed_partitions = [(0,), (1,)]
    table.create(spark.range(9).selectExpr("id", "id % 3 AS part"))
    monkeypatch.setattr(table, "replace_partitions", delete_files_and_fail)
    with pytest.raises(Interrupted):
        table.rewrite(
            table.read(changed_partitions).where("id IN (0, 3)"),
            changed_partitions,
            step=7,
        )

    assert open_table().has_applied(7)
    assert_rows(open_table().read().select("id"), [(0,), (3,), (2,), (5,), (8,)])


def test_partially_cleared_staging_dir_is_never_published(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint, part bigint", ["part"])
    table.rewrite(
        spark.range(0, 4, numPartitions=2).selectExpr("id", "0L AS part"),
        [(0,)],
        step=0,
    )
    # Object stores delete a directory file by file, so the next write can fail with staging only partly cleared.
    (tmp_path / "_staged/_published").unlink()
    next(tmp_path.glob("_staged/part-*")).unlink()
    assert not table.has_applied(1)
    assert table.read().count() == 4


def test_table_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint, part bigint", ["part"])
    table.rewrite(table.empty(), [], step=5)
    with pytest.raises(RuntimeError, match="ahead"):
        table.has_applied(0)


def test_failed_merge_does_not_reset_consent_table_to_snapshot(spark, tmp_path):
    snapshot_df = spark.sql("SELECT 'a' AS number, true AS granted")
    withdrawal_df = spark.sql(
        "SELECT 'a' AS number, false AS granted, 1L AS update_id, now() AS changed_at"
    )
    table = ConsentTable(spark, str(tmp_path))
    table.seed(snapshot_df)
    table.merge(withdrawal_df, step=0)
    # Simulate a compaction that fails while staging its rows.
    table.settled.clear_staging()

    table.seed(snapshot_df)
    assert_rows(table.answers().select("number", "granted"), [("a", False)])


def test_upserts_stay_correct_across_compactions_deletes_and_retries(
    spark, tmp_path, monkeypatch
):
    schema = "key string, value int, part int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["part"], fold_every=2)
    monkeypatch.setattr(
        table.settled,
        "replace_partitions",
        inject_failure_once(table.settled.replace_partitions),
    )
    batches = [
        {"a": 1, "bb": 1, None: 1},
        {"a": 2},
        {"bb": None},
        {None: 3, "c": None},
        {"bb": 4},
        {},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        changes_df = spark.createDataFrame(
            [(key, value, len(key or "")) for key, value in changes.items()], schema
        )
        if batch_id == 1:
            with pytest.raises(Interrupted):
                table.upsert(changes_df, batch_id, remove_where=F.isnull("value"))
        table.upsert(changes_df, batch_id, remove_where=F.isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows(table.read().drop("part"), list(expected.items()))
    assert_rows(table.settled.read().drop("part"), list(expected.items()))


def test_upserted_totals_handle_batch_id_gaps_retries_and_slot_reuse(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key bigint, total bigint, part int",
        ["key"],
        ["part"],
        fold_every=3,
    )
    for index, batch_id in enumerate([0, 2, 2, 4, 6, 6, 7, 10]):
        delta_df = spark.range(1 if index else 2).selectExpr(
            "id AS key", "1L AS total", "0 AS part"
        )
        existing_df = table.lookup(LookupTable(delta_df, ["key"]), [(0,)])
        table.upsert(
            existing_df.union(delta_df)
            .groupBy("key", "part")
            .agg(F.sum("total").alias("total")),
            batch_id,
        )
    assert_rows(table.read().drop("part"), [(0, 6), (1, 1)])

    # Rows in a slot without a commit marker belong to an interrupted batch and are ignored.
    next(tmp_path.glob("changes/*/_step-10")).unlink()
    assert not table.has_applied(10)
    assert_rows(table.read().drop("part"), [(0, 5), (1, 1)])


def test_workspace_refuses_to_remove_external_paths(spark, tmp_path):
    workspace = Workspace(spark, "test")
    for path in (
        str(tmp_path),
        workspace.path(".."),
        Workspace(spark, "test").path("other"),
    ):
        with pytest.raises(ValueError):
            workspace.remove(path)
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_only_fallback_dir_is_removed_at_exit(monkeypatch, tmp_path):
    checkpoint_dirs, exit_handlers = [], []
    monkeypatch.setattr(
        "atexit.register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for settings in ({}, {"spark.checkpoint.dir": str(tmp_path)}):
        shared_folder(SimpleNamespace(conf=settings, sparkContext=sc))
    for handler in exit_handlers:
        handler()
    assert [Path(checkpoint_dir).exists() for checkpoint_dir in checkpoint_dirs] == [
        False,
        True,
    ]
