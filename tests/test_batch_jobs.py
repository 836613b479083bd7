"""Test that batch jobs touch only their target data and can be rerun safely after a failure.

The subscriber numbers and malformed lines are synthetic.
"""

from datetime import date
from pathlib import Path
from shutil import rmtree

import pytest

from tallywave.errors import VerificationError
from tallywave.functions.wire import HEADER
from tallywave.jobs import backfill, scheduled_refresh
from tallywave.jobs.active_subscribers import (
    active_subscribers,
    sketch_table,
    store_daily_sketches,
)
from tallywave.jobs.compaction import CompactedLake
from tallywave.jobs.erasure import erase_subscribers
from tallywave.jobs.event_date_lake import event_date_lake, load_arrival_month
from tallywave.jobs.lifecycle import RetainedLake
from tallywave.jobs.month_tables import month_tables, refresh_month
from tallywave.jobs.named_tables import publish_month
from tallywave.jobs.profile_export import export_month, read_export
from tallywave.jobs.retention import expire_days, expired_totals, usage_by_tier
from tallywave.schema import PROFILE_SCHEMA, RECORD_SCHEMA
from tallywave.sources.archive import append_archive
from tallywave.sources.files import Files
from tallywave.sources.lake import current_month, lake_partition_path, scan_month
from tallywave.sources.messages import read_message_stream
from tallywave.sources.record_lake import open_record_lake, record_lake
from tallywave.sources.tables import load_table
from tests.awkward_tables import record, write_table
from tests.support import (
    Interrupted,
    assert_rows,
    list_data_files,
    inject_failure_once,
    md5,
    rome,
)

RECORDS = [
    record("a", "web", 1.0, rome("2025-10-01T10:00")),
    record("b", "web", 2.0, rome("2025-10-01T10:00")),
    record("a", "web", 4.0, rome("2025-10-31T23:45")),
    record("b", "web", 8.0, rome("2025-10-31T23:50"), rome("2025-11-30T10:00")),
]


@pytest.fixture
def records(spark):
    return spark.createDataFrame(RECORDS, RECORD_SCHEMA).coalesce(1)


def write_lake_file(
    lake_dir: Path, day: tuple[int, int, int], *lines: str, name: str = "first.csv"
) -> None:
    partition_dir = Path(lake_partition_path(str(lake_dir), *day))
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text("\n".join([HEADER, *lines]))


def test_refresh_reads_and_overwrites_only_target_month(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    tables = month_tables(spark, f"{tmp_path}/profiles")
    this_month = current_month()
    write_lake_file(lake_dir, (2020, 1, 5), "a,web,1,05/01/2020-10:00:00", "torn,li")
    write_lake_file(lake_dir, (*this_month, 1), "b,web,2,05/01/2020-11:00:00")
    assert len(scan_month(spark, str(lake_dir), 2020, 1).inputFiles()) == 1

    refresh_month(spark, str(lake_dir), tables.root)
    current_month_files = list_data_files(tmp_path / "profiles")
    refresh_month(spark, str(lake_dir), tables.root, (2020, 1))
    assert_rows(
        tables.read(),
        [(2020, 1, "a", "web", 10, 1.0), (*this_month, "b", "web", 11, 2.0)],
    )

    write_lake_file(lake_dir, (2020, 1, 5))
    refresh_month(spark, str(lake_dir), tables.root, (2020, 1))
    assert_rows(spark.sql(f"SELECT number FROM parquet.`{tables.root}`"), [("b",)])
    assert current_month_files <= list_data_files(tmp_path / "profiles")


def test_scheduled_refresh_completes_previous_month_and_is_idempotent(
    spark, records, tmp_path, monkeypatch
):
    def run_refresh(run_time: str) -> set:
        return scheduled_refresh.refresh_changed_months(
            records, f"{tmp_path}/profiles", f"{tmp_path}/runs", rome(run_time)
        )

    failing_writer = inject_failure_once(
        scheduled_refresh.write_month_tables, at_call=2
    )
    monkeypatch.setattr(scheduled_refresh, "write_month_tables", failing_writer)
    assert run_refresh("2025-10-31T23:30") == {(2025, 10)}
    with pytest.raises(Interrupted):
        run_refresh("2025-11-01T00:00")
    assert run_refresh("2025-11-01T00:00") == {(2025, 10)}
    assert_rows(
        month_tables(spark, f"{tmp_path}/profiles").read().select("average_usage"),
        [(1.0,), (2.0,), (4.0,)],
    )

    files_before = list_data_files(tmp_path / "profiles")
    assert (
        run_refresh("2025-11-01T00:30") == set()
        and list_data_files(tmp_path / "profiles") == files_before
    )


def test_export_replaces_stale_hour_partitions_only_in_target_month(spark, tmp_path):
    october_row = (2025, 10, "a", ' "web", ', 9, 1 / 3)
    november_row = (2025, 11, "a", None, 9, 1.0)
    updated_november_row = (2025, 11, "a", None, 8, 1.0)
    for row in (october_row, november_row, updated_november_row):
        export_month(
            spark.createDataFrame([row], PROFILE_SCHEMA), str(tmp_path), *row[:2]
        )
    assert_rows(read_export(spark, str(tmp_path)), [october_row, updated_november_row])
    (export_file,) = list_data_files(tmp_path / "year=2025/month=11/hour=8")
    assert export_file.read_text() == "number,signature,average_usage\na,,1.0\n"


def test_compaction_resumes_after_failure_and_reprocesses_only_days_with_new_files(
    spark, tmp_path, monkeypatch
):
    lake_dir = tmp_path / "lake"
    compacted = CompactedLake(spark, f"{tmp_path}/compacted")
    line = "a,web,1,01/11/2025-10:00:00"
    for day, name in [(1, "first.csv"), (1, "second.csv"), (2, "first.csv")]:
        write_lake_file(lake_dir, (2025, 11, day), line, "torn,li", name=name)
    monkeypatch.setattr(
        compacted.records,
        "replace_partitions",
        inject_failure_once(compacted.records.replace_partitions, 2),
    )
    with pytest.raises(Interrupted):
        compacted.compact(str(lake_dir), days_per_pass=1)
    assert compacted.compact(str(lake_dir)) == [date(2025, 11, 2)]
    assert compacted.compact(str(lake_dir)) == []

    write_lake_file(lake_dir, (2025, 11, 1), line, name="third.csv")
    assert compacted.compact(str(lake_dir)) == [date(2025, 11, 1)]
    assert_rows(compacted.summary().select("bad_lines", "records"), [(2, 3), (1, 1)])
    assert len(list_data_files(tmp_path / "compacted/records")) == 2


def test_compaction_does_not_mark_day_complete_when_rows_are_lost(
    spark, tmp_path, monkeypatch
):
    compacted = CompactedLake(spark, f"{tmp_path}/compacted")
    write_lake_file(tmp_path / "lake", (2025, 11, 1), "a,web,1,01/11/2025-10:00:00")
    monkeypatch.setattr(
        compacted.records, "replace_partitions", lambda *_args, **_kwargs: None
    )
    with pytest.raises(VerificationError):
        compacted.compact(f"{tmp_path}/lake")
    assert compacted.done_files().isEmpty()


def test_backfill_fails_verification_when_rows_are_lost(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        backfill,
        "append_archive",
        lambda df, root: append_archive(df.where("usage > 0"), root),
    )
    with pytest.raises(VerificationError):
        backfill.backfill_messages(
            load_table(spark, awkward_dir, "usage_messages"), f"{tmp_path}/archive"
        )


def test_backfill_reads_only_target_days_and_is_idempotent_after_failure(
    spark, tmp_path, monkeypatch
):
    def run_backfill(*days: int):
        rows = [
            (b"1,web,5,01/11/2025-10:00:00", rome(f"2025-11-0{day}T10:00"))
            for day in days
        ]
        reconciliation_df = backfill.backfill_messages(
            spark.createDataFrame(rows, ["payload", "arrival_ts"]), str(tmp_path)
        )
        return reconciliation_df.select("arrival_date", "messages", "loaded")

    # This file is not valid gzip, so the backfill would fail if it read this partition.
    write_lake_file(tmp_path, (2025, 10, 31), name="not-compressed.csv.gz")
    monkeypatch.setattr(Files, "rename", inject_failure_once(Files.rename, at_call=2))
    with pytest.raises(Interrupted):
        run_backfill(1, 1, 2)
    for _ in range(2):
        assert_rows(
            run_backfill(1, 1, 2),
            [(date(2025, 11, 1), 2, 2), (date(2025, 11, 2), 1, 1)],
        )


def test_incremental_compaction_retry_does_not_create_duplicates_or_restore_erased_rows(
    spark, tmp_path, monkeypatch
):
    lake_dir = tmp_path / "lake"
    compacted = CompactedLake(spark, f"{tmp_path}/compacted")
    write_lake_file(
        lake_dir,
        (2025, 11, 1),
        "a,web,1,01/11/2025-10:00:00",
        "b,web,2,01/11/2025-10:00:00",
    )
    compacted.compact(str(lake_dir))
    write_lake_file(
        lake_dir, (2025, 11, 1), "b,web,4,01/11/2025-10:00:00", name="second file.csv"
    )
    monkeypatch.setattr(
        compacted.records, "rewrite", inject_failure_once(compacted.records.rewrite)
    )
    with pytest.raises(Interrupted):
        compacted.compact(str(lake_dir))
    erase_subscribers(
        open_record_lake(spark, compacted.records.root),
        spark.sql("SELECT 'a' AS number"),
    )

    compacted.compact(str(lake_dir))
    assert_rows(
        compacted.records.read().select("number", "usage"), [("b", 2.0), ("b", 4.0)]
    )


def test_lake_lifecycle_resumes_after_failures_and_ingests_new_messages(
    spark, tmp_path
):
    def make_message(number: int, usage: int, day: int) -> tuple:
        return (
            0,
            f"{number},web,{usage},01/11/2025-10:00:00".encode(),
            rome(f"2025-11-{day:02}T10:00"),
        )

    def run_lifecycle(remove_dir):
        messages_df = read_message_stream(
            spark, "parquet", {"path": f"{tmp_path}/messages-*"}
        )
        consent_updates_df = spark.sql(
            "SELECT 1L update_id, '2' number, 'no' consent, now() changed_at, now() received_at"
        )
        return (
            RetainedLake(spark, f"{tmp_path}/lake", remove_dir)
            .run(messages_df, consent_updates_df)
            .drop("signature")
        )

    write_table(
        tmp_path / "messages-1",
        "usage_messages",
        [make_message(1, 1, 1), make_message(2, 2, 1), make_message(1, 4, 2)],
    )
    with pytest.raises(Interrupted):
        run_lifecycle(inject_failure_once(rmtree))
    write_table(
        tmp_path / "messages-2",
        "usage_messages",
        [make_message(1, 8, 2), make_message(2, 16, 9)],
    )
    with pytest.raises(VerificationError, match="still in"):
        run_lifecycle(lambda _directory: None)
    expected = [
        (1, "summary", 1, 1, 1.0),
        (2, "detail", 0, 2, 12.0),
        (9, "detail", 1, 0, 0.0),
    ]
    for _ in range(2):
        assert_rows(
            run_lifecycle(rmtree),
            [(date(2025, 11, day), *values) for day, *values in expected],
        )

    parquet_files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert_rows(
        spark.read.schema("number string").parquet(*parquet_files).dropna(),
        [(md5("1"),)] * 2,
    )
    assert not list(tmp_path.rglob("*.csv"))


def test_named_tables_are_overwritten_independently_and_queryable_with_sql(
    spark, records, tmp_path
):
    spark.sql(f"CREATE NAMESPACE named_months LOCATION '{tmp_path}'")
    assert (
        publish_month(records, "named_months", (2025, 10))
        == "named_months.batch_kpi202510"
    )
    october_files = list_data_files(tmp_path)
    for input_df, expected in [
        (records, [("b", "web", 23, 8.0)]),
        (records.where("usage < 8"), []),
    ]:
        publish_month(input_df, "named_months", (2025, 11))
        assert_rows(spark.sql("SELECT * FROM named_months.batch_kpi202511"), expected)
    assert (
        october_files <= list_data_files(tmp_path)
        and spark.table("named_months.batch_kpi202510").count() == 3
    )
    assert [table.name for table in spark.catalog.listTables("named_months")] == [
        "batch_kpi202510",
        "batch_kpi202511",
    ]


def test_late_records_are_loaded_into_event_date_partition_exactly_once(
    spark, records, tmp_path
):
    lake = event_date_lake(spark, str(tmp_path))
    for month in (10, 11, 11):
        load_arrival_month(records, lake, 2025, month)
    assert_rows(lake.read().drop("event_date"), RECORDS)
    assert_rows(lake.read([(date(2025, 10, 31),)]).select("usage"), [(4.0,), (8.0,)])


def test_erasure_rewrites_only_affected_partitions_and_leaves_no_copies(
    spark, records, tmp_path, monkeypatch
):
    lake = record_lake(spark, str(tmp_path))
    subscribers_df = spark.sql("SELECT 'a' AS number")
    lake.create(records)
    files_before = list_data_files(tmp_path)
    unaffected_files = list_data_files(Path(lake.folder((2025, 11, 30))))
    monkeypatch.setattr(
        lake, "replace_partitions", inject_failure_once(lake.replace_partitions)
    )
    with pytest.raises(Interrupted):
        erase_subscribers(lake, subscribers_df)

    assert erase_subscribers(lake, subscribers_df).where("records_erased > 0").isEmpty()
    assert_rows(lake.read(), [RECORDS[1], RECORDS[3]])
    assert list_data_files(tmp_path) & files_before == unaffected_files
    parquet_files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert_rows(
        spark.read.schema("number string").parquet(*parquet_files), [("b",), ("b",)]
    )


def test_expiry_resumes_after_interrupted_deletion_without_data_loss_or_duplicates(
    spark, records, tmp_path
):
    lake = record_lake(spark, f"{tmp_path}/lake")
    totals = expired_totals(spark, f"{tmp_path}/totals")
    lake.create(records)
    retained_files = list_data_files(Path(lake.folder((2025, 11, 30))))
    with pytest.raises(Interrupted):
        expire_days(lake, totals, inject_failure_once(rmtree), keep_days=29)
    assert expire_days(lake, totals, rmtree, keep_days=29) == [(2025, 10, 31)]
    assert expire_days(lake, totals, rmtree, keep_days=29) == []

    tier_usage_df = usage_by_tier(lake, totals).select("tier", "records", "total_usage")
    assert_rows(
        tier_usage_df, [("summary", 2, 3.0), ("summary", 1, 4.0), ("detail", 1, 8.0)]
    )
    assert list_data_files(tmp_path / "lake") == retained_files


def test_recomputing_daily_sketch_overwrites_only_target_day(spark, records, tmp_path):
    table = sketch_table(spark, str(tmp_path))
    store_daily_sketches(records, table)
    store_daily_sketches(records.where("usage = 2"), table)
    counts_df = active_subscribers(table.read(), spans=[1]).select(
        "arrival_date", "subscribers"
    )
    assert_rows(
        counts_df,
        [(date(2025, 10, 1), 1), (date(2025, 10, 31), 1), (date(2025, 11, 30), 1)],
    )
