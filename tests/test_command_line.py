"""End-to-end CLI tests on eleven records with hand-computed expected results.

All subscriber numbers, consent values and keys are synthetic.
"""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from tallywave.catalog import all_queries
from tallywave.cli import main
from tallywave.errors import VerificationError
from tallywave.jobs.month_tables import month_tables
from tallywave.jobs.profile_export import read_export
from tallywave.sources.record_lake import record_lake
from tallywave.sources.tables import load_table
from tallywave.streaming.sinks import file_topic_sink
from tests.awkward_tables import record, write_tables
from tests.support import ROME, assert_rows, list_data_files, md5, rome

pytestmark = pytest.mark.usefixtures("few_tasks")

# (number, signature, usage, local event time, arrival delay in seconds)
EVENTS = [
    ("11", "social", 5000, "2020-11-02T10:00:05", 5),
    ("11", "social", 4000, "2020-11-02T10:00:20", 100),
    ("11", "social", 8000, "2020-11-02T10:00:30", 101),
    ("11", "social", 1000, "2020-11-03T10:15:00", 0),
    ("22", "campus", 4250, "2020-11-02T10:00:10", 20),
    ("22", "campus", 4250, "2020-11-02T10:00:10", 20),
    ("33", "news", 9750, "2020-11-02T10:00:15", 200),
    ("44", "social", 9000, "2020-11-02T10:00:15", 0),
    ("22", "portal", 2000, "2020-11-02T23:10:00", 0),
    ("22", "portal", 3000, "2020-11-02T23:59:50", 130),
    ("11", "campus", 1500, "2020-11-30T23:59:55", 15),
]
CONSENTS = "number,consent\n33,yes\n11,yes\n33,no\n22,yes"
NOVEMBER_PROFILE_ROWS = [
    (2020, 11, md5("11"), "social", 10, 9000.0),
    (2020, 11, md5("22"), "campus", 10, 8500.0),
    (2020, 11, md5("22"), "portal", 23, 2500.0),
    (2020, 11, md5("33"), "news", 10, 9750.0),
    (2020, 11, md5("44"), "social", 10, 9000.0),
]
DECEMBER_PROFILE_ROWS = [(2020, 12, md5("11"), "campus", 23, 1500.0)]
BURST_ALERT = f"2020-11-02 10:00:00,2020-11-02 10:00:30,{md5('22')[-4:]},campus,8500.0"


def run(command: str, **flags) -> None:
    arguments = command.split()
    for flag, value in flags.items():
        arguments += [f"--{flag.replace('_', '-')}", str(value)]
    main(arguments)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    """Create a directory with the input tables, consent file, ingested lake and backfilled archive."""
    base_dir = tmp_path_factory.mktemp("site")
    messages = [(99, b"not a record", rome("2020-11-02T12:00"))]
    records = []
    for index, (number, signature, usage, local_time, delay_seconds) in enumerate(
        EVENTS
    ):
        event_ts = rome(local_time)
        arrival_ts = rome(local_time) + timedelta(seconds=delay_seconds)
        payload = f"{number},{signature},{usage},{event_ts.astimezone(ROME):%d/%m/%Y-%H:%M:%S}"
        messages.append((index, payload.encode(), arrival_ts))
        records.append(record(md5(number), signature, usage, event_ts, arrival_ts))
    withdrawal = (1, "33", "no", rome("2020-12-01T10:00"), rome("2020-12-01T10:00"))
    write_tables(
        base_dir / "data",
        usage_messages=messages,
        usage_records=records,
        consent_updates=[withdrawal],
    )
    (base_dir / "consents.csv").write_text(CONSENTS)

    source_option = f"path={base_dir}/data/usage_messages.*"
    run(
        "ingest --once",
        source="parquet",
        option=source_option,
        lake=base_dir / "lake",
        checkpoint=base_dir / "checkpoint",
    )
    run(
        "backfill",
        messages=base_dir / "data/usage_messages.parquet",
        target=base_dir / "archive",
    )
    return base_dir


def run_monitor(spark, command: str, lake_dir: Path, work_dir: Path) -> list[list[str]]:
    """Run a monitor once over a lake and return the messages from the alert and late topics."""
    topics = {"alert_topic": work_dir / "alerts", "late_topic": work_dir / "late"}
    consents_path = lake_dir.parent / "consents.csv"
    run(
        f"{command} --once",
        lake=lake_dir,
        consents=consents_path,
        checkpoint=work_dir / "checkpoint",
        **topics,
    )
    alert_sink, late_sink = (
        file_topic_sink(spark, str(topic)) for topic in topics.values()
    )
    # Late counts are re-emitted in full with every batch; late records are emitted only once.
    topic_dfs = alert_sink.read(), (
        late_sink.read() if "on-time" in command else late_sink.read_latest()
    )
    return [sorted(row.value for row in topic_df.collect()) for topic_df in topic_dfs]


def test_ingest_writes_csv_with_header_to_unpadded_arrival_date_partitions(site):
    (file,) = list_data_files(site / "lake/year=2020/month=12/day=1")
    assert file.suffix == ".csv"
    assert (
        file.read_text()
        == f"number,signature,usage,timestamp\n{md5('11')},campus,1500,30/11/2020-23:59:55\n"
    )


def test_quarantine_keeps_payload_and_reject_reason(spark, site, tmp_path):
    source_option = f"path={site}/data/usage_messages.*"
    run(
        "quarantine --once",
        source="parquet",
        option=source_option,
        target=tmp_path / "bad",
        checkpoint=tmp_path / "state",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad").drop("arrival_ts"),
        [(99, b"not a record", "field_count")],
    )


def test_refresh_report_and_export(spark, site, tmp_path):
    profiles_dir = tmp_path / "profiles"
    run("refresh", lake=site / "lake", profiles=profiles_dir, month="2020-11")
    run("export", profiles=profiles_dir, target=tmp_path / "export", month="2020-11")
    run("report", profiles=profiles_dir, output=tmp_path / "report")
    assert_rows(read_export(spark, f"{tmp_path}/export"), NOVEMBER_PROFILE_ROWS)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").select(
            "signature", "event_hour", "total_average_usage"
        ),
        [
            ("social", 10, 18000.0),
            ("news", 10, 9750.0),
            ("campus", 10, 8500.0),
            ("portal", 23, 2500.0),
        ],
    )


def test_scheduled_refresh_detects_changed_months_and_applies_consent(
    spark, site, tmp_path, capsys
):
    paths = {
        "lake": site / "lake",
        "profiles": tmp_path / "profiles",
        "run_log": tmp_path / "runs",
    }
    run(
        "refresh-changed",
        run_time="2999-01-01T00:00",
        consents=site / "consents.csv",
        **paths,
    )
    run(
        "refresh-changed",
        run_time="2999-01-01T00:30",
        consents=site / "consents.csv",
        **paths,
    )
    assert capsys.readouterr().out == "refreshed 2020-11\nrefreshed 2020-12\n"
    assert_rows(
        month_tables(spark, f"{tmp_path}/profiles").read(),
        NOVEMBER_PROFILE_ROWS[:3] + DECEMBER_PROFILE_ROWS,
    )


def test_monitor_publishes_and_prints_bursts_and_late_counts(
    spark, site, tmp_path, capsys
):
    alerts, late_counts = run_monitor(
        spark, "monitor --archive --console", site / "archive", tmp_path
    )
    assert alerts == [BURST_ALERT]
    assert late_counts == [
        f"2020-11-02 10:00:00,2020-11-02 10:01:00,{md5('11')[-4:]},1",
        f"2020-11-02 23:59:00,2020-11-03 00:00:00,{md5('22')[-4:]},1",
    ]
    stdout = capsys.readouterr().out
    assert md5("11") in stdout and "8500.0" in stdout and md5("33") not in stdout


def test_live_lake_monitor_measures_delay_against_processing_time(
    spark, site, tmp_path
):
    alerts, late_counts = run_monitor(
        spark, "monitor --whole-windows", site / "lake", tmp_path
    )
    assert set(alerts) == {
        BURST_ALERT,
        f"2020-11-02 10:00:00,2020-11-02 10:00:30,{md5('11')[-4:]},social,9000.0",
    }
    assert sum(int(message.split(",")[-1]) for message in late_counts) == 9


def test_on_time_monitor_excludes_late_records_from_sums(spark, site, tmp_path):
    alerts, late_records = run_monitor(
        spark, "monitor-on-time --archive", site / "archive", tmp_path
    )
    assert (
        sorted(json.loads(alert)["usage"] for alert in alerts)
        == [8500] * 3 + [9000] * 3
    )
    assert sorted(json.loads(late_record)["usage"] for late_record in late_records) == [
        3000,
        8000,
    ]


def test_load_consents_reads_last_line_without_trailing_newline(spark, site, tmp_path):
    run("load-consents", consents=site / "consents.csv", target=tmp_path / "snapshot")
    expected = [
        (md5("11"), "yes", True),
        (md5("22"), "yes", True),
        (md5("33"), "no", False),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/snapshot"), expected)


def test_compact_reads_lake_written_by_streaming_job(spark, site, tmp_path):
    run("compact", lake=site / "lake", target=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/records").count() == len(EVENTS)


def test_erase_rekey_and_expire(spark, site, tmp_path, capsys):
    lake = record_lake(spark, f"{tmp_path}/lake")
    rekeyed_lake = record_lake(spark, f"{tmp_path}/keyed")
    lake.create(load_table(spark, f"{site}/data", "usage_records"))
    (tmp_path / "key").write_text("made-up key")
    run(
        "erase",
        records=lake.root,
        updates=site / "data/consent_updates.parquet",
        output=tmp_path / "account",
    )
    run(
        "rekey",
        records=lake.root,
        target=rekeyed_lake.root,
        secret_file=tmp_path / "key",
    )
    run("expire", records=rekeyed_lake.root, target=tmp_path / "totals", keep_days=28)

    assert capsys.readouterr().out.split() == [rekeyed_lake.folder((2020, 11, 2))]
    numbers = [row.number for row in rekeyed_lake.read().collect()]
    assert (
        len(numbers) == 10
        and len(set(numbers)) == 3
        and {len(number) for number in numbers} == {64}
    )


def test_ingested_records_can_be_compacted_erased_and_expired(
    spark, site, tmp_path, capsys
):
    records_dir = tmp_path / "records"
    updates_path = site / "data/consent_updates.parquet"
    run("compact", lake=site / "lake", target=tmp_path)
    run("erase", records=records_dir, updates=updates_path)
    run("erase", records=tmp_path / "quarantine", updates=updates_path)
    run("expire", records=records_dir, target=tmp_path / "totals", keep_days=28)
    assert capsys.readouterr().out.endswith(
        f"\n{records_dir}/arrival_year=2020/arrival_month=11/arrival_day=2\n"
    )
    remaining_numbers = [(md5(number),) for number, *_ in EVENTS if number != "33"]
    assert_rows(
        spark.read.parquet(str(records_dir)).select("number"), remaining_numbers
    )

    with pytest.raises(VerificationError, match="1 rows of erased subscribers"):
        run("erase", records=records_dir, updates=updates_path, lake=site / "lake")


def test_erase_and_expire_reject_unsupported_partition_layouts(spark, site, tmp_path):
    load_table(spark, f"{site}/data", "usage_records").write.partitionBy(
        "arrival_day"
    ).parquet(f"{tmp_path}/other")
    for records_dir in (tmp_path / "other", site / "lake"):
        with pytest.raises(ValueError, match="not a record lake"):
            run(
                "erase",
                records=records_dir,
                updates=site / "data/consent_updates.parquet",
            )
        with pytest.raises(ValueError, match="not a record lake"):
            run("expire", records=records_dir, target=tmp_path / "totals")


def test_published_month_is_queryable_by_table_name(spark, site, tmp_path):
    spark.sql(f"CREATE NAMESPACE published LOCATION '{tmp_path}'")
    run("publish", lake=site / "lake", namespace="published", month="2020-11")
    assert_rows(
        spark.sql("SELECT * FROM published.batch_kpi202011"),
        [row[2:] for row in NOVEMBER_PROFILE_ROWS],
    )


def test_query_prints_all_rows_unless_limited(site, capsys):
    run("query monthly_profile", data=site / "data")
    assert len(capsys.readouterr().out.splitlines()) == 1 + len(
        NOVEMBER_PROFILE_ROWS + DECEMBER_PROFILE_ROWS
    )
    run("query monthly_profile", data=site / "data", rows=2)
    assert capsys.readouterr().out.splitlines()[3:] == ["... and more rows"]


def test_rekey_refuses_to_overwrite_existing_lake(spark, site, tmp_path):
    lake = record_lake(spark, f"{tmp_path}/lake")
    lake.create(load_table(spark, f"{site}/data", "usage_records"))
    with pytest.raises(FileExistsError):
        run(
            "rekey",
            records=lake.root,
            target=lake.root,
            secret_file=site / "consents.csv",
        )


def test_missing_input_path_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("export", profiles=tmp_path / "missing", target=tmp_path / "export")
    with pytest.raises(FileNotFoundError):
        run("refresh", lake=tmp_path / "missing", profiles=tmp_path / "profiles")


def test_documented_queries_match_catalog():
    documented = re.findall(
        r"^\| \[`(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == list(all_queries())


def test_queries_are_listed_and_run_by_name(spark, site, tmp_path, capsys):
    run("queries")
    assert (
        "\nmonthly_profile: Each subscriber's average usage" in capsys.readouterr().out
    )
    run("query monthly_profile", data=site / "data", output=tmp_path / "result")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        NOVEMBER_PROFILE_ROWS + DECEMBER_PROFILE_ROWS,
    )
