"""Tests for the per-batch behavior of streaming jobs. Each batch restarts the job from its checkpoint.

All subscribers and messages are synthetic test data.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tallywave.defaults import DAY
from tallywave.operators.backtests import watermark_delay_backtest
from tallywave.operators.consent import ConsentGate
from tallywave.operators.windows import event_time_watermark, usage_per_window
from tallywave.schema import RECORD_SCHEMA
from tallywave.sizing import ROWS_PER_SLICE
from tallywave.sources.lake import scan_lake_csv, stream_lake_csv, write_lake
from tallywave.sources.messages import BROKER_SCHEMA, TOPIC_DUMP, read_message_stream
from tallywave.sources.tables import TABLE_SCHEMAS
from tallywave.streaming import (
    activity,
    broker_ingest,
    campaigns,
    crossings,
    ingest,
    live_consent,
    monitor,
    redeliveries,
    upserts,
)
from tallywave.streaming.end_to_end import live_path, run_historical_path
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.profile_increments import (
    profile_merge_job,
    running_profile_table,
)
from tallywave.streaming.sinks import broker_topic_sink, publish
from tallywave.streaming.trailing import trailing_alert_job
from tallywave.streaming.watermark_drops import (
    reconcile_watermark_drops,
    live_watermark_drops,
    open_window_table,
    arrival_watermark_monitor_job,
)
from tests.awkward_tables import record, write_table
from tests.support import (
    as_pandas,
    assert_rows,
    configured,
    list_data_files,
    inject_failure_once,
    md5,
    rome,
    to_sorted_rows,
    select_records,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

ONE, TWO = md5("1"), md5("2")
REPLAY_SETTINGS = monitor.MonitorSettings(observed_at="arrival_ts")


def at(offset_seconds: float) -> datetime:
    return rome("2025-11-10T10:00") + timedelta(seconds=offset_seconds)


def used(
    usage: float, offset_seconds: float, arrived: float | None = None, number: str = ONE
) -> tuple:
    return record(
        number,
        "web",
        float(usage),
        at(offset_seconds),
        at(offset_seconds if arrived is None else arrived),
    )


class ManualStreamSource:
    """A streaming source for one input table, with batches supplied by the test."""

    def __init__(self, spark, base_dir: Path, table_name: str):
        self._folder = base_dir / table_name
        self._table = table_name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(self._folder)
        )

    def deliver(self, *batches: list[tuple]) -> Iterator[None]:
        for rows in batches:
            yield write_table(
                self._folder / f"{len(list_data_files(self._folder))}.parquet",
                self._table,
                rows,
            )


class CollectingSink(list):
    """A sink that collects rows in memory."""

    def __call__(self, rows, _batch_id):
        self.extend(to_sorted_rows(rows))


@pytest.fixture
def feed(spark, tmp_path):
    return ManualStreamSource(spark, tmp_path, "usage_records")


@pytest.fixture
def snapshot(spark):
    return spark.sql(
        f"VALUES ('{ONE}', true), ('{TWO}', true) AS answers(number, granted)"
    )


@pytest.fixture
def gate(snapshot):
    return ConsentGate(snapshot)


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


def test_ingest_and_downstream_job_reprocess_batch_without_duplicates(
    spark, tmp_path, checkpoint
):
    topic_dir = tmp_path / "topic"
    lake_dir = f"{tmp_path}/lake"
    typed_dir = f"{tmp_path}/typed"
    topic_dir.mkdir()
    ingest_job = ingest.ingest_job(
        read_message_stream(spark, "text", {"path": str(topic_dir)}),
        lake_dir,
        f"{checkpoint}/in",
    )
    downstream_job = ingest.typed_records_job(
        spark, lake_dir, typed_dir, f"{checkpoint}/out"
    )
    for usage in (1, 2, 3):
        (topic_dir / f"{usage}.txt").write_text(
            f"5550123,web,{usage},10/11/2025-10:00:00\ntorn,li\n"
        )
        ingest_job.catch_up()
    downstream_job.catch_up()
    assert +ingest_job.counts == {"messages": 6, "rejected": 3, "field_count": 3}
    assert len(list(Path(checkpoint, "out/commits").glob("[0-9]"))) == 2

    for commit in [
        *Path(checkpoint, "in/commits").glob("*2*"),
        *Path(checkpoint, "out/commits").glob("*1*"),
    ]:
        commit.unlink()
    ingest_job.catch_up()
    downstream_job.catch_up()
    expected = [(md5("5550123"), usage) for usage in (1.0, 2.0, 3.0)]
    assert_rows(scan_lake_csv(spark, lake_dir).select("number", "usage"), expected)
    assert_rows(
        ingest.read_typed_records(spark, typed_dir).select("number", "usage"), expected
    )
    assert not any(
        "5550123" in file.read_text() for file in list_data_files(Path(lake_dir))
    )


def test_historical_path_is_idempotent(spark, awkward_dir, tmp_path, checkpoint):
    paths = f"{tmp_path}/lake", f"{tmp_path}/profiles", checkpoint
    first_report = to_sorted_rows(run_historical_path(spark, awkward_dir, *paths))
    assert_rows(run_historical_path(spark, awkward_dir, *paths), first_report)


def test_redeliveries_are_deduplicated_across_batches(spark, tmp_path, checkpoint):
    messages = ManualStreamSource(spark, tmp_path, "usage_messages")
    message_log = redeliveries.deduplicated_message_log(spark, f"{tmp_path}/clean")
    job = redeliveries.message_deduplication_job(
        messages.stream, message_log, checkpoint
    )
    first = (1, b"same", at(0))
    same_payload = (2, b"same", at(0))
    later = (3, None, at(400 * DAY))
    play(messages.deliver([first, first], [later], [first, same_payload, later]), job)
    assert_rows(message_log.read().drop("taken_on"), [first, same_payload, later])
    assert job.counts == {"deliveries": 6, "dropped": 3}


def test_live_monitor_stops_both_queries_when_publish_fails(
    spark, feed, gate, checkpoint
):
    list(feed.deliver([used(9000, 0, arrived=500)]))
    job = monitor.usage_monitor(
        feed.stream,
        gate,
        CollectingSink(),
        inject_failure_once(CollectingSink()),
        checkpoint,
    )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job.run()
    assert not spark.streams.active


def test_live_monitor_publishes_through_connector(
    spark, feed, gate, tmp_path, checkpoint
):
    list(feed.deliver([used(9000, 0), used(9000, 130)]))
    topic_dir = tmp_path / "topic"
    job = monitor.usage_monitor(
        feed.stream,
        gate,
        broker_topic_sink({"path": str(topic_dir)}, "text"),
        CollectingSink(),
        checkpoint,
    )

    def read_messages() -> str:
        return "".join(file.read_text() for file in topic_dir.glob("*.txt"))

    deadline = datetime.now() + timedelta(minutes=2)
    job.run(until=lambda: bool(read_messages()) or datetime.now() > deadline)
    assert (
        read_messages()
        == f"2025-11-10 10:00:00,2025-11-10 10:00:30,{ONE[-4:]},web,9000.0\n"
    )


def test_records_for_closed_windows_are_dropped_and_counted(
    spark, feed, gate, checkpoint
):
    alerts = CollectingSink()
    metrics = CollectingSink()
    job = monitor.window_monitor_job(feed.stream, gate, alerts, metrics, checkpoint)
    batches = [
        [used(9000, 0), used(1, 129)],
        [used(2, 5), used(1, 130)],
        [used(4, 6), used(8, 7)],
    ]
    play(feed.deliver(*batches), job)
    assert metrics == [(at(0), at(30), ONE, "web", 9002.0, 2)] and len(alerts) == 1
    assert job.counts["sums_dropped_by_watermark"] == 1

    all_records_df = spark.createDataFrame(
        sum(batches, []), TABLE_SCHEMAS["usage_records"]
    )
    metrics_df = spark.createDataFrame(
        [(ONE, "web", at(0), at(30), 9002.0, 2)], monitor.WINDOW_METRICS_SCHEMA
    )
    assert_rows(
        reconcile_watermark_drops(all_records_df, metrics_df),
        [(ONE, "web", at(0), at(30), 2, 9002.0, True, 2, 12.0)],
    )


@pytest.mark.parametrize("batch_size", [6, 1])
def test_arrival_watermark_drops_are_independent_of_batch_boundaries(
    spark, feed, gate, tmp_path, checkpoint, batch_size
):
    # Flushes begin at 0, 120, 240 and 360. The event at 130 closes the first window, but only for the later flushes.
    records = [
        used(9000, 0),
        used(1, 130),
        used(2, 5, 239),
        used(4, 6, 240),
        used(8, 30, 241),
        used(16, 400),
    ]
    alerts = CollectingSink()
    metrics = CollectingSink()
    drops = CollectingSink()
    open_windows = open_window_table(spark, f"{tmp_path}/open")
    job = arrival_watermark_monitor_job(
        feed.stream, gate, open_windows, alerts, metrics, drops, checkpoint
    )
    play(
        feed.deliver(
            *(records[start : start + batch_size] for start in range(0, 6, batch_size))
        ),
        job,
    )
    assert drops == [(ONE, "web", at(0), at(30), 4.0, 1)] and len(alerts) == 1
    assert [row[3:] for row in sorted(metrics)] == [
        (at(30), 9002.0, 2),
        (at(60), 8.0, 1),
        (at(150), 1.0, 1),
    ]


def test_counted_and_dropped_records_sum_to_window_totals(spark, awkward_dir):
    windows_df = live_watermark_drops(spark, awkward_dir)
    totals_pdf = select_records(
        awkward_dir,
        """SELECT number, hex(signature) AS signature, floor(epoch_us(event_ts) / 30e6)::BIGINT * 30 AS start,
                  count(*) AS all_records, sum(usage) AS all_usage FROM kept GROUP BY ALL""",
    )
    keyed_df = windows_df.selectExpr(
        "* EXCEPT (signature)",
        "hex(signature) AS signature",
        "bigint(window_start) AS start",
    )
    joined_pdf = as_pandas(keyed_df).merge(totals_pdf, how="left", validate="1:1")
    assert (
        joined_pdf.is_alert.any()
        and (joined_pdf.dropped_records > 0).any()
        and (joined_pdf.dropped_records >= 0).all()
    )
    assert (
        joined_pdf.records + joined_pdf.dropped_records == joined_pdf.all_records
    ).all()
    assert (
        joined_pdf.total_usage + joined_pdf.dropped_usage == joined_pdf.all_usage
    ).all()


def test_live_drops_are_independent_of_slice_size_and_match_backtest(spark, sample_dir):
    windows_df = live_watermark_drops(spark, sample_dir)
    with configured(spark, {ROWS_PER_SLICE: "12000"}):
        assert_rows(live_watermark_drops(spark, sample_dir), to_sorted_rows(windows_df))
    backtest_df = watermark_delay_backtest(spark, sample_dir).where(
        "delay_seconds = 100 AND NOT guarded"
    )
    assert (
        windows_df.selectExpr("sum(dropped_records)").first()[0]
        == backtest_df.first().lost_records
        > 0
    )


def test_eight_file_flush_loses_no_alerts_at_two_files_per_batch(
    spark, gate, tmp_path, checkpoint
):
    lake_dir = tmp_path / "lake"
    alerts = CollectingSink()
    # On-time records from a single flush, with the latest events in the files that are read first.
    records = [
        used(9000, 119 - 5.5 * n, arrived=max(119 - 5.5 * n, 0)) for n in range(40)
    ]
    for start in range(0, 40, 5):
        write_lake(
            spark.createDataFrame(records[start : start + 5], RECORD_SCHEMA).coalesce(
                1
            ),
            str(lake_dir),
        )
    write_lake(spark.createDataFrame([used(1, 3600)], RECORD_SCHEMA), str(lake_dir))
    job = monitor.usage_monitor(
        stream_lake_csv(spark, str(lake_dir)),
        gate,
        alerts,
        CollectingSink(),
        checkpoint,
    )
    job.catch_up()
    assert len(alerts) == 40 and not job.counts["sums_dropped_by_watermark"]


def test_live_path_alerts_on_event_from_clock_reset_to_1970(
    spark, gate, tmp_path, checkpoint
):
    messages = ManualStreamSource(spark, tmp_path, "usage_messages")
    alerts = CollectingSink()
    jobs = live_path(
        messages.stream, gate, f"{tmp_path}/lake", alerts, CollectingSink(), checkpoint
    )
    payloads = [b"1,web,9000,01/01/1970-00:00:10", b"1,web,1,10/11/2025-10:00:00"]
    play(messages.deliver([(0, payload, at(0)) for payload in payloads]), *jobs)
    assert alerts == [
        (f"1970-01-01 00:00:00,1970-01-01 00:00:30,{ONE[-4:]},web,9000.0",)
    ]


@pytest.mark.parametrize("console_rows, shown", [(None, 30), (3, 3)])
def test_console_shows_all_alerts_unless_row_limit_is_set(
    feed, gate, checkpoint, capsys, console_rows, shown
):
    settings = monitor.MonitorSettings(
        observed_at="arrival_ts", console_rows=console_rows
    )
    job = monitor.usage_monitor(
        feed.stream,
        gate,
        CollectingSink(),
        CollectingSink(),
        checkpoint,
        settings,
        console=True,
    )
    epoch_record = record(ONE, "web", 9000.0, rome("1970-01-01T00:00:10"), at(0))
    play(
        feed.deliver(
            [epoch_record, *(used(9000, second) for second in range(29)), used(1, 999)]
        ),
        job,
    )
    assert capsys.readouterr().out.count("9000.0") == shown


@pytest.mark.parametrize(
    "bystanders",
    [[], [used(1, 7200, arrived=1, number=TWO)]],
    ids=["alone", "fast clock"],
)
def test_other_subscriber_clock_skew_does_not_affect_alerts_or_triggers(
    spark, feed, gate, tmp_path, checkpoint, bystanders
):
    alerts = CollectingSink()
    triggers = CollectingSink()
    cooldowns = campaigns.cooldown_table(spark, f"{tmp_path}/pauses")
    play(
        feed.deliver([used(5000, 0), *bystanders], [used(4000, 20)]),
        trailing_alert_job(feed.stream, gate, alerts, f"{checkpoint}/trailing"),
        campaigns.campaign_trigger_job(
            feed.stream, gate, cooldowns, triggers, f"{checkpoint}/campaign"
        ),
    )
    assert alerts == [(ONE, "web", at(20), 9000.0, 2)] and triggers == [
        (ONE, 1, at(0), "web", 9000.0)
    ]


def test_single_subscriber_batch_writes_state_only_for_that_subscriber(
    spark, feed, snapshot, gate, tmp_path, checkpoint
):
    state_dir = tmp_path / "state"
    updates = ManualStreamSource(spark, tmp_path, "consent_updates")
    allowances_df = snapshot.selectExpr("number", "9L AS allowance")
    baselines = crossings.baseline_tables(spark, f"{tmp_path}/usual")
    baselines.create(
        spark.createDataFrame(
            [(2025, 10, n, "web", 10, 1.0, 9) for n in (ONE, TWO)], baselines.schema
        )
    )
    monthly_totals = crossings.monthly_totals(spark, f"{state_dir}/months")
    hourly_totals = crossings.hourly_totals(spark, f"{state_dir}/hours")
    merged_table, live_table = (
        live_consent.ConsentTable(spark, f"{state_dir}/{name}")
        for name in ("merged", "live")
    )
    jobs = [
        crossings.allowance_job(
            feed.stream,
            gate,
            allowances_df,
            monthly_totals,
            CollectingSink(),
            f"{checkpoint}/1",
        ),
        crossings.deviation_job(
            feed.stream,
            gate,
            baselines,
            hourly_totals,
            CollectingSink(),
            f"{checkpoint}/2",
        ),
        live_consent.consent_merge_job(
            updates.stream, snapshot, merged_table, f"{checkpoint}/3"
        ),
        live_consent.live_consent_job(
            feed.stream,
            updates.stream,
            snapshot,
            live_table,
            CollectingSink(),
            f"{checkpoint}/4",
        ),
    ]
    play(feed.deliver([used(1, 0), used(1, 0, number=TWO)]), *jobs)
    files_before = list_data_files(state_dir)

    list(updates.deliver([(1, "1", "yes", at(5), at(5))]))
    play(feed.deliver([used(2, 9)]), *jobs)
    assert files_before <= list_data_files(state_dir)
    written_df = spark.read.schema("number string, usage double").parquet(
        *map(str, list_data_files(state_dir) - files_before)
    )
    assert_rows(written_df, [(ONE, 3.0)] * 2 + [(ONE, None)] * 2)


def test_broker_ingest_writes_exactly_once_despite_failure(
    spark, tmp_path, checkpoint, monkeypatch
):
    def deliver(*records: tuple) -> None:
        rows = [
            (key, value, "usage", 0, offset, at(0), 1) for key, value, offset in records
        ]
        spark.createDataFrame(rows, BROKER_SCHEMA).write.mode("append").parquet(
            topic_dir
        )

    topic_dir = f"{tmp_path}/topic"
    lake_dir = tmp_path / "lake"
    valid_payload = b"5550123,web,7,10/11/2025-10:00:00"
    deliver((b"1", valid_payload, 0), (b"1", valid_payload, 1), (b"2", None, 2))
    job = broker_ingest.broker_ingest_job(
        spark, TOPIC_DUMP, {"path": topic_dir}, str(lake_dir), checkpoint
    )
    monkeypatch.setattr(
        broker_ingest, "append_once", inject_failure_once(broker_ingest.append_once)
    )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job.catch_up()
    deliver(
        (b"1", valid_payload, 3),
        (b"2", None, 4),
        (None, valid_payload, 5),
        (None, valid_payload, 6),
    )
    job.catch_up()

    reconciliation_df = broker_ingest.reconcile_deliveries(
        spark, str(lake_dir), checkpoint
    )
    assert_rows(reconciliation_df.drop("arrival_date"), [(7, 3, 1, 3, 1, 21.0)])
    for file in list_data_files(lake_dir):
        assert file.parent == lake_dir / "year=2025/month=11/day=10"
        assert file.read_text().startswith(
            f"number,signature,usage,timestamp\n{md5('5550123')},web,7,"
        )


class OneRecordBroker(DataSource):
    """A fake connector with the broker schema, whose topic contains one synthetic message."""

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"offset": 1}

        def readBetweenOffsets(self, start, _end):
            arrival_ts = datetime.fromisoformat("2025-11-09T23:30+00:00")
            return iter(
                [(None, b"1,web,7,10/11/2025-00:29:59", "usage", 0, 0, arrival_ts, 1)][
                    start["offset"] :
                ]
            )

    def schema(self):
        return BROKER_SCHEMA

    def simpleStreamReader(self, schema):
        return self.Reader()


def test_ingest_reads_from_broker_connector(spark, tmp_path, checkpoint):
    spark.dataSource.register(OneRecordBroker)
    ingest.ingest_job(
        read_message_stream(spark, "OneRecordBroker", {}),
        f"{tmp_path}/lake",
        checkpoint,
    ).catch_up()
    assert_rows(
        scan_lake_csv(spark, f"{tmp_path}/lake").select(
            "number", "usage", "arrival_day"
        ),
        [(ONE, 7.0, 10)],
    )


def test_pane_based_sliding_windows_close_like_builtin_windows(spark, feed, checkpoint):
    closed_windows = CollectingSink()
    sums_df = usage_per_window(event_time_watermark(feed.stream), length=300, slide=30)
    job = StreamJob("sums", [publish(sums_df, closed_windows, checkpoint)])
    play(feed.deliver([used(1, 0)], [used(2, 31), used(4, 900)]), job)
    assert [total for *_, total in sorted(closed_windows)] == [1.0] + [3.0] * 9 + [2.0]


def test_late_counts_ignore_future_timestamps_and_report_expired_records(
    spark, feed, gate, tmp_path, checkpoint
):
    table = upserts.late_count_table(spark, f"{tmp_path}/counts")
    job = upserts.late_count_job(feed.stream, gate, table, checkpoint, REPLAY_SETTINGS)
    first_batch = [
        used(1, 0, arrived=101),
        used(1, 60, arrived=161),
        used(1, 400 * DAY, arrived=200),
    ]
    play(
        feed.deliver(
            first_batch,
            [used(1, 1, arrived=7 * DAY + 1), used(1, 0, arrived=7 * DAY + 1)],
        ),
        job,
    )
    assert_rows(
        table.read().select("late_count", "max_delay"), [(2, 7 * DAY), (1, 101)]
    )
    assert spark.read.parquet(f"{tmp_path}/counts/changes").count() == 3
    assert job.counts["too_old"] == 1


def test_late_correction_retracts_alert(spark, feed, gate, tmp_path, checkpoint):
    table = upserts.alert_table(spark, f"{tmp_path}/alerts")
    rules_df = spark.sql("SELECT 'web' signature, 10L threshold")
    window_sums = upserts.window_sum_table(spark, f"{tmp_path}/sums", fold_every=1)
    job = upserts.signature_threshold_job(
        feed.stream, gate, rules_df, window_sums, table, checkpoint
    )
    play(feed.deliver([used(1, -DAY)]), job)
    prev_day_files = list_data_files(tmp_path / "sums/settled")
    for usage, expected_alerts in [(11, [(11.0,)]), (-1, []), (5, [(15.0,)])]:
        play(feed.deliver([used(usage, 0), used(1, 90 * DAY)]), job)
        assert_rows(table.read().select("total_usage"), expected_alerts)
    assert (
        prev_day_files
        and prev_day_files < list_data_files(tmp_path / "sums/settled")
        and not Path(checkpoint, "state").exists()
    )


def test_profile_merge_does_not_rewrite_other_month_partitions(
    spark, feed, tmp_path, checkpoint
):
    table = running_profile_table(spark, f"{tmp_path}/profile")
    job = profile_merge_job(feed.stream, table, checkpoint)
    play(feed.deliver([used(1, -20 * DAY), used(2, 0)]), job)
    october_files = list_data_files(Path(table.folder((2025, 10))))
    play(feed.deliver([used(4, 1), used(8, DAY)]), job)
    assert list_data_files(Path(table.folder((2025, 10)))) == october_files
    assert_rows(
        table.read([(2025, 11)]).select("active_days", "average_usage"), [(2, 7.0)]
    )


def test_same_timestamp_records_cross_threshold_together_across_batches(
    spark, feed, gate, tmp_path, checkpoint
):
    notices = CollectingSink()
    allowances_df = spark.sql(f"SELECT '{ONE}' AS number, 100L AS allowance")
    totals = crossings.monthly_totals(spark, f"{tmp_path}/totals")
    job = crossings.allowance_job(
        feed.stream, gate, allowances_df, totals, notices, checkpoint
    )
    play(feed.deliver([used(10, 0), used(40, 1)], [used(35, 1), used(15, 2)]), job)
    job.flush()
    assert [row[3:] for row in notices] == [
        (50, 100, at(1), 85.0),
        (80, 100, at(1), 85.0),
        (100, 100, at(2), 100.0),
    ]


def test_cooldown_starts_at_trigger_and_persists_across_batches(
    spark, feed, gate, tmp_path, checkpoint
):
    triggers = CollectingSink()
    cooldowns = campaigns.cooldown_table(spark, f"{tmp_path}/pauses")
    job = campaigns.campaign_trigger_job(
        feed.stream, gate, cooldowns, triggers, checkpoint
    )
    play(
        feed.deliver(
            [used(5000, 0)], [used(4000, 29), used(9500, DAY - 1)], [used(8001, DAY)]
        ),
        job,
    )
    assert triggers == [
        (ONE, 1, at(0), "web", 9000.0),
        (ONE, 2, at(DAY), "web", 8001.0),
    ]


def test_consent_withdrawal_takes_effect_while_stream_runs(
    spark, feed, snapshot, tmp_path, checkpoint
):
    updates = ManualStreamSource(spark, tmp_path, "consent_updates")
    consented_records = CollectingSink()
    table = live_consent.ConsentTable(spark, f"{tmp_path}/consents")
    job = live_consent.live_consent_job(
        feed.stream, updates.stream, snapshot, table, consented_records, checkpoint
    )
    withdrawal = (1, "1", "no", at(5), at(10))
    stale_grant = (2, "1", "yes", at(4), at(15))

    def deliver_batches() -> Iterator[None]:
        yield from feed.deliver([used(1, 9), used(2, 10)])
        yield from updates.deliver([withdrawal, stale_grant])
        yield from feed.deliver([used(3, 20), used(4, 20, number=TWO)])

    play(deliver_batches(), job)
    assert consented_records == [used(1, 9), used(4, 20, number=TWO)]


def test_late_record_merges_sessions_across_days(
    spark, feed, gate, tmp_path, checkpoint
):
    table = activity.session_table(spark, f"{tmp_path}/sessions")
    job = activity.session_job(feed.stream, gate, table, checkpoint)
    play(
        feed.deliver(
            [
                *(used(1, second) for second in range(0, 3 * DAY + 1, 300)),
                used(1, 3 * DAY + 600),
            ]
        ),
        job,
    )
    assert table.read().count() == 2
    play(feed.deliver([used(1, 3 * DAY + 300)]), job)
    assert_rows(
        table.read().select("session_start", "session_end", "records"),
        [(at(0), at(3 * DAY + 600), 867)],
    )


def test_inactivity_period_is_reported_before_it_ends(
    spark, feed, gate, tmp_path, checkpoint
):
    inactivity_table = activity.inactivity_table(spark, f"{tmp_path}/silences")
    last_seen_table = activity.last_seen_table(spark, f"{tmp_path}/sightings")
    job = activity.inactivity_job(
        feed.stream, gate, last_seen_table, inactivity_table, checkpoint
    )
    for batch, expected in [
        ([used(1, 0), used(1, 3 * DAY, number=TWO)], []),
        ([used(1, 3 * DAY + 1, number=TWO)], [(ONE, at(0), None)]),
        ([used(1, 4 * DAY)], [(ONE, at(0), at(4 * DAY))]),
    ]:
        play(feed.deliver(batch), job)
        assert_rows(inactivity_table.read().drop("month"), expected)


def test_offer_joins_usage_from_earlier_and_later_batches(
    spark, feed, gate, tmp_path, checkpoint
):
    offers = ManualStreamSource(spark, tmp_path, "campaign_offers")
    table = campaigns.followup_table(spark, f"{tmp_path}/results")
    usage_log = campaigns.usage_log(spark, f"{tmp_path}/seen")
    job = campaigns.offer_followup_job(
        offers.stream, feed.stream, gate, table, usage_log, checkpoint
    )
    play(feed.deliver([used(1, -1), used(2, 3 * DAY - 1), used(4, 3 * DAY)]), job)
    play(offers.deliver([(7, ONE, "web", at(0), None)]), job)
    play(feed.deliver([used(8, 0)]), job)
    assert_rows(table.read().drop("day"), [(7, ONE, "web", at(0), 2, 10.0, at(0))])
