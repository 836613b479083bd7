"""The command line: one subcommand per job that is run as a service or from a scheduler.

Cluster settings, such as the master and ``spark.checkpoint.dir``, come from ``spark-submit``.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallywave.catalog import all_queries, summary
from tallywave.defaults import FILES_PER_BATCH, FLUSH_INTERVAL, TIME_ZONE
from tallywave.jobs.backfill import backfill_messages
from tallywave.jobs.compaction import CompactedLake
from tallywave.jobs.consent_tables import write_consent_snapshot
from tallywave.jobs.erasure import (
    erase_subscribers,
    verify_csv_erased,
    withdrawn_numbers,
)
from tallywave.jobs.month_tables import month_tables, refresh_month
from tallywave.jobs.named_tables import publish_month
from tallywave.jobs.profile_export import export_month
from tallywave.jobs.rekey import rekey_lake
from tallywave.jobs.retention import RETENTION_DAYS, expire_days, expired_totals
from tallywave.jobs.scheduled_refresh import refresh_changed_months
from tallywave.operators.consent import ConsentGate, current_consents
from tallywave.operators.profiles import signature_hour_totals
from tallywave.session import build_session
from tallywave.sources.archive import stream_archive
from tallywave.sources.consent_file import read_consent_file
from tallywave.sources.files import Files
from tallywave.sources.lake import (
    current_month,
    scan_lake_csv,
    scan_month,
    stream_lake_csv,
)
from tallywave.sources.messages import read_message_stream
from tallywave.sources.record_lake import open_record_lake
from tallywave.streaming.broker_ingest import broker_ingest_job, reconcile_deliveries
from tallywave.streaming.ingest import ingest_job, quarantine_job
from tallywave.streaming.job import StreamJob
from tallywave.streaming.monitor import (
    HALF_MINUTE_SETTINGS,
    LAST_15_MINUTES_SETTINGS,
    MonitorSettings,
    on_time_monitor,
    usage_monitor,
)
from tallywave.streaming.sinks import (
    as_json,
    broker_topic_sink,
    file_topic_sink,
    print_rows,
    through,
)

# A lake file is dated when it is written, a little before readers can see it. A refresh stays this far behind.
_SETTLE_DELAY = timedelta(minutes=5)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate raw messages, hash their numbers and append them to the CSV lake."""
    _run_job(
        ingest_job(
            _read_messages(spark, args),
            args.lake,
            args.checkpoint,
            args.flush_seconds,
            args.tz,
        ),
        args,
    )


def ingest_broker(spark: SparkSession, args: Namespace) -> None:
    """Ingest a broker's deliveries, storing each message once however often it is delivered."""
    options = dict(args.option)
    _run_job(
        broker_ingest_job(
            spark,
            args.source,
            options,
            args.lake,
            args.checkpoint,
            args.flush_seconds,
            args.tz,
        ),
        args,
    )


def deliveries(spark: SparkSession, args: Namespace) -> None:
    """Account per day for the deliveries that ingest-broker has consumed."""
    _output_result(
        reconcile_deliveries(
            spark, args.lake, _require_existing_path(spark, args.checkpoint), args.tz
        ),
        args,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Keep the messages that ingest rejects, with their reasons."""
    _run_job(
        quarantine_job(
            _read_messages(spark, args),
            args.target,
            args.checkpoint,
            args.flush_seconds,
            args.tz,
        ),
        args,
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Follow the lake, and publish masked usage alerts and counts of late records."""
    records, gate, settings = _build_monitor_inputs(spark, args, HALF_MINUTE_SETTINGS)
    topics = _build_topics(spark, args)
    settings = replace(settings, console_rows=args.rows)
    job = usage_monitor(
        records,
        gate,
        *topics,
        args.checkpoint,
        settings,
        not args.whole_windows,
        args.console,
    )
    _run_job(job, args)


def monitor_on_time(spark: SparkSession, args: Namespace) -> None:
    """Follow the lake, alert on 15-minute sums of on-time records, and publish late records whole, as JSON."""
    records, gate, settings = _build_monitor_inputs(
        spark, args, LAST_15_MINUTES_SETTINGS
    )
    topics = [through(as_json, topic) for topic in _build_topics(spark, args)]
    _run_job(on_time_monitor(records, gate, *topics, args.checkpoint, settings), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month's profile from the CSV lake."""
    refresh_month(
        spark,
        args.lake,
        args.profiles,
        args.month,
        _load_consent_snapshot(spark, args),
        args.tz,
    )


def refresh_changed(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the profile of every month that has gained records since the last run."""
    run_time = args.run_time or datetime.now(timezone.utc) - _SETTLE_DELAY
    run_time = (
        run_time if run_time.tzinfo else run_time.replace(tzinfo=ZoneInfo(args.tz))
    )
    records = scan_lake_csv(spark, args.lake, args.tz).where("NOT malformed")
    months = refresh_changed_months(
        records,
        args.profiles,
        args.run_log,
        run_time,
        _load_consent_snapshot(spark, args),
        args.tz,
    )
    for year, month in sorted(months):
        print(f"refreshed {year}-{month:02}")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month's profile from the CSV lake as a named table of the catalog."""
    month = args.month or current_month(args.tz)
    records = scan_month(spark, args.lake, *month, args.tz).where("NOT malformed")
    print(f"published {publish_month(records, args.namespace, month, args.tz)}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Add up the stored profiles per month, category and hour."""
    _output_result(
        signature_hour_totals(
            month_tables(spark, _require_existing_path(spark, args.profiles)).read()
        ),
        args,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export one month's stored profile as CSV folders by hour."""
    month = args.month or current_month(args.tz)
    export_month(
        month_tables(spark, _require_existing_path(spark, args.profiles)).read([month]),
        args.target,
        *month,
    )


def load_consents(spark: SparkSession, args: Namespace) -> None:
    """Turn the uploaded consent file into a table of hashed numbers and current answers."""
    write_consent_snapshot(spark, args.consents, args.target)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load stored messages into an archive lake and account for each of them."""
    _output_result(
        backfill_messages(spark.read.parquet(args.messages), args.target, tz=args.tz),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Add the CSV lake's new files to two record lakes, TARGET/records and TARGET/quarantine."""
    for day in CompactedLake(spark, args.target).compact(args.lake, tz=args.tz):
        print(f"compacted {day}")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a record lake without withdrawn subscribers. With --lake, fail if that CSV still holds any."""
    numbers = withdrawn_numbers(spark.read.parquet(args.updates))
    _output_result(
        erase_subscribers(open_record_lake(spark, args.records), numbers), args
    )
    if args.lake:
        verify_csv_erased(_require_existing_path(spark, args.lake), numbers)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Store the totals of a record lake's old days, and print the folders that can then be deleted."""
    lake = open_record_lake(spark, args.records)
    expire_days(
        lake,
        expired_totals(spark, args.target),
        remove_folder=print,
        keep_days=args.keep_days,
    )


def rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy a record lake with keyed pseudonyms in place of its hashes."""
    rekey_lake(
        open_record_lake(spark, args.records).read(),
        args.target,
        Path(args.secret_file).read_bytes(),
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder. The command "queries" lists them."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Tables that are yet to be written read as empty, which must not hide a mistyped input."""
    if not Files(spark).exists(path):
        raise FileNotFoundError(path)
    return path


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_message_stream(spark, args.source, dict(args.option))


def _load_consent_snapshot(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        current_consents(read_consent_file(spark, args.consents))
        if args.consents
        else None
    )


def _build_monitor_inputs(
    spark: SparkSession, args: Namespace, defaults: MonitorSettings
) -> tuple[DataFrame, ConsentGate, MonitorSettings]:
    chosen = {
        name: getattr(args, name)
        for name in ("window", "slide", "threshold", "late_after", "tz")
    }
    settings = replace(
        defaults, **{name: value for name, value in chosen.items() if value is not None}
    )
    gate = ConsentGate(
        _load_consent_snapshot(spark, args),
        spark.read.parquet(args.history) if args.history else None,
    )
    files_per_batch = args.files_per_batch or None
    if args.archive:
        return (
            stream_archive(spark, args.lake, files_per_batch),
            gate,
            replace(settings, observed_at="arrival_ts"),
        )
    records = stream_lake_csv(
        spark, args.lake, files_per_batch, args.tz, args.flush_seconds
    )
    return records.where("NOT malformed"), gate, settings


def _build_topics(spark: SparkSession, args: Namespace) -> list:
    names = [args.alert_topic, args.late_topic]
    if args.brokers:
        return [
            broker_topic_sink({"kafka.bootstrap.servers": args.brokers, "topic": name})
            for name in names
        ]
    return [file_topic_sink(spark, name) for name in names]


def _run_job(job: StreamJob, args: Namespace) -> None:
    if args.once:
        job.catch_up()
    else:
        job.run()


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        print_rows(result, args.rows)


def _year_and_month(text: str) -> tuple[int, int]:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_FLAGS = {
    "alert-topic": dict(
        help="where alerts go: a folder, or a topic name with --brokers"
    ),
    "archive": dict(
        action="store_true",
        help="the lake was made by backfill; measure delay by its arrival times",
    ),
    "brokers": dict(help="Kafka bootstrap servers"),
    "checkpoint": dict(help="shared folder in which the stream keeps its progress"),
    "consents": dict(help="the uploaded consent CSV"),
    "console": dict(action="store_true", help="also print both results"),
    "data": dict(help="folder of the input tables"),
    "files-per-batch": dict(
        type=int,
        default=FILES_PER_BATCH,
        help="0 takes all new files (default: %(default)s)",
    ),
    "flush-seconds": dict(
        type=int,
        default=FLUSH_INTERVAL,
        help="time between lake writes (default: %(default)s)",
    ),
    "history": dict(
        help="Parquet records that show which subscribers are busy, for very large consent files"
    ),
    "keep-days": dict(
        type=int, default=RETENTION_DAYS, help="retention period (default: %(default)s)"
    ),
    "lake": dict(help="root of the CSV lake"),
    "late-after": dict(type=int, help="seconds of delay after which a record is late"),
    "late-topic": dict(
        help="where late records go: a folder, or a topic name with --brokers"
    ),
    "messages": dict(help="Parquet table of payload and arrival_ts"),
    "month": dict(
        type=_year_and_month, metavar="YYYY-MM", help="default: the current local month"
    ),
    "namespace": dict(help="namespace of the catalog that holds the month tables"),
    "once": dict(action="store_true", help="process what has arrived, then stop"),
    "option": dict(
        type=_key_and_value,
        action="append",
        metavar="KEY=VALUE",
        help="an option of the source",
    ),
    "output": dict(
        help="new Parquet folder for the result; without it, the result is printed"
    ),
    "profiles": dict(help="root of the month tables"),
    "records": dict(help="root of a record lake (Parquet by arrival day)"),
    "rows": dict(type=int, help="the most rows to print (default: all)"),
    "run-log": dict(help="folder in which runs are remembered"),
    "run-time": dict(
        type=datetime.fromisoformat, help="ISO time up to which the lake is complete"
    ),
    "secret-file": dict(help="file whose bytes are the key"),
    "slide": dict(type=int, help="seconds between the starts of windows"),
    "source": dict(
        help="kafka, topic-dump, or (not for ingest-broker) text or parquet"
    ),
    "target": dict(help="folder to write to"),
    "threshold": dict(type=float, help="usage above which a window alerts"),
    "tz": dict(default=TIME_ZONE, help="zone of local times (default: %(default)s)"),
    "updates": dict(help="Parquet table of consent updates"),
    "whole-windows": dict(
        action="store_true", help="sum whole windows instead of single instants"
    ),
    "window": dict(type=int, help="length of a window in seconds"),
}


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function of its name."""
    parser = ArgumentParser(
        "tallywave", description="Subscriber data-usage analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, required: str, optional: str = "") -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary(run), description=summary(run)
        )
        command.set_defaults(run=run)
        for flag in [*required.split(), *optional.split()]:
            command.add_argument(
                f"--{flag}", required=flag in required.split(), **_FLAGS[flag]
            )
        return command

    monitor_paths = "lake consents alert-topic late-topic checkpoint"
    monitor_settings = "brokers window slide threshold late-after files-per-batch flush-seconds archive history once tz"
    add(ingest, "source option lake checkpoint", optional="flush-seconds once tz")
    add(
        ingest_broker, "source option lake checkpoint", optional="flush-seconds once tz"
    )
    add(deliveries, "lake checkpoint", optional="output rows tz")
    add(quarantine, "source option target checkpoint", optional="flush-seconds once tz")
    add(
        monitor,
        monitor_paths,
        optional=f"{monitor_settings} whole-windows console rows",
    )
    add(monitor_on_time, monitor_paths, optional=monitor_settings)
    add(refresh, "lake profiles", optional="month consents tz")
    add(refresh_changed, "lake profiles run-log", optional="run-time consents tz")
    add(publish, "lake namespace", optional="month tz")
    add(report, "profiles", optional="output rows")
    add(export, "profiles target", optional="month tz")
    add(load_consents, "consents target")
    add(backfill, "messages target", optional="output rows tz")
    add(compact, "lake target", optional="tz")
    add(erase, "records updates", optional="lake output rows")
    add(expire, "records target", optional="keep-days")
    add(rekey, "records target secret-file")
    add(query, "data", optional="output rows").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )
    commands.add_parser("queries", help="List the queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(arguments)
    if args.command == "queries":
        for name, function in all_queries().items():
            print(f"{name}: {summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallywave").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"tallywave {args.command}"),
        args,
    )
