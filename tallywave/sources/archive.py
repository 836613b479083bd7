"""The archive lake used for replays: CSV with headers, partitioned by date like the live lake.

It preserves each record's arrival time. Timestamps are stored as epoch microseconds rather than local time strings,
so the repeated hour at the end of daylight saving time is unambiguous.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import DAY, FILES_PER_BATCH, HOUR
from tallywave.schema import ARRIVAL_DAY, RECORD_FIELDS
from tallywave.sources.exact_csv import READ_OPTIONS, WRITE_OPTIONS
from tallywave.sources.files import Files
from tallywave.sources.lake import (
    PARTITION_COLUMNS,
    FROM_PARTITION_COLUMNS,
    TO_PARTITION_COLUMNS,
    stream_files,
    lake_partition_path,
    with_flush_disorder,
)
from tallywave.sources.partitioned import Partition

_FILE_SCHEMA = "number string, signature string, usage double, event_micros bigint, arrival_micros bigint"
_TO_MICROS = {"event_ts": "event_micros", "arrival_ts": "arrival_micros"}
_FROM_MICROS = {micros_col: ts_col for ts_col, micros_col in _TO_MICROS.items()}
_MAX_DAY_SECONDS = DAY + HOUR


def _as_records(raw_df: DataFrame) -> DataFrame:
    timestamps = {name: F.timestamp_micros(name) for name in _FROM_MICROS}
    return raw_df.withColumns(timestamps).withColumnsRenamed(
        _FROM_MICROS | FROM_PARTITION_COLUMNS
    )


def append_archive(records: DataFrame, root: str, apart_by: Sequence[str] = ()) -> None:
    """Append pseudonymized records to their arrival date partitions, without a shuffle.

    ``apart_by`` adds leading partition columns, creating a separate archive under ``root`` for each value.
    """
    output_df = (
        records.select(*RECORD_FIELDS, "arrival_ts", *apart_by, *ARRIVAL_DAY)
        .withColumns({name: F.unix_micros(name) for name in _TO_MICROS})
        .withColumnsRenamed(_TO_MICROS | TO_PARTITION_COLUMNS)
    )
    output_df.write.mode("append").options(**WRITE_OPTIONS).partitionBy(
        *apart_by, *PARTITION_COLUMNS
    ).csv(root)


def scan_archive(
    spark: SparkSession,
    root: str,
    days: Iterable[Partition] | None = None,
    file_names: bool = False,
) -> DataFrame:
    """Read the archive, optionally adding ``file_name``. With ``days``, only those partitions are listed and read."""
    reader = spark.read.schema(f"{_FILE_SCHEMA}, year int, month int, day int").options(
        **READ_OPTIONS, basePath=root
    )
    paths = (
        [root]
        if days is None
        else list(
            filter(
                Files(spark).exists, (lake_partition_path(root, *day) for day in days)
            )
        )
    )
    raw_df = reader.csv(paths)
    return _as_records(
        raw_df.select("*", "_metadata.file_name") if file_names else raw_df
    )


def stream_archive(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    flush_seconds: int = _MAX_DAY_SECONDS,
) -> DataFrame:
    """Stream the archive, reading up to ``files_per_batch`` files per micro-batch, or all new files if None.

    Files from one load cover the same ``flush_seconds``, a day by default. Disable the limit if a load can span more.
    """
    Files(spark).make_folder(root)
    reader = spark.readStream.format("csv").schema(_FILE_SCHEMA).options(**READ_OPTIONS)
    return with_flush_disorder(
        _as_records(stream_files(reader, root, files_per_batch)),
        files_per_batch,
        flush_seconds,
    )
