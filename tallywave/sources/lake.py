"""The live lake: wire-format CSV with headers, partitioned by arrival date as unpadded ``year=/month=/day=``.

Files are read as text lines and then parsed. Spark's CSV reader would drop the first record of a file with
a missing header, and would merge the fields that follow an unmatched quote.
"""

from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallywave.defaults import FILES_PER_BATCH, FLUSH_INTERVAL, TIME_ZONE
from tallywave.functions.wire import HEADER, format_time, format_usage
from tallywave.operators.records import decode_records
from tallywave.schema import ARRIVAL_DAY, ARRIVAL_MONTH, RECORD_FIELDS, SOURCE_DISORDER
from tallywave.sources.files import Files
from tallywave.sources.partitioned import ROWS_PER_FILE

PARTITION_COLUMNS = ["year", "month", "day"]
TO_PARTITION_COLUMNS = dict(zip(ARRIVAL_DAY, PARTITION_COLUMNS))
FROM_PARTITION_COLUMNS = dict(zip(PARTITION_COLUMNS, ARRIVAL_DAY))

# The declared columns of a lake record. Readers add the ``malformed`` flag.
LAKE_COLUMNS = [*RECORD_FIELDS, *ARRIVAL_DAY]

# Write fields verbatim. The CSV writer requires a quote character, so use one that never appears in a
# valid message.
_UNQUOTED_CSV = {
    "header": True,
    "quote": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def lake_partition_path(root: str, *date_parts: int) -> str:
    """Return the partition path for a year, a year and month, or a full date."""
    return "/".join(
        [
            root,
            *(f"{name}={value}" for name, value in zip(PARTITION_COLUMNS, date_parts)),
        ]
    )


def partition_columns_from_path(path_col: str) -> list[Column]:
    """Extract the ``year``, ``month`` and ``day`` partition values from the file paths in ``path_col``."""
    parts = [
        F.substring_index(F.substring_index(path_col, "/", depth), "/", 1)
        for depth in (-4, -3, -2)
    ]
    return [
        F.substring_index(part, "=", -1).cast("int").alias(name)
        for name, part in zip(PARTITION_COLUMNS, parts)
    ]


def stream_files(
    reader: DataStreamReader, root: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the files under ``root`` with their partition date. A ``files_per_batch`` of None means no limit.

    The date is parsed from each path, because a stream that starts on an empty lake discovers no partitions.
    """
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.option("recursiveFileLookup", True).load(root)
    return df.select("*", *partition_columns_from_path("_metadata.file_path"))


def current_month(tz: str = TIME_ZONE) -> tuple[int, int]:
    """Return the current year and month in ``tz``."""
    now = datetime.now(ZoneInfo(tz))
    return now.year, now.month


def _has_sink_log(spark: SparkSession, root: str) -> bool:
    """Return whether the lake has a streaming sink log, which still lists files deleted by retention."""
    return Files(spark).exists(f"{root}/_spark_metadata")


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """List the arrival date, ``file_name`` and ``bytes`` of each lake file, without reading its contents."""
    files = (
        spark.read.format("binaryFile")
        .option("ignoreMissingFiles", _has_sink_log(spark, root))
        .load(root)
    )
    listing = files.select(
        *partition_columns_from_path("path"),
        "_metadata.file_name",
        F.col("length").alias("bytes"),
    )
    return listing.withColumnsRenamed(FROM_PARTITION_COLUMNS)


def lake_months(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """Return each arrival ``(year, month)`` that has files in the lake, oldest first."""
    return sorted(
        map(tuple, lake_files(spark, root).select(ARRIVAL_MONTH).distinct().collect())
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and header lines, wherever they appear in a file."""
    return lines.where(~F.col("line_text").isin("", HEADER))


def decode_lines(lines: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Parse the lines that pass :func:`filter_record_lines` and flag the ``malformed`` ones."""
    decoded = decode_records(filter_record_lines(lines), "line_text", tz)
    return decoded.withColumnsRenamed(FROM_PARTITION_COLUMNS).withColumn(
        "malformed", F.isnotnull("reject_reason")
    )


def scan_lake_lines(
    spark: SparkSession, root: str, partition_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read raw lines with their partition date. Pass ``partition_paths`` to avoid listing other partitions.

    A lake written by a stream is always read from its root, because only the sink log there distinguishes committed
    files from those of a failed batch. Callers must filter by date in either case.
    """
    fs = Files(spark)
    has_log = _has_sink_log(spark, root)
    if partition_paths is None or has_log:
        paths = [root]
    elif fs.exists(root):
        paths = [path for path in partition_paths if fs.exists(path)]
    else:
        raise FileNotFoundError(f"there is no lake at {root}")
    lines = (
        spark.read.schema("line_text string")
        .options(basePath=root, ignoreMissingFiles=has_log)
        .text(paths)
    )
    # Partition discovery yields no date columns when there are no files.
    date_cols = [
        F.col(name) if name in lines.columns else F.lit(None)
        for name in PARTITION_COLUMNS
    ]
    return lines.withColumns(
        {name: col.cast("int") for name, col in zip(PARTITION_COLUMNS, date_cols)}
    )


def scan_lake_csv(spark: SparkSession, root: str, tz: str = TIME_ZONE) -> DataFrame:
    """Read all lake records with the declared schema, using the file modification time as ``arrival_ts``."""
    lines = scan_lake_lines(spark, root).withColumn(
        "arrival_ts", F.col("_metadata.file_modification_time")
    )
    return decode_lines(lines, tz).select(*LAKE_COLUMNS, "arrival_ts", "malformed")


def scan_lake_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read the lake with column names from its headers and inferred types, for exploring files of unknown origin.

    Schema inference costs an extra pass and turns a number like ``007`` into 7, so no job relies on it.
    """
    return spark.read.csv(
        root, header=True, inferSchema=True, quote=""
    ).withColumnsRenamed(FROM_PARTITION_COLUMNS)


def scan_month(
    spark: SparkSession, root: str, year: int, month: int, tz: str = TIME_ZONE
) -> DataFrame:
    """Read the records for one arrival month, pruning all other partitions."""
    lines = scan_lake_lines(spark, root, [lake_partition_path(root, year, month)])
    month_lines = lines.where((F.col("year") == year) & (F.col("month") == month))
    return decode_lines(month_lines, tz).select(*LAKE_COLUMNS, "malformed")


def with_flush_disorder(
    records: DataFrame, files_per_batch: int | None, flush_seconds: int
) -> DataFrame:
    """Tag ``event_ts`` with the extra watermark delay needed when a file limit splits a flush across micro-batches.

    All files in a flush cover the same ``flush_seconds``, so earlier files must not close windows that later ones need.
    """
    return records.withMetadata(
        "event_ts", {SOURCE_DISORDER: 0 if files_per_batch is None else flush_seconds}
    )


def stream_lake_csv(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    tz: str = TIME_ZONE,
    flush_seconds: int = FLUSH_INTERVAL,
) -> DataFrame:
    """Stream the lake, reading up to ``files_per_batch`` files per micro-batch, or all new files if None."""
    Files(spark).make_folder(root)
    lines = stream_files(
        spark.readStream.format("text").schema("line_text string"),
        root,
        files_per_batch,
    )
    records = decode_lines(lines, tz).select(*LAKE_COLUMNS, "malformed")
    return with_flush_disorder(records, files_per_batch, flush_seconds)


def _file_columns(records: DataFrame, tz: str) -> DataFrame:
    """Select the CSV fields and partition columns. Decoded messages keep their raw text; others are formatted."""
    if "usage_text" in records.columns:
        usage = F.col("usage_text")
        time = F.col("time_text")
    else:
        usage = format_usage(F.col("usage"))
        time = format_time("event_ts", tz)
    output_df = records.select(
        "number",
        "signature",
        usage.alias("usage"),
        time.alias("timestamp"),
        *ARRIVAL_DAY,
    )
    return output_df.withColumnsRenamed(TO_PARTITION_COLUMNS)


def write_lake(records: DataFrame, root: str, tz: str = TIME_ZONE) -> None:
    """Append a batch of valid, pseudonymized records to a lake that is not a streaming sink."""
    _file_columns(records, tz).write.mode("append").options(
        **_UNQUOTED_CSV
    ).partitionBy(PARTITION_COLUMNS).csv(root)


def lake_writer(
    records: DataFrame, root: str, checkpoint: str, tz: str = TIME_ZONE
) -> DataStreamWriter:
    """Build a stream writer that appends valid, pseudonymized records to the lake exactly once."""
    return (
        _file_columns(records, tz)
        .writeStream.format("csv")
        .options(path=root, checkpointLocation=checkpoint, **_UNQUOTED_CSV)
        .partitionBy(PARTITION_COLUMNS)
    )


def restore_lake(lines: DataFrame, root: str) -> None:
    """Restore a table of ``file_path``, ``line_no`` and ``line_text`` to a new lake.

    Each line is written unchanged to its original date partition. Files within a partition may be concatenated,
    including their headers.
    """
    (
        lines.select("*", *partition_columns_from_path("file_path"))
        .sortWithinPartitions(*PARTITION_COLUMNS, "file_path", "line_no")
        .select("line_text", *PARTITION_COLUMNS)
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(PARTITION_COLUMNS)
        .text(root)
    )
