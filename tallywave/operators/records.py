"""Row-level transformations from raw text to typed usage records. All support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import local_date, local_hour
from tallywave.functions.pseudonyms import MASK_LENGTH, hashed_number, masked_number
from tallywave.functions.usage import has_finite_usage
from tallywave.functions.wire import FIELD_NAMES, parse_time, parse_usage
from tallywave.schema import ARRIVAL_DAY, RECORD_FIELDS
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import PARSED_MESSAGES

REJECT_REASONS = ["encoding", "field_count", "empty_number", "bad_usage", "bad_time"]


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated only once.

    Predicate pushdown copies a projected column's expression into the filter, which would split and
    parse every line several times. A filter on a generated column stays above the generator.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def decode_records(
    lines: DataFrame, column: str = "payload", tz: str = TIME_ZONE
) -> DataFrame:
    """Parse the messages or lake lines in ``column`` (string or binary) without failing on malformed input.

    Adds ``number``, ``signature``, ``usage`` and ``event_ts``, each null where its field is missing, empty
    or unparseable, and the raw ``usage_text`` and ``time_text``. ``reject_reason`` is null for a valid
    record, and otherwise the first of ``REJECT_REASONS`` that applies.
    """
    text = F.try_validate_utf8(F.col(column).cast("string"))
    split_lines = _with_columns_once(
        lines,
        _fields=F.split(text, ","),
        _broken=text.contains("\n") | text.contains("\r"),
    )
    names = ["number", "signature", "usage_text", "time_text"]
    extracted = split_lines.withColumns(
        {name: F.expr(f"nullif(get(_fields, {i}), '')") for i, name in enumerate(names)}
    )
    parsed = _with_columns_once(
        extracted,
        usage=parse_usage(F.col("usage_text")),
        event_ts=parse_time(F.col("time_text"), tz),
    )
    reject_reason = (
        F.when(F.isnull("_fields"), "encoding")
        .when(F.col("_broken") | (F.size("_fields") != len(FIELD_NAMES)), "field_count")
        .when(F.isnull("number"), "empty_number")
        .when(F.isnull("usage"), "bad_usage")
        .when(F.isnull("event_ts"), "bad_time")
    )
    return parsed.withColumn("reject_reason", reject_reason).drop("_fields", "_broken")


def parse_event_time(
    records: DataFrame, column: str = "timestamp", tz: str = TIME_ZONE
) -> DataFrame:
    """Add ``event_ts`` by parsing the local time string in ``column``; a timestamp column is used as is."""
    is_parsed = isinstance(records.schema[column].dataType, TimestampType)
    return records.withColumn(
        "event_ts", F.col(column) if is_parsed else parse_time(F.col(column), tz)
    )


def pseudonymize(records: DataFrame, column: str = "number") -> DataFrame:
    """Replace plaintext subscriber numbers with their hashes."""
    return records.withColumn(column, hashed_number(F.col(column)))


def mask_number(records: DataFrame, mask_length: int = MASK_LENGTH) -> DataFrame:
    """Truncate hashed numbers to their last ``mask_length`` characters, for outbound messages."""
    return records.withColumn("number", masked_number("number", mask_length))


def add_hour(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add ``event_hour``, the local hour of day of ``event_ts``."""
    return records.withColumn("event_hour", local_hour("event_ts", tz))


def add_event_date(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add ``event_date``, the local date of ``event_ts``."""
    return records.withColumn("event_date", local_date("event_ts", tz))


def add_arrival_partitions(
    records: DataFrame, column: str = "arrival_ts", tz: str = TIME_ZONE
) -> DataFrame:
    """Add the lake's year, month and day partition columns, derived from the timestamp in ``column``."""
    day = local_date(column, tz)
    return records.withColumns(
        dict(zip(ARRIVAL_DAY, (F.year(day), F.month(day), F.dayofmonth(day))))
    )


def usable(records: DataFrame) -> DataFrame:
    """Keep the records that can be aggregated: those with a subscriber number, an event time and finite usage."""
    return records.where(
        F.isnotnull("number") & F.isnotnull("event_ts") & has_finite_usage()
    )


def filter_positive_usage(records: DataFrame) -> DataFrame:
    """Keep usable records with positive usage, excluding keep-alives (zero) and corrections (negative)."""
    return usable(records).where("usage > 0")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw message, best effort: hashed number, typed fields, local hour, partition and reject reason."""
    decoded = pseudonymize(
        decode_records(load_table(spark, data_dir, "usage_messages"))
    )
    return add_arrival_partitions(add_hour(decoded)).select(
        "message_id", *RECORD_FIELDS, "event_hour", *ARRIVAL_DAY, "reject_reason"
    )


DECODED_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT message_id, md5(number) AS number, signature, usage, event_ts, event_hour,
       arrival_year, arrival_month, arrival_day, reject_reason
FROM parsed
"""
