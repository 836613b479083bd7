"""The wire format of usage messages and lake lines: four comma-separated fields, never quoted or trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywave.defaults import DAY, HOUR, MINUTE, TIME_ZONE
from tallywave.functions.clock import format_local_time

FIELD_NAMES = ["number", "signature", "usage", "timestamp"]
HEADER = ",".join(FIELD_NAMES)

DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# dd/MM/yyyy-HH:mm:ss, zero-padded and without leap seconds.
_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}-(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
# At least one decimal place, with enough optional digits to represent the smallest double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


def parse_usage(text: Column) -> Column:
    """Parse a plain decimal as a double. Return null for anything else, such as ``NaN``, ``1e3`` or ``12kb``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_time(text: Column, tz: str = TIME_ZONE) -> Column:
    """Parse a ``dd/MM/yyyy-HH:mm:ss`` local time in ``tz`` as a timestamp. Return null if it is invalid.

    A time in a DST gap shifts forward by an hour; an ambiguous time resolves to the earlier instant.
    """
    # Use integer arithmetic because Spark's timestamp parsers repeat the time zone lookup for every row.
    day = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    ).try_cast("date")
    hour, minute, second = (
        text.substr(position, 2).try_cast("int") for position in (12, 15, 18)
    )
    local_seconds = (
        F.unix_date(day).cast("bigint") * DAY + hour * HOUR + minute * MINUTE + second
    )
    return F.when(
        text.rlike(_TIME_PATTERN),
        F.to_utc_timestamp(F.timestamp_seconds(local_seconds), tz),
    )


def format_usage(amount: Column) -> Column:
    """Format an amount without scientific notation or extra trailing zeros, e.g. ``8500.25`` or ``10000000.0``."""
    return F.call_function("format_number", amount, F.lit(_PLAIN_DECIMAL))


def format_time(instant: Column | str, tz: str = TIME_ZONE) -> Column:
    """Format ``instant`` as the local time string that :func:`parse_time` accepts."""
    return format_local_time(instant, "dd/MM/yyyy", "-", tz)


def join_fields(*fields: Column) -> Column:
    """Join fields with commas. Nulls become empty strings to preserve field positions."""
    return F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )
