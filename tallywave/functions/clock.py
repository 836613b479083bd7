"""Local calendar fields and epoch-aligned windows that do not depend on the session's time zone."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywave.defaults import DAY, HOUR, TIME_ZONE


def slot(instant: Column | str, window_seconds: int | Column) -> Column:
    """Return the index of the half-open, epoch-aligned tumbling window that contains ``instant``."""
    return F.floor(F.unix_seconds(instant) / window_seconds)


def window_start_time(index: Column, window_seconds: int) -> Column:
    """Return the start timestamp of the window with the given index."""
    return F.timestamp_seconds(index * window_seconds)


def window_start(instant: Column | str, window_seconds: int) -> Column:
    """Floor ``instant`` to a multiple of ``window_seconds`` since the epoch."""
    return window_start_time(slot(instant, window_seconds), window_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the calendar date of ``instant`` in UTC."""
    return F.date_from_unix_date(slot(instant, DAY).cast("int"))


def local_date(instant: Column | str, tz: str = TIME_ZONE) -> Column:
    """Return the calendar date of ``instant`` in ``tz``."""
    return utc_date(F.from_utc_timestamp(instant, tz))


def local_hour(instant: Column | str, tz: str = TIME_ZONE) -> Column:
    """Return the hour of day (0-23) in ``tz``. Both occurrences of the hour repeated when DST ends share a value."""
    return F.pmod(slot(F.from_utc_timestamp(instant, tz), HOUR), 24).cast("int")


def format_local_time(
    instant: Column | str, date_format: str, separator: str, tz: str = TIME_ZONE
) -> Column:
    """Format ``instant`` in ``tz`` as a date, a separator and ``HH:mm:ss``.

    The time of day is computed arithmetically because ``F.date_format`` would apply the session time zone.
    """
    second_of_day = F.pmod(F.unix_seconds(F.from_utc_timestamp(instant, tz)), DAY)
    parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    time_of_day = [F.lpad(part.cast("string"), 2, "0") for part in parts]
    formatted_date = F.date_format(local_date(instant, tz), date_format)
    return F.concat(formatted_date, F.lit(separator), F.concat_ws(":", *time_of_day))


def delay_seconds(observed_at: Column | str = "arrival_ts") -> Column:
    """Return whole seconds from ``event_ts`` to ``observed_at``; negative if the sender's clock runs ahead."""
    return F.unix_seconds(observed_at) - F.unix_seconds("event_ts")


def arrival_date() -> Column:
    """Build a record's arrival date from its partition columns."""
    return F.make_date("arrival_year", "arrival_month", "arrival_day")


def arrival_month_index() -> Column:
    """Return the arrival month as an index that is consecutive across years."""
    return F.col("arrival_year") * 12 + F.col("arrival_month") - 1


def local_midnight(day: date, tz: str = TIME_ZONE) -> datetime:
    """Return the start of ``day`` in ``tz``. Filters on this value are pushed down to the file scan."""
    return datetime.combine(day, time.min, ZoneInfo(tz))
