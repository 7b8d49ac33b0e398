"""Date and time helpers. Days are yyyyMMdd integers, months yyyyMM integers, and times strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    lit,
    substring,
    timestamp_add,
    timestamp_seconds,
    try_to_date,
    unix_date,
    when,
    year,
)

from tillpoints.functions.money import integer_divide

_HOUR_PATTERN = "([01][0-9]|2[0-3])"
_MINUTE_PATTERN = "[0-5][0-9]"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def day_to_month(day: Column | str) -> Column:
    """Convert a yyyyMMdd day to a yyyyMM month."""
    return integer_divide(_to_column(day), 100).cast("int")


def day_to_date(day: Column | str) -> Column:
    """Convert a yyyyMMdd day to a date; null for an invalid day such as 20240230."""
    return try_to_date(_to_column(day).cast("string"), "yyyyMMdd")


def date_to_day(date: Column) -> Column:
    """Convert a date or store-local timestamp to a yyyyMMdd day."""
    return year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def to_epoch_day(day: Column | str) -> Column:
    """Convert to days since the Unix epoch, so differences and range frames count calendar days."""
    return unix_date(day_to_date(day))


def month_number(month: Column | str) -> Column:
    """Convert a yyyyMM month to months since year 0, so consecutive months differ by one."""
    month = _to_column(month)
    return (integer_divide(month, 100) * 12 + month % 100 - 1).cast("int")


def month_from_number(number: Column | str) -> Column:
    """Convert a `month_number` back to a yyyyMM month."""
    number = _to_column(number)
    return (integer_divide(number, 12) * 100 + number % 12 + 1).cast("int")


def arrival_lag_days() -> Column:
    """Return the number of days from a feed row's ``day`` to its ``loaded_at`` date."""
    return datediff(col("loaded_at").cast("date"), day_to_date("day"))


def parse_minute_of_day(time: Column | str) -> Column:
    """Parse the minute of the day from a string's HH:mm prefix; null if invalid."""
    time = _to_column(time)
    minute = time.substr(1, 2).try_cast("int") * 60 + time.substr(4, 2).try_cast("int")
    return when(time.rlike(f"^{_HOUR_PATTERN}:{_MINUTE_PATTERN}"), minute)


def scan_timestamp() -> Column:
    """Build a minute-precision store-local timestamp from a till row's ``day`` and ``time``."""
    return timestamp_add(
        "MINUTE", parse_minute_of_day("time"), day_to_date("day").cast("timestamp_ntz")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two store-local timestamps.

    Avoids ``timestampdiff``, which would apply the session time zone's DST transitions.
    """
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def event_time(local_timestamp: Column) -> Column:
    """Interpret a store-local timestamp as UTC, so DST transitions do not affect it."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(seconds_between(epoch, local_timestamp))


def ticket_minute(ticket_id: Column | str) -> Column:
    """Parse the minute of the day from a ticket ID's HHmm suffix; null if invalid."""
    suffix = substring(ticket_id, -4, 4)
    minute = suffix.substr(1, 2).try_cast("int") * 60 + suffix.substr(3, 2).try_cast(
        "int"
    )
    return when(suffix.rlike(f"^{_HOUR_PATTERN}{_MINUTE_PATTERN}"), minute)


def ticket_shift(ticket_id: Column | str, shift_hours: int) -> Column:
    """Return the zero-based index of the shift containing a ticket ID's time; -1 if it has none."""
    return coalesce(
        integer_divide(ticket_minute(ticket_id), 60 * shift_hours), lit(-1)
    ).cast("int")


def ticket_day(ticket_id: Column | str) -> Column:
    """Extract the eight-digit day after a ticket ID's four-character store code; null if absent."""
    digits = substring(ticket_id, 6, 8)
    return when(digits.rlike("^[0-9]{8}"), digits.try_cast("int"))
