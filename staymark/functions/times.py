"""Date and time arithmetic on UTC values stored as ``TIMESTAMP_NTZ``."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymark.functions.numbers import floor_div

DAY = timedelta(days=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_timestamp(value: Column | str) -> Column:
    """Cast a date or timestamp to ``timestamp_ntz``. Dates map to midnight."""
    return (F.col(value) if isinstance(value, str) else value).cast("timestamp_ntz")


def event_date(value: Column | str = "event_ts") -> Column:
    """Return the date part of a timestamp."""
    return as_timestamp(value).cast("date")


def week_start(value: Column | str) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    day = event_date(value)
    return F.date_sub(day, F.weekday(day))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count elapsed 24-hour periods, rounding down: 23:00 to 01:00 is 0, and the reverse is -1."""
    start = as_timestamp(start)
    end = as_timestamp(end)
    is_last_day_partial = _time_of_day(end) < _time_of_day(start)
    return F.datediff(event_date(end), event_date(start)) - is_last_day_partial.cast(
        "long"
    )


def epoch_micros(value: Column | str) -> Column:
    """Convert a date or timestamp to microseconds since the Unix epoch."""
    elapsed = as_timestamp(value) - F.expr(_EPOCH)
    seconds = elapsed.cast("long")
    remainder = elapsed - F.lit(timedelta(seconds=1)) * seconds
    return seconds * 1_000_000 + (remainder * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of ``epoch_micros``."""
    return F.expr(_EPOCH) + F.lit(timedelta(microseconds=1)) * micros


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(micros: Column, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing ``micros`` (negative before 1970)."""
    return floor_div(
        micros - F.pmod(micros, F.lit(timedelta_to_micros(period))),
        timedelta_to_micros(period),
    )


def _time_of_day(timestamp: Column) -> Column:
    return timestamp - as_timestamp(event_date(timestamp))
