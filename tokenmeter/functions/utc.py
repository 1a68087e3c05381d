"""UTC date and timestamp helpers that are independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div

_SECONDS_PER_DAY = 86_400

# Ordered processing of a key is partitioned into time buckets of this width.
BUCKET_WIDTH = timedelta(hours=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of a date."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of a UTC date."""
    return datetime.combine(day, time.max, UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return F.timestamp_micros(floor_div(nanos, 1000))


def time_bucket(timestamp: Column | str, width: timedelta = BUCKET_WIDTH) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``width`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))
