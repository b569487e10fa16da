"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    left,
    length,
    lit,
    minute,
    replace,
    right,
    second,
    unix_date,
    when,
)

_RFC_3339_PATTERN = r"(?i)\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_seconds = unix_date(timestamp.cast("date")).cast("bigint") * 86400
    epoch_seconds += hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    return floor(epoch_seconds / bucket_size.total_seconds())


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp) * lit(
        timedelta(hours=1)
    )


def from_epoch_millis(millis: Column) -> Column:
    return _epoch() + millis * lit(timedelta(milliseconds=1))


def rfc3339_to_utc(text: Column) -> Column:
    """Parse an RFC 3339 string into a UTC timestamp. Return null for invalid input."""
    is_utc = text.endswith("Z") | text.endswith("z")
    local_text = left(text, length(text) - when(is_utc, 1).otherwise(6))
    offset = when(is_utc, lit(timedelta(0))).otherwise(
        right(text, lit(6)).try_cast("interval hour to minute")
    )
    local_time = replace(local_text, lit("t"), lit("T")).try_cast("timestamp_ntz")
    return when(text.rlike(_RFC_3339_PATTERN), local_time - offset)
