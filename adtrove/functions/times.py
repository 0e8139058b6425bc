"""Helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert these values using the session time zone,
which shifts timestamps that fall in a daylight saving gap. These helpers don't depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrove.functions.text import as_column, matches_fully

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_time(text: Column | str) -> Column:
    """Parse a valid timestamp in exactly `TIME_FORMAT`. Return null for any other string."""
    return F.when(
        matches_fully(text, TIME_PATTERN), as_column(text).try_cast("timestamp_ntz")
    )


def format_time(timestamp: Column | str) -> Column:
    """Format `timestamp` in `TIME_FORMAT`, dropping fractional seconds."""
    return F.substring(as_column(timestamp).cast("string"), 1, len(TIME_FORMAT))


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the second."""
    return format_time(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a whole-second timestamp to wall-clock seconds since 1970-01-01, for use in arithmetic."""
    return (as_column(timestamp) - _epoch()).cast("bigint")


def from_epoch_seconds(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. This is the inverse of `to_epoch_seconds`."""
    return _epoch() + as_column(epoch_seconds).cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(24, 6)").cast("double")
