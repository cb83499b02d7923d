"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_seconds,
)

from gapwatch.schemas import FRAMES_PER_SECOND

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(epoch_period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        epoch_period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return try_subtract(unix_micros(end), unix_micros(start)) / MICROS_PER_SECOND


def frame_timestamp() -> Column:
    """Compute the event time from ``started_at`` and ``frame``; null on overflow."""
    elapsed_micros = try_multiply("frame", lit(MICROS_PER_SECOND // FRAMES_PER_SECOND))
    return timestamp_micros(try_add(unix_micros("started_at"), elapsed_micros))
