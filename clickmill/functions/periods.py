"""UTC time bucketing and timestamp differences, computed with epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down. Negative if `end` is before `start`."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def checked_epoch_micros(col_name: str, min_micros: int, max_micros: int) -> Column:
    """Convert a timestamp column to epoch microseconds, failing the query on a value outside the inclusive range."""
    micros = unix_micros(col_name)
    error_message = format_string(
        f"{col_name} is %s, beyond the range of the clock", col(col_name).cast("string")
    )
    return when(
        ~micros.between(min_micros, max_micros), raise_error(error_message)
    ).otherwise(micros)
