"""Date and timestamp helpers for the exchange time zone.

All calculations use epoch seconds, so results do not depend on the Spark session time zone
or the system time zone.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from tickloom.conventions import UTC_OFFSET_SECONDS, UTC_OFFSET_TEXT

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Maps one-letter period codes to the unit names accepted by Spark's `trunc`.
PERIOD_UNITS = {"W": "week", "M": "month", "Q": "quarter", "Y": "year"}


def seconds_after_midnight(time_of_day: time) -> int:
    """Convert a time of day to seconds since midnight."""
    return time_of_day.hour * HOUR + time_of_day.minute * MINUTE + time_of_day.second


def trading_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in the exchange time zone."""
    epoch_days = floor((unix_seconds(timestamp) + UTC_OFFSET_SECONDS) / DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the whole seconds since midnight in the exchange time zone."""
    return pmod(unix_seconds(timestamp) + UTC_OFFSET_SECONDS, DAY)


def span_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its `seconds`-long bucket, aligned to local midnight."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds + UTC_OFFSET_SECONDS, seconds)
    )


def to_local_timestamp(timestamp: Column | str, zone: str = UTC_OFFSET_TEXT) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in `zone` (an offset or name), at second precision."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = epoch + make_dt_interval(secs=unix_seconds(timestamp))
    return convert_timezone(lit("UTC"), lit(zone), utc_ntz)


def from_local_timestamp(ntz_col: str, zone: str = UTC_OFFSET_TEXT) -> Column:
    """Convert the named TIMESTAMP_NTZ column, read as local time in `zone`, to a timestamp."""
    utc_ntz = convert_timezone(lit(zone), lit("UTC"), ntz_col)
    return concat(utc_ntz.cast("string"), lit("Z")).cast("timestamp")


def period_start_sql(date_col: str, period: str) -> str:
    """Build SQL that truncates a date to its period (D, W, M, Q or Y). Weeks start on Monday."""
    if period == "D":
        return date_col
    if period not in PERIOD_UNITS:
        raise ValueError(f"unknown period {period!r}; use D, W, M, Q or Y")
    return f"trunc({date_col}, '{PERIOD_UNITS[period]}')"


def period_start(date_col: str, period: str) -> Column:
    """Truncate the named date column to the first day of its period; see `period_start_sql`."""
    return expr(period_start_sql(date_col, period))
