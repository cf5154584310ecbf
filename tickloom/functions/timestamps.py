"""Date and timestamp parsers. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
)

from tickloom.conventions import UTC_OFFSET_TEXT
from tickloom.functions.clock import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from tickloom.functions.text import is_full_match

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"
OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# The Vietnamese units that news sites use for "N minutes ago", "N hours ago" and "N days ago".
RELATIVE_TIME_UNITS = {"phút": MINUTE, "giờ": HOUR, "ngày": DAY}
RELATIVE_TIME_SUFFIX = "trước"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_local_timestamp(text: Column, offset: str = UTC_OFFSET_TEXT) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as local time at the given UTC offset."""
    with_offset = concat(text, lit(offset))
    return when(
        is_full_match(text, f"{DATE_PATTERN} {TIME_PATTERN}"),
        with_offset.try_cast("timestamp"),
    )


def parse_rss_timestamp(text: Column) -> Column:
    """Parse `Mon, 02 Jan 2023 10:30:00` plus GMT or an offset. The weekday is not validated."""
    pattern = (
        rf"[A-Za-z]{{3}}, \d\d? [A-Za-z]{{3}} \d{{4}} {TIME_PATTERN} (GMT|[+-]\d{{4}})"
    )
    normalized = replace(substr(text, lit(6)), lit("GMT"), lit("+0000"))
    return when(
        is_full_match(text, pattern),
        try_to_timestamp(normalized, lit("d MMM yyyy HH:mm:ss Z")),
    )


def parse_sitemap_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset, or a date-only value as midnight UTC."""
    pattern = rf"{DATE_PATTERN}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return (
        when(is_full_match(text, DATE_PATTERN), concat(text, lit("T00:00:00Z")))
        .when(is_full_match(text, pattern), with_seconds)
        .try_cast("timestamp")
    )


def parse_article_timestamp(text: Column, fetched_at: Column) -> Column:
    """Parse a publication timestamp in any of the formats used by news sites.

    Supports ISO 8601, UTC timestamps without an offset, RSS dates, `dd/MM/yyyy HH:mm GMT+7`,
    epoch seconds or milliseconds, and relative times, which are subtracted from `fetched_at`.
    """
    day_first_pattern = r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d) GMT\+7"
    iso_text = regexp_replace(text, day_first_pattern, "$3-$2-$1T$4:00+07:00")
    parsed = (
        when(
            is_full_match(text, f"{DATE_PATTERN}T{TIME_PATTERN}{OFFSET_PATTERN}"),
            text.try_cast("timestamp"),
        )
        .when(is_full_match(text, day_first_pattern), iso_text.try_cast("timestamp"))
        .when(
            is_full_match(text, r"\d{10}"), timestamp_seconds(text.try_cast("bigint"))
        )
        .when(is_full_match(text, r"\d{13}"), timestamp_millis(text.try_cast("bigint")))
    )
    amount = substring_index(text, " ", 1).try_cast("bigint")
    for unit, seconds in RELATIVE_TIME_UNITS.items():
        published_micros = unix_micros(fetched_at) - amount * (
            seconds * MICROS_PER_SECOND
        )
        parsed = parsed.when(
            is_full_match(text, rf"\d{{1,4}} {unit} {RELATIVE_TIME_SUFFIX}"),
            timestamp_micros(published_micros),
        )
    return coalesce(parsed, parse_local_timestamp(text, "Z"), parse_rss_timestamp(text))
