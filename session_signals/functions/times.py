"""Parsing and truncating instants. No result depends on the session's or the host's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    replace,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"

# Accepted ISO shapes, each with the suffix that completes it to a zoned timestamp.
_ISO_PATTERN_SUFFIXES = {
    _ISO_DATE + _ISO_TIME + r"(?:Z|[+-]\d{2}:\d{2})": "",
    _ISO_DATE: "T00:00:00Z",
    _ISO_DATE + _ISO_TIME: "Z",
}

# Other accepted date shapes, each with its datetime pattern.
_DATE_PATTERN_FORMATS = {
    r"\d{2}/\d{2}/(?!0000)\d{4}": "MM/dd/yyyy",
    r"[A-Z]{3} \d{1,2}, (?!0000)\d{4}": "MMM d, yyyy",
    r"(?!0000)\d{8}": "yyyyMMdd",
}


def parse_timestamp(value: Column) -> Column:
    """The instant that a delivered time string names, or null if it names none.

    Case and outer spaces are ignored, no zone means UTC and no time means midnight. The shape is
    checked first because a plain cast also takes fragments, and reads a bare time as today.
    """
    text = trim(value)
    iso = replace(replace(text, lit("t"), lit("T")), lit("z"), lit("Z"))
    readings = {
        shape: concat(iso, lit(suffix)).try_cast("timestamp")
        for shape, suffix in _ISO_PATTERN_SUFFIXES.items()
    } | {
        shape: try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        for shape, pattern in _DATE_PATTERN_FORMATS.items()
    }
    return coalesce(
        *[
            when(text.rlike(rf"(?i)\A{shape}\z"), instant)
            for shape, instant in readings.items()
        ]
    )


def epoch_day(instant: Column, shift_seconds: Column | int = 0) -> Column:
    """Whole days from 1970-01-01 UTC to the instant, after moving it by ``shift_seconds``."""
    return floor((unix_seconds(instant) + shift_seconds) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: str) -> Column:
    """The UTC calendar date of the named timestamp column."""
    return date_from_unix_date(epoch_day(col(instant)))


def utc_year(instant: str) -> Column:
    """The UTC calendar year of the named timestamp column."""
    return year(utc_date(instant))


def week_end(day: str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of the named date column."""
    return next_day(date_sub(day, 1), "SUN")
