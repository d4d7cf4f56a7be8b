"""Timestamp and date parsing, and UTC calendar bucketing."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunetable.functions.numbers import parse_unrounded
from tunetable.functions.text import matches_fully

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# An ISO-8601 date with an optional time, with or without separators.
# Groups: year, month, day, hour, minute, second, zone.
ISO_TIMESTAMP_PATTERN = (
    r"(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?"
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, which allows predicate pushdown to the Parquet scan."""
    return F.lit(to_utc(dt))


def time_bucket(time: Column | str, interval_micros: int) -> Column:
    """Return the index of the `interval_micros`-wide bucket containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(time)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(interval_micros)), F.lit(interval_micros)
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, MICROS_PER_DAY).cast("int"))


def year_month(day: Column | str) -> Column:
    """Return a date's year and month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def month_number(day: date) -> int:
    """Return the `year_month` value for a Python date."""
    return day.year * 100 + day.month


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(time), "week")


def count_distinct_days_in_month(day: Column | str) -> Column:
    """Count distinct dates within a single month, using a bitmask to avoid an extra shuffle."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.day(day)))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def parse_export_time(text: Column) -> Column:
    """Parse ISO-8601 (UTC by default) or epoch milliseconds, floored to whole seconds. Return null if invalid."""
    # Missing components leave empty fields, which are then filled with zeros, or with Z for the time zone.
    fields = F.regexp_replace(
        text, rf"\A{ISO_TIMESTAMP_PATTERN}\z", "$1-$2-$3T$4:$5:$6.0$7"
    )
    normalized = F.regexp_replace(
        F.regexp_replace(fields, r"(?<=[T:])(?=[:.])", "00"), r"\.0\z", "Z"
    )
    millis = parse_unrounded(text, 0)
    return F.coalesce(
        F.when(
            matches_fully(text, ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp")
        ),
        F.when(
            millis.between(*EPOCH_MILLIS_RANGE),
            F.timestamp_seconds(F.floor(millis / 1000)),
        ),
    )


def parse_event_time(text: Column) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS as UTC. Return null if invalid or outside the years 1970 to 2105."""
    is_well_formed = (
        matches_fully(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        & (text >= "1970")
        & (text < "2106")
    )
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_release_date(text: Column) -> Column:
    """Parse YYYY-MM-DD, YYYY-MM or YYYY, defaulting missing parts to 1. Return null if invalid or before year 1000."""
    return F.when(
        matches_fully(text, r"[1-9]\d{3}(?:-\d\d){0,2}"), text.try_cast("date")
    )
