"""Date and time functions. All timestamps are naive UTC, so results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-padded MM/dd/yyyy. Year 0000 is not a valid calendar year.
US_DATE_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"

MICROSECONDS_PER_DAY = 86_400_000_000


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def parse_date(value: Column) -> Column:
    """Parse an MM/dd/yyyy string as a date. Returns null for other formats and invalid dates."""
    trimmed = F.trim(value)
    iso_date = F.concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(1, 2), trimmed.substr(4, 2)
    )
    return F.when(trimmed.rlike(US_DATE_PATTERN), iso_date.try_cast("date"))


def epoch_minutes(timestamp: Column) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return (
        F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)


def elapsed_days(start: Column, end: datetime) -> Column:
    """Count the 24-hour periods between two timestamps, rounded down. `F.datediff` counts calendar days instead."""
    micros = F.timestamp_diff("MICROSECOND", start, timestamp_literal(end))
    return F.floor(micros.cast("decimal(19,0)") / MICROSECONDS_PER_DAY).cast("int")
