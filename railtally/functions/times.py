"""Arithmetic on UTC `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Stockholm"

_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp to UTC, assuming UTC if it has no offset. Other formats and invalid dates return null."""
    with_offset = F.when(
        text.rlike(rf"^{_ISO_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"^{_ISO_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return instant_to_utc(with_offset.try_cast("timestamp_ltz"))


def utc_to_local(utc_timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def service_day_bounds(day: Column, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """Return the UTC start and end of a local calendar day, which lasts 23, 24 or 25 hours depending on DST."""
    start, end = (
        F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight.cast("timestamp_ntz"))
        for midnight in (day, F.date_add(day, 1))
    )
    return start, end


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return seconds_between(_epoch(), timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional minutes from `start` to `end`."""
    return seconds_between(start, end).cast("double") / 60


def rounded_minutes_between(start: Column, end: Column, decimals: int) -> Column:
    """Return the minutes from `start` to `end`, rounded half to even. Decimal arithmetic keeps ties exact."""
    return F.bround(seconds_between(start, end) / 60, decimals)


def weekday_flag(timestamp: Column) -> Column:
    """Return 1 for Monday to Friday and 0 for weekends."""
    return (F.weekday(timestamp) < 5).cast("int")
