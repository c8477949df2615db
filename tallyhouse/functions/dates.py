"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import DATE, LONG, TIMESTAMP_NTZ

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"
_MONTH_FIRST_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"

MICROS_PER_SECOND = 1_000_000


def parse_date_text(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm``, or an ISO date with an optional time up to microsecond precision.

    Return null for any other format and for invalid dates.
    """
    reordered = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4:00")
    iso = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN), reordered
    )
    return iso.try_cast(TIMESTAMP_NTZ)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless they are all zero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(timestamp.cast(DATE).cast("string"), "-", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end.cast(DATE), start.cast(DATE))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (seconds_between(_epoch(), timestamp) * MICROS_PER_SECOND).cast(LONG)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a timezone-aware timestamp."""
    return F.timestamp_micros(epoch_micros(timestamp))


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO string without an offset."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def utc_now() -> Column:
    """Return the current UTC time as a literal, so every table in a run gets the same value."""
    return F.lit(utc_now_iso()).cast(TIMESTAMP_NTZ)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast(TIMESTAMP_NTZ)
