"""Date and time expressions. Days and hours are in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# The end of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799

# Accepted created_at formats: 2025-03-04 10:00:07+00:00 or 2025-03-04T10:00:07.179575Z.
_CREATED_AT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_created_at(text: ColumnOrName) -> Column:
    """Parse a ``created_at`` string to a timestamp, or null if the format or value is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_CREATED_AT_PATTERN), text.try_cast("timestamp_ltz"))


def format_created_at(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss+00:00``, or the string ``None`` if null."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.coalesce(
        F.concat(utc_timestamp.cast("string"), F.lit("+00:00")), F.lit("None")
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def ingest_time(seconds: ColumnOrName) -> Column:
    """Floor epoch seconds to a whole-second timestamp, or null outside the years 1970 to 9999."""
    seconds, floored = as_column(seconds), F.floor(seconds)
    return F.when(
        (seconds >= 0) & (seconds < MAX_EPOCH_SECONDS + 1), F.timestamp_seconds(floored)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(index: ColumnOrName, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(as_column(index).cast("long") * period_seconds)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_index(timestamp, SECONDS_PER_HOUR), SECONDS_PER_HOUR)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def is_on_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on a date, using a range to allow predicate pushdown."""
    index = F.unix_date(F.lit(day))
    start = period_start(index, SECONDS_PER_DAY)
    end = period_start(index + 1, SECONDS_PER_DAY)
    return (as_column(timestamp) >= start) & (as_column(timestamp) < end)
