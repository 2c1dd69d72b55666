"""UTC timestamp arithmetic on epoch microseconds, unaffected by daylight saving time."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from cardvigil.functions.columns import ColumnOrName, cached_expression
from cardvigil.functions.numbers import floor_divide

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = r"""(?x)
    \A \d{4}-\d\d-\d\d [Tt]
    (?: (?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d | 23:59:60 ) (?:\.\d{1,9})? | 24:00:00 (?:\.0{1,9})? )
    (?: [Zz] | [+-] (?: (?:0\d|1[0-7]):[0-5]\d | 18:00 ) ) \z
"""

# Valid timestamp notations that Spark's cast does not support, and their replacements.
_TIMESTAMP_REPLACEMENTS = (
    ("t", "T"),
    ("z", "Z"),
    ("T23:59:60", "T23:59:59"),
    ("T24", "T00"),
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. `dt` must be timezone-aware."""
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def add_interval(instant: ColumnOrName, duration: timedelta) -> Column:
    """Add `duration` to a timestamp."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def window_index(instant: ColumnOrName, window_size: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_divide(unix_micros(instant), to_micros(window_size))


def window_start(instant: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_micros(window_size)))
    )


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(instant, DAY).cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(window_index(instant, HOUR), lit(24)).cast("int")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / to_micros(MINUTE)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with millisecond precision, returning null if it is invalid.

    Unlike a plain cast, this requires seconds and a time zone. A leap second maps to the
    preceding second, and 24:00:00 to the start of the next day.
    """
    normalized = text
    for notation, replacement in _TIMESTAMP_REPLACEMENTS:
        normalized = replace(normalized, lit(notation), lit(replacement))
    rollover_ms = when(
        substring(text, 12, 2) == "24", to_micros(DAY) // 1000
    ).otherwise(0)
    raw_ms, normalized_ms = (
        unix_millis(candidate.try_cast("timestamp_ltz"))
        for candidate in (text, normalized)
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        timestamp_millis(coalesce(raw_ms, normalized_ms + rollover_ms)),
    )


@cached_expression
def format_instant(instant: str) -> Column:
    """Format the named column as a UTC string like `2025-01-02T03:04:05.060Z`, omitting a zero fraction."""
    utc_ntz = expr("timestamp_ntz'1970-01-01'") + expr(
        "interval 1 second"
    ) * window_index(instant, SECOND)
    millis = pmod(unix_millis(instant), lit(1000))
    fraction = when(
        millis > 0, concat(lit("."), lpad(millis.cast("string"), 3, "0"))
    ).otherwise("")
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")), fraction, lit("Z")
    )
