"""Helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts them around daylight-saving transitions. This module uses interval arithmetic
instead, so results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.functions.text import full_match

TimestampLike = Column | datetime | None

# By default, Spark writes JSON and CSV timestamps with millisecond precision.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

# Epoch seconds at the start of year 1 and the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_timestamp_column(timestamp: TimestampLike) -> Column:
    """Convert a Python datetime to a UTC ``timestamp_ntz`` literal; return columns unchanged."""
    if isinstance(timestamp, Column):
        return timestamp
    if timestamp is not None and timestamp.utcoffset() is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL {int(count)} SECONDS")


def hours(count: float) -> Column:
    """Return an interval of ``count`` hours."""
    return seconds(round(count * 3600))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]]`` to UTC; null if invalid."""
    text = to_column(text)
    # A failing ``try_cast`` throws and catches an exception, so null out malformed input first.
    local_time = F.nullif(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), F.lit(""))
    offset_text = F.substring(text, -6, 6)
    has_offset = ~text.endswith("+00:00") & offset_text.rlike(r"[+-]\d\d:")
    offset = F.when(
        has_offset, offset_text.try_cast("interval hour to minute")
    ).otherwise(seconds(0))
    return local_time.try_cast("timestamp_ntz") - offset


def parse_timetable_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM[:SS]`` with a space or ``T`` separator; return null if invalid."""
    return _cast_if_matches(
        text,
        rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?",
        "timestamp_ntz",
    )


def parse_minute_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM``; return null if invalid."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}", "timestamp_ntz"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` calendar date; return null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_month(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM`` as the first day of the month; return null if invalid."""
    return parse_date(F.concat(text, F.lit("-01")))


def from_epoch_seconds(epoch_seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp; return null outside the years 1 to 9999."""
    epoch_seconds = to_column(epoch_seconds)
    return F.when(
        epoch_seconds.between(*_EPOCH_SECONDS_RANGE),
        _epoch() + seconds(1) * epoch_seconds,
    )


def session_tz_to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp`` in the session time zone to a UTC ``timestamp_ntz``."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def utc_to_session_tz(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a session-zone ``timestamp``, as watermarks require."""
    return F.timestamp_seconds(_exact_seconds(_epoch(), timestamp))


def to_epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch milliseconds, rounding down."""
    return F.floor(_exact_seconds(_epoch(), timestamp) * 1000).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional minutes."""
    return seconds_between(start, end) / 60


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return to_column(timestamp).cast("date")


def floor_time(timestamp: ColumnOrName, minutes: int) -> Column:
    """Floor a timestamp to its epoch-aligned window; ``minutes`` must divide a day evenly."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError(f"windows of {minutes} minutes do not divide a day")
    midnight = to_utc_date(timestamp).cast("timestamp_ntz")
    elapsed_seconds = (to_column(timestamp) - midnight).cast("bigint")
    return midnight + seconds(minutes * 60) * F.floor(elapsed_seconds / (minutes * 60))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_time(timestamp, 60)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS+00:00``, dropping fractional seconds."""
    whole_seconds = F.substring(to_column(timestamp).cast("string"), 1, 19)
    return F.concat(F.replace(whole_seconds, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(full_match(text, pattern), to_column(text).try_cast(data_type))
