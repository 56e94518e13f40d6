"""Date and time arithmetic on timezone-naive timestamps.

``unix_seconds``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of `epoch_seconds`."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), _to_column(seconds))


def time_slot_index(timestamp: Column | str, width_sec: int) -> Column:
    """Return the index of the epoch-aligned, ``width_sec``-second slot containing ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / width_sec)


def slot_start(timestamp: Column | str, width_sec: int) -> Column:
    """Truncate ``timestamp`` to the start of its slot, e.g. the start of the hour."""
    return from_epoch_seconds(time_slot_index(timestamp, width_sec) * width_sec)


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast ``timestamp`` to a date."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(to_calendar_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
