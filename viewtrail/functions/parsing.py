"""Parse typed values from device logs and the subscriber export. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# prefix:yyyy:MM:dd:HH:mm:ss, optionally followed by more fields. Year 0000 is invalid.
_SESSION_TIME = (
    r"\A[^:]*:((?!0000)\d{4}(?::\d\d){2}:(?:[01]\d|2[0-3])(?::[0-5]\d){2})(?::|\z)"
)
_MILLIS_FIELD = 8

# Spark's cast accepts Java literals such as "30d", "5f" and "0x1p3", but a logged "30d" is unlikely to mean 30 seconds.
_JAVA_NOTATION = r"(?i)[\d.,][dfx]"

# Export fields are delimited by a tab or an escaped tab (a backslash followed by "t").
_REGISTRY_SEPARATOR = r"\t|\\t"
_INTEGER_PATTERN = r"\A *([+-]?\d+) *\z"
_DEVICE_LENGTH = 4
_ADDRESS_LENGTH = 12


def parse_decimal(text: Column) -> Column:
    """Parse a double, accepting either a point or a comma as the decimal separator."""
    return F.when(
        ~text.rlike(_JAVA_NOTATION),
        F.replace(F.trim(text), F.lit(","), F.lit(".")).try_cast("double"),
    )


def parse_play_seconds(text: Column) -> Column:
    """Parse the play time, defaulting to 0.0 if it is null, malformed or NaN. Negative values are preserved."""
    return F.coalesce(F.nanvl(parse_decimal(text), F.lit(0.0)), F.lit(0.0))


def is_bad_play_time(text: Column) -> Column:
    """Check whether a play time is present but is not a finite, non-negative number."""
    seconds = parse_decimal(text)
    is_valid = F.coalesce((seconds >= 0) & (seconds < float("inf")), F.lit(False))
    return F.coalesce(F.trim(text) != "", F.lit(False)) & ~is_valid


def parse_session_time(session: Column) -> Column:
    """Parse the timestamp in a ``SessionMainMenu`` value. Return null if it is invalid or not zero-padded."""
    raw_timestamp = F.regexp_extract(session, _SESSION_TIME, 1)
    return F.regexp_replace(
        raw_timestamp, r"\A(\d+):(\d+):(\d+):", "$1-$2-$3 "
    ).try_cast("timestamp_ntz")


def parse_session_millis(session: Column) -> Column:
    """Parse the milliseconds in a ``SessionMainMenu`` value, even if its timestamp is invalid."""
    return parse_decimal(F.split_part(session, F.lit(":"), F.lit(_MILLIS_FIELD)))


def parse_registry_fields(line: Column) -> dict[str, Column]:
    """Parse ``userid``, ``device_type`` and ``days`` from an export line.

    All three are null unless the first field has the length of a device type plus a MAC address, which
    excludes headers and blank lines.
    """
    fields = F.split(line, _REGISTRY_SEPARATOR, 3)
    device_id = F.get(fields, 0)
    days = F.get(fields, 1)
    has_valid_length = F.length(device_id) == _DEVICE_LENGTH + _ADDRESS_LENGTH
    return {
        "userid": F.when(
            has_valid_length,
            F.substring(device_id, _DEVICE_LENGTH + 1, _ADDRESS_LENGTH),
        ),
        "device_type": F.when(
            has_valid_length, F.substring(device_id, 1, _DEVICE_LENGTH)
        ),
        "days": F.when(
            has_valid_length,
            F.regexp_extract(days, _INTEGER_PATTERN, 1).try_cast("int"),
        ),
    }
