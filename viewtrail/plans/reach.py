"""Store daily active-user sketches so that reach can be estimated cheaply for any period."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewtrail.operators import sketches
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.sources.lake import Lake

USER_SKETCHES = "user_sketches"

_SKETCH_SCHEMA = (
    StructType()
    .add("event_date", "date")
    .add("service", "string")
    .add("sketch", "binary")
)


def store_user_sketches(
    log: DataFrame, lake: Lake, rules: Rules = DEFAULT_RULES, mode: str = "overwrite"
) -> None:
    """Store one sketch per day and service.

    Later batches can be added with mode ``append``. Appending a batch twice is safe, because merging
    sketches never double-counts a user.
    """
    lake.write(sketches.daily_user_sketches(log, rules), USER_SKETCHES, mode)


def active_users(lake: Lake) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users without reading the log."""
    return sketches.approx_active_users(lake.read(USER_SKETCHES, _SKETCH_SCHEMA))
