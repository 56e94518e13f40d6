"""Declared schemas of the raw and stored datasets.

Boxes report wall-clock times without a zone, so times are ``timestamp_ntz`` throughout and no result
depends on the session's time zone.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOG_LINES_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)

REGISTRY_LINES_SCHEMA = (
    StructType().add("line_no", LongType()).add("line", StringType())
)

EVENT_SERVICES_SCHEMA = (
    StructType().add("event", StringType()).add("service", StringType())
)

LOG_SCHEMA = (
    StructType()
    .add("userid", StringType())
    .add("appname", StringType())
    .add("logid", StringType())
    .add("event", StringType())
    .add("itemid", StringType())
    .add("realtimeplaying", DoubleType())
    .add("sessiontimestamp", TimestampNTZType())
    .add("millis", DoubleType())
)

USERS_SCHEMA = (
    StructType()
    .add("userid", StringType())
    .add("device_type", StringType())
    .add("days", IntegerType())
)

REGISTRY_EXPORTS_SCHEMA = StructType(
    [StructField("export_date", DateType()), *USERS_SCHEMA]
)

ENRICHED_SCHEMA = StructType([*USERS_SCHEMA, *LOG_SCHEMA[1:]])

QUARANTINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("record_no", IntegerType())
    .add("reason", StringType())
    .add("line", StringType())
)

# Events often share a second, so every remaining column breaks ties: only true copies compare equal,
# and results never depend on the order in which rows are stored.
EVENT_ORDER = (
    "sessiontimestamp",
    "millis",
    "logid",
    "appname",
    "event",
    "itemid",
    "realtimeplaying",
)
