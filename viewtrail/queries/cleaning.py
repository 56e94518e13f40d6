"""Queries that parse and clean a raw batch, and queries that read from the lake."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import cleaning
from viewtrail.sources.tables import Tables

_RECORD_KEY = ("file_name", "line_no", "record_no")


def decode_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the seven string fields of each raw log record, keeping track of malformed lines."""
    return cleaning.decode_log_records(Tables(spark, folder).log_lines).drop("line")


def session_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed timestamp and milliseconds for each raw log record."""
    events = cleaning.clean_log(Tables(spark, folder).log_lines, keep=_RECORD_KEY)
    return events.select(*_RECORD_KEY, "sessiontimestamp", "millis")


def normalize_play_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized play time in seconds for each raw log record."""
    events = cleaning.clean_log(Tables(spark, folder).log_lines, keep=_RECORD_KEY)
    return events.select(*_RECORD_KEY, "realtimeplaying")


def clean_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw log lines into typed events."""
    return cleaning.clean_log(Tables(spark, folder).log_lines)


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the subscriber export into set-top box address, device type and days subscribed."""
    return cleaning.clean_users(Tables(spark, folder).registry_lines)


KEPT_REGISTRY_LINES_SQL = r"""
SELECT line_no, substr(fields[1], 5) AS userid, substr(fields[1], 1, 4) AS device_type,
       CASE WHEN regexp_full_match(fields[2], ' *[+-]?[0-9]+ *') THEN try_cast(fields[2] AS INT) END AS days
FROM (SELECT line_no, string_split(replace(line, '\t', chr(9)), chr(9)) AS fields FROM registry_lines)
WHERE length(fields[1]) = 16
"""

CLEAN_USERS_SQL = f"SELECT userid, device_type, days FROM ({KEPT_REGISTRY_LINES_SQL})"


def enrich_log(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich stored events with the subscriber's device type and tenure."""
    tables = Tables(spark, folder)
    return cleaning.enrich_log(tables.log, tables.users)


ENRICH_LOG_SQL = "SELECT * FROM lake_users JOIN lake_log USING (userid)"


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored log with its declared schema."""
    return Tables(spark, folder).lake.log()


READ_LAKE_SQL = "SELECT * FROM lake_log"
