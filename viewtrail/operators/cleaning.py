"""Parse and clean raw lines into typed data lake datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions import literals, parsing
from viewtrail.operators.skew import salted_join


def decode_log_records(
    lines: DataFrame, keys: Sequence[str] = literals.RECORD_KEYS
) -> DataFrame:
    """Parse the ``line`` column into one row per record, with ``record_no``, ``corrupt`` and a string column per key.

    A malformed line produces one ``corrupt`` row of nulls, so that data loss can be counted and traced.
    The input is scanned once, and only lines that the JVM fast path cannot parse have their text sent to Python.
    """
    tokens = F.col("_tokens")
    is_flat = literals.is_flat(tokens)
    flat_record = F.array(
        *(literals.extract_flat_value(tokens, index) for index in range(len(keys)))
    )
    fallback_records = literals.parse_literal_records(
        F.when(~is_flat, F.col("line")), keys
    )
    null_placeholder = F.array(F.lit(None).cast("array<string>"))
    return (
        lines.withColumn("_tokens", literals.extract_flat_tokens(F.col("line"), keys))
        .withColumn(
            "_records",
            F.when(is_flat, F.array(flat_record)).otherwise(fallback_records),
        )
        .withColumn("corrupt", F.col("_records").isNull())
        .select(
            "*",
            F.posexplode(F.coalesce("_records", null_placeholder)).alias(
                "_index", "_record"
            ),
        )
        .select(
            *lines.columns,
            (F.col("_index") + 1).alias("record_no"),
            "corrupt",
            *(F.get("_record", index).alias(key) for index, key in enumerate(keys)),
        )
    )


def clean_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert decoded records to typed events, appending the columns in ``keep``. No rows are dropped."""
    raw_session = F.col("sessionmainmenu")
    typed_columns = {
        "userid": F.col("mac"),
        "realtimeplaying": parsing.parse_play_seconds(F.col("realtimeplaying")),
        "sessiontimestamp": parsing.parse_session_time(raw_session),
        "millis": parsing.parse_session_millis(raw_session),
    }
    return records.withColumns(typed_columns).select(*schemas.LOG_SCHEMA.names, *keep)


def clean_log(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw log lines into typed events. A malformed line becomes a row of nulls with play time 0.0."""
    return clean_records(decode_log_records(lines), keep)


def parse_registry(lines: DataFrame) -> DataFrame:
    """Add ``userid``, ``device_type`` and ``days`` to each export line; all are null if it identifies no device."""
    return lines.withColumns(parsing.parse_registry_fields(F.col("line")))


def clean_users(lines: DataFrame) -> DataFrame:
    """Parse export lines into registry rows, dropping those without a ``userid``. Users are not deduplicated."""
    return (
        parse_registry(lines)
        .filter(F.col("userid").isNotNull())
        .select(*schemas.USERS_SCHEMA.names)
    )


def enrich_log(log: DataFrame, users: DataFrame) -> DataFrame:
    """Join events to the registry to add device type and tenure, producing one row per matching registry row.

    A stream cannot be sampled for hot keys, so it relies on adaptive query execution to handle skew per batch.
    """
    joined = (
        log.join(users, "userid")
        if log.isStreaming
        else salted_join(log, users, ["userid"])
    )
    return joined.select(*schemas.ENRICHED_SCHEMA.names)
