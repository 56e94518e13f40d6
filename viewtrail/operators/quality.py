"""Data quality checks for raw records and deliveries, the subscriber export, and the stored log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions import parsing
from viewtrail.functions.clock import DAY, to_calendar_date
from viewtrail.functions.labels import first_matching_label, service_of
from viewtrail.operators.cleaning import clean_log, parse_registry
from viewtrail.operators.events import filter_attributable_events, session_columns
from viewtrail.operators.relational import null_safe_join, filter_not_null
from viewtrail.operators.skew import salted_join
from viewtrail.operators.timelines import with_next_event
from viewtrail.rules import DEFAULT_RULES, OTHER, Rules


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check that each decoded record fails, or null if it is valid.

    Unknown event names and implausible dates are not rejected: they can be parsed and may be correct.
    """
    reasons = {
        "unreadable": F.col("corrupt"),
        "no_user": _is_blank("mac"),
        "no_event": _is_blank("event"),
        "bad_time": parsing.parse_session_time(F.col("sessionmainmenu")).isNull(),
        "bad_play_time": parsing.is_bad_play_time(F.col("realtimeplaying")),
    }
    return records.withColumn("reason", first_matching_label(reasons))


def audit_registry(lines: DataFrame) -> DataFrame:
    """Return every numbered export line with a ``status`` and the number of lines that share its MAC address.

    A duplicated address fans out its events in every join. Its first line is treated as canonical; later lines
    are ``repeated`` if they duplicate an earlier line and a ``conflict`` otherwise.
    """
    parsed = parse_registry(lines).select("line_no", *schemas.USERS_SCHEMA.names)
    distinct_rows = (
        filter_not_null(parsed, "userid")
        .groupBy(*schemas.USERS_SCHEMA.names)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("copies"))
    )
    address_stats = distinct_rows.groupBy("userid").agg(
        F.min("line_no").alias("first_line"), F.sum("copies").alias("rows")
    )
    statuses = {
        "dropped": F.col("userid").isNull(),
        "repeated": F.col("copies").isNull(),
        "conflict": F.col("line_no") > F.col("first_line"),
        "bad_days": F.col("days").isNull() | (F.col("days") < 0),
    }
    return (
        salted_join(parsed, address_stats, ["userid"], "left")
        .join(distinct_rows.select("line_no", "copies"), "line_no", "left")
        .select(
            *parsed.columns,
            F.zeroifnull("rows").alias("registry_rows"),
            first_matching_label(statuses, "ok").alias("status"),
        )
    )


def profile_log_quality(
    log: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and data quality issues for each date.

    The issues are duplicates, null or unregistered users, unknown events, negative play times and tied timestamps.
    The log is pre-aggregated in stages (distinct row, user and second, user and day), so the registry join handles
    one row per user and day rather than one per event.
    """
    distinct_rows = log.groupBy(*schemas.LOG_SCHEMA.names).agg(
        F.count("*").alias("rows")
    )
    per_second_counts = distinct_rows.groupBy("userid", "sessiontimestamp").agg(
        *_sum_columns("rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        _count_rows_where(service_of(rules) == OTHER).alias("unknown_event_rows"),
        _count_rows_where(F.col("realtimeplaying") < 0).alias("negative_play_rows"),
    )
    has_user = F.col("userid").isNotNull()
    daily_counts = per_second_counts.groupBy(
        "userid", to_calendar_date("sessiontimestamp").alias("event_date")
    ).agg(
        *_sum_columns(
            "rows", "repeated_rows", "unknown_event_rows", "negative_play_rows"
        ),
        _count_rows_where(
            has_user & F.col("sessiontimestamp").isNotNull() & (F.col("rows") > 1)
        ).alias("tied_rows"),
    )
    registered_users = (
        users.select("userid").distinct().withColumn("registered", F.lit(True))
    )
    return (
        daily_counts.join(registered_users, "userid", "left")
        .groupBy("event_date")
        .agg(
            F.sum("rows").alias("row_count"),
            *_sum_columns("repeated_rows"),
            _count_rows_where(~has_user).alias("null_user_rows"),
            _count_rows_where(has_user & F.col("registered").isNull()).alias(
                "unregistered_rows"
            ),
            *_sum_columns("unknown_event_rows", "negative_play_rows", "tied_rows"),
        )
    )


def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Count total, unusable, future-dated and late-arriving records per raw file, relative to its delivery date.

    The delivery date is the first ``yyyyMMdd`` in the file name; without one, no record counts as late or early.
    This shows which collector lags, and how many past dates a delivery forces the incremental jobs to reprocess.
    """
    date_string = F.regexp_extract("file_name", r"\d{8}", 0)
    delivery_date = F.regexp_replace(
        date_string, r"\A(\d{4})(\d\d)", "$1-$2-"
    ).try_cast("date")
    daily_counts = (
        clean_log(lines, keep=["file_name", "corrupt"])
        .groupBy(
            "file_name",
            "corrupt",
            to_calendar_date("sessiontimestamp").alias("event_date"),
        )
        .agg(F.count("*").alias("rows"))
        .withColumn("delivery_date", delivery_date)
    )
    days_late = F.datediff("delivery_date", "event_date")
    return daily_counts.groupBy("file_name", "delivery_date").agg(
        F.sum("rows").alias("row_count"),
        _count_rows_where(F.col("corrupt")).alias("unreadable_rows"),
        _count_rows_where(~F.col("corrupt") & F.col("event_date").isNull()).alias(
            "untimed_rows"
        ),
        _count_rows_where(days_late < 0).alias("future_rows"),
        _count_rows_where(days_late.between(1, 7)).alias("late_rows"),
        _count_rows_where(days_late > 7).alias("stale_rows"),
        F.count("event_date").alias("dates_touched"),
    )


def playtime_reconciliation(
    log: DataFrame, users: DataFrame, tolerance_sec: int = 5
) -> DataFrame:
    """Reconcile measured session durations with those reported by stop events, per device type and service.

    Usage tables rely on reported time and behaviour tables on measured time; this shows where the two diverge.
    All sessions are included. Those longer than a day suggest missing events or clock errors, so their count and
    measured time are also reported separately. An address is counted under each of its device types.
    """
    event_pairs = with_next_event(
        filter_attributable_events(log), "event", "sessiontimestamp", "realtimeplaying"
    )
    measured = F.col("session_sec")
    reported = F.col("next.realtimeplaying")
    measures = {
        "session_count": F.count("*"),
        "measured_sec": F.sum(measured),
        "reported_sec": F.sum(reported),
        "unreported_sessions": F.count_if((reported == 0) & (measured > tolerance_sec)),
        "misreported_sessions": F.count_if(
            (reported != 0) & (F.abs(reported - measured) > tolerance_sec)
        ),
        "overlong_sessions": F.count_if(measured > DAY),
        "overlong_sec": F.sum(F.when(measured > DAY, measured).otherwise(0.0)),
    }
    return (
        filter_not_null(event_pairs.withColumns(session_columns()), "service")
        .groupBy("userid", "service")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(users.select("userid", "device_type").distinct(), "userid", "left")
        .groupBy("device_type", "service")
        .agg(*_sum_columns(*measures))
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are not in ``existing``, using null-safe equality on all columns.

    A row hash prefilters the large existing side to candidate duplicates, which are then compared in full. Spark
    applies the hashes during the scan if they are few enough to broadcast, and otherwise deduplicates first.
    """
    row_hash = F.xxhash64(*incoming.columns)
    incoming_hashes = incoming.select(row_hash.alias("_fingerprint"))
    candidates = existing.distinct().join(
        incoming_hashes, row_hash == F.col("_fingerprint"), "left_semi"
    )
    return null_safe_join(incoming, candidates, incoming.columns, "left_anti")


def _is_blank(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
