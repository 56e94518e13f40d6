"""DRM key failures: spikes per device type, affected playback starts, and fault rates per firmware version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock, parsing
from viewtrail.functions.literals import RECORD_KEYS
from viewtrail.operators.cleaning import clean_records, decode_log_records
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import null_safe_join, filter_not_null
from viewtrail.rules import START_EVENTS
from viewtrail.session import checkpointed

KEY_GRANTED = "GetDRMKeySuccessful"
KEY_FAILED = "GetDRMKeyFailed"


def drm_failure_spikes(
    log: DataFrame,
    users: DataFrame,
    baseline_days: int = 7,
    spike_factor: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Compute the daily key request failure rate per device type and flag spikes above the trailing baseline.

    A request counts towards each device type registered for its user, or a null type if there is none.
    """
    is_failure = F.col("event") == KEY_FAILED
    daily_counts = (
        filter_not_null(
            log.filter(F.col("event").isin(KEY_GRANTED, KEY_FAILED)), "sessiontimestamp"
        )
        .groupBy(
            "userid", clock.to_calendar_date("sessiontimestamp").alias("event_date")
        )
        .agg(F.count("*").alias("requests"), F.count_if(is_failure).alias("failures"))
        .join(users.select("userid", "device_type").distinct(), "userid", "left")
        .groupBy("event_date", "device_type")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("failures").alias("failure_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("device_type")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    requests = F.col("request_count")
    failures = F.col("failure_count")
    baseline_requests = F.sum(requests).over(baseline_window)
    baseline_failures = F.sum(failures).over(baseline_window)
    # Cross-multiply as decimals to compare the rates exactly and avoid overflow.
    exceeds_threshold = (
        failures.cast("decimal(19)") * baseline_requests
        > baseline_failures.cast("decimal(19)") * requests * spike_factor
    )
    return daily_counts.withColumns(
        {
            "failure_rate": failures / requests,
            "baseline_rate": baseline_failures / baseline_requests,
            "spike": ((failures >= min_failures) & exceeds_threshold).eqNullSafe(True),
        }
    )


def get_starts_and_failures(log: DataFrame) -> DataFrame:
    """Return playback starts and key failures with a non-null user, item and timestamp."""
    events = filter_not_null(filter_attributable_events(log), "itemid").filter(
        F.col("event").isin(*START_EVENTS, KEY_FAILED)
    )
    return events.select("userid", "itemid", "event", "sessiontimestamp")


def failed_starts(
    start_source: DataFrame, failure_source: DataFrame, within_sec: int = 30
) -> DataFrame:
    """Join playback starts to failures for the same user and item that follow within ``within_sec`` seconds.

    Both inputs must be deduplicated outputs of `get_starts_and_failures`. Each failure is exploded into one row
    per possible start second. This allows an equi-join, so a hot user and channel pair never compares all its
    starts with all its failures.
    """
    is_failure = F.col("event") == KEY_FAILED
    event_ts = F.col("sessiontimestamp")
    starts = start_source.filter(~is_failure).select(
        "userid",
        "itemid",
        F.col("event").alias("start_event"),
        event_ts.alias("start_ts"),
    )
    delays = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(within_sec)))
    failures = (
        failure_source.filter(is_failure)
        .select(
            "userid", "itemid", event_ts.alias("failure_ts"), delays.alias("delay_sec")
        )
        .withColumn("start_ts", clock.add_seconds("failure_ts", -F.col("delay_sec")))
    )
    matches = starts.join(failures, ["userid", "itemid", "start_ts"])
    return matches.select(*starts.columns, "failure_ts", "delay_sec")


def firmware_fault_rates(lines: DataFrame, within_sec: int = 30) -> DataFrame:
    """Compute the rates of malformed records and failed playback starts per firmware version from raw lines.

    Records without a version, including corrupt ones, are grouped under null. A start can match a failure from
    any firmware version. Lines are decoded once and aggregated into counts, in which only starts and failures
    retain their user, item and timestamp.
    """
    event_keys = ["userid", "itemid", "event", "sessiontimestamp"]
    records = decode_log_records(lines, (*RECORD_KEYS, "firmware"))
    records = records.withColumn(
        "bad_play", parsing.is_bad_play_time(F.col("realtimeplaying"))
    )
    is_start_or_failure = F.col("event").isin(*START_EVENTS, KEY_FAILED)
    counts = checkpointed(
        clean_records(records, keep=["firmware", "corrupt", "bad_play"])
        .withColumn("bad_time", ~F.col("corrupt") & F.col("sessiontimestamp").isNull())
        .withColumns(
            {name: F.when(is_start_or_failure, F.col(name)) for name in event_keys}
        )
        .groupBy("firmware", "corrupt", "bad_time", "bad_play", *event_keys)
        .count()
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    fault_flags = {name: F.col(name) for name in ("corrupt", "bad_time", "bad_play")}
    quality_stats = counts.groupBy("firmware").agg(
        F.sum("count").alias("record_count"),
        *(
            count_records_if(flag).alias(f"{name}_count")
            for name, flag in fault_flags.items()
        ),
        (count_records_if(F.greatest(*fault_flags.values())) / F.sum("count")).alias(
            "unreadable_rate"
        ),
    )
    events = get_starts_and_failures(counts).distinct()
    failed_start_keys = (
        failed_starts(events, events, within_sec)
        .drop("failure_ts", "delay_sec")
        .toDF(*event_keys)
        .distinct()
    )
    start_stats = (
        filter_not_null(counts, *event_keys)
        .filter(F.col("event") != KEY_FAILED)
        .join(failed_start_keys.withColumn("failed", F.lit(True)), event_keys, "left")
        .groupBy("firmware")
        .agg(
            F.sum("count").alias("start_count"),
            count_records_if(F.col("failed")).alias("failed_starts"),
        )
    )
    firmware_stats = null_safe_join(
        quality_stats, start_stats, ["firmware"], "left"
    ).fillna(0)
    return firmware_stats.withColumn(
        "failed_start_rate", F.try_divide("failed_starts", "start_count")
    )
