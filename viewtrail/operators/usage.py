"""Usage metrics: play time, event counts, active days, content diversity and tenure bands.

Spark partially aggregates all of these before the shuffle, and partitions distinct counts by key and value,
so hot keys need no special skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date
from viewtrail.functions.labels import service_of, tenure_band
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, Rules

PARTIAL_USAGE_DDL = "service string, userid string, event_count bigint, play_sec double"
TOTAL_USAGE_DDL = (
    "service string, event_count bigint, user_count bigint, play_sec double"
)


def total_playing_time() -> Column:
    """Return an expression that sums reported play time, including negative and implausible values."""
    return F.zeroifnull(F.sum("realtimeplaying")).alias("total_playing_time")


def usage_by_user(log: DataFrame) -> DataFrame:
    """Sum reported play time per user."""
    return log.groupBy("userid").agg(total_playing_time())


def usage_by_device(log: DataFrame) -> DataFrame:
    """Sum reported play time and count non-null events per set-top box app (not per device model)."""
    return log.groupBy("appname").agg(
        total_playing_time(), F.count("event").alias("num_events")
    )


def tenure_segment(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each registry row's tenure band as ``customer_segment``."""
    return users.withColumn("customer_segment", tenure_band(rules))


def user_segment_count(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct subscribers per tenure band. A subscriber with rows in several bands is counted in each."""
    subscriber_count = F.count_distinct("userid").alias("number_of_customer")
    return (
        tenure_segment(users, rules).groupBy("customer_segment").agg(subscriber_count)
    )


def event_count(log: DataFrame) -> DataFrame:
    """Count events per user and event type."""
    return log.groupBy("userid", "event").agg(F.count("*").alias("event_count"))


def active_days(log: DataFrame) -> DataFrame:
    """Count the distinct dates on which each user has an event."""
    return log.groupBy("userid").agg(
        F.count_distinct(to_calendar_date("sessiontimestamp")).alias("active_days")
    )


def content_diversity(log: DataFrame) -> DataFrame:
    """Count the distinct items in each user's events, whether or not they were played."""
    return log.groupBy("userid").agg(
        F.count_distinct("itemid").alias("unique_items_watched")
    )


def partial_usage(
    log: DataFrame, period: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate event count and play time per ``period``, service and user, skipping null timestamps.

    Distinct user counts are not additive across deliveries, but these partial aggregates can be merged.
    """
    return (
        filter_not_null(log, "sessiontimestamp")
        .groupBy(period, service_of(rules).alias("service"), "userid")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("realtimeplaying").alias("play_sec"),
        )
    )


def total_usage(incoming: DataFrame, existing: DataFrame, period: str) -> DataFrame:
    """Merge two `partial_usage` results into totals per period and service, for the periods in ``incoming``."""
    partials = incoming.unionByName(
        existing.join(incoming.select(period).distinct(), period, "left_semi")
    )
    return partials.groupBy(period, "service").agg(
        F.sum("event_count").alias("event_count"),
        F.count_distinct("userid").alias("user_count"),
        F.sum("play_sec").alias("play_sec"),
    )
