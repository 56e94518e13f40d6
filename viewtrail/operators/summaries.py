"""Small dashboard summaries, each built from a published table or a shared intermediate aggregate."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.operators.behavior import SERVICE_SHARES
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import NAMED_SERVICES, Funnel

_SERVICE_TOTALS = {
    "total_vod_events": "vod",
    "total_iptv_events": "iptv",
    "total_ts_events": "timeshift",
    "total_system_events": "system",
    "total_other_events": "other",
}


def active_days_summary(active_days: DataFrame) -> DataFrame:
    """Count users by number of active days."""
    return (
        active_days.groupBy("active_days")
        .agg(F.count("userid").alias("user_count"))
        .orderBy("active_days")
    )


def hour_service_counts(service_events: DataFrame) -> DataFrame:
    """Count events per hour of day and service, including those without a user."""
    return (
        service_events.groupBy("hour", "service")
        .agg(F.count("*").alias("event_count"))
        .orderBy("hour", "service")
    )


def time_profile(service_events: DataFrame, period: str) -> DataFrame:
    """Count each named service's events and distinct users across all services, per ``hour`` or ``weekday``.

    Events without a user are not counted.
    """
    has_user = F.col("userid").isNotNull()
    counts = [
        F.count_if(has_user & (F.col("service") == name)).alias(name.lower())
        for name in sorted(NAMED_SERVICES)
    ]
    return service_events.groupBy(period).agg(*counts, _user_count())


def events_by(profile: DataFrame, period: str) -> DataFrame:
    """Return the event counts of a `time_profile`, sorted by period. Spark prunes the unused user count."""
    return profile.drop("user_count").orderBy(period)


def usage_by(profile: DataFrame, period: str) -> DataFrame:
    """Filter a `time_profile` to exclude events without a timestamp."""
    return filter_not_null(profile, period)


def user_count_by_month(log: DataFrame) -> DataFrame:
    """Count distinct users per calendar month."""
    month_cols = [
        F.year("sessiontimestamp").alias("year"),
        F.month("sessiontimestamp").alias("month"),
    ]
    return (
        log.select("userid", *month_cols)
        .groupBy("year", "month")
        .agg(_user_count())
        .orderBy("year", "month")
    )


def item_totals(log: DataFrame) -> DataFrame:
    """Aggregate reported play time (``total_playing``) and distinct users (``total_user``) per item."""
    return log.groupBy("itemid").agg(
        F.sum("realtimeplaying").alias("total_playing"),
        F.count_distinct("userid").alias("total_user"),
    )


def top_items(
    totals: DataFrame, measure: str, size: int = 10, with_null: bool = False
) -> DataFrame:
    """Return the top ``size`` rows of `item_totals` by ``measure``. ``with_null`` also ranks the null item group."""
    items = totals if with_null else filter_not_null(totals, "itemid")
    return (
        items.select("itemid", measure)
        .orderBy(F.desc(measure), F.asc_nulls_last("itemid"))
        .limit(size)
    )


def total_events_by_service(service_counts: DataFrame) -> DataFrame:
    """Return one row with each service's event total. The totals are null for an empty log."""
    return service_counts.agg(
        *(F.sum(column).alias(name) for name, column in _SERVICE_TOTALS.items())
    )


def avg_ratio_by_service(service_counts: DataFrame) -> DataFrame:
    """Return one row with each service's average share, weighting all users equally."""
    return service_counts.agg(
        *(
            _round_half_up(F.avg(share), 3).alias(f"avg_{share}")
            for share in SERVICE_SHARES
        )
    )


def funnel_conversion(funnel_by_user: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row with each funnel step's user count and its conversion rate from the previous step.

    Steps are counted independently, so a rate can exceed 1; `journeys.ordered_vod_funnel` enforces step order.
    """
    user_counts = {
        step.name: F.sum((F.col(step.column) > 0).cast("long")) for step in funnel.steps
    }
    return funnel_by_user.agg(
        *(count.alias(f"users_{name}") for name, count in user_counts.items()),
        *(
            _round_half_up(F.try_divide(user_counts[b], user_counts[a]), 4).alias(
                f"{a}_to_{b}"
            )
            for a, b in pairwise(user_counts)
        ),
    )


def user_segment_summary(segmented: DataFrame, silent: DataFrame) -> DataFrame:
    """Count rows per behaviour segment across active and inactive subscribers, largest first."""
    all_subscribers = segmented.select("segment").union(silent.select("segment"))
    counts = all_subscribers.groupBy("segment").agg(F.count("*").alias("user_count"))
    return counts.orderBy(F.desc("user_count"), "segment")


def _user_count() -> Column:
    return F.count_distinct("userid").alias("user_count")


def _round_half_up(value: Column, scale: int) -> Column:
    # The inner round removes floating-point error from summation order, which could make a tie round the wrong way.
    return F.round(F.round(value, 12), scale)
