"""Subscriber profiles, engagement and retention metrics.

Windows partitioned by user operate on one row per user and calendar period, so partition size is bounded
by the date range regardless of how many events a user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date, month_start, week_start
from viewtrail.functions.labels import (
    INACTIVE_SEGMENT,
    first_matching_label,
    service_of,
    tenure_band,
)
from viewtrail.operators import behavior, usage
from viewtrail.operators.events import filter_attributable_events, pair_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, START_EVENTS, Rules

NO_SEGMENT = "none"

# Inclusive hour range of each daypart.
DAYPARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "prime_time": (18, 21),
    "late": (22, 23),
}

_ROLLING_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def subscriber_profile(
    log: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per address in the log or registry, with its tenure, segment, usage and top item.

    Registry rows are deduplicated per address, keeping the one with the longest tenure.
    """
    user_events = filter_not_null(log, "userid")
    first_last_seen = [
        F.min("sessiontimestamp").alias("first_seen"),
        F.max("sessiontimestamp").alias("last_seen"),
    ]
    # Count active days by counting the last event of each day.
    day = to_calendar_date("sessiontimestamp")
    next_day = to_calendar_date("next_ts")
    active_days = F.count_if(day.isNotNull() & ~day.eqNullSafe(next_day)).alias(
        "active_days"
    )
    activity = behavior.user_activity(
        pair_events(user_events),
        rules,
        ["userid"],
        usage.total_playing_time(),
        active_days,
        *first_last_seen,
    )

    most_frequent = F.min(F.struct(-F.col("count"), "itemid"))["itemid"]
    item_stats = (
        filter_not_null(user_events, "itemid")
        .groupBy("userid", "itemid")
        .count()
        .groupBy("userid")
        .agg(
            F.count("*").alias("unique_items_watched"), most_frequent.alias("top_item")
        )
    )

    tenure_sort_key = F.struct(
        F.col("days").isNull(), -F.col("days").cast("long"), "device_type", "days"
    )
    registry = (
        users.groupBy("userid")
        .agg(F.min(tenure_sort_key).alias("best"))
        .select("userid", "best.device_type", "best.days")
        .withColumn("customer_segment", tenure_band(rules))
    )

    metric_cols = [
        "total_events",
        "total_playing_time",
        "active_days",
        "unique_items_watched",
    ]
    return (
        behavior.with_segment(activity, rules)
        .join(item_stats, "userid", "left")
        .join(registry, "userid", "full")
        .select(
            *registry.columns,
            F.coalesce("segment", F.lit(INACTIVE_SEGMENT)).alias("segment"),
            *(F.zeroifnull(name).alias(name) for name in metric_cols),
            "first_seen",
            "last_seen",
            "top_item",
        )
    )


def usage_cube(
    log: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate usage by device type, tenure band and service, with all subtotals; a null dimension means all.

    Both sides are pre-aggregated before the join to avoid materializing the enriched events.
    """
    events = log.groupBy("userid", service_of(rules).alias("service")).agg(
        F.count("*").alias("events"), F.sum("realtimeplaying").alias("seconds")
    )
    registrations = (
        usage.tenure_segment(users, rules)
        .groupBy("userid", "device_type", "customer_segment")
        .count()
    )
    return (
        events.join(registrations, "userid")
        .cube("device_type", "customer_segment", "service")
        .agg(
            F.sum(F.col("events") * F.col("count")).alias("event_count"),
            F.count_distinct("userid").alias("user_count"),
            F.sum(F.col("seconds") * F.col("count")).alias("play_sec"),
        )
    )


def monthly_segments(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``segment`` for each ``userid`` and ``month_start``, based only on that month's events."""
    keys = ["userid", "month_start"]
    monthly_events = filter_attributable_events(log).withColumn(
        "month_start", month_start("sessiontimestamp")
    )
    activity = behavior.user_activity(pair_events(monthly_events, keys), rules, keys)
    return behavior.with_segment(activity, rules).select(*keys, "segment")


def segment_migration(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count users per month-over-month segment transition; `NO_SEGMENT` marks a month without events."""
    # Each segment is the target of its own month's transition and the source of the next month's.
    null_segment = F.lit(None).cast("string")
    target = F.struct(
        "month_start", null_segment.alias("left"), F.col("segment").alias("reached")
    )
    source = F.struct(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("segment").alias("left"),
        null_segment.alias("reached"),
    )
    return (
        monthly_segments(log, rules)
        .select("userid", F.inline(F.array(target, source)))
        .groupBy("userid", "month_start")
        .agg(F.max("left").alias("from_segment"), F.max("reached").alias("to_segment"))
        .groupBy("month_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("user_count"))
        .withColumn(
            "has_events",
            F.count("to_segment").over(Window.partitionBy("month_start")) > 0,
        )
        .filter("has_events")
        .drop("has_events")
        .fillna(NO_SEGMENT)
    )


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, new users and stickiness for each active date.

    A user is counted once per window, via their latest active day in it, so each active day covers the dates
    until their next one. Rows with the same coverage are pre-aggregated before being exploded into dates.
    """
    max_window_days = max(_ROLLING_DAYS.values())
    user_window = Window.partitionBy("userid").orderBy("event_date")
    covered_days = F.least(
        F.datediff(F.lead("event_date").over(user_window), "event_date"),
        F.lit(max_window_days),
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    age = F.col("age")
    return (
        _user_days(log)
        .select(
            "event_date",
            covered_days.alias("reach"),
            F.lag("event_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "reach", "is_first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            *(
                count_users_if(age < days).alias(name)
                for name, days in _ROLLING_DAYS.items()
            ),
            count_users_if(F.col("is_first") & (age == 0)).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    return (
        _user_weeks(log)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        # All members are active in their first week, so the maximum weekly count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def growth_accounting(log: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed users per week.

    A week is included if it or the previous week has active users. Its active users equal the previous
    week's, plus new and returning users, minus lapsed users.
    """
    user_window = Window.partitionBy("userid").orderBy("week")
    prev_gap = F.datediff("week", F.lag("week").over(user_window))
    next_gap = F.datediff(F.lead("week").over(user_window), "week")
    status = first_matching_label(
        {"new": prev_gap.isNull(), "retained": prev_gap == 7}, "returning"
    )
    transitions = [
        F.struct(F.col("week").alias("week_start"), status.alias("kind")),
        F.struct(
            F.date_add("week", 7).alias("week_start"),
            F.when(~next_gap.eqNullSafe(7), "lapsed").alias("kind"),
        ),
    ]
    transitions_df = (
        _user_weeks(log)
        .select(F.array(*transitions).alias("movements"))
        .select(F.inline("movements"))
    )
    kind = F.col("kind")
    return (
        filter_not_null(transitions_df, "kind")
        .groupBy("week_start")
        .agg(
            F.count_if(kind != "lapsed").alias("active_users"),
            *(
                F.count_if(kind == name).alias(f"{name}_users")
                for name in ("new", "retained", "returning", "lapsed")
            ),
        )
    )


def daypart_profiles(log: DataFrame) -> DataFrame:
    """Count each user's channel and title starts per daypart, and compute the share that falls on weekends.

    ``main_daypart`` has the most starts and is the best time to reach the user. Ties go to the earlier daypart.
    """
    hour = F.hour("sessiontimestamp")
    start_events = filter_attributable_events(log).filter(
        F.col("event").isin(*START_EVENTS)
    )
    profiles = start_events.groupBy("userid").agg(
        *(
            F.count_if(hour.between(*hours)).alias(name)
            for name, hours in DAYPARTS.items()
        ),
        F.avg((F.weekday("sessiontimestamp") >= 5).cast("int")).alias("weekend_share"),
    )
    main_daypart = first_matching_label(
        {name: F.col(name) == F.greatest(*DAYPARTS) for name in DAYPARTS}
    )
    return profiles.withColumn("main_daypart", main_daypart)


def activity_streaks(log: DataFrame) -> DataFrame:
    """Return each user's number of streaks (consecutive active days), longest streak and longest inactivity gap."""
    user_window = Window.partitionBy("userid").orderBy("event_date")
    streak_cols = {
        # Gaps and islands: date minus row number is constant within a streak.
        "streak": F.unix_date("event_date") - F.row_number().over(user_window),
        "silence": F.zeroifnull(
            F.datediff("event_date", F.lag("event_date").over(user_window)) - 1
        ),
    }
    streaks = (
        _user_days(log)
        .withColumns(streak_cols)
        .groupBy("userid", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("event_date").alias("start"),
            F.max("silence").alias("silence"),
        )
    )
    return streaks.groupBy("userid").agg(
        F.count("*").alias("streak_count"),
        F.max("days").cast("int").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        F.max("silence").alias("longest_gap_days"),
    )


def _user_days(log: DataFrame) -> DataFrame:
    return (
        filter_attributable_events(log)
        .select("userid", to_calendar_date("sessiontimestamp").alias("event_date"))
        .distinct()
    )


def _user_weeks(log: DataFrame) -> DataFrame:
    return (
        filter_attributable_events(log)
        .select("userid", week_start("sessiontimestamp").alias("week"))
        .distinct()
    )
