"""Rankings of the most watched items, by week and by sliding one-hour window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.functions.labels import in_services, service_of
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, SESSION_KINDS, START_EVENTS, Rules


def weekly_top_items(
    log: DataFrame, rules: Rules = DEFAULT_RULES, size: int = 10
) -> DataFrame:
    """Return the top items by distinct users per week and viewing service, with their previous week's rank.

    The previous rank may be outside the top ``size``, so all items are ranked. Each ranking has at most one
    row per catalogue item.
    """
    viewing_events = filter_not_null(filter_attributable_events(log), "itemid").filter(
        in_services(rules, *(k.service for k in SESSION_KINDS))
    )
    week = clock.week_start("sessiontimestamp").alias("week_start")
    item_stats = viewing_events.groupBy(
        week, service_of(rules).alias("service"), "itemid"
    ).agg(
        F.count_distinct("userid").alias("user_count"),
        F.sum("realtimeplaying").alias("play_sec"),
    )
    rank_window = Window.partitionBy("week_start", "service").orderBy(
        F.desc("user_count"), "itemid"
    )
    prev_week_window = (
        Window.partitionBy("service", "itemid")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        item_stats.withColumn("place", F.row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(prev_week_window))
        .filter(F.col("place") <= size)
        .select(
            "week_start",
            "service",
            "place",
            "itemid",
            "user_count",
            "play_sec",
            "previous_place",
        )
    )


def starts_per_slot(log: DataFrame, slot_sec: int) -> DataFrame:
    """Count playback starts per channel or title in each time slot of ``slot_sec`` seconds."""
    starts = filter_not_null(
        log.filter(F.col("event").isin(*START_EVENTS)), "itemid", "sessiontimestamp"
    )
    slot = clock.slot_start("sessiontimestamp", slot_sec).alias("slot_start")
    return starts.groupBy(slot, "itemid").agg(F.count("*").alias("start_count"))


def explode_sliding_windows(
    slots: DataFrame, slot_sec: int, window_sec: int
) -> DataFrame:
    """Explode each `starts_per_slot` row into one row per sliding window (``window_start``) containing its slot."""
    window_starts = [
        clock.add_seconds("slot_start", -offset_sec)
        for offset_sec in range(0, window_sec, slot_sec)
    ]
    return slots.withColumn("window_start", F.explode(F.array(*window_starts)))
