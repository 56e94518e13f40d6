"""User journey analysis: funnels, search conversion, event transitions and favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators.durations import duration_stats
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import filter_not_null, share_of_group_total
from viewtrail.operators.timelines import Timelines, with_next_event

_USER_ITEM = ("userid", "itemid")


def ordered_vod_funnel(log: DataFrame) -> DataFrame:
    """Count funnel attempts per date, and how many reached start, play and stop in that order.

    An attempt runs from one EnterVOD to the user's next. Each row is flagged with the stages it confirms, based on
    the nearest preceding and following funnel events; the attempt then takes the furthest stage of its rows.
    """
    is_enter, is_start, is_play, is_stop = (
        F.col("event") == f"{step}VOD" for step in ("Enter", "Start", "Play", "Stop")
    )
    events = (
        Timelines.of(
            filter_attributable_events(log).filter(
                is_enter | is_start | is_play | is_stop
            )
        )
        .nearest(
            latest={"attempt": is_enter, "last_start": is_start},
            upcoming={"next_attempt": is_enter, "next_stop": is_stop},
        )
        .rows
    )
    reached_play = is_play & (F.col("last_start") > F.col("attempt"))
    reached_stop = reached_play & F.coalesce(
        F.col("next_stop") < F.col("next_attempt"), F.col("next_stop").isNotNull()
    )
    stages = {"started": is_start, "played": reached_play, "stopped": reached_stop}
    return (
        filter_not_null(events, "attempt")
        .groupBy("userid", "attempt")
        .agg(*(F.bool_or(reached).alias(name) for name, reached in stages.items()))
        .groupBy(clock.to_calendar_date("attempt.sessiontimestamp").alias("enter_date"))
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(name).alias(name) for name in stages),
        )
        .withColumn("completion", F.col("stopped") / F.col("attempts"))
    )


def search_to_play(log: DataFrame, within_sec: int = 600) -> DataFrame:
    """Match each catalogue search to the first title the user played within ``within_sec``, if any.

    This as-of join is partitioned by user and time slot. Each play is replicated to its own slot and the previous
    one, so a window partition covers a bounded time range and each search matches at most one play.
    """
    is_search = F.col("event") == "SearchVOD"
    is_play = F.col("event") == "PlayVOD"
    deduplicated = (
        filter_attributable_events(log)
        .filter(is_search | is_play)
        .groupBy("userid", "sessiontimestamp", "event")
        .agg(F.min("itemid").alias("itemid"))
    )
    slot = clock.time_slot_index("sessiontimestamp", within_sec + 1)
    slots = F.when(is_play, F.array(slot, slot - 1)).otherwise(F.array(slot))

    descending_window = Window.partitionBy("userid", "slot").orderBy(
        F.desc("sessiontimestamp")
    )
    next_play = F.min(F.when(is_play, F.struct("sessiontimestamp", "itemid"))).over(
        descending_window
    )
    wait_sec = clock.seconds_between("sessiontimestamp", "play.sessiontimestamp")
    return (
        deduplicated.withColumn("slot", F.explode(slots))
        .withColumn("play", next_play)
        .filter(is_search)
        .withColumn("play", F.when(wait_sec <= within_sec, F.col("play")))
        .select(
            "userid",
            F.col("sessiontimestamp").alias("search_ts"),
            F.col("play.sessiontimestamp").alias("play_ts"),
            "play.itemid",
            wait_sec.alias("wait_sec"),
        )
    )


def event_steps(log: DataFrame) -> DataFrame:
    """Return each non-null event with ``next_event`` and the gap in ``seconds``, both null for a user's last event."""
    return with_next_event(
        filter_not_null(filter_attributable_events(log), "event"),
        "event",
        "sessiontimestamp",
    ).select(
        "userid",
        "event",
        F.col("next.event").alias("next_event"),
        clock.seconds_between("sessiontimestamp", "next.sessiontimestamp").alias(
            "seconds"
        ),
    )


def event_transitions(log: DataFrame) -> DataFrame:
    """Return the transition count, user count, probability and median gap for each pair of consecutive events."""
    return duration_stats(
        filter_not_null(event_steps(log), "next_event"), ["event", "next_event"]
    ).select(
        "event",
        "next_event",
        F.col("row_count").alias("transition_count"),
        "user_count",
        share_of_group_total("row_count", "event").alias("probability"),
        F.col("median_sec").alias("median_gap_sec"),
    )


def current_favorites(log: DataFrame) -> DataFrame:
    """Return each user's current favourites, when each was added, and whether it has been played since."""
    is_insert, is_remove, is_play = (
        F.col("event") == name
        for name in ("InsertFavorite", "RemoveFavorite", "PlayVOD")
    )
    events = filter_not_null(filter_attributable_events(log), "itemid").filter(
        is_insert | is_remove | is_play
    )
    with_next_removal = (
        Timelines.of(events, _USER_ITEM).upcoming(removal=is_remove).rows
    )

    event_ts = F.col("sessiontimestamp")
    added_ts = F.min(F.when(is_insert & F.col("removal").isNull(), event_ts))
    played_since = (F.max(F.when(is_play, event_ts)) >= added_ts).eqNullSafe(True)
    favorites = with_next_removal.groupBy(*_USER_ITEM).agg(
        added_ts.alias("added_ts"), played_since.alias("played_since")
    )
    return filter_not_null(favorites, "added_ts")
