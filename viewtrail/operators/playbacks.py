"""Sessionization of VOD events into playbacks, and the title and viewer metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators.durations import duration_stats
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.operators.timelines import SLICE_COLUMN, Timelines
from viewtrail.operators.visits import merge_fragments, period_fragments
from viewtrail.session import checkpointed

_USER_ITEM = ("userid", "itemid")


def vod_playbacks(log: DataFrame) -> DataFrame:
    """Return one row per playback, spanning pauses up to its stop event, with measured and reported play time."""
    is_play, is_pause, is_stop = (
        F.col("event") == name for name in ("PlayVOD", "PauseVOD", "StopVOD")
    )
    timelines = Timelines.of(
        filter_not_null(filter_attributable_events(log), "itemid").filter(
            is_play | is_pause | is_stop
        ),
        _USER_ITEM,
    )
    events = timelines.upcoming(stop=is_stop).following(*timelines.order).rows

    is_closed_interval = is_play & (F.col("next.event") != "PlayVOD")
    interval_sec = F.when(
        is_closed_interval,
        clock.seconds_between("sessiontimestamp", "next.sessiontimestamp"),
    )
    is_last_occurrence = ~F.col("next").eqNullSafe(timelines.position)
    playbacks = events.groupBy(*_USER_ITEM, "stop").agg(
        F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
        F.col("stop").isNull().alias("unfinished"),
        F.min(F.when(is_play, F.col("sessiontimestamp"))).alias("start_ts"),
        F.count_if(is_pause & is_last_occurrence).alias("pause_count"),
        F.zeroifnull(F.sum(interval_sec)).cast("double").alias("played_sec"),
    )
    numbered = timelines.condensed(
        filter_not_null(playbacks, "start_ts"), ["unfinished", "stop"]
    ).numbered("playback_no")
    return numbered.rows.select(
        *_USER_ITEM,
        "playback_no",
        "start_ts",
        F.col("stop.sessiontimestamp").alias("end_ts"),
        "pause_count",
        "played_sec",
        F.col("stop.realtimeplaying").alias("reported_sec"),
    )


def title_scorecard(playbacks: DataFrame, bounce_sec: int = 120) -> DataFrame:
    """Compute engagement metrics per title from all `vod_playbacks`.

    The bounce rate is the share of finished playbacks shorter than ``bounce_sec``. Unfinished playbacks have no known
    duration, so only the median and the bounce rate exclude them; both are null for a title with no finished playback.
    """
    playbacks = checkpointed(
        playbacks.select(
            *_USER_ITEM, "played_sec", F.col("end_ts").isNull().alias("unfinished")
        )
    )
    duration = F.when(~F.col("unfinished"), F.col("played_sec").cast("long"))
    totals = playbacks.groupBy("itemid").agg(
        F.count("*").alias("playback_count"),
        F.count_if("unfinished").alias("unfinished_count"),
        F.sum("played_sec").alias("played_sec"),
        F.avg((duration < bounce_sec).cast("int")).alias("bounce_rate"),
    )
    return totals.join(
        duration_stats(playbacks.withColumn("seconds", duration), ["itemid"]).drop(
            "row_count"
        ),
        "itemid",
    )


def binge_runs(
    playbacks: DataFrame, min_playbacks: int = 3, max_gap_sec: int = 900
) -> DataFrame:
    """Find each user's runs of at least ``min_playbacks`` `vod_playbacks` with no gap longer than ``max_gap_sec``.

    Playbacks of any duration count. One without a stop event is assumed to end ``played_sec`` after it started.
    """
    effective_end = F.coalesce(
        "end_ts", clock.add_seconds("start_ts", F.col("played_sec").cast("long"))
    )
    fragments = period_fragments(
        playbacks.withColumn("end", effective_end),
        max_gap_sec,
        "start_ts",
        "end",
        "played_sec",
    )
    return (
        merge_fragments(fragments, max_gap_sec)
        .withColumnsRenamed({"event_count": "playback_count", "play_sec": "played_sec"})
        .filter(F.col("playback_count") >= min_playbacks)
        .drop("visit_no")
    )
