"""Live TV ratings: reach, watch time, concurrent viewers, channel switching and bundling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators.durations import duration_stats
from viewtrail.operators.events import completed_sessions, item_transitions, item_users
from viewtrail.operators.relational import (
    filter_not_null,
    share_of_group_total,
    create_local_dataframe,
)
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import cached, checkpointed


def channel_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return IPTV sessions with a non-null user and channel that last at most ``rules.max_channel_sec``.

    ``start`` and ``end`` are epoch seconds.
    """
    sessions = filter_not_null(
        completed_sessions(filter_not_null(log, "userid")), "itemid"
    )
    return sessions.filter(
        (F.col("service") == "IPTV") & (F.col("session_sec") <= rules.max_channel_sec)
    ).select(
        "userid",
        "itemid",
        clock.epoch_seconds("start_ts").alias("start"),
        clock.epoch_seconds("end_ts").alias("end"),
        F.col("session_sec").cast("long").alias("seconds"),
    )


def channel_scorecard(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute session count, reach, watch time, median duration, zap rate and watch share per channel."""
    seconds = F.col("seconds")
    occurrences = F.col("occurrences")
    watch_sec = F.sum(seconds * occurrences).cast("double").alias("watch_sec")
    zap_count = F.sum(F.when(seconds < rules.zap_sec, occurrences).otherwise(0)).alias(
        "zaps"
    )
    channel_stats = checkpointed(
        duration_stats(channel_sessions(log, rules), ["itemid"], watch_sec, zap_count)
    )
    return channel_stats.select(
        "itemid",
        F.col("row_count").alias("session_count"),
        "user_count",
        "watch_sec",
        "median_sec",
        (F.col("zaps") / F.col("row_count")).alias("zap_rate"),
        F.try_divide("watch_sec", channel_stats.agg(F.sum("watch_sec")).scalar()).alias(
            "watch_share"
        ),
    )


def channel_loyalty(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute viewer loyalty per channel, to estimate the impact of dropping it.

    ``favorite_users`` counts users for whom it is the most watched channel, ties included, and ``exclusive_users``
    those who watch no other. ``time_share`` is the channel's share of its viewers' live TV watch time.
    """
    user_window = Window.partitionBy("userid")
    watch_times = (
        channel_sessions(log, rules)
        .filter(F.col("seconds") > 0)
        .groupBy("userid", "itemid")
        .agg(F.sum("seconds").alias("seconds"))
        .withColumns(
            {
                "most": F.max("seconds").over(user_window),
                "total": F.sum("seconds").over(user_window),
            }
        )
    )
    return watch_times.groupBy("itemid").agg(
        F.count("*").alias("user_count"),
        F.count_if(F.col("seconds") == F.col("most")).alias("favorite_users"),
        F.count_if(F.col("seconds") == F.col("total")).alias("exclusive_users"),
        (F.sum("seconds") / F.sum("total")).alias("time_share"),
    )


def channel_hourly_audience(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute watch time, viewers and market share per channel for each clock hour that a session overlaps."""
    hours = F.sequence(
        F.floor(F.col("start") / clock.HOUR) * clock.HOUR,
        F.col("end") - 1,
        F.lit(clock.HOUR),
    )
    overlap_sec = F.least("end", F.col("hour") + clock.HOUR) - F.greatest(
        "start", "hour"
    )
    return (
        channel_sessions(log, rules)
        .withColumn("hour", F.explode(F.when(F.col("seconds") > 0, hours)))
        .groupBy("itemid", clock.from_epoch_seconds("hour").alias("hour_start"))
        .agg(
            F.sum(overlap_sec).cast("double").alias("watch_sec"),
            F.count_distinct("userid").alias("user_count"),
        )
        .withColumn("watch_share", share_of_group_total("watch_sec", "hour_start"))
    )


def channel_peak_concurrency(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find peak concurrent sessions and when the peak first occurred, per channel and overall (null ``itemid``).

    Session starts and ends are summed into a net change per second. Peaks are computed per channel and day,
    and only those daily results are combined, so no window partition holds more than a day's seconds.
    """
    start_delta = F.struct(F.col("start").alias("second"), F.lit(1).alias("change"))
    end_delta = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    deltas = (
        channel_sessions(log, rules)
        .filter(F.col("seconds") > 0)
        .withColumn("itemid", F.explode(F.array("itemid", F.lit(None))))
        .select("itemid", F.inline(F.array(start_delta, end_delta)))
        .groupBy("itemid", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.floor(F.col("second") / clock.DAY))
    )

    peak_aggs = [
        F.max("level").alias("level"),
        F.min_by("second", F.struct(-F.col("level"), "second")).alias("second"),
    ]
    daily_peaks = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("itemid", "day").orderBy("second")),
        )
        .groupBy("itemid", "day")
        .agg(*peak_aggs, F.sum("change").alias("change"))
    )
    open_at_midnight = F.sum("change").over(
        Window.partitionBy("itemid").orderBy("day")
    ) - F.col("change")
    return (
        daily_peaks.withColumn("level", F.col("level") + open_at_midnight)
        .groupBy("itemid")
        .agg(*peak_aggs)
        .select(
            "itemid",
            F.col("level").alias("peak_sessions"),
            clock.from_epoch_seconds("second").alias("peak_ts"),
        )
    )


def channel_switch_flows(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute switch count, outflow share and net switches for each ordered pair of channels."""
    switches = filter_not_null(
        item_transitions(log, ["StartChannel"], rules), "to_item"
    )
    unordered_pair_window = Window.partitionBy(
        F.least("from_item", "to_item"), F.greatest("from_item", "to_item")
    )
    return (
        switches.groupBy("from_item", "to_item")
        .agg(
            F.count("*").alias("switch_count"),
            F.count_distinct("userid").alias("user_count"),
        )
        .withColumn("outflow_share", share_of_group_total("switch_count", "from_item"))
        .withColumn(
            "net_switches",
            2 * F.col("switch_count")
            - F.sum("switch_count").over(unordered_pair_window),
        )
    )


def channel_bundle_reach(log: DataFrame, size: int = 10) -> DataFrame:
    """Greedily select a bundle of up to ``size`` channels, maximising incremental reach at each step.

    Audiences are partitioned by user once. Each iteration then counts the viewers not yet reached without
    shuffling them again, and collects only the top channel to the driver.
    """
    bundle, reached_users = [], 0
    user_channels = (
        item_users(log, "StartChannel")
        .distinct()
        .repartition("userid")
        .sortWithinPartitions("userid")
    )
    with cached(user_channels) as audiences:
        total_users = audiences.select("userid").distinct().count()
        while len(bundle) < size and reached_users < total_users:
            in_bundle = F.col("itemid").isin([itemid for _, itemid, *_ in bundle])
            is_reached = F.bool_or(in_bundle).over(Window.partitionBy("userid"))
            unreached = audiences.withColumn("is_reached", is_reached).filter(
                ~F.col("is_reached")
            )
            itemid, new_users = (
                unreached.groupBy("itemid")
                .count()
                .orderBy(F.desc("count"), "itemid")
                .first()
            )
            reached_users += new_users
            bundle.append(
                (
                    len(bundle) + 1,
                    itemid,
                    new_users,
                    reached_users,
                    reached_users / total_users,
                )
            )
    schema = (
        "place int, itemid string, new_users bigint, reached_users bigint, reach double"
    )
    return create_local_dataframe(log.sparkSession, bundle, schema)
