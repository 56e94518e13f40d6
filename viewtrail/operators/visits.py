"""Sessionization: group each user's events into visits separated by an inactivity gap.

Events are first pre-aggregated into fixed time slots as wide as the maximum allowed gap. A slot can never hold
two visits, so only the slots need sorting: at most 48 a day per user, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.functions.labels import first_matching_label
from viewtrail.operators.events import filter_attributable_events, classify_service
from viewtrail.rules import DEFAULT_RULES, SERVICES, Rules
from viewtrail.schemas import EVENT_ORDER
from viewtrail.session import estimate_num_partitions


def period_fragments(
    df: DataFrame,
    gap_sec: int,
    start_col: str,
    end_col: str,
    play_col: str,
    *extra_aggs: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate rows by user and by the time slot in which they start.

    Returns ``userid, start_ts, end_ts, event_count, play_sec`` and ``extra_aggs``. If ``tasks`` is set,
    rows are repartitioned by user and slot into that many partitions before aggregation.
    """
    slotted = df.withColumn("slot", clock.time_slot_index(start_col, gap_sec))
    return (
        (slotted.repartition(tasks, "userid", "slot") if tasks else slotted)
        .groupBy("userid", "slot")
        .agg(
            F.min(start_col).alias("start_ts"),
            F.max(end_col).alias("end_ts"),
            F.count("*").alias("event_count"),
            F.sum(play_col).alias("play_sec"),
            *extra_aggs,
        )
        .drop("slot")
    )


def visit_fragments(log: DataFrame, gap_sec: int, *extra_aggs: Column) -> DataFrame:
    """Build `period_fragments` from events with a user and a timestamp, partitioned by user for `merge_fragments`.

    This triggers a count of the log to size the partitions, so neither step sorts more rows per task as the log grows.
    """
    ts_col = "sessiontimestamp"
    tasks = estimate_num_partitions(log.sparkSession, log.count())
    fragments = period_fragments(
        filter_attributable_events(log),
        gap_sec,
        ts_col,
        ts_col,
        "realtimeplaying",
        *extra_aggs,
        tasks=tasks,
    )
    return fragments.repartition(tasks, "userid")


def merge_fragments(
    fragments: DataFrame,
    gap_sec: int,
    *extra_aggs: Column,
    keys: Sequence[str] = ("userid",),
) -> DataFrame:
    """Merge fragments, which may overlap or be whole visits, into visits numbered by ``visit_no`` within ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = prev_max_end.isNull() | (
        clock.seconds_between(prev_max_end, "start_ts") > gap_sec
    )
    return (
        fragments.withColumn("opens_visit", is_new_visit)
        .withColumn("visit_no", F.count_if("opens_visit").over(window))
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            F.sum("play_sec").alias("play_sec"),
            *extra_aggs,
        )
    )


def viewing_visits(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per visit with its time range, entry and exit events, event count, play time and main service."""
    services = sorted(SERVICES)
    position = F.struct(*EVENT_ORDER[: EVENT_ORDER.index("event") + 1])
    fragments = visit_fragments(
        classify_service(log, rules),
        rules.visit_gap_sec,
        F.min(position).alias("entry"),
        F.max(position).alias("exit"),
        *(
            F.count_if(F.col("service") == service).alias(service)
            for service in services
        ),
    )
    visits = merge_fragments(
        fragments,
        rules.visit_gap_sec,
        F.min("entry")["event"].alias("entry_event"),
        F.max("exit")["event"].alias("exit_event"),
        first_matching_label(
            {s: F.sum(s) == F.greatest(*map(F.sum, services)) for s in services}
        ).alias("main_service"),
    )
    return visits.select(
        "userid",
        "visit_no",
        "start_ts",
        "end_ts",
        "entry_event",
        "exit_event",
        "event_count",
        "play_sec",
        "main_service",
    )
