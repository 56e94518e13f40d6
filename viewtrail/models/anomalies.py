"""Detect addresses whose activity is inconsistent with a single working set-top box in one household.

The baseline for each signal is its median and upper-tail spread across all addresses. Both are
robust statistics, so outliers do not inflate the baseline.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.functions.labels import service_of
from viewtrail.operators.relational import filter_not_null
from viewtrail.operators.timelines import with_next_event, with_global_rank
from viewtrail.rules import DEFAULT_RULES, OTHER, Rules
from viewtrail.schemas import EVENT_ORDER
from viewtrail.session import checkpointed

# Pseudocount added to ratio denominators (daily rates add one day instead). This smoothing prevents
# extreme values for boxes with few events.
_PRIOR_CASES = 20
# The 90th percentile of a normal distribution, in standard deviations.
_NORMAL_P90 = 1.2816


class Signal(NamedTuple):
    """A per-address aggregate, the anomaly type a high value indicates, and a lower bound on its spread."""

    value: Column
    suspicion: str
    min_spread: float


def score_box_anomalies(
    log: DataFrame,
    users: DataFrame,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 6.0,
) -> DataFrame:
    """Rank every address in the log by ``anomaly_score``, the L2 norm of its positive robust z-scores.

    ``top_signal`` is the signal with the highest z-score, reported with its value and the median. For
    scores of at least ``threshold``, ``suspicion`` labels the address as shared, faulty or automated.
    """
    signals = _signals(rules, _has_plausible_date(log))
    device_counts = users.groupBy("userid").agg(
        F.count_distinct("device_type").alias("device_types")
    )
    box_metrics = checkpointed(
        with_next_event(filter_not_null(log, "userid"), *EVENT_ORDER)
        .groupBy("userid")
        .agg(
            F.count("*").alias("event_count"),
            *(signal.value.alias(name) for name, signal in signals.items()),
        )
    )
    percentiles = box_metrics.agg(
        *(F.percentile_approx(name, [0.5, 0.9]).alias(name) for name in signals)
    ).first()

    signal_scores = []
    for name, signal in signals.items():
        median, p90 = percentiles[name] or (0.0, 0.0)
        spread = max((p90 - median) / _NORMAL_P90, signal.min_spread)
        signal_score = F.struct(
            F.greatest((F.col(name) - median) / spread, F.lit(0.0)).alias("excess"),
            F.lit(name).alias("top_signal"),
            F.col(name).alias("signal_value"),
            F.lit(median).alias("typical_value"),
            F.lit(signal.suspicion).alias("suspicion"),
        )
        signal_scores.append(signal_score)

    score = F.sqrt(sum(signal_score["excess"] ** 2 for signal_score in signal_scores))
    scored = box_metrics.select(
        "userid",
        "event_count",
        score.alias("anomaly_score"),
        F.greatest(*signal_scores).alias("top"),
    )
    return (
        with_global_rank(scored, "anomaly_score", "userid")
        .join(device_counts, "userid", "left")
        .select(
            "place",
            "userid",
            "anomaly_score",
            F.when(F.col("anomaly_score") >= threshold, F.col("top.suspicion")).alias(
                "suspicion"
            ),
            "top.top_signal",
            "top.signal_value",
            "top.typical_value",
            "event_count",
            F.zeroifnull("device_types").alias("device_types"),
        )
    )


def _has_plausible_date(log: DataFrame) -> Column:
    """Return whether an event is within a year of the log's 5th to 95th percentile date range."""
    day = F.unix_date(clock.to_calendar_date("sessiontimestamp"))
    daily_counts = log.groupBy(day.alias("day")).count()
    p05, p95 = daily_counts.agg(
        F.percentile("day", [0.05, 0.95], F.col("count"))
    ).first()[0] or (0, 0)
    return day.between(p05 - 365, p95 + 365)


def _signals(rules: Rules, has_plausible_date: Column) -> dict[str, Signal]:
    event_ts = F.col("sessiontimestamp")
    play_sec = F.col("realtimeplaying")
    gap = clock.seconds_between(event_ts, "next.sessiontimestamp")
    is_duplicate = F.col("next") == F.struct(*EVENT_ORDER)

    def smoothed_ratio(condition: Column, row_filter: Column | None = None) -> Column:
        is_eligible = F.lit(True) if row_filter is None else row_filter
        return F.count_if(is_eligible & condition) / (
            F.count_if(is_eligible) + _PRIOR_CASES
        )

    def count_active_slots(width_sec: int) -> Column:
        slot = clock.time_slot_index(event_ts, width_sec)
        next_slot = clock.time_slot_index("next.sessiontimestamp", width_sec)
        return F.count_if(slot.isNotNull() & ~slot.eqNullSafe(next_slot))

    smoothed_days = count_active_slots(clock.DAY) + 1
    # Gaps between human events vary over orders of magnitude; scripted ones are nearly constant.
    log_gap = F.when(gap.between(1, rules.visit_gap_sec), F.log(gap))
    regularity = (
        F.exp(-F.stddev_pop(log_gap))
        * F.count(log_gap)
        / (F.count(log_gap) + _PRIOR_CASES)
    )
    is_start_stop_pair = (F.col("event") == "StartChannel") & (
        F.col("next.event") == "StopChannel"
    )
    return {
        "hours_per_day": Signal(
            count_active_slots(clock.HOUR) / smoothed_days, "shared", 0.5
        ),
        "log_events_per_day": Signal(
            F.log(F.count("*") / smoothed_days), "shared", 0.3
        ),
        "crossed_channel_share": Signal(
            smoothed_ratio(F.col("itemid") != F.col("next.itemid"), is_start_stop_pair),
            "shared",
            0.03,
        ),
        "repeated_share": Signal(smoothed_ratio(is_duplicate), "faulty", 0.03),
        "frozen_clock_share": Signal(
            smoothed_ratio((gap == 0) & ~is_duplicate), "faulty", 0.08
        ),
        "untimed_share": Signal(smoothed_ratio(event_ts.isNull()), "faulty", 0.03),
        "wrong_date_share": Signal(smoothed_ratio(~has_plausible_date), "faulty", 0.03),
        "bad_play_time_share": Signal(
            smoothed_ratio((play_sec < 0) | (play_sec > clock.DAY), play_sec != 0),
            "faulty",
            0.03,
        ),
        "unknown_event_share": Signal(
            smoothed_ratio(service_of(rules) == OTHER), "faulty", 0.08
        ),
        "steady_pace": Signal(F.zeroifnull(regularity), "automated", 0.05),
    }
