"""Per-user behaviour: service mix, funnels, sessions, features and segments.

All measures are columns of one aggregate, `user_activity`, and each table is a projection of it. The
feature table therefore needs one shuffle of the log and no joins between measure groups, and column
pruning removes the measures that a narrower table does not select.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from viewtrail.functions.clock import week_start
from viewtrail.functions.labels import INACTIVE_SEGMENT, in_services, classify_segment
from viewtrail.operators.events import classify_service, pair_columns, pair_events
from viewtrail.operators.skew import salted_join
from viewtrail.rules import (
    DEFAULT_RULES,
    IPTV_FUNNEL,
    SERVICES,
    VOD_FUNNEL,
    Funnel,
    Rules,
)
from viewtrail.schemas import EVENT_ORDER, LOG_SCHEMA

SERVICE_SHARES = {"vod_ratio": "vod", "iptv_ratio": "iptv", "ts_ratio": "timeshift"}
SERVICE_COLUMNS = (
    *(service.lower() for service in SERVICES),
    "total_events",
    *SERVICE_SHARES,
)
SESSION_COLUMNS = (
    "total_watch_sec",
    "avg_session_sec",
    "num_sessions",
    "zapping_sessions",
)
EXPLORE_COLUMNS = ("explore_events", "play_vod_cnt")
ZAPPING_COLUMNS = ("iptv_sessions", "zapping_ratio")

FEATURES_DDL = """
    userid string, vod bigint, iptv bigint, timeshift bigint, system bigint, other bigint, total_events bigint,
    vod_ratio double, iptv_ratio double, ts_ratio double, total_watch_sec double, avg_session_sec double,
    num_sessions bigint, zapping_sessions bigint, device_type string, days int, explore_events bigint,
    play_vod_cnt bigint, iptv_sessions bigint, zapping_ratio double
"""
FEATURE_COLUMNS = tuple(field.split()[0] for field in FEATURES_DDL.split(","))

USER_WEEK = ("userid", "week_start")
_COUNT_COLUMNS = (*map(str.lower, SERVICES), "total_events", *EXPLORE_COLUMNS)
_ADDITIVE_MEASURE_TYPES = dict.fromkeys(
    [*_COUNT_COLUMNS, "num_sessions", "zapping_sessions", "iptv_sessions"], LongType()
)
_ADDITIVE_MEASURE_TYPES["total_watch_sec"] = DoubleType()
_POSITION_SCHEMA = StructType([LOG_SCHEMA[name] for name in EVENT_ORDER])
WEEKLY_ACTIVITY_SCHEMA = (
    StructType([StructField(*measure) for measure in _ADDITIVE_MEASURE_TYPES.items()])
    .add("userid", "string")
    .add("week_start", "date")
    .add("first", _POSITION_SCHEMA)
    .add("last", _POSITION_SCHEMA)
)


def user_service_counts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each user's events per service and compute the on-demand, live and timeshift shares."""
    return classify_service(log, rules).groupBy("userid").agg(*_service_measures())


def funnel_by_user(
    log: DataFrame, funnel: Funnel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each funnel step per user of the funnel's service, regardless of step order."""
    return (
        log.filter(in_services(rules, funnel.service))
        .groupBy("userid")
        .agg(*_step_measures(funnel))
    )


def explore_play(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count on-demand browse and play events per user."""
    return log.groupBy("userid").agg(*_explore_measures(rules))


def user_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute total and mean watch time, session count and channel zap count per user.

    A row that opens no session contributes its reported play time. ``num_sessions`` therefore equals the
    user's event count, and a stop event's own play time is counted in addition to the session it closes.
    """
    sessions = pair_events(log).groupBy("userid").agg(*_session_measures(rules))
    return sessions.select("userid", *SESSION_COLUMNS)


def iptv_session_count(log: DataFrame) -> DataFrame:
    """Count completed channel sessions per user."""
    return (
        pair_events(log)
        .groupBy("userid")
        .agg(F.count("iptv_session_sec").alias("iptv_sessions"))
    )


def user_activity(
    paired: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ("userid",),
    *extra_aggs: Column,
) -> DataFrame:
    """Compute all per-user measures and any ``extra_aggs`` in one pass over the output of `pair_events`."""
    labelled = (
        paired if "service" in paired.columns else classify_service(paired, rules)
    )
    return labelled.groupBy(*keys).agg(
        *_service_measures(),
        *_step_measures(VOD_FUNNEL),
        *_step_measures(IPTV_FUNNEL),
        *_explore_measures(rules),
        *_session_measures(rules),
        *extra_aggs,
    )


def weekly_activity(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the partial aggregates per user and week that `activity_from_weeks` merges.

    Each row holds the additive measures and the week's ``first`` and ``last`` event. Whether the last event opens a
    session depends on a later week, so its watch time is excluded here. Events without a timestamp get a null week.
    """
    paired = pair_events(
        log.withColumn("week_start", week_start("sessiontimestamp")), USER_WEEK
    )
    is_last = F.col("sessiontimestamp").isNotNull() & F.col("next_ts").isNull()
    sort_key = F.struct(*EVENT_ORDER)
    boundary_aggs = [
        F.min(sort_key).alias("first"),
        F.max(F.when(is_last, sort_key)).alias("last"),
    ]
    masked_events = paired.withColumn(
        "session_sec", F.when(~is_last, F.col("session_sec"))
    )
    return user_activity(masked_events, rules, USER_WEEK, *boundary_aggs).select(
        *WEEKLY_ACTIVITY_SCHEMA.names
    )


def activity_from_weeks(weeks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge all of each user's `weekly_activity` rows into the measures required by `features_from_activity`."""
    next_first_event = (
        F.lead("first")
        .over(Window.partitionBy("userid").orderBy("week_start"))
        .alias("next")
    )
    paired_weeks = weeks.select(
        "userid", *_ADDITIVE_MEASURE_TYPES, "last.*", next_first_event
    ).withColumns(pair_columns())
    boundary_totals = _session_totals(rules)
    totals = {
        name: F.zeroifnull(F.sum(name))
        + F.zeroifnull(boundary_totals.get(name, F.lit(0)))
        for name in _ADDITIVE_MEASURE_TYPES
    }
    return paired_weeks.groupBy("userid").agg(
        *_alias_measures(totals | _service_shares(totals) | _session_ratios(totals))
    )


def funnel_from_activity(activity: DataFrame, funnel: Funnel) -> DataFrame:
    """Derive the `funnel_by_user` table from the output of `user_activity`."""
    used_service = F.col(funnel.service.lower()) > 0
    return activity.filter(used_service).select(
        "userid", *(step.column for step in funnel.steps)
    )


def features_from_activity(
    activity: DataFrame, users: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive the `user_features` table from the output of `user_activity`, appending the columns in ``keep``."""
    # Events with a null userid come from many devices, so keep their service mix but zero the behavioural measures.
    is_anonymous = F.col("userid").isNull()
    behavior_columns = (*SESSION_COLUMNS, *EXPLORE_COLUMNS, *ZAPPING_COLUMNS)
    activity = activity.withColumns(
        {
            name: F.when(is_anonymous, 0).otherwise(F.col(name))
            for name in behavior_columns
        }
    )
    return salted_join(users, activity, ["userid"], "right").select(
        *FEATURE_COLUMNS, *keep
    )


def user_features(
    log: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute features for each user in the log: one row per matching registry row, or one row if unmatched."""
    return features_from_activity(user_activity(pair_events(log), rules), users)


def with_segment(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the behaviour ``segment`` to rows of user features."""
    return features.withColumn("segment", classify_segment(rules))


def behavior_segment(
    log: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `user_features` with each user's behaviour segment."""
    return with_segment(user_features(log, users, rules), rules)


def inactive_no_log(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the registry rows of users absent from ``log``, which needs only a ``userid`` column."""
    inactive_users = salted_join(
        users, log.select("userid").distinct(), ["userid"], "left_anti"
    )
    return inactive_users.withColumn("segment", F.lit(INACTIVE_SEGMENT))


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def _service_measures() -> list[Column]:
    totals = {
        service.lower(): F.count_if(F.col("service") == service) for service in SERVICES
    }
    totals["total_events"] = F.count("*")
    return _alias_measures(totals | _service_shares(totals))


def _service_shares(totals: Mapping[str, Column]) -> dict[str, Column]:
    return {
        name: totals[service] / totals["total_events"]
        for name, service in SERVICE_SHARES.items()
    }


def _step_measures(funnel: Funnel) -> list[Column]:
    return [
        F.count_if(F.col("event") == step.event).alias(step.column)
        for step in funnel.steps
    ]


def _explore_measures(rules: Rules) -> list[Column]:
    return [
        F.count_if(F.col("event").isin(*rules.explore_events)).alias("explore_events"),
        F.count_if(F.col("event") == "PlayVOD").alias("play_vod_cnt"),
    ]


def _session_measures(rules: Rules) -> list[Column]:
    totals = _session_totals(rules)
    return _alias_measures(totals | _session_ratios(totals))


def _session_totals(rules: Rules) -> dict[str, Column]:
    return {
        "total_watch_sec": F.sum("session_sec"),
        "num_sessions": F.count("session_sec"),
        "zapping_sessions": F.count_if(F.col("iptv_session_sec") < rules.zap_sec),
        "iptv_sessions": F.count("iptv_session_sec"),
    }


def _session_ratios(totals: Mapping[str, Column]) -> dict[str, Column]:
    return {
        "avg_session_sec": F.try_divide(
            totals["total_watch_sec"], totals["num_sessions"]
        ),
        "zapping_ratio": F.coalesce(
            F.try_divide(totals["zapping_sessions"], totals["iptv_sessions"]),
            F.lit(0.0),
        ),
    }
