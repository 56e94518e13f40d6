"""Tests for behaviour, usage and summary queries against hand-computed results on a small log."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, event, create_df, collect_rows, write_tables
from viewtrail import DEFAULT_RULES, Rules, schemas
from viewtrail.functions.labels import classify_segment
from viewtrail.operators import behavior, events, summaries
from viewtrail.queries import catalogue
from viewtrail.sources.tables import Tables

LOG = [
    event("A", "EnterVOD", datetime(2024, 1, 1, 10), app="VOD"),
    event("A", "StartVOD", datetime(2024, 1, 1, 10, 0, 10), "m1", app="VOD"),
    event("A", "PlayVOD", datetime(2024, 1, 1, 10, 0, 20), "m1", app="VOD"),
    event("A", "StopVOD", datetime(2024, 1, 1, 10, 2), "m1", 100, app="VOD"),
    event("A", "Standby", datetime(2024, 1, 2, 11), app="HOME"),
    event("B", "StartChannel", datetime(2024, 1, 7, 20), "c1", app="IPTV"),
    event("B", "StopChannel", datetime(2024, 1, 7, 20, 0, 59), "c1", app="IPTV"),
    event("B", "StartChannel", datetime(2024, 1, 7, 20, 1), "c2", app="IPTV"),
    event("B", "StopChannel", datetime(2024, 1, 7, 20, 2), "c2", 2.5, app="IPTV"),
    event("C", "StartTimeshift", datetime(2024, 1, 31, 23, 59, 30), "c1", app="IPTV"),
    event("C", "StopTimeshift", datetime(2024, 2, 1, 0, 0, 30), "c1", app="IPTV"),
    event("C", "Unknown", None, played=7, app="HOME"),
    event(None, None, None),
]
USERS = [
    (user, "BOX1", days)
    for user, days in [("A", 29), ("B", 30), ("D", 179), ("E", 180), ("F", None)]
]

EXPECTED = {
    "user_sessions": [
        ("A", 200, 40, 5, 0),
        ("B", 121.5, 30.375, 4, 1),
        ("C", 67, 67 / 3, 3, 0),
        (None, 0, 0, 1, 0),
    ],
    "iptv_session_count": [("A", 0), ("B", 2), ("C", 0), (None, 0)],
    "active_days": [("A", 2), ("B", 1), ("C", 2), (None, 0)],
    "usage_by_device": [
        ("HOME", 7, 2),
        ("IPTV", 2.5, 6),
        ("VOD", 100, 4),
        (None, 0, 0),
    ],
    "user_segment_count": [("new_user", 1), ("mid_user", 2), ("loyal_user", 2)],
    "active_days_summary": [(0, 0), (1, 1), (2, 2)],
    "usage_by_weekday": [
        (0, 0, 0, 0, 4, 1),
        (1, 0, 1, 0, 0, 1),
        (2, 0, 0, 1, 0, 1),
        (3, 0, 0, 1, 0, 1),
        (6, 4, 0, 0, 0, 1),
    ],
    "user_count_by_month": [(2024, 1, 3), (2024, 2, 1), (None, None, 1)],
    "top_items_by_playtime_with_null": [("m1", 100), (None, 7), ("c2", 2.5), ("c1", 0)],
    "top_items_by_userid": [("c1", 2), ("c2", 1), ("m1", 1)],
    "total_events_by_service": [(4, 4, 2, 1, 2)],
    "avg_ratio_by_service": [(0.2, 0.25, 0.167)],
    "vod_conv": [(1, 1, 1, 1, 1.0, 1.0, 1.0)],
    "iptv_conv": [(0, 1, 1, None, 1.0)],
    "user_segment_summary": [("inactive", 3), ("inactive_no_log", 3), ("mixed", 1)],
}


@pytest.fixture(scope="module")
def small_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"), lake_log=LOG, lake_users=USERS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, small_folder, name):
    assert_same_rows(catalogue()[name](spark, small_folder), EXPECTED[name])


def test_classify_segment_at_threshold_boundaries(spark):
    base_features = {
        "vod_ratio": 0.0,
        "iptv_ratio": 0.0,
        "zapping_ratio": 0.0,
        "play_vod_cnt": 0,
        "iptv_sessions": 0,
        "explore_events": 0,
        "total_events": 5,
    }
    cases = [
        ("heavy_vod", {"vod_ratio": 0.6, "play_vod_cnt": 10}),
        ("mixed", {"vod_ratio": 0.599, "play_vod_cnt": 10}),
        ("mixed", {"vod_ratio": 0.6, "play_vod_cnt": 9}),
        ("heavy_iptv", {"iptv_ratio": 0.6, "iptv_sessions": 10, "zapping_ratio": 1.0}),
        ("zapper", {"iptv_ratio": 0.599, "iptv_sessions": 10, "zapping_ratio": 0.7}),
        ("mixed", {"iptv_sessions": 10, "zapping_ratio": 0.699}),
        ("mixed", {"iptv_ratio": 0.6, "iptv_sessions": 9, "zapping_ratio": 0.7}),
        ("explorer", {"explore_events": 5, "play_vod_cnt": 5}),
        ("mixed", {"explore_events": 5, "play_vod_cnt": 6}),
        ("mixed", {"explore_events": 4}),
        ("inactive", {"total_events": 4}),
    ]
    features_df = spark.createDataFrame(
        [{**base_features, **overrides} for _, overrides in cases]
    )
    assert collect_rows(features_df.select(classify_segment())) == [
        (segment,) for segment, _ in cases
    ]


def test_completed_sessions_require_consecutive_start_and_stop_events(spark):
    log_rows = [
        *(
            event("paused", name, second)
            for second, name in enumerate(["PlayVOD", "PauseVOD", "StopVOD"])
        ),
        event("tied", "StopChannel", 0, millis=2.0),
        event("tied", "StartChannel", 0, millis=1.0),
        event("reversed", "StopChannel", 0, millis=1.0),
        event("reversed", "StartChannel", 0, millis=2.0),
        event("untimed", "StartChannel", None),
        event("untimed", "StopChannel", 5),
    ]
    sessions_df = events.completed_sessions(create_df(spark, log_rows))
    assert_same_rows(
        sessions_df.select("userid", "service", "session_sec"), [("tied", "IPTV", 0.0)]
    )


def test_top_items_breaks_ties_by_ascending_item_id(spark):
    log_df = create_df(
        spark,
        [event("u", "x", 0, item, 5) for item in (None, "b", "a")]
        + [event("u", "x", 0, "z", 9)],
    )
    top_df = summaries.top_items(
        summaries.item_totals(log_df), "total_playing", 3, with_null=True
    )
    assert collect_rows(top_df) == [("z", 9), ("a", 5), ("b", 5)]


def test_custom_rules_are_applied_and_validated(spark):
    log_df = create_df(spark, LOG)
    rules = Rules(zap_sec=61, service_events={"System": ("Unknown",)})
    assert (
        behavior.user_sessions(log_df, rules).agg(F.sum("zapping_sessions")).first()[0]
        == 2
    )
    service_counts_df = (
        events.classify_service(log_df, rules).groupBy("service").count()
    )
    assert_same_rows(service_counts_df, [("System", 1), ("Other", 12)])
    with pytest.raises(ValueError, match="unknown services"):
        Rules(service_events={"Radio": ("Tune",)})


def test_default_service_events_match_config_table(spark, sample_folder):
    defaults = {
        service: tuple(sorted(names))
        for service, names in DEFAULT_RULES.service_events.items()
    }
    assert Tables(spark, sample_folder).rules.service_events == defaults


def test_user_features_match_declared_schema(spark):
    features_df = behavior.user_features(
        create_df(spark, LOG), create_df(spark, USERS, schemas.USERS_SCHEMA)
    )
    assert features_df.dtypes == spark.createDataFrame([], behavior.FEATURES_DDL).dtypes
