"""Test that reports count every playback and session. Expected rows are calculated by hand."""

from datetime import timedelta

from tests.support import MONDAY, assert_same_rows, event, create_df
from viewtrail import schemas
from viewtrail.functions.clock import DAY
from viewtrail.operators.playbacks import binge_runs, title_scorecard, vod_playbacks
from viewtrail.operators.quality import playtime_reconciliation


def create_playbacks_df(spark, *periods):
    """Build playbacks from (user, title, start, stop) tuples. A stop of None marks an unfinished playback."""
    rows = [event(user, "PlayVOD", start, title) for user, title, start, _ in periods]
    rows += [
        event(user, "StopVOD", stop, title)
        for user, title, _, stop in periods
        if stop is not None
    ]
    return vod_playbacks(create_df(spark, rows))


def test_scorecard_includes_unfinished_and_overlong_playbacks(spark):
    playbacks = create_playbacks_df(
        spark,
        ("a", "film", 0, 100),
        ("b", "film", 0, 2 * DAY),
        ("c", "film", 0, None),
        ("a", "pilot", 500, None),
    )
    assert_same_rows(
        title_scorecard(playbacks),
        [
            ("film", 3, 1, 2 * DAY + 100.0, 0.5, 3, DAY + 50.0),
            ("pilot", 1, 1, 0.0, None, 1, None),
        ],
    )


def test_three_short_playbacks_form_binge_run(spark):
    playbacks = create_playbacks_df(
        spark,
        *[("brief", "1", 0, 10), ("brief", "2", 910, 920), ("brief", "3", 930, 935)],
        *[
            ("unfinished", "1", 0, None),
            ("unfinished", "2", 900, 1000),
            ("unfinished", "3", 1100, None),
        ],
        *[("paused", "1", 0, 10), ("paused", "2", 911, 920), ("paused", "3", 930, 935)],
    )
    expected = [("brief", 935, 25.0), ("unfinished", 1100, 100.0)]
    assert_same_rows(
        binge_runs(playbacks),
        [
            (user, MONDAY, MONDAY + timedelta(seconds=end), 3, sec)
            for user, end, sec in expected
        ],
    )


def test_sessions_longer_than_a_day_are_reconciled_and_reported_separately(spark):
    log = [event("u", "StartChannel", 0), event("u", "StopChannel", 60, played=60)]
    log += [
        event("u", "StartChannel", DAY),
        event("u", "StopChannel", 3 * DAY, played=40),
    ]
    report = playtime_reconciliation(
        create_df(spark, log),
        create_df(spark, [("u", "BOX1", 1)], schemas.USERS_SCHEMA),
    )
    assert_same_rows(
        report, [("BOX1", "IPTV", 2, 2 * DAY + 60.0, 100.0, 0, 1, 1, 2.0 * DAY)]
    )
