"""Dry runs of the streaming tables: each replays the stored log into a new scratch directory and reads the result."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.queries.behavior import (
    CLASSIFY_SERVICE_SQL,
    EVENT_ORDER_SQL,
    PAIRED_LOG_SQL,
)
from viewtrail.queries.journeys import VIEWING_VISITS_SQL
from viewtrail.session import new_scratch_path
from viewtrail.sources.tables import Tables
from viewtrail.streaming.base import read_log_stream
from viewtrail.streaming.counters import HourlyUsage, TrendingItems, UserTotals
from viewtrail.streaming.matching import DistinctEvents, FailedStarts
from viewtrail.streaming.sessions import PairedSessions, Visits


def stream_hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate event counts, distinct users and play time per hourly window and service."""
    table = HourlyUsage(
        spark, new_scratch_path(spark, "hourly-usage"), Tables(spark, folder).rules
    )
    return table.catch_up(_events(spark, folder))


STREAM_HOURLY_USAGE_SQL = f"""
SELECT date_trunc('hour', sessiontimestamp) AS hour_start, service, count(*) AS event_count,
       count(DISTINCT userid) AS user_count, sum(realtimeplaying) AS play_sec
FROM ({CLASSIFY_SERVICE_SQL}) WHERE sessiontimestamp IS NOT NULL GROUP BY ALL
"""


def stream_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each user's running totals and latest event as events arrive."""
    return UserTotals(spark, new_scratch_path(spark, "user-totals")).catch_up(
        _events(spark, folder)
    )


STREAM_USER_TOTALS_SQL = f"""
SELECT userid, count(*) AS total_events, sum(realtimeplaying) AS total_playing_time,
       max(sessiontimestamp) AS last_seen,
       last(event ORDER BY {EVENT_ORDER_SQL}) FILTER (sessiontimestamp IS NOT NULL) AS last_event
FROM lake_log GROUP BY userid
"""


def stream_paired_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Pair start and stop events into viewing sessions as they arrive, including across micro-batches."""
    return PairedSessions(spark, new_scratch_path(spark, "sessions")).catch_up(
        _events(spark, folder)
    )


STREAM_PAIRED_SESSIONS_SQL = f"""
SELECT userid,
       CASE next_event WHEN 'StopVOD' THEN 'VOD' WHEN 'StopChannel' THEN 'IPTV' ELSE 'Timeshift' END AS service,
       itemid, sessiontimestamp AS start_ts, next_ts AS end_ts, session_sec
FROM ({PAIRED_LOG_SQL})
WHERE userid IS NOT NULL AND coalesce(vod_session_sec, iptv_session_sec, ts_session_sec) IS NOT NULL
"""


def stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stream into per-user visits, updating them when late events arrive."""
    return Visits(spark, new_scratch_path(spark, "visits")).catch_up(
        _events(spark, folder)
    )


STREAM_VISITS_SQL = f"SELECT userid, start_ts, end_ts, event_count, play_sec FROM ({VIEWING_VISITS_SQL})"


def stream_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered events in the stream."""
    return DistinctEvents(spark, new_scratch_path(spark, "distinct-events")).catch_up(
        _events(spark, folder)
    )


STREAM_DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM lake_log"


def stream_trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five channels and titles by start count in one-hour windows sliding every 15 minutes."""
    return TrendingItems(spark, new_scratch_path(spark, "trending")).catch_up(
        _events(spark, folder)
    )


STREAM_TRENDING_ITEMS_SQL = """
WITH starts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, sessiontimestamp) - to_minutes(earlier) AS window_start, itemid,
           count(*) AS start_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM lake_log)
    WHERE event IN ('StartChannel', 'StartVOD') AND itemid IS NOT NULL AND sessiontimestamp IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY start_count DESC, itemid)::INT AS place,
       itemid, start_count
FROM starts QUALIFY place <= 5
"""


def stream_failed_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Join playback starts to DRM key failures that follow within 30 seconds."""
    return FailedStarts(spark, new_scratch_path(spark, "failed-starts")).catch_up(
        _events(spark, folder)
    )


STREAM_FAILED_STARTS_SQL = """
SELECT DISTINCT userid, itemid, s.event AS start_event, s.sessiontimestamp AS start_ts,
       f.sessiontimestamp AS failure_ts, date_diff('second', start_ts, failure_ts) AS delay_sec
FROM lake_log s JOIN lake_log f USING (userid, itemid)
WHERE s.event IN ('StartVOD', 'StartChannel') AND f.event = 'GetDRMKeyFailed' AND delay_sec BETWEEN 0 AND 30
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    lake = Tables(spark, folder).lake
    # The streaming file source rejects a single file path, so use a glob, which matches a file or a directory.
    return read_log_stream(spark, lake.path(f"{{{lake.log_name}}}"))
