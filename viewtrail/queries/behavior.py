"""Event-level and user-level behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import behavior, events
from viewtrail.rules import IPTV_FUNNEL, VOD_FUNNEL
from viewtrail.sources.tables import Tables

EVENT_ORDER_SQL = """
sessiontimestamp NULLS FIRST, millis NULLS FIRST, logid NULLS FIRST, appname NULLS FIRST,
event NULLS FIRST, itemid NULLS FIRST, realtimeplaying
"""


def classify_service(spark: SparkSession, folder: str) -> DataFrame:
    """Label each event with its service."""
    tables = Tables(spark, folder)
    return events.classify_service(tables.log, tables.rules)


CLASSIFY_SERVICE_SQL = """
SELECT lake_log.*, coalesce(service, 'Other') AS service FROM lake_log LEFT JOIN event_services USING (event)
"""


def base_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Add service, hour, weekday and month columns to each event."""
    tables = Tables(spark, folder)
    return events.base_svc(tables.log, tables.rules)


BASE_SVC_SQL = f"""
SELECT *, hour(sessiontimestamp)::INT AS hour, (isodow(sessiontimestamp) - 1)::INT AS weekday,
       month(sessiontimestamp)::INT AS month
FROM ({CLASSIFY_SERVICE_SQL})
"""


def paired_log(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each event with the user's next event and compute the session duration."""
    tables = Tables(spark, folder)
    return events.paired_log(tables.log, tables.rules)


PAIRED_LOG_SQL = f"""
SELECT * EXCLUDE (gap),
       CASE WHEN event IN ('PlayVOD', 'StartVOD') AND next_event = 'StopVOD' THEN gap END AS vod_session_sec,
       CASE WHEN event = 'StartChannel' AND next_event = 'StopChannel' THEN gap END AS iptv_session_sec,
       CASE WHEN event = 'StartTimeshift' AND next_event = 'StopTimeshift' THEN gap END AS ts_session_sec,
       coalesce(vod_session_sec, iptv_session_sec, ts_session_sec, realtimeplaying) AS session_sec
FROM (
    SELECT *, lead(event) OVER w AS next_event, lead(sessiontimestamp) OVER w AS next_ts,
           epoch(next_ts) - epoch(sessiontimestamp) AS gap
    FROM ({BASE_SVC_SQL})
    WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
)
"""


def user_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's events per service, with the on-demand, live and timeshift shares."""
    tables = Tables(spark, folder)
    return behavior.user_service_counts(tables.log, tables.rules)


USER_SERVICE_COUNTS_SQL = f"""
SELECT userid, count(*) FILTER (service = 'VOD') AS vod, count(*) FILTER (service = 'IPTV') AS iptv,
       count(*) FILTER (service = 'Timeshift') AS timeshift, count(*) FILTER (service = 'System') AS system,
       count(*) FILTER (service = 'Other') AS other, count(*) AS total_events,
       vod / total_events AS vod_ratio, iptv / total_events AS iptv_ratio, timeshift / total_events AS ts_ratio
FROM ({CLASSIFY_SERVICE_SQL}) GROUP BY userid
"""


def vod_funnel_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count events at each of the four VOD funnel steps per VOD user."""
    tables = Tables(spark, folder)
    return behavior.funnel_by_user(tables.log, VOD_FUNNEL, tables.rules)


VOD_FUNNEL_USER_SQL = """
SELECT userid, count(*) FILTER (event = 'EnterVOD') AS enter_vod,
       count(*) FILTER (event = 'StartVOD') AS start_vod, count(*) FILTER (event = 'PlayVOD') AS play_vod,
       count(*) FILTER (event = 'StopVOD') AS stop_vod
FROM lake_log JOIN event_services USING (event) WHERE service = 'VOD' GROUP BY userid
"""


def iptv_funnel_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count events at each of the three IPTV funnel steps per IPTV user."""
    tables = Tables(spark, folder)
    return behavior.funnel_by_user(tables.log, IPTV_FUNNEL, tables.rules)


IPTV_FUNNEL_USER_SQL = """
SELECT userid, count(*) FILTER (event = 'EnterIPTV') AS enter_iptv,
       count(*) FILTER (event = 'StartChannel') AS start_ch, count(*) FILTER (event = 'StopChannel') AS stop_ch
FROM lake_log JOIN event_services USING (event) WHERE service = 'IPTV' GROUP BY userid
"""


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and mean watch time, session count and zapping session count per user."""
    return behavior.user_sessions(Tables(spark, folder).log)


USER_SESSIONS_SQL = f"""
SELECT userid, sum(session_sec) AS total_watch_sec, avg(session_sec) AS avg_session_sec,
       count(session_sec) AS num_sessions, count(*) FILTER (iptv_session_sec < 60) AS zapping_sessions
FROM ({PAIRED_LOG_SQL}) GROUP BY userid
"""


def explore_play(spark: SparkSession, folder: str) -> DataFrame:
    """Count VOD browse and play events per user."""
    return behavior.explore_play(Tables(spark, folder).log)


EXPLORE_PLAY_SQL = """
SELECT userid,
       count(*) FILTER (event IN ('EnterSearchVOD', 'EnterFolderVOD', 'SearchVOD', 'EnterDetailVOD'))
           AS explore_events,
       count(*) FILTER (event = 'PlayVOD') AS play_vod_cnt
FROM lake_log GROUP BY userid
"""


def iptv_session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed channel sessions per user."""
    return behavior.iptv_session_count(Tables(spark, folder).log)


IPTV_SESSION_COUNT_SQL = f"""
SELECT userid, count(iptv_session_sec) AS iptv_sessions FROM ({PAIRED_LOG_SQL}) GROUP BY userid
"""


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build service mix, session, browsing, zapping and registry features for each user in the log."""
    tables = Tables(spark, folder)
    return behavior.user_features(tables.log, tables.users, tables.rules)


USER_FEATURES_SQL = f"""
SELECT counts.*, coalesce(total_watch_sec, 0) AS total_watch_sec,
       coalesce(avg_session_sec, 0) AS avg_session_sec, coalesce(num_sessions, 0) AS num_sessions,
       coalesce(zapping_sessions, 0) AS zapping_sessions, device_type, days,
       coalesce(explore_events, 0) AS explore_events, coalesce(play_vod_cnt, 0) AS play_vod_cnt,
       coalesce(iptv_sessions, 0) AS iptv_sessions,
       coalesce(zapping_sessions / nullif(iptv_sessions, 0), 0) AS zapping_ratio
FROM ({USER_SERVICE_COUNTS_SQL}) counts
LEFT JOIN ({USER_SESSIONS_SQL}) USING (userid)
LEFT JOIN ({IPTV_SESSION_COUNT_SQL}) USING (userid)
LEFT JOIN ({EXPLORE_PLAY_SQL}) USING (userid)
LEFT JOIN lake_users USING (userid)
"""


def behavior_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features and behaviour segment of each user in the log."""
    tables = Tables(spark, folder)
    return behavior.behavior_segment(tables.log, tables.users, tables.rules)


SEGMENT_CASE_SQL = """
CASE WHEN vod_ratio >= 0.6 AND play_vod_cnt >= 10 THEN 'heavy_vod'
     WHEN iptv_ratio >= 0.6 AND iptv_sessions >= 10 THEN 'heavy_iptv'
     WHEN iptv_sessions >= 10 AND zapping_ratio >= 0.7 THEN 'zapper'
     WHEN explore_events >= 5 AND play_vod_cnt <= 5 THEN 'explorer'
     WHEN total_events < 5 THEN 'inactive' ELSE 'mixed' END
"""

BEHAVIOR_SEGMENT_SQL = (
    f"SELECT *, {SEGMENT_CASE_SQL} AS segment FROM ({USER_FEATURES_SQL})"
)


def inactive_no_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return registered subscribers with no events in the log."""
    tables = Tables(spark, folder)
    return behavior.inactive_no_log(tables.log, tables.users)


INACTIVE_NO_LOG_SQL = """
SELECT *, 'inactive_no_log' AS segment FROM lake_users ANTI JOIN lake_log USING (userid)
"""
