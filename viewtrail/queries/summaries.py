"""Dashboard summaries computed directly from the data lake."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import summaries
from viewtrail.queries import behavior, usage
from viewtrail.rules import IPTV_FUNNEL, VOD_FUNNEL
from viewtrail.sources.tables import Tables

_EVENTS_PER_SERVICE_SQL = """
count(userid) FILTER (service = 'IPTV') AS iptv, count(userid) FILTER (service = 'System') AS system,
count(userid) FILTER (service = 'Timeshift') AS timeshift, count(userid) FILTER (service = 'VOD') AS vod
"""


def active_days_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of users by number of active days."""
    return summaries.active_days_summary(usage.active_days(spark, folder))


ACTIVE_DAYS_SUMMARY_SQL = f"""
SELECT active_days, count(userid) AS user_count FROM ({usage.ACTIVE_DAYS_SQL}) GROUP BY ALL ORDER BY ALL
"""


def hour_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by hour of day and service."""
    return summaries.hour_service_counts(behavior.base_svc(spark, folder))


HOUR_SERVICE_COUNTS_SQL = f"""
SELECT hour, service, count(*) AS event_count FROM ({behavior.BASE_SVC_SQL}) GROUP BY ALL ORDER BY ALL
"""


def events_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by hour of day, pivoted on the four named services."""
    return summaries.events_by(
        summaries.time_profile(behavior.base_svc(spark, folder), "hour"), "hour"
    )


EVENTS_BY_HOUR_SQL = f"SELECT hour, {_EVENTS_PER_SERVICE_SQL} FROM ({behavior.BASE_SVC_SQL}) GROUP BY ALL"


def usage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per service and distinct users for each hour of day."""
    return summaries.usage_by(
        summaries.time_profile(behavior.base_svc(spark, folder), "hour"), "hour"
    )


USAGE_BY_HOUR_SQL = f"""
SELECT hour, {_EVENTS_PER_SERVICE_SQL}, count(DISTINCT userid) AS user_count
FROM ({behavior.BASE_SVC_SQL}) WHERE hour IS NOT NULL GROUP BY ALL
"""


def events_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by day of the week, pivoted on the four named services."""
    return summaries.events_by(
        summaries.time_profile(behavior.base_svc(spark, folder), "weekday"), "weekday"
    )


EVENTS_BY_WEEKDAY_SQL = f"""
SELECT weekday, {_EVENTS_PER_SERVICE_SQL} FROM ({behavior.BASE_SVC_SQL}) GROUP BY ALL
"""


def usage_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per service and distinct users for each day of the week."""
    return summaries.usage_by(
        summaries.time_profile(behavior.base_svc(spark, folder), "weekday"), "weekday"
    )


USAGE_BY_WEEKDAY_SQL = f"""
SELECT weekday, {_EVENTS_PER_SERVICE_SQL}, count(DISTINCT userid) AS user_count
FROM ({behavior.BASE_SVC_SQL}) WHERE weekday IS NOT NULL GROUP BY ALL
"""


def user_count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct active users per calendar month."""
    return summaries.user_count_by_month(Tables(spark, folder).log)


USER_COUNT_BY_MONTH_SQL = """
SELECT year(sessiontimestamp)::INT AS year, month(sessiontimestamp)::INT AS month,
       count(DISTINCT userid) AS user_count
FROM lake_log GROUP BY ALL
"""


def top_items_by_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by reported play time."""
    return summaries.top_items(
        summaries.item_totals(Tables(spark, folder).log), "total_playing"
    )


TOP_ITEMS_BY_PLAYTIME_SQL = """
SELECT itemid, sum(realtimeplaying) AS total_playing FROM lake_log WHERE itemid IS NOT NULL
GROUP BY ALL ORDER BY total_playing DESC, itemid LIMIT 10
"""


def top_items_by_playtime_with_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by reported play time, treating null item IDs as a single item."""
    return summaries.top_items(
        summaries.item_totals(Tables(spark, folder).log),
        "total_playing",
        with_null=True,
    )


TOP_ITEMS_BY_PLAYTIME_WITH_NULL_SQL = """
SELECT itemid, sum(realtimeplaying) AS total_playing FROM lake_log
GROUP BY ALL ORDER BY total_playing DESC, itemid NULLS LAST LIMIT 10
"""


def top_items_by_userid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by distinct user count."""
    return summaries.top_items(
        summaries.item_totals(Tables(spark, folder).log), "total_user"
    )


TOP_ITEMS_BY_USERID_SQL = """
SELECT itemid, count(DISTINCT userid) AS total_user FROM lake_log WHERE itemid IS NOT NULL
GROUP BY ALL ORDER BY total_user DESC, itemid LIMIT 10
"""


def total_events_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the total event count for each service."""
    return summaries.total_events_by_service(
        behavior.user_service_counts(spark, folder)
    )


TOTAL_EVENTS_BY_SERVICE_SQL = f"""
SELECT sum((service = 'VOD')::INT)::BIGINT AS total_vod_events,
       sum((service = 'IPTV')::INT)::BIGINT AS total_iptv_events,
       sum((service = 'Timeshift')::INT)::BIGINT AS total_ts_events,
       sum((service = 'System')::INT)::BIGINT AS total_system_events,
       sum((service = 'Other')::INT)::BIGINT AS total_other_events
FROM ({behavior.CLASSIFY_SERVICE_SQL})
"""


def avg_ratio_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Average the per-user ratios of VOD, IPTV and timeshift events."""
    return summaries.avg_ratio_by_service(behavior.user_service_counts(spark, folder))


AVG_RATIO_BY_SERVICE_SQL = rf"""
SELECT round(avg(COLUMNS('.*_ratio'))::DECIMAL(18, 12), 3)::DOUBLE AS "avg_\0"
FROM ({behavior.USER_SERVICE_COUNTS_SQL})
"""


def vod_conv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user count at each VOD funnel step and the conversion rates between steps."""
    return summaries.funnel_conversion(
        behavior.vod_funnel_user(spark, folder), VOD_FUNNEL
    )


VOD_CONV_SQL = """
SELECT sum((event = 'EnterVOD')::INT)::BIGINT AS users_enter,
       sum((event = 'StartVOD')::INT)::BIGINT AS users_start,
       sum((event = 'PlayVOD')::INT)::BIGINT AS users_play,
       sum((event = 'StopVOD')::INT)::BIGINT AS users_stop,
       round((users_start / nullif(users_enter, 0))::DECIMAL(30, 12), 4)::DOUBLE AS enter_to_start,
       round((users_play / nullif(users_start, 0))::DECIMAL(30, 12), 4)::DOUBLE AS start_to_play,
       round((users_stop / nullif(users_play, 0))::DECIMAL(30, 12), 4)::DOUBLE AS play_to_stop
FROM (SELECT DISTINCT userid, event FROM lake_log JOIN event_services USING (event) WHERE service = 'VOD')
"""


def iptv_conv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user count at each IPTV funnel step and the conversion rates between steps."""
    return summaries.funnel_conversion(
        behavior.iptv_funnel_user(spark, folder), IPTV_FUNNEL
    )


IPTV_CONV_SQL = """
SELECT sum((event = 'EnterIPTV')::INT)::BIGINT AS users_enter,
       sum((event = 'StartChannel')::INT)::BIGINT AS users_start,
       sum((event = 'StopChannel')::INT)::BIGINT AS users_stop,
       round((users_start / nullif(users_enter, 0))::DECIMAL(30, 12), 4)::DOUBLE AS enter_to_start,
       round((users_stop / nullif(users_start, 0))::DECIMAL(30, 12), 4)::DOUBLE AS start_to_stop
FROM (SELECT DISTINCT userid, event FROM lake_log JOIN event_services USING (event) WHERE service = 'IPTV')
"""


def user_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscribers per behaviour segment, including those with no events."""
    return summaries.user_segment_summary(
        behavior.behavior_segment(spark, folder),
        behavior.inactive_no_log(spark, folder),
    )


USER_SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS user_count
FROM (({behavior.BEHAVIOR_SEGMENT_SQL}) UNION ALL BY NAME ({behavior.INACTIVE_NO_LOG_SQL}))
GROUP BY ALL ORDER BY user_count DESC, segment
"""
