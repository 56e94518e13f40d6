"""Queries for subscriber profiles, engagement and retention."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import audience
from viewtrail.queries.behavior import (
    BEHAVIOR_SEGMENT_SQL,
    CLASSIFY_SERVICE_SQL,
    EVENT_ORDER_SQL,
    SEGMENT_CASE_SQL,
)
from viewtrail.queries.usage import TENURE_SEGMENT_SQL
from viewtrail.sources.tables import Tables

_USER_DAYS_SQL = """
SELECT DISTINCT userid, sessiontimestamp::DATE AS day FROM lake_log
WHERE userid IS NOT NULL AND sessiontimestamp IS NOT NULL
"""


def subscriber_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per subscriber with registry data, tenure, behaviour segment and usage."""
    tables = Tables(spark, folder)
    return audience.subscriber_profile(tables.log, tables.users, tables.rules)


SUBSCRIBER_PROFILE_SQL = f"""
WITH registry AS (
    SELECT * FROM ({TENURE_SEGMENT_SQL})
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY days DESC NULLS LAST, device_type) = 1
), top_items AS (
    SELECT userid, itemid AS top_item FROM lake_log WHERE itemid IS NOT NULL GROUP BY userid, itemid
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, itemid) = 1
)
SELECT userid, device_type, days, customer_segment, coalesce(segment, 'inactive_no_log') AS segment,
       count(realtimeplaying) AS total_events, coalesce(sum(realtimeplaying), 0) AS total_playing_time,
       count(DISTINCT sessiontimestamp::DATE) AS active_days, count(DISTINCT itemid) AS unique_items_watched,
       min(sessiontimestamp) AS first_seen, max(sessiontimestamp) AS last_seen, top_item
FROM lake_log FULL JOIN registry USING (userid)
LEFT JOIN (SELECT DISTINCT userid, segment FROM ({BEHAVIOR_SEGMENT_SQL})) USING (userid)
LEFT JOIN top_items USING (userid)
WHERE userid IS NOT NULL GROUP BY ALL
"""


def usage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate usage by device type, tenure band and service, with all subtotals."""
    tables = Tables(spark, folder)
    return audience.usage_cube(tables.log, tables.users, tables.rules)


USAGE_CUBE_SQL = f"""
SELECT device_type, customer_segment, service, count(*) AS event_count, count(DISTINCT userid) AS user_count,
       sum(realtimeplaying) AS play_sec
FROM ({CLASSIFY_SERVICE_SQL}) JOIN ({TENURE_SEGMENT_SQL}) USING (userid)
GROUP BY CUBE (device_type, customer_segment, service) HAVING count(*) > 0
"""


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month user transitions between behaviour segments."""
    tables = Tables(spark, folder)
    return audience.segment_migration(tables.log, tables.rules)


MONTHLY_SEGMENTS_SQL = f"""
WITH paired AS (
    SELECT *, date_trunc('month', sessiontimestamp)::DATE AS month_start,
           CASE WHEN event = 'StartChannel' AND lead(event) OVER w = 'StopChannel'
                THEN epoch(lead(sessiontimestamp) OVER w) - epoch(sessiontimestamp) END AS stay
    FROM ({CLASSIFY_SERVICE_SQL}) WHERE userid IS NOT NULL AND sessiontimestamp IS NOT NULL
    WINDOW w AS (PARTITION BY userid, date_trunc('month', sessiontimestamp) ORDER BY {EVENT_ORDER_SQL})
), features AS (
    SELECT userid, month_start, count(*) AS total_events,
           count(*) FILTER (service = 'VOD') / count(*) AS vod_ratio,
           count(*) FILTER (service = 'IPTV') / count(*) AS iptv_ratio,
           count(*) FILTER (event = 'PlayVOD') AS play_vod_cnt, count(stay) AS iptv_sessions,
           count(*) FILTER (stay < 60) / nullif(count(stay), 0) AS zapping_ratio,
           count(*) FILTER (event IN ('EnterSearchVOD', 'EnterFolderVOD', 'SearchVOD', 'EnterDetailVOD'))
               AS explore_events
    FROM paired GROUP BY ALL
)
SELECT userid, month_start, {SEGMENT_CASE_SQL} AS segment FROM features
"""

SEGMENT_MIGRATION_SQL = f"""
WITH segments AS ({MONTHLY_SEGMENTS_SQL})
SELECT month_start, coalesce(earlier, 'none') AS from_segment, coalesce(segment, 'none') AS to_segment,
       count(*) AS user_count
FROM segments FULL JOIN (
    SELECT userid, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, segment AS earlier FROM segments
) USING (userid, month_start)
WHERE month_start IN (SELECT month_start FROM segments) GROUP BY ALL
"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, 7-day and 28-day active users for each day, with new users and stickiness."""
    return audience.rolling_active_users(Tables(spark, folder).log)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH user_days AS (SELECT *, min(day) OVER (PARTITION BY userid) AS first_day FROM ({_USER_DAYS_SQL}))
SELECT event_date, count(DISTINCT userid) FILTER (day = event_date) AS daily_users,
       count(DISTINCT userid) FILTER (day > event_date - 7) AS weekly_users,
       count(DISTINCT userid) AS monthly_users,
       count(DISTINCT userid) FILTER (first_day = event_date) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM user_days)
JOIN user_days ON day BETWEEN event_date - 27 AND event_date GROUP BY event_date
"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    return audience.retention_cohorts(Tables(spark, folder).log)


RETENTION_COHORTS_SQL = f"""
WITH members AS (
    SELECT userid, date_trunc('week', min(day))::DATE AS cohort_week FROM ({_USER_DAYS_SQL}) GROUP BY userid
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_offset, count(DISTINCT userid) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM ({_USER_DAYS_SQL}) JOIN members USING (userid)
JOIN (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL) USING (cohort_week)
GROUP BY 1, 2, 4
"""


def activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user's streaks of consecutive active days and longest inactivity gap."""
    return audience.activity_streaks(Tables(spark, folder).log)


ACTIVITY_STREAKS_SQL = f"""
WITH days AS ({_USER_DAYS_SQL}),
firsts AS (SELECT * FROM days a ANTI JOIN days b ON a.userid = b.userid AND b.day = a.day - 1),
lasts AS (SELECT * FROM days a ANTI JOIN days b ON a.userid = b.userid AND b.day = a.day + 1),
streaks AS (
    SELECT f.userid, f.day AS first_day, min(l.day) - f.day + 1 AS length,
           f.day - lag(min(l.day)) OVER (PARTITION BY f.userid ORDER BY f.day) - 1 AS gap
    FROM firsts f JOIN lasts l ON f.userid = l.userid AND l.day >= f.day GROUP BY f.userid, f.day
)
SELECT userid, count(*) AS streak_count, max(length)::INT AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       coalesce(max(gap), 0)::INT AS longest_gap_days
FROM streaks GROUP BY userid
"""


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Split weekly active users into new, retained and returning users, and count lapsed users."""
    return audience.growth_accounting(Tables(spark, folder).log)


GROWTH_ACCOUNTING_SQL = f"""
WITH weeks AS (SELECT DISTINCT userid, date_trunc('week', day)::DATE AS week_start FROM ({_USER_DAYS_SQL}))
SELECT week_start, count(is_first) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(is_first) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_users,
       count(*) FILTER (is_first IS NULL) AS lapsed_users
FROM (SELECT *, week_start = min(week_start) OVER (PARTITION BY userid) AS is_first FROM weeks)
FULL JOIN (SELECT userid, week_start + 7 AS week_start, true AS was_active FROM weeks) USING (userid, week_start)
GROUP BY week_start
"""


def daypart_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's playback starts per daypart, weekend share and main daypart."""
    return audience.daypart_profiles(Tables(spark, folder).log)


DAYPART_PROFILES_SQL = """
WITH starts AS (
    SELECT userid, hour(sessiontimestamp) AS hour, isodow(sessiontimestamp) > 5 AS weekend,
           CASE WHEN hour < 6 THEN 'night' WHEN hour < 12 THEN 'morning' WHEN hour < 18 THEN 'afternoon'
                WHEN hour < 22 THEN 'prime_time' ELSE 'late' END AS part
    FROM lake_log WHERE event IN ('StartChannel', 'StartVOD') AND userid IS NOT NULL AND sessiontimestamp IS NOT NULL
)
SELECT userid, count(*) FILTER (part = 'night') AS night, count(*) FILTER (part = 'morning') AS morning,
       count(*) FILTER (part = 'afternoon') AS afternoon, count(*) FILTER (part = 'prime_time') AS prime_time,
       count(*) FILTER (part = 'late') AS late, avg(weekend::INT) AS weekend_share,
       first(part ORDER BY in_part DESC, hour) AS main_daypart
FROM (SELECT *, count(*) OVER (PARTITION BY userid, part) AS in_part FROM starts) GROUP BY userid
"""
