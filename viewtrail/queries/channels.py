"""Queries for live channel viewership."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import channels
from viewtrail.queries.behavior import EVENT_ORDER_SQL, PAIRED_LOG_SQL
from viewtrail.queries.journeys import ATTRIBUTABLE_SQL
from viewtrail.sources.tables import Tables

_CHANNEL_SESSIONS_SQL = f"""
SELECT userid, itemid, sessiontimestamp AS start_ts, next_ts AS end_ts, iptv_session_sec AS seconds
FROM ({PAIRED_LOG_SQL}) WHERE userid IS NOT NULL AND itemid IS NOT NULL AND iptv_session_sec <= 86400
"""


def channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return reach, watch time, median session duration and zap rate per live channel."""
    return channels.channel_scorecard(Tables(spark, folder).log)


CHANNEL_SCORECARD_SQL = f"""
SELECT itemid, count(*) AS session_count, count(DISTINCT userid) AS user_count, sum(seconds) AS watch_sec,
       median(seconds) AS median_sec, avg((seconds < 60)::INT) AS zap_rate,
       sum(seconds) / nullif(sum(sum(seconds)) OVER (), 0) AS watch_share
FROM ({_CHANNEL_SESSIONS_SQL}) GROUP BY itemid
"""


def channel_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Count viewers who watch each channel most or exclusively, with its share of its audience's watch time."""
    return channels.channel_loyalty(Tables(spark, folder).log)


CHANNEL_LOYALTY_SQL = f"""
WITH watched AS (
    SELECT userid, itemid, sum(seconds) AS seconds FROM ({_CHANNEL_SESSIONS_SQL}) WHERE seconds > 0 GROUP BY ALL
), viewers AS (
    SELECT userid, count(*) AS channels, max(seconds) AS most, sum(seconds) AS total FROM watched GROUP BY userid
)
SELECT itemid, count(*) AS user_count, count(*) FILTER (seconds = most) AS favorite_users,
       count(*) FILTER (channels = 1) AS exclusive_users, sum(seconds) / sum(total) AS time_share
FROM watched JOIN viewers USING (userid) GROUP BY itemid
"""


def channel_hourly_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly ratings per channel, splitting sessions at hour boundaries."""
    return channels.channel_hourly_audience(Tables(spark, folder).log)


CHANNEL_HOURLY_AUDIENCE_SQL = f"""
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM ({_CHANNEL_SESSIONS_SQL}) WHERE seconds > 0
), ratings AS (
    SELECT itemid, hour_start,
           sum(epoch(least(end_ts, hour_start + INTERVAL 1 HOUR)) - epoch(greatest(start_ts, hour_start)))
               AS watch_sec,
           count(DISTINCT userid) AS user_count
    FROM hours GROUP BY ALL
)
SELECT *, watch_sec / sum(watch_sec) OVER (PARTITION BY hour_start) AS watch_share FROM ratings
"""


def channel_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak concurrent viewers per channel and across all live channels."""
    return channels.channel_peak_concurrency(Tables(spark, folder).log)


CHANNEL_PEAK_CONCURRENCY_SQL = f"""
WITH stays AS (
    SELECT unnest([itemid, NULL]) AS itemid, start_ts, end_ts FROM ({_CHANNEL_SESSIONS_SQL}) WHERE seconds > 0
), levels AS (
    SELECT itemid, sum(change) OVER (PARTITION BY itemid ORDER BY ts)::BIGINT AS peak_sessions, ts AS peak_ts
    FROM (SELECT itemid, unnest([start_ts, end_ts]) AS ts, unnest([1, -1]) AS change FROM stays)
)
SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY peak_sessions DESC, peak_ts) = 1
"""


def channel_switch_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate channel switches by source and destination channel."""
    return channels.channel_switch_flows(Tables(spark, folder).log)


CHANNEL_SWITCH_FLOWS_SQL = f"""
WITH steps AS (
    SELECT userid, itemid AS from_item, lead(itemid) OVER w AS to_item,
           epoch(lead(sessiontimestamp) OVER w) - epoch(sessiontimestamp) AS gap
    FROM ({ATTRIBUTABLE_SQL}) WHERE event = 'StartChannel' AND itemid IS NOT NULL
    WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
), flows AS (
    SELECT from_item, to_item, count(*) AS switch_count, count(DISTINCT userid) AS user_count
    FROM steps WHERE from_item <> to_item AND gap <= 1800 GROUP BY ALL
)
SELECT f.*, f.switch_count / sum(f.switch_count) OVER (PARTITION BY f.from_item) AS outflow_share,
       f.switch_count - coalesce(back.switch_count, 0) AS net_switches
FROM flows f LEFT JOIN flows back ON back.from_item = f.to_item AND back.to_item = f.from_item
"""


def channel_bundle_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Build a ten-channel bundle by greedily adding the channel with the highest incremental reach."""
    return channels.channel_bundle_reach(Tables(spark, folder).log)
