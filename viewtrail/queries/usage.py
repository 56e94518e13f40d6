"""Queries on usage metrics per user and app."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import usage
from viewtrail.sources.tables import Tables


def usage_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total reported play time per user."""
    return usage.usage_by_user(Tables(spark, folder).log)


USAGE_BY_USER_SQL = "SELECT userid, sum(realtimeplaying) AS total_playing_time FROM lake_log GROUP BY ALL"


def usage_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total reported play time and event count per set-top box app."""
    return usage.usage_by_device(Tables(spark, folder).log)


USAGE_BY_DEVICE_SQL = """
SELECT appname, sum(realtimeplaying) AS total_playing_time, count(event) AS num_events
FROM lake_log GROUP BY ALL
"""


def tenure_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Label each registry row with its tenure band."""
    return usage.tenure_segment(Tables(spark, folder).users)


TENURE_SEGMENT_SQL = """
SELECT *, CASE WHEN days < 30 THEN 'new_user' WHEN days < 180 THEN 'mid_user' ELSE 'loyal_user' END
          AS customer_segment
FROM lake_users
"""


def user_segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct subscribers per tenure band (new, mid and loyal)."""
    return usage.user_segment_count(Tables(spark, folder).users)


USER_SEGMENT_COUNT_SQL = f"""
SELECT customer_segment, count(DISTINCT userid) AS number_of_customer FROM ({TENURE_SEGMENT_SQL}) GROUP BY ALL
"""


def event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per user and event type."""
    return usage.event_count(Tables(spark, folder).log)


EVENT_COUNT_SQL = (
    "SELECT userid, event, count(*) AS event_count FROM lake_log GROUP BY ALL"
)


def active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct active days per user."""
    return usage.active_days(Tables(spark, folder).log)


ACTIVE_DAYS_SQL = """
SELECT userid, count(DISTINCT sessiontimestamp::DATE) AS active_days FROM lake_log GROUP BY ALL
"""


def content_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct items each user interacted with."""
    return usage.content_diversity(Tables(spark, folder).log)


CONTENT_DIVERSITY_SQL = """
SELECT userid, count(DISTINCT itemid) AS unique_items_watched FROM lake_log GROUP BY ALL
"""
