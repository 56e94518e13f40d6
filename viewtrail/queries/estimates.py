"""Approximate queries that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import sketches
from viewtrail.plans import reach
from viewtrail.session import new_scratch_path
from viewtrail.sources.lake import Lake
from viewtrail.sources.tables import Tables


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct users per service from stored daily sketches."""
    tables = Tables(spark, folder)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    reach.store_user_sketches(tables.log, lake, tables.rules)
    return reach.active_users(lake)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent set-top box addresses and items in the log."""
    return sketches.approx_heavy_hitters(Tables(spark, folder).log)


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration by service and hour of day."""
    return sketches.approx_session_quantiles(Tables(spark, folder).log)


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of live channels."""
    return sketches.approx_audience_overlap(Tables(spark, folder).log)
