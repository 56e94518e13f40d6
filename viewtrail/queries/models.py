"""Queries that train a model on the event log and apply it.

The default cutoffs assume the log runs through February 2024 and hold out its final weeks for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewtrail.models import anomalies, churn, clusters, forecast, recommendations
from viewtrail.sources.tables import Tables

FOUR_WEEK_CUTOFF = date(2024, 2, 2)
ONE_WEEK_CUTOFF = date(2024, 2, 23)


def viewer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group similar viewers into six clusters, returned alongside their rule-based segments."""
    tables = Tables(spark, folder)
    return clusters.viewer_clusters(tables.log, tables.rules)


def churn_scores(
    spark: SparkSession, folder: str, *, cutoff: date = FOUR_WEEK_CUTOFF
) -> DataFrame:
    """Predict each user's probability of being inactive for the four weeks starting at the cutoff."""
    return churn.churn_scores(Tables(spark, folder).log, cutoff)


def title_recommendations(
    spark: SparkSession, folder: str, *, cutoff: date = FOUR_WEEK_CUTOFF
) -> DataFrame:
    """Recommend ten unwatched VOD titles per viewer, based on their plays before the cutoff."""
    return recommendations.title_recommendations(Tables(spark, folder).log, cutoff)


def hourly_load_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = ONE_WEEK_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly event counts per service for the week starting at the cutoff."""
    tables = Tables(spark, folder)
    return forecast.hourly_load_forecast(tables.log, cutoff, tables.rules)


def unusual_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all set-top box addresses by anomaly score to surface shared, faulty or automated devices."""
    tables = Tables(spark, folder)
    return anomalies.score_box_anomalies(tables.log, tables.users, tables.rules)
