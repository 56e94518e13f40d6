"""Exact duration statistics, computed without collecting a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duration_stats(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, ``user_count`` and the exact ``median_sec`` per key from ``userid`` and ``seconds``.

    ``percentile`` would hold all values of a group in memory. Instead, one pass aggregates the rows into both
    distinct users and a histogram of whole seconds, and the median is derived from the histogram.
    ``extra_aggs`` are evaluated over that histogram, where ``occurrences`` is the frequency of each ``seconds`` value.
    """
    has_duration = F.col("seconds").isNotNull()
    histogram = (
        df.groupingSets(
            [[*keys, "seconds"], [*keys, "userid"]], *keys, "seconds", "userid"
        )
        .count()
        .groupBy(*keys, "seconds")
        .agg(
            F.sum(F.when(has_duration, F.col("count"))).alias("occurrences"),
            F.count("userid").alias("users"),
        )
    )

    duration_window = Window.partitionBy(*keys).orderBy("seconds")
    group_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("occurrences").over(duration_window)
    midpoint = F.sum("occurrences").over(group_window) / 2
    # The midpoint falls either within one histogram bin or exactly on the boundary between two.
    is_median_bin = (cumulative_count - F.col("occurrences") <= midpoint) & (
        midpoint <= cumulative_count
    )
    return (
        histogram.withColumn("middle", F.when(is_median_bin, F.col("seconds")))
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum("users").alias("user_count"),
            F.avg("middle").alias("median_sec"),
            *extra_aggs,
        )
    )
