"""Forecast each service's hourly load one week ahead from its daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.functions.labels import service_of
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, SERVICES, Rules
from viewtrail.session import checkpointed


def hourly_load_forecast(
    log: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
    weekly_decay: float = 0.9,
) -> DataFrame:
    """Return actual and forecast event counts per service for each of the 168 hours starting at ``cutoff``.

    The forecast averages two estimates: an exponentially weighted mean of the same hour in earlier weeks,
    and a smoother one that multiplies the weekday's level by the service's hourly profile. Days with no
    events are treated as missing data rather than zero load.
    """
    day = F.datediff(clock.to_calendar_date("sessiontimestamp"), F.lit(cutoff)).alias(
        "day"
    )
    hourly_counts = checkpointed(
        filter_not_null(log, "sessiontimestamp")
        .groupBy(
            service_of(rules).alias("service"),
            day,
            F.hour("sessiontimestamp").alias("hour"),
        )
        .agg(F.count("*").alias("events"))
    )

    # Map `day` to the matching weekday of the forecast week.
    history = hourly_counts.filter(F.col("day") < 0).withColumns(
        {
            "weight": F.pow(weekly_decay, -F.col("day") / 7),
            "day": F.pmod("day", F.lit(7)),
        }
    )
    total_weights = history.groupBy("day").agg(
        F.sum_distinct("weight").alias("observed")
    )
    weighted_sums = history.groupBy("service", "day", "hour").agg(
        F.sum(F.col("events") * F.col("weight")).alias("weighted")
    )
    forecast_grid = log.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.explode(F.lit(list(SERVICES))).alias("service"),
        (F.col("id") / 24).cast("int").alias("day"),
        (F.col("id") % 24).cast("int").alias("hour"),
        clock.add_seconds(
            F.lit(cutoff).cast("timestamp_ntz"), F.col("id") * clock.HOUR
        ).alias("hour_start"),
    )

    def sum_baseline(*partition_cols: str) -> Column:
        return F.sum("usual").over(Window.partitionBy("service", *partition_cols))

    smoothed_estimate = F.zeroifnull(
        F.try_divide(sum_baseline("day"), sum_baseline()) * sum_baseline("hour")
    )
    return (
        forecast_grid.join(
            weighted_sums.join(total_weights, "day"), ["service", "day", "hour"], "left"
        )
        .join(hourly_counts, ["service", "day", "hour"], "left")
        .withColumn("usual", F.zeroifnull(F.try_divide("weighted", "observed")))
        .repartition("service")
        .select(
            "service",
            "hour_start",
            F.zeroifnull("events").alias("actual_events"),
            ((F.col("usual") + smoothed_estimate) / 2).alias("forecast_events"),
        )
    )
