"""Predict each user's churn probability with a model trained on historical activity snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.session import checkpointed

_HALF_LIVES_DAYS = (3, 10, 30)
# Idle periods and histories beyond these caps add no signal and mostly come from incorrect clocks.
_MAX_IDLE_DAYS = 90
_MAX_HISTORY_DAYS = 365


def churn_scores(
    log: DataFrame, cutoff: date, horizon_days: int = 28, training_weeks: int = 3
) -> DataFrame:
    """Return ``days_idle``, the ``churned`` label and a ``churn_score`` for each user seen before ``cutoff``.

    Churn means no events in the ``horizon_days`` starting at a snapshot date. A logistic regression is
    trained on weekly snapshots whose labels were known by the cutoff, which prevents data leakage.
    """
    offsets = [0, *(-horizon_days - 7 * week for week in range(training_weeks))]
    snapshots = checkpointed(_build_snapshots(log, cutoff, offsets, horizon_days))
    training_df = snapshots.filter(F.col("offset") < 0)
    scoring_df = snapshots.filter(F.col("offset") == 0)

    num_examples, num_churned = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        estimator = LogisticRegression(regParam=0.003, tol=1e-4)
        model = estimator.fit(
            training_df.withColumn("label", F.col("churned").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        "userid", "days_idle", "churned", score.alias("churn_score")
    )


def _build_snapshots(
    log: DataFrame, cutoff: date, offsets: list[int], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and churn labels per user at each ``offset``, in days from the cutoff."""
    age = F.col("offset") - F.col("day")

    def before_snapshot(value: Column) -> Column:
        return F.when(age > 0, value)

    idle_days = F.min(before_snapshot(age))
    active_days = F.count(before_snapshot(age))
    capped_idle_days = F.least(idle_days, F.lit(_MAX_IDLE_DAYS))
    span_days = F.greatest(
        F.max(F.when(age <= _MAX_HISTORY_DAYS, before_snapshot(age))) - idle_days,
        F.lit(0),
    )
    features = [
        capped_idle_days,
        active_days,
        F.sum(before_snapshot(F.col("count"))),
        # Expected active days during the current idle period, given the user's historical activity rate.
        capped_idle_days * active_days / (span_days + 7),
        *(
            F.sum(before_snapshot(F.pow(0.5, age / half_life)))
            for half_life in _HALF_LIVES_DAYS
        ),
    ]
    snapshots = (
        filter_attributable_events(log)
        .groupBy(
            "userid",
            F.datediff(to_calendar_date("sessiontimestamp"), F.lit(cutoff)).alias(
                "day"
            ),
        )
        .count()
        .withColumn("offset", F.explode(F.lit(offsets)))
        .groupBy("userid", "offset")
        .agg(
            idle_days.alias("days_idle"),
            (F.count_if((age <= 0) & (age > -horizon_days)) == 0).alias("churned"),
            F.array(*map(F.log1p, features)).alias("features"),
        )
    )
    return filter_not_null(snapshots, "days_idle").withColumn(
        "features", array_to_vector(F.col("features"))
    )
