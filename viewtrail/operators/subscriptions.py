"""Device history, tenure and churn, derived from an archive of dated full-snapshot subscriber exports.

Cancellations are implicit: the address is absent from later exports. Exports are first deduplicated to one row per date
and subscriber or box, so the number of dates bounds every window partition, however often an address is duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date, month_start
from viewtrail.functions.labels import INACTIVE_SEGMENT, tenure_band
from viewtrail.operators.audience import monthly_segments
from viewtrail.operators.events import filter_attributable_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.operators.skew import salted_join
from viewtrail.rules import DEFAULT_RULES, Rules

BOX_KEY_COLUMNS = ["userid", "device_type"]


def export_dates(exports: DataFrame) -> list[date]:
    """Return the distinct export dates in ascending order."""
    return sorted(
        row.export_date for row in exports.select("export_date").distinct().collect()
    )


def box_versions(
    exports: DataFrame, open_versions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build the SCD Type 2 history of each set-top box.

    A version is a run of consecutive exports in which tenure is either always null or increases by one per day. It has
    the ``days`` as of ``valid_from``, its ``last_listed`` date, and the following export date as ``valid_to``.
    ``open_versions`` are the versions that were current just before ``exports``; ``dates`` must cover both inputs.
    """
    snapshots = exports.groupBy(
        *BOX_KEY_COLUMNS, F.col("export_date").alias("valid_from")
    ).agg(F.max("days").alias("days"))
    intervals = snapshots.withColumn("last_listed", F.col("valid_from")).unionByName(
        open_versions.drop("valid_to")
    )
    box_window = Window.partitionBy(*BOX_KEY_COLUMNS).orderBy("valid_from")
    signup_day = F.unix_date("valid_from") - F.col("days").cast("long")
    is_contiguous = F.lag("valid_to").over(box_window).eqNullSafe(F.col("valid_from"))
    return (
        intervals.withColumn("valid_to", _next_export_date("last_listed", dates))
        .withColumn(
            "is_new",
            ~(
                is_contiguous
                & F.lag(signup_day).over(box_window).eqNullSafe(signup_day)
            ),
        )
        .withColumn("version", F.count_if("is_new").over(box_window))
        .groupBy(*BOX_KEY_COLUMNS, "version")
        .agg(
            *(F.min(name).alias(name) for name in ("days", "valid_from")),
            F.max("last_listed").alias("last_listed"),
        )
        .withColumn("valid_to", _next_export_date("last_listed", dates))
        .drop("version")
    )


def enrich_as_of(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each timestamped event to every version of its user valid on the event date, with tenure as of that date."""
    event_date = to_calendar_date("sessiontimestamp")
    is_valid = (F.col("valid_from") <= event_date) & F.coalesce(
        event_date < F.col("valid_to"), F.lit(True)
    )
    matched = salted_join(filter_attributable_events(log), versions, ["userid"]).filter(
        is_valid
    )
    return matched.withColumn(
        "days", F.col("days") + F.datediff(event_date, "valid_from")
    )


def cancellations_by_segment(
    exports: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count subscribers, and those who churn by the next month, per month, behaviour segment and tenure band.

    A month's subscribers come from its last export, and their segment is based only on that month's events.
    ``lift`` is a group's churn rate divided by the month's overall rate. Months with no export in the following
    month are excluded.
    """
    last_export_by_month = {
        12 * day.year + day.month: day for day in export_dates(exports)
    }
    report_months = [
        day.replace(day=1)
        for month, day in last_export_by_month.items()
        if month + 1 in last_export_by_month
    ]
    next_listed_month = F.lead("month_start").over(
        Window.partitionBy("userid").orderBy("month_start")
    )
    month_window = Window.partitionBy("month_start")
    baseline_rate = F.sum("cancelled").over(month_window) / F.sum("subscribers").over(
        month_window
    )
    segments = monthly_segments(
        log.filter(month_start("sessiontimestamp").isin(report_months)), rules
    )
    return (
        exports.filter(F.col("export_date").isin(list(last_export_by_month.values())))
        .groupBy("userid", month_start("export_date").alias("month_start"))
        .agg(F.max("days").alias("days"))
        .withColumn(
            "leaves", ~next_listed_month.eqNullSafe(F.add_months("month_start", 1))
        )
        .filter(F.col("month_start").isin(report_months))
        .join(segments, ["userid", "month_start"], "left")
        .fillna({"segment": INACTIVE_SEGMENT})
        .groupBy("month_start", "segment", tenure_band(rules).alias("customer_segment"))
        .agg(F.count("*").alias("subscribers"), F.count_if("leaves").alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("subscribers"))
        .withColumn("lift", F.try_divide("cancel_rate", baseline_rate))
    )


def subscriber_survival(exports: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per device type, at every tenure with a cancellation.

    Subscribers enter the risk set at the tenure at which they first appear in an export (left truncation). Those in
    the latest export are right-censored; the others cancel on the date of the export after their last appearance.
    """
    dates = export_dates(exports)
    observation = F.struct(
        "export_date", (-F.col("days").cast("long")).alias("minus_days"), "device_type"
    )
    subscribers = exports.groupBy("userid").agg(
        F.min(F.when(F.col("days") >= 0, observation)).alias("first"),
        F.max("export_date").alias("last_listed"),
    )
    cancel_date = _next_export_date("last_listed", dates)
    entry_tenure = -F.col("first.minus_days")
    exit_tenure = entry_tenure + F.datediff(
        F.coalesce(cancel_date, "last_listed"), "first.export_date"
    )
    risk_set_changes = [
        F.struct(
            tenure.alias("tenure_days"),
            F.lit(change).alias("change"),
            is_cancelled.alias("cancels"),
        )
        for tenure, change, is_cancelled in [
            (entry_tenure, 1, F.lit(False)),
            (exit_tenure, -1, cancel_date.isNotNull()),
        ]
    ]
    cumulative_window = Window.partitionBy("device_type").orderBy("tenure_days")
    return (
        filter_not_null(subscribers, "first")
        .select("first.device_type", F.inline(F.array(*risk_set_changes)))
        .groupBy("device_type", "tenure_days")
        .agg(F.sum("change").alias("change"), F.count_if("cancels").alias("cancelled"))
        .withColumn(
            "at_risk", F.sum("change").over(cumulative_window) - F.col("change")
        )
        .filter(F.col("cancelled") > 0)
        .select("device_type", "tenure_days", "at_risk", "cancelled")
        .withColumn(
            "survival",
            F.product(1 - F.col("cancelled") / F.col("at_risk")).over(
                cumulative_window
            ),
        )
    )


def _next_export_date(date_col: str, dates: Sequence[date]) -> Column:
    """Return the date that follows the value of ``date_col`` in ``dates``, or null for the last date."""
    date_array = F.lit(list(dates)).cast("array<date>")
    return F.get(date_array, F.array_position(date_array, F.col(date_col)).cast("int"))


def with_address(df: DataFrame) -> DataFrame:
    """Add ``address``, the ``userid`` with ASCII letters uppercased, since the same box can appear in either case."""
    return df.withColumn(
        "address", F.translate("userid", ascii_lowercase, ascii_uppercase)
    )


def former_subscribers(exports: DataFrame, days: int) -> DataFrame:
    """Return each ``address`` that was last listed more than ``days`` before the latest export."""
    last_listed = (
        with_address(exports)
        .groupBy("address")
        .agg(F.max("export_date").alias("last_listed"))
    )
    latest_export_date = exports.agg(F.max("export_date")).scalar()
    return last_listed.filter(
        F.datediff(latest_export_date, "last_listed") > days
    ).select("address")
