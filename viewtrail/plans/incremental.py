"""Tables that are built once from the lake and then updated incrementally with each delivery.

The caller names each delivery, for example by its date. Reapplying a name, such as after a failure,
is idempotent. ``initialize`` is a no-op once it has succeeded, so every run may call it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.functions.clock import to_calendar_date, week_start
from viewtrail.functions.labels import first_matching_label
from viewtrail.operators import behavior, usage
from viewtrail.operators.cleaning import clean_log, clean_users
from viewtrail.operators.relational import null_safe_join
from viewtrail.operators.skew import salted_join
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import (
    cached,
    checkpointed,
    run_concurrently,
    get_shuffle_partitions,
)
from viewtrail.sources import files
from viewtrail.sources.days import DateFilter
from viewtrail.sources.lake import Lake
from viewtrail.sources.stored import (
    HistoryTable,
    KeyedTable,
    validate_label,
    read_partitions,
    replace_partitions,
)

_INITIAL = "initial"


class Registry:
    """The subscriber registry, with one row per set-top box and its merge outcome from the latest export."""

    _KEYS = ["userid", "device_type"]

    def __init__(self, lake: Lake, folder: str) -> None:
        schema = (
            StructType([*schemas.USERS_SCHEMA])
            .add("previous_days", "integer")
            .add("outcome", "string")
        )
        self._lake = lake
        self._table = KeyedTable(lake.spark, folder, schema, self._KEYS)

    def initialize(self) -> None:
        """Build the table from the lake's users."""
        if not self._table.exists():
            self._table.replace(self._merged(self._lake.users()))

    def upsert(self, lines: DataFrame) -> None:
        """Upsert the raw lines of an export. Boxes and tenures missing from it keep their stored values."""
        self._table.replace(self._merged(clean_users(lines)))

    def read(self) -> DataFrame:
        """Return one row per box; ``outcome`` is inserted, updated, unchanged or absent."""
        return self._table.read()

    def _merged(self, users: DataFrame) -> DataFrame:
        existing = self.read().select(
            *self._KEYS,
            F.col("days").alias("previous_days"),
            F.lit(True).alias("stored"),
        )
        incoming = users.groupBy(*self._KEYS).agg(
            F.max("days").alias("new_days"), F.lit(True).alias("exported")
        )
        days = F.coalesce("new_days", "previous_days")
        outcomes = {
            "inserted": F.col("stored").isNull(),
            "absent": F.col("exported").isNull(),
            "unchanged": days.eqNullSafe(F.col("previous_days")),
        }
        merged = existing.join(incoming, self._KEYS, "full")
        return merged.withColumns(
            {"days": days, "outcome": first_matching_label(outcomes, "updated")}
        )


class DailyUsage:
    """Event count, user count and play time per date and service, partitioned by date under ``folder/daily``.

    Late-arriving events overwrite only their own date partitions. Per-user partial aggregates are stored
    alongside the table, so distinct user counts stay exact without rescanning the log.
    """

    def __init__(self, lake: Lake, folder: str, rules: Rules = DEFAULT_RULES) -> None:
        partial_schema = StructType.fromDDL(
            f"event_date date, {usage.PARTIAL_USAGE_DDL}"
        )
        self._lake, self._rules = lake, rules
        self._daily = files.join_path(folder, "daily")
        self._initialized = files.join_path(folder, "_initialized")
        self._partials = HistoryTable(
            lake.spark,
            files.join_path(folder, "partials"),
            partial_schema,
            "event_date",
        )

    def initialize(self) -> None:
        """Build the table from the lake's log."""
        if not files.exists(self._lake.spark, self._initialized):
            self._add(self._lake.log(), _INITIAL)
            files.touch(self._lake.spark, self._initialized)

    def restate(self, lines: DataFrame, delivery: str) -> None:
        """Merge the raw lines of a delivery into the daily totals, however late they arrive."""
        self._add(clean_log(lines), _delivery_label(delivery))

    def read(self) -> DataFrame:
        """Read the table; ``restated`` flags the dates that a delivery has rewritten."""
        spark = self._lake.spark
        schema = StructType.fromDDL(
            f"event_date date, {usage.TOTAL_USAGE_DDL}, restated boolean"
        )
        partitions = [
            name
            for name in files.list_names(spark, self._daily)
            if name.startswith("event_date=")
        ]
        return read_partitions(spark, self._daily, schema, partitions).select(
            *schema.names
        )

    def _add(self, events: DataFrame, label: str) -> None:
        spark = self._lake.spark
        event_date = to_calendar_date("sessiontimestamp").alias("event_date")
        with cached(
            usage.partial_usage(events, event_date, self._rules)
        ) as new_partials:
            totals = usage.total_usage(
                new_partials, self._partials.around(new_partials, label), "event_date"
            )
            totals = totals.withColumn("restated", F.lit(label != _INITIAL))
            one_file_per_date = totals.repartition(
                get_shuffle_partitions(spark), "event_date"
            )
            writes = [
                lambda: self._partials.record(new_partials, label),
                lambda: replace_partitions(
                    one_file_per_date, self._daily, "event_date"
                ),
            ]
            run_concurrently(spark, writes)


class BehaviorSegments:
    """The feature and segment table over the lake's log and all subsequent deliveries.

    A late-arriving event can complete or break an existing session. Metrics are therefore also stored per user and
    week, and a delivery recomputes sessions only for the affected user-weeks. Other weeks' events are not read, and
    other users' rows are not written. Deliveries are stored alongside the table, so the lake's log must remain
    unchanged; loading them there too would double-count them.
    """

    def __init__(self, lake: Lake, folder: str, rules: Rules = DEFAULT_RULES) -> None:
        schema = StructType.fromDDL(
            f"{behavior.FEATURES_DDL}, segment string, previous_segment string, delivery string"
        )
        spark = lake.spark
        path = partial(files.join_path, folder)
        self._lake, self._rules = lake, rules
        self._deliveries = HistoryTable(
            spark, path("deliveries"), schemas.LOG_SCHEMA, "sessiontimestamp"
        )
        self._weeks = KeyedTable(
            spark, path("weeks"), behavior.WEEKLY_ACTIVITY_SCHEMA, behavior.USER_WEEK
        )
        self._table = KeyedTable(spark, path("segments"), schema, ["userid"])

    def initialize(self) -> None:
        """Build the table from the lake."""
        if not self._table.exists():
            self._weeks.replace(behavior.weekly_activity(self._lake.log(), self._rules))
            self._table.replace(
                self._segmented(self._weeks.read(), delivery=None), self._log_label()
            )

    def upsert(self, lines: DataFrame, delivery: str) -> None:
        """Apply the raw lines of a delivery and upsert the affected users."""
        label = _delivery_label(delivery)
        if self._table.has(label):
            return
        if not self._table.has(self._log_label()):
            raise ValueError(
                "the table was not initialised from the lake's log as it is now"
            )
        new_events = checkpointed(clean_log(lines))
        # Store the events first; otherwise a later delivery would recompute their weeks without them.
        self._deliveries.record(new_events, label)
        self._restate_weeks(new_events, label)
        weeks = null_safe_join(
            self._weeks.read(),
            new_events.select("userid").distinct(),
            ["userid"],
            "left_semi",
        )
        self._table.upsert(self._segmented(weeks, delivery), label)

    def read(self) -> DataFrame:
        """Read the table, including the ``delivery`` that last updated each user and their previous segment."""
        return self._table.read()

    def effect_of(self, delivery: str) -> DataFrame:
        """Return the table with ``touched`` and ``previous_segment`` as of ``delivery``, the latest one applied."""
        is_affected = F.col("delivery").eqNullSafe(delivery)
        previous_segment = F.when(is_affected, F.col("previous_segment")).otherwise(
            F.col("segment")
        )
        return self.read().withColumns(
            {"previous_segment": previous_segment, "touched": is_affected}
        )

    def _log_label(self) -> str:
        return f"log-of-{files.get_size_bytes(self._lake.spark, self._lake.path(self._lake.log_name))}-bytes"

    def _restate_weeks(self, new: DataFrame, label: str) -> None:
        date_filter = DateFilter.of(new, "sessiontimestamp")
        existing = self._lake.log_in_weeks(date_filter).unionByName(
            self._deliveries.in_weeks(date_filter, label)
        )
        user_week = F.struct(
            "userid", week_start("sessiontimestamp").alias("week_start")
        ).alias("user_week")
        affected_keys = new.select(user_week).distinct()
        affected_events = salted_join(
            existing.select("*", user_week), affected_keys, ["user_week"], "left_semi"
        )
        with cached(affected_events.drop("user_week").unionByName(new)) as events:
            self._weeks.upsert(behavior.weekly_activity(events, self._rules), label)

    def _segmented(self, weeks: DataFrame, delivery: str | None) -> DataFrame:
        prev_segments = (
            self.read()
            .select("userid", F.col("segment").alias("previous_segment"))
            .distinct()
        )
        activity = null_safe_join(
            behavior.activity_from_weeks(weeks, self._rules),
            prev_segments,
            ["userid"],
            "left",
        )
        features = behavior.features_from_activity(
            activity, self._lake.users(), keep=["previous_segment"]
        )
        return behavior.with_segment(features, self._rules).withColumn(
            "delivery", F.lit(delivery).cast("string")
        )


def _delivery_label(delivery: str) -> str:
    return f"delivery-{validate_label(delivery)}"
