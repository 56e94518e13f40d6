"""Streaming aggregations: hourly usage, per-user totals and trending items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail.functions import clock
from viewtrail.operators import charts, usage
from viewtrail.operators.relational import top_n_per_group
from viewtrail.rules import DEFAULT_RULES, START_EVENTS, Rules
from viewtrail.schemas import EVENT_ORDER
from viewtrail.session import cached, run_concurrently
from viewtrail.sources.stored import HistoryTable, KeyedTable
from viewtrail.streaming.base import StreamingTable


class HourlyUsage(StreamingTable):
    """Event count, exact distinct user count and play time per hour and service."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder)
        partial_schema = StructType.fromDDL(
            f"hour_start timestamp_ntz, {usage.PARTIAL_USAGE_DDL}"
        )
        total_schema = StructType.fromDDL(
            f"hour_start timestamp_ntz, {usage.TOTAL_USAGE_DDL}"
        )
        self._rules = rules
        self._partials = HistoryTable(
            spark, self._path("partials"), partial_schema, "hour_start"
        )
        self._table = KeyedTable(
            spark, self._path("hours"), total_schema, ["hour_start", "service"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("userid", "event", "realtimeplaying", "sessiontimestamp")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        hour_start = clock.slot_start("sessiontimestamp", clock.HOUR).alias(
            "hour_start"
        )
        with cached(
            usage.partial_usage(batch_df, hour_start, self._rules)
        ) as new_partials:
            totals = usage.total_usage(
                new_partials, self._partials.around(new_partials, label), "hour_start"
            )
            writes = [
                lambda: self._partials.record(new_partials, label),
                lambda: self._table.upsert(totals, label),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self._table.read()


class UserTotals(StreamingTable):
    """Running totals and the latest event for each user.

    State is bounded at one row per user, so this uses a streaming aggregation backed by Spark's state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = StructType.fromDDL(
            "userid string, total_events bigint, total_playing_time double, "
            "last_seen timestamp_ntz, last_event string"
        )
        self._table = KeyedTable(spark, self._path("users"), schema, ["userid"])

    def prepare(self, events: DataFrame) -> DataFrame:
        latest_event = F.max(
            F.when(F.col("sessiontimestamp").isNotNull(), F.struct(*EVENT_ORDER))
        )
        return events.groupBy("userid").agg(
            F.count("*").alias("total_events"),
            usage.total_playing_time(),
            latest_event["sessiontimestamp"].alias("last_seen"),
            latest_event["event"].alias("last_event"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self._table.has(label):
            # Spark commits the aggregation state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        self._table.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return self._table.read()


class TrendingItems(StreamingTable):
    """Top channels and titles by playback starts per sliding window. Only windows with new starts are re-ranked."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int = 5,
        window_sec: int = clock.HOUR,
        slide_sec: int = 900,
    ) -> None:
        if window_sec % slide_sec or window_sec > clock.DAY:
            raise ValueError(
                "a window must be a whole number of slides, and at most a day"
            )
        super().__init__(folder)
        slot_schema = StructType.fromDDL(
            "slot_start timestamp_ntz, itemid string, start_count bigint"
        )
        ranking_schema = StructType.fromDDL(
            "window_start timestamp_ntz, place int, itemid string, start_count bigint"
        )
        self._size = size
        self._window_sec = window_sec
        self._slide_sec = slide_sec
        self._slots = HistoryTable(
            spark, self._path("slots"), slot_schema, "slot_start"
        )
        self._table = KeyedTable(
            spark, self._path("charts"), ranking_schema, ["window_start"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(F.col("event").isin(*START_EVENTS)).select(
            "event", "itemid", "sessiontimestamp"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(charts.starts_per_slot(batch_df, self._slide_sec)) as slot_counts:
            new_counts, existing_counts = (
                charts.explode_sliding_windows(
                    counts, self._slide_sec, self._window_sec
                )
                for counts in (
                    slot_counts,
                    self._slots.around(slot_counts, label, margin_days=1),
                )
            )
            window_counts = (
                new_counts.unionByName(
                    existing_counts.join(
                        new_counts.select("window_start").distinct(),
                        "window_start",
                        "left_semi",
                    )
                )
                .groupBy("window_start", "itemid")
                .agg(F.sum("start_count").alias("start_count"))
            )
            rankings = top_n_per_group(
                window_counts,
                ["window_start"],
                [F.desc("start_count"), "itemid"],
                self._size,
            )
            writes = [
                lambda: self._slots.record(slot_counts, label),
                lambda: self._table.upsert(rankings, label),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self._table.read()
