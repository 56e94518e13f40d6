"""Streaming tables that match new events against stored events from the same dates."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.functions.clock import DAY
from viewtrail.operators.faults import failed_starts, get_starts_and_failures
from viewtrail.operators.quality import find_new_rows
from viewtrail.session import cached, run_concurrently, estimate_num_partitions
from viewtrail.sources.stored import HistoryTable
from viewtrail.streaming.base import StreamingTable


class DistinctEvents(StreamingTable):
    """The deduplicated event log. Duplicates are dropped no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._events = HistoryTable(
            spark, self._path("events"), schemas.LOG_SCHEMA, "sessiontimestamp"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._events.record(
            find_new_rows(
                _deduplicate_batch(batch_df), self._events.around(batch_df, label)
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self._events.read()


class FailedStarts(StreamingTable):
    """Alerts for playback starts followed by a content-key failure. The two events may arrive out of order."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_sec: int = 30
    ) -> None:
        super().__init__(folder)
        event_schema = StructType.fromDDL(
            "userid string, itemid string, event string, sessiontimestamp timestamp_ntz"
        )
        alert_schema = StructType.fromDDL(
            "userid string, itemid string, start_event string, "
            "start_ts timestamp_ntz, failure_ts timestamp_ntz, delay_sec bigint"
        )
        self._within_sec = max_delay_sec
        self._signals = HistoryTable(
            spark, self._path("signals"), event_schema, "sessiontimestamp"
        )
        self._alerts = HistoryTable(
            spark, self._path("alerts"), alert_schema, "start_ts"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return get_starts_and_failures(events)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        existing_events = self._signals.around(
            batch_df, label, margin_days=ceil(self._within_sec / DAY)
        )
        with cached(
            find_new_rows(_deduplicate_batch(batch_df), existing_events)
        ) as new_events:
            new_failure_alerts = failed_starts(
                new_events.union(existing_events), new_events, self._within_sec
            )
            late_start_alerts = failed_starts(
                new_events, existing_events, self._within_sec
            )
            writes = [
                lambda: self._signals.record(new_events, label),
                lambda: self._alerts.record(
                    new_failure_alerts.union(late_start_alerts), label
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch, scaling the partition count so that task size is independent of batch size."""
    num_partitions = estimate_num_partitions(batch_df.sparkSession, batch_df.count())
    # Spark normalises floating-point grouping keys, so partitioning by them would cause an extra shuffle.
    partition_cols = [name for name, dtype in batch_df.dtypes if dtype != "double"]
    return batch_df.repartition(num_partitions, *partition_cols).distinct()
