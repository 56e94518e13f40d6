"""Parquet data lake with one directory per dataset and a path convention shared by readers and writers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.functions.clock import week_start
from viewtrail.sources.days import WEEK_COLUMN, DateFilter, repartition_by_week
from viewtrail.sources.files import exists, join_path, list_names, touch

_GENERATION = "_generation"
_ERASURE_JOURNAL = "_erasure"


@dataclass(frozen=True)
class Lake:
    """Reads and writes the datasets under ``root``. The three standard datasets have configurable directory names.

    ``compression`` sets the Parquet codec and defaults to the session's setting.
    """

    spark: SparkSession
    root: str
    log_name: str = "log"
    users_name: str = "users"
    enriched_name: str = "enriched"
    compression: str | None = None

    def path(self, dataset: str) -> str:
        """Return the path of ``dataset``."""
        return join_path(self.root, dataset)

    def is_streamed(self, dataset: str) -> bool:
        """Return whether the dataset is a streaming file sink, in which case Spark reads only committed files."""
        return exists(self.spark, join_path(self.path(dataset), "_spark_metadata"))

    def generation(self, dataset: str) -> str:
        """Return the dataset's generation ID, which changes on overwrite but not on append."""
        markers = [
            entry
            for entry in list_names(self.spark, self.path(dataset))
            if entry.startswith(_GENERATION)
        ]
        return max(markers, default=_GENERATION)

    def note(self, dataset: str, status: str, entry: str) -> None:
        """Mark ``entry`` as ``begun``, ``copied`` or ``finished`` in the dataset's erasure journal."""
        touch(
            self.spark, join_path(self.root, _ERASURE_JOURNAL, dataset, status, entry)
        )

    def noted(self, dataset: str, status: str) -> set[str]:
        """Return the entries in the dataset's erasure journal that have reached ``status``."""
        return set(
            list_names(
                self.spark, join_path(self.root, _ERASURE_JOURNAL, dataset, status)
            )
        )

    def open_erasures(self, dataset: str) -> set[str]:
        """Return the pending erasures whose staged copies have yet to overwrite the dataset."""
        return self.noted(dataset, "copied") - self.noted(dataset, "finished")

    def layout(self, dataset: str) -> list[str] | None:
        """Return the dataset's partition columns, or None if it has no data files."""
        entries = [
            entry
            for entry in list_names(self.spark, self.path(dataset))
            if not entry.startswith(("_", "."))
        ]
        if partition_dir := next((entry for entry in entries if "=" in entry), None):
            return [
                partition_dir.partition("=")[0],
                *(self.layout(join_path(dataset, partition_dir)) or []),
            ]
        return [] if entries else None

    def write(
        self,
        df: DataFrame,
        dataset: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to ``dataset``; ``mode`` is overwrite, append, ignore or error.

        Appends use the existing partition layout, because readers would miss files written outside it.
        """
        mode = mode.lower()
        if mode == "append":
            df, partition_by = self._fitted(df, dataset, list(partition_by))
        # Force static mode regardless of the session config so an overwrite leaves no stale partitions.
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            self.path(dataset), compression=self.compression
        )
        if mode == "overwrite":
            touch(
                self.spark,
                join_path(self.path(dataset), f"{_GENERATION}-{uuid.uuid4().hex}"),
            )

    def read(self, dataset: str, schema: StructType) -> DataFrame:
        """Read ``dataset`` with exactly the columns in ``schema``."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(dataset))
            .select(*schema.names)
        )

    def write_events(
        self, events: DataFrame, dataset: str, mode: str = "overwrite"
    ) -> None:
        """Write events partitioned by week. Appends preserve any existing partition layout."""
        if mode == "append" and self.layout(dataset) is not None:
            self.write(events, dataset, mode)
        else:
            self.write(
                repartition_by_week(events, "sessiontimestamp"),
                dataset,
                mode,
                partition_by=[WEEK_COLUMN],
            )

    def log(self) -> DataFrame:
        """Read the cleaned events."""
        return self.read(self.log_name, schemas.LOG_SCHEMA)

    def log_in_weeks(self, date_filter: DateFilter) -> DataFrame:
        """Read the cleaned events for the weeks in ``date_filter``, with pruning if the log is partitioned by week."""
        events = self.spark.read.schema(schemas.LOG_SCHEMA).parquet(
            self.path(self.log_name)
        )
        if not self._is_weekly(self.log_name):
            events = events.withColumn(WEEK_COLUMN, week_start("sessiontimestamp"))
        return events.filter(date_filter.in_weeks()).select(*schemas.LOG_SCHEMA.names)

    def log_around(self, date_filter: DateFilter) -> DataFrame:
        """Read the cleaned events for the dates in ``date_filter``. The result may include other dates."""
        return self.log_in_weeks(date_filter).filter(
            date_filter.may_touch("sessiontimestamp")
        )

    def users(self) -> DataFrame:
        """Read the subscriber registry."""
        return self.read(self.users_name, schemas.USERS_SCHEMA)

    def enriched(self) -> DataFrame:
        """Read the events of registered subscribers, enriched with device type and tenure."""
        return self.read(self.enriched_name, schemas.ENRICHED_SCHEMA)

    def _fitted(
        self, df: DataFrame, dataset: str, wanted: list[str]
    ) -> tuple[DataFrame, list[str]]:
        """Validate an append and return the DataFrame and partition columns that match the dataset's layout."""
        if self.is_streamed(dataset):
            raise ValueError(
                f"{self.path(dataset)} is fed by a stream; its readers would miss appended rows"
            )
        if self.open_erasures(dataset):
            raise ValueError(
                f"{self.path(dataset)} has an unfinished erasure, which would drop appended rows"
            )
        partition_cols = self.layout(dataset)
        if partition_cols is None or partition_cols == wanted:
            return df, wanted
        if wanted:
            raise ValueError(
                f"{self.path(dataset)} is partitioned by {partition_cols}, not by {wanted}"
            )
        needs_week = WEEK_COLUMN in partition_cols and WEEK_COLUMN not in df.columns
        return (
            repartition_by_week(df, "sessiontimestamp") if needs_week else df
        ), partition_cols

    def _is_weekly(self, dataset: str) -> bool:
        return self.layout(dataset) == [WEEK_COLUMN]
