"""Shared streaming components: the event source, trigger configuration and the streaming table base class."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewtrail import schemas
from viewtrail.sources.files import join_path, list_names, touch
from viewtrail.sources.lake import Lake
from viewtrail.sources.landing import build_file_stream_options


def read_log_stream(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Read a Parquet log as a stream, passing ``options`` such as ``maxBytesPerTrigger`` to the file source."""
    events = (
        spark.readStream.schema(schemas.LOG_SCHEMA)
        .options(**build_file_stream_options(options))
        .parquet(path)
    )
    return events.select(*schemas.LOG_SCHEMA.names)


def create_stream_writer(
    stream_df: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with trigger interval ``every`` (e.g. "1 minute"), or an ``availableNow`` trigger if None.

    The checkpoint is stored inside the output directory, so the two are always moved or deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", join_path(folder, "_progress")
    ).trigger(**trigger)


class StreamingTable(ABC):
    """Base class for a table under ``folder`` that is incrementally updated from an event stream.

    Set-top boxes send events days late, and clock skew can date them years ahead, so any watermark would drop
    rows. The resulting unbounded state is kept in Parquet instead of the executors' state stores, and each batch
    reads only the part it affects. Replays are idempotent, even after a partial failure, because a batch reads
    only history tables, and only the rows that earlier batches wrote to them.
    """

    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def start(
        self,
        events: DataFrame,
        every: str | None = None,
        pre_batch_check: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start the stream from its last checkpoint, calling ``pre_batch_check`` before each micro-batch.

        See `create_stream_writer` for ``every``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            pre_batch_check()
            self.apply(batch_df, f"batch-{batch_id}")

        writer = create_stream_writer(
            self.prepare(events), self.folder, every
        ).outputMode(self.output_mode)
        return writer.foreachBatch(process_batch).start()

    def follow(
        self, lake: Lake, every: str | None = None, **options: str | int
    ) -> StreamingQuery:
        """Stream from the lake's log. Fail if the log is rebuilt, since its events would be double-counted."""
        source_marker_dir = self._path("_source")
        if not list_names(lake.spark, source_marker_dir):
            touch(
                lake.spark, join_path(source_marker_dir, lake.generation(lake.log_name))
            )

        def check_source_generation() -> None:
            if list_names(lake.spark, source_marker_dir) != [
                lake.generation(lake.log_name)
            ]:
                raise ValueError(
                    f"the log was rebuilt since {self.folder} began to follow it; use a new folder"
                )

        check_source_generation()
        return self.start(
            read_log_stream(lake.spark, lake.path(lake.log_name), **options),
            every,
            check_source_generation,
        )

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events and return the updated table."""
        self.start(events).awaitTermination()
        return self.read()

    def prepare(self, events: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Only filters and projections applied here are pushed down."""
        return events

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the table with one micro-batch of the output of `prepare`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)
