"""Exactly-once ingestion of raw log files from the landing zone into the lake.

Spark's file source tracks processed files, and its file sink exposes only committed batches to readers.
Together they make it safe to stop a job at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.operators.cleaning import clean_log, enrich_log
from viewtrail.sources import files
from viewtrail.sources.lake import Lake
from viewtrail.sources.landing import read_log_file_stream
from viewtrail.streaming.base import create_stream_writer, read_log_stream


def start_log_ingest(
    landing_folder: str, lake: Lake, every: str | None = None, **options: str | int
) -> StreamingQuery:
    """Start a stream that cleans new log files and appends their rows to the log with the source ``file_name``."""
    lines = read_log_file_stream(lake.spark, landing_folder, **options)
    return _start_append_stream(
        lake, lake.log_name, clean_log(lines, keep=["file_name"]), every
    )


def start_enrichment(
    lake: Lake, users: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that enriches the output of `start_log_ingest` and appends it to the enriched dataset."""
    events = read_log_stream(lake.spark, lake.path(lake.log_name))
    return _start_append_stream(
        lake, lake.enriched_name, enrich_log(events, users), every
    )


def ingest_new_log_files(
    landing_folder: str,
    lake: Lake,
    users: DataFrame | None = None,
    **options: str | int,
) -> None:
    """Ingest all unprocessed log files, enrich them if ``users`` is given, and stop."""
    start_log_ingest(landing_folder, lake, **options).awaitTermination()
    if users is not None:
        start_enrichment(lake, users).awaitTermination()


def summarize_ingested_files(lake: Lake) -> DataFrame:
    """Return the row count, distinct user count, play time and time range of each ingested file."""
    events = lake.read(
        lake.log_name, StructType([*schemas.LOG_SCHEMA]).add("file_name", "string")
    )
    return events.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("userid").alias("user_count"),
        F.sum("realtimeplaying").alias("play_sec"),
        F.min("sessiontimestamp").alias("first_ts"),
        F.max("sessiontimestamp").alias("last_ts"),
    )


def _start_append_stream(
    lake: Lake, dataset: str, stream_df: DataFrame, every: str | None
) -> StreamingQuery:
    folder = lake.path(dataset)
    if not lake.is_streamed(dataset) and files.list_names(lake.spark, folder):
        raise ValueError(
            f"{folder} was written by a batch job; a stream's commit log would hide its rows"
        )
    return (
        create_stream_writer(stream_df, folder, every).format("parquet").start(folder)
    )
