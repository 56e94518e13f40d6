"""Readers for the landing zone, where collectors deliver raw log files and the subscriber export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrail.session import checkpointed
from viewtrail.sources.files import join_path

LOG_FILE_PREFIX = "log"
REGISTRY_FILE = "user_info.txt"
MAX_BATCH_BYTES = 100 * 2**30

_LOG_FILE_OPTIONS = {"pathGlobFilter": f"{LOG_FILE_PREFIX}*"}


def scan_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``log*`` files in ``folder`` as rows of ``file_name`` and ``line``."""
    return _select_lines_with_file_name(
        spark.read.options(**_LOG_FILE_OPTIONS).text(folder)
    )


def scan_numbered_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read log files like `scan_log_files`, adding a 1-based ``line_no`` per file at the cost of a checkpoint.

    Large files are split into blocks read by separate tasks. Lines are numbered within each block and then
    offset by the line count of the preceding blocks, so no single task has to process a whole file.
    """
    text_df = spark.read.options(**_LOG_FILE_OPTIONS).text(folder)
    position = F.monotonically_increasing_id().alias("position")
    lines = checkpointed(
        _select_lines_with_file_name(
            text_df, F.col("_metadata.file_block_start").alias("block"), position
        )
    )
    cumulative_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = lines.groupBy("file_name", "block").agg(
        (cumulative_line_count - F.max("position")).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", line_no, "line"
    )


def read_log_file_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream the rows of `scan_log_files`, passing ``options`` such as ``maxFilesPerTrigger`` to the file source."""
    return _select_lines_with_file_name(
        spark.readStream.options(
            **_LOG_FILE_OPTIONS, **build_file_stream_options(options)
        ).text(folder)
    )


def scan_registry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the subscriber export in ``folder``."""
    return spark.read.text(join_path(folder, REGISTRY_FILE)).select(
        F.col("value").alias("line")
    )


def build_file_stream_options(options: dict[str, str | int]) -> dict[str, str | int]:
    """Merge ``options`` over defaults that cap the micro-batch size and effectively disable the file age limit.

    By default, Spark skips files last modified more than a week before the newest file.
    """
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return {"maxFileAge": "36500d", **rate_limit, **options}


def _select_lines_with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    # Spark reports URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("line"), *extra_cols
    )
