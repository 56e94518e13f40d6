"""Erase former subscribers from the data lake.

Spark cannot overwrite a path it is reading. Retained rows are therefore staged outside the lake, the staged copy is
recorded in a journal, and the dataset is then overwritten from it. A run that finds an unfinished journal entry
completes that overwrite first.
"""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import week_start
from viewtrail.operators.skew import MAX_BROADCAST_ROWS, salted_join
from viewtrail.operators.subscriptions import former_subscribers, with_address
from viewtrail.session import cached, run_concurrently
from viewtrail.sources import files
from viewtrail.sources.days import WEEK_COLUMN
from viewtrail.sources.lake import Lake

RETENTION_DAYS = 30

_logger = logging.getLogger(__name__)


def erase_former_subscribers(
    lake: Lake,
    exports: DataFrame,
    days: int = RETENTION_DAYS,
    staging: str | None = None,
) -> list[str]:
    """Rewrite log, users and enriched without the addresses last listed more than ``days`` before the latest export.

    All other rows are preserved, and datasets with no expired address are skipped. After an interruption, rerun this
    before any other job: until then, a dataset may be incomplete and rejects appends.

    Copies are written under ``staging``, a durable directory outside the lake (default ``<root>-erasure``). Each run
    deletes its own copies. Paths left by interrupted runs are returned for the caller to delete, because later
    erasures do not cover them.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    root = lake.root.rstrip("/")
    copies = Lake(lake.spark, staging or f"{root}-erasure", compression="zstd")
    if copies.path("").startswith(f"{root}/"):
        raise ValueError("the staging folder must lie outside the lake")
    datasets = [lake.log_name, lake.users_name, lake.enriched_name]
    for name in datasets:
        if lake.is_streamed(name) or lake.layout(name) not in (None, [], [WEEK_COLUMN]):
            raise ValueError(
                f"{lake.path(name)} is fed by a stream or not laid out by week, and cannot be rewritten"
            )

    with cached(former_subscribers(exports, days)) as expired:
        run_concurrently(
            lake.spark,
            [
                partial(_erase_from_dataset, lake, name, expired, copies)
                for name in datasets
            ],
        )
    staged_paths = [
        copies.path(copy_id)
        for name in datasets
        for copy_id in sorted(lake.noted(name, "begun"))
    ]
    return [path for path in staged_paths if files.exists(lake.spark, path)]


def _erase_from_dataset(
    lake: Lake, name: str, expired: DataFrame, copies: Lake
) -> None:
    for copy_id in lake.open_erasures(name):
        # A partially written dataset has only a generation prefix. A new generation means it is complete again.
        if lake.generation(name) in copy_id:
            _logger.info("finishing the stopped erasure in %s", lake.path(name))
            _replace(lake, name, copies, copy_id)
        lake.note(name, "finished", copy_id)
    if lake.layout(name) is None:
        return

    # Merge schemas because appends can add columns that older files lack.
    df = lake.spark.read.option("mergeSchema", True).parquet(lake.path(name))
    if (
        with_address(df.select("userid").distinct())
        .join(expired, "address", "left_semi")
        .isEmpty()
    ):
        return
    if WEEK_COLUMN in df.columns:
        df = df.withColumn(WEEK_COLUMN, week_start("sessiontimestamp"))
    copy_id = uuid.uuid4().hex + lake.generation(name)
    lake.note(name, "begun", copy_id)
    copies.write(_exclude_addresses(df, expired), copy_id, "error")
    lake.note(name, "copied", copy_id)
    _replace(lake, name, copies, copy_id)
    lake.note(name, "finished", copy_id)
    file_system, staged_path = files.resolve_path(lake.spark, copies.path(copy_id))
    file_system.delete(staged_path, True)


def _exclude_addresses(df: DataFrame, expired: DataFrame) -> DataFrame:
    """Drop rows whose address is in ``expired``. A bounded Bloom filter limits the shuffle to possible matches."""
    word = F.pmod(F.xxhash64("address"), F.lit(MAX_BROADCAST_ROWS))
    bit = F.pmod(F.hash("address"), F.lit(64))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = expired.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = with_address(df).join(F.broadcast(bitmap), word == F.col("_word"), "left")
    may_be_expired = F.getbit(F.zeroifnull("_bits"), bit) == 1
    false_positives = salted_join(
        joined.filter(may_be_expired), expired, ["address"], "left_anti"
    )
    return (
        joined.filter(~may_be_expired)
        .select(df.columns)
        .union(false_positives.select(df.columns))
    )


def _replace(lake: Lake, name: str, copies: Lake, copy_id: str) -> None:
    """Overwrite a dataset from its staged copy. If the copy is missing, this fails before anything is written."""
    retained = lake.spark.read.parquet(copies.path(copy_id))
    write = lake.write_events if WEEK_COLUMN in retained.columns else lake.write
    write(retained, name)
