"""Helpers for Spark session setup, the shared scratch directory and running independent actions concurrently."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewtrail.sources.files import join_path

CONCURRENT_ACTIONS = 6
ROWS_PER_TASK = 500_000

Result = TypeVar("Result")

_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE choose the partition count of cached DataFrames based on their size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep per-user streaming state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs dozens of queries with shared stages, which overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Inputs are small in local mode: split even a few megabytes across all cores, and avoid the fixed overhead
# of zeroing 64 MB memory pages and rendering every plan in full, which would otherwise dominate.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any existing session."""
    builder = SparkSession.builder.appName("viewtrail").config(map=_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count to use before aggregating ``rows`` rows, targeting `ROWS_PER_TASK` per partition.

    Without a repartition, Spark partially aggregates everything a task reads or joins, and sizes tasks by
    compressed bytes.
    """
    return max(get_shuffle_partitions(spark), ceil(rows / ROWS_PER_TASK))


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="viewtrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory so that it survives executor loss.

    A checkpoint retains its plan's size estimate, and joins multiply estimates. In iterative jobs the estimate
    would grow until query planning stalls, so it is discarded once it exceeds ``sys.maxsize``.
    """
    spark = df.sparkSession
    get_scratch_root(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() <= sys.maxsize:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs use the cores large ones leave idle.

    On failure, cancel pending actions, wait for running ones to finish, and re-raise the error.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        done, _ = wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    for future in done:
        if error := future.exception():
            raise error
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
