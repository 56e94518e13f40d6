"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.functions.labels import service_of
from viewtrail.operators.events import (
    filter_attributable_events,
    completed_sessions,
    item_users,
)
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import checkpointed, get_shuffle_partitions

ALL_SERVICES = "All"

# HyperLogLog and theta sketches both use 2^14 slots, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# These keep the count error below 0.03% of all rows, and the rank error below 0.01% of a group.
_MAX_ITEMS_TRACKED = 10_000
_RANK_ACCURACY = 10_000
# The sketches of all input tasks are merged in this many groups before the final merge.
_MERGE_GROUPS = 64
_CHANNELS_PER_BLOCK = 16


def daily_user_sketches(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users per ``event_date`` and ``service``, at most 16 KB each."""
    event_date = clock.to_calendar_date("sessiontimestamp").alias("event_date")
    return (
        filter_attributable_events(log)
        .groupBy(event_date, service_of(rules).alias("service"))
        .agg(F.hll_sketch_agg(_user_hash(), _HLL_LG_CONFIG_K).alias("sketch"))
    )


def approx_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and total active users per service and for `ALL_SERVICES` from the sketches."""
    periods = {
        "day": F.col("event_date"),
        "week": clock.week_start("event_date"),
        "month": clock.month_start("event_date"),
        "total": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    ]
    return (
        daily_sketches.withColumn(
            "service", F.explode(F.array("service", F.lit(ALL_SERVICES)))
        )
        .select(F.inline(F.array(*grains)), "service", "sketch")
        .groupBy("grain", "period_start", "service")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def approx_heavy_hitters(
    log: DataFrame,
    columns: Sequence[str] = ("userid", "itemid"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values in at least ``min_share`` of a column's non-null rows, in one pass with fixed memory.

    The threshold is set 10% below ``min_share``, a margin that exceeds the frequent-items sketch's error bound.
    """
    threshold = 0.9 * min_share
    max_items_tracked = max(_MAX_ITEMS_TRACKED, ceil(50 / min_share))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {ceil(2 / threshold)})"
    return (
        filter_not_null(
            log.unpivot([], list(columns), "key_name", "key_value"), "key_value"
        )
        .groupBy("key_name", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("key_name")
        .agg(F.expr(top_k_sql).alias("top"), F.sum("rows").alias("rows"))
        .select("key_name", "rows", F.inline("top").alias("key_value", "approx_rows"))
        .filter(F.col("approx_rows") >= threshold * F.col("rows"))
        .drop("rows")
    )


def approx_session_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles per service and hour of day."""
    quantiles = F.percentile_approx(
        "session_sec", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        completed_sessions(log)
        .groupBy("service", F.hour("start_ts").alias("hour"))
        .agg(
            F.count("*").alias("session_count"),
            *(
                quantiles[index].alias(f"p{percentile}_sec")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_audience_overlap(log: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection of every channel pair, from one theta sketch per channel.

    This avoids a user-level join. The result still has one row per channel pair, so the sketches are hashed
    into blocks, and each pair of blocks gets its own join key.
    """
    audiences = item_users(log, "StartChannel").groupBy("itemid")
    sketches = checkpointed(
        audiences.agg(
            F.theta_sketch_agg(_user_hash(), _HLL_LG_CONFIG_K).alias("sketch")
        )
    )
    num_blocks = max(1, ceil(sketches.count() / _CHANNELS_PER_BLOCK))
    block_id = F.pmod(F.hash("itemid"), F.lit(num_blocks))
    replicated = sketches.select(
        "itemid",
        "sketch",
        block_id,
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
    )

    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    # Repartition explicitly: the input is so small that Spark would otherwise compare all pairs in one task.
    return (
        replicated.toDF("item_a", "sketch_a", "block_a", "block_b")
        .repartition(get_shuffle_partitions(log.sparkSession), "block_a", "block_b")
        .join(
            replicated.toDF("item_b", "sketch_b", "block_b", "block_a").hint(
                "shuffle_hash"
            ),
            ["block_a", "block_b"],
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .select(
            "item_a",
            "item_b",
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )
        .withColumn("approx_both", F.least("approx_both", "approx_either"))
    )


def _user_hash() -> Column:
    # Hash the ID because sketches ignore empty strings, and '' is a valid address.
    return F.xxhash64("userid")
