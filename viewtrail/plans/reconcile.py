"""Read each job's output into one DataFrame, so two runs or warehouses can be reconciled with a single join."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.operators.relational import union_all
from viewtrail.session import run_concurrently
from viewtrail.sources.warehouse import Warehouse

# The column summed to produce each behaviour table's checksum.
CONTROL_COLUMNS = {
    "dw_base_svc": "realtimeplaying",
    "dw_user_service_cnt": "vod_ratio",
    "dw_vod_funnel_user": "play_vod",
    "dw_iptv_funnel_user": "start_ch",
    "dw_paired_log": "session_sec",
    "dw_user_sessions": "zapping_sessions",
    "dw_explore_play": "explore_events",
    "dw_features": "zapping_ratio",
    "dw_inactive_hard": "days",
}

# Key columns of the usage and summary tables.
USAGE_KEYS = {
    "dw_usage_by_user": ["userid"],
    "dw_usage_by_device": ["appname"],
    "dw_user_segment_count": ["customer_segment"],
    "dw_event_count": ["userid", "event"],
    "dw_active_days": ["userid"],
    "dw_content_diversity": ["userid"],
}
SUMMARY_KEYS = {
    "dw_active_days_summary": ["active_days"],
    "dw_events_by_hour": ["hour"],
    "dw_usage_by_hour": ["hour"],
    "dw_events_by_weekday": ["weekday"],
    "dw_usage_by_weekday": ["weekday"],
    "dw_user_count_by_month": ["year", "month"],
    "dw_top_items_by_playtime": ["itemid"],
    "dw_top_items_by_userid": ["itemid"],
    "dw_total_events_by_service": [],
    "dw_avg_ratio_by_service": [],
    "dw_vod_conv": [],
    "dw_iptv_conv": [],
    "dw_user_segment_summary": ["segment"],
}


def union_datasets(**datasets: DataFrame) -> DataFrame:
    """Union lake datasets, recording each row's source in ``dataset``. Missing columns are filled with null."""
    return union_all(
        df.to(schemas.ENRICHED_SCHEMA).select(F.lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


def behavior_checksums(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct user count and control sum of each behaviour table."""
    tables = run_concurrently(
        warehouse.spark, [partial(warehouse.read, name) for name in CONTROL_COLUMNS]
    )
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("userid").alias("user_count"),
            F.zeroifnull(F.sum(control_column)).cast("double").alias("control_sum"),
        )
        for table, (name, control_column) in zip(tables, CONTROL_COLUMNS.items())
    )


def usage_values(warehouse: Warehouse) -> DataFrame:
    """Unpivot the usage tables into one row per metric value."""
    metrics = union_all(
        df.withColumnRenamed(keys[0], "row_key")
        for df, keys in _values(warehouse, USAGE_KEYS)
    )
    return metrics.select("table_name", "row_key", "event", "metric", "metric_value")


def summary_values(warehouse: Warehouse) -> DataFrame:
    """Unpivot the dashboard summaries into one row per metric value."""
    return union_all(
        df.select(
            "table_name",
            _first_key_as_string(keys).alias("row_key"),
            "metric",
            "metric_value",
        )
        for df, keys in _values(warehouse, SUMMARY_KEYS)
    )


def _values(
    warehouse: Warehouse, table_keys: Mapping[str, list[str]]
) -> Iterator[tuple[DataFrame, list[str]]]:
    tables = run_concurrently(
        warehouse.spark, [partial(warehouse.read, name) for name in table_keys]
    )
    for table, (name, keys) in zip(tables, table_keys.items()):
        measures = [
            F.col(column).cast("double").alias(column)
            for column in table.columns
            if column not in keys
        ]
        yield table.unpivot(keys, measures, "metric", "metric_value").withColumn(
            "table_name", F.lit(name)
        ), keys


def _first_key_as_string(keys: list[str]) -> Column:
    if keys == ["year", "month"]:
        return F.when(
            F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month")
        )
    return (F.col(keys[0]) if keys else F.lit(None)).cast("string")
