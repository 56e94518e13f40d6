"""Dry runs of the batch jobs: each writes to a new scratch folder and reads back the output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewtrail import schemas
from viewtrail.plans import dashboard, incremental, loading, publishing, reconcile
from viewtrail.queries import behavior, cleaning, summaries, usage
from viewtrail.session import new_scratch_path, run_concurrently
from viewtrail.sources.lake import Lake
from viewtrail.sources.tables import Tables
from viewtrail.sources.warehouse import FolderWarehouse, Warehouse

_DELIVERY = "latest"


def publish_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine behaviour tables and return the row count, user count and checksum of each."""
    tables = Tables(spark, folder)
    warehouse = _create_scratch_warehouse(spark)
    publishing.publish_behavior(tables.lake, warehouse, tables.rules)
    return reconcile.behavior_checksums(warehouse)


_BEHAVIOR_TABLES_SQL = {
    "dw_base_svc": behavior.BASE_SVC_SQL,
    "dw_user_service_cnt": behavior.USER_SERVICE_COUNTS_SQL,
    "dw_vod_funnel_user": behavior.VOD_FUNNEL_USER_SQL,
    "dw_iptv_funnel_user": behavior.IPTV_FUNNEL_USER_SQL,
    "dw_paired_log": behavior.PAIRED_LOG_SQL,
    "dw_user_sessions": behavior.USER_SESSIONS_SQL,
    "dw_explore_play": behavior.EXPLORE_PLAY_SQL,
    "dw_features": behavior.BEHAVIOR_SEGMENT_SQL,
    "dw_inactive_hard": behavior.INACTIVE_NO_LOG_SQL,
}

PUBLISH_BEHAVIOR_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS user_count,
           coalesce(sum({reconcile.CONTROL_COLUMNS[name]}), 0)::DOUBLE AS control_sum
    FROM ({sql})
    """ for name, sql in _BEHAVIOR_TABLES_SQL.items())


def publish_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six usage tables and return one row per metric value."""
    warehouse = _create_scratch_warehouse(spark)
    publishing.publish_usage(Tables(spark, folder).lake, warehouse)
    return reconcile.usage_values(warehouse)


def _unpivot_metrics_sql(
    name: str, sql: str, keys: Sequence[str], key_projection: str
) -> str:
    measures = f"COLUMNS(* EXCLUDE ({', '.join(keys)}))" if keys else "COLUMNS(*)"
    return f"""
    SELECT '{name}' AS table_name, {key_projection}, metric, metric_value
    FROM (SELECT {", ".join([*keys, measures])}::DOUBLE FROM ({sql}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN ({measures}))
    """


_USAGE_TABLES_SQL = {
    "dw_usage_by_user": usage.USAGE_BY_USER_SQL,
    "dw_usage_by_device": usage.USAGE_BY_DEVICE_SQL,
    "dw_user_segment_count": usage.USER_SEGMENT_COUNT_SQL,
    "dw_event_count": usage.EVENT_COUNT_SQL,
    "dw_active_days": usage.ACTIVE_DAYS_SQL,
    "dw_content_diversity": usage.CONTENT_DIVERSITY_SQL,
}

PUBLISH_USAGE_SQL = "UNION ALL".join(
    _unpivot_metrics_sql(
        name,
        _USAGE_TABLES_SQL[name],
        keys,
        "{} AS row_key, {} AS event".format(*keys, "NULL"),
    )
    for name, keys in reconcile.USAGE_KEYS.items()
)


def refresh_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables, run the daily refresh and return one row per summary metric value."""
    warehouse = _publish_to_warehouse(Tables(spark, folder))
    dashboard.refresh_summaries(warehouse)
    return reconcile.summary_values(warehouse)


def _build_summary_values_sql(sql_by_table: Mapping[str, str]) -> str:
    key_templates = ["NULL::VARCHAR", "{}::VARCHAR", "printf('%04d-%02d', {}, {})"]
    return "UNION ALL".join(
        _unpivot_metrics_sql(
            name,
            sql_by_table[name],
            keys,
            f"{key_templates[len(keys)].format(*keys)} AS row_key",
        )
        for name, keys in reconcile.SUMMARY_KEYS.items()
    )


_SUMMARY_TABLES_SQL = {
    "dw_active_days_summary": summaries.ACTIVE_DAYS_SUMMARY_SQL,
    "dw_events_by_hour": summaries.EVENTS_BY_HOUR_SQL,
    "dw_usage_by_hour": summaries.USAGE_BY_HOUR_SQL,
    "dw_events_by_weekday": summaries.EVENTS_BY_WEEKDAY_SQL,
    "dw_usage_by_weekday": summaries.USAGE_BY_WEEKDAY_SQL,
    "dw_user_count_by_month": summaries.USER_COUNT_BY_MONTH_SQL,
    "dw_top_items_by_playtime": summaries.TOP_ITEMS_BY_PLAYTIME_SQL,
    "dw_top_items_by_userid": summaries.TOP_ITEMS_BY_USERID_SQL,
    "dw_total_events_by_service": summaries.TOTAL_EVENTS_BY_SERVICE_SQL,
    "dw_avg_ratio_by_service": summaries.AVG_RATIO_BY_SERVICE_SQL,
    "dw_vod_conv": summaries.VOD_CONV_SQL,
    "dw_iptv_conv": summaries.IPTV_CONV_SQL,
    "dw_user_segment_summary": summaries.USER_SEGMENT_SUMMARY_SQL,
}

REFRESH_SUMMARIES_SQL = _build_summary_values_sql(_SUMMARY_TABLES_SQL)


def create_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all tables, initialize the summaries and return one row per summary metric value."""
    warehouse = _publish_to_warehouse(Tables(spark, folder))
    dashboard.initialize_summaries(warehouse)
    return reconcile.summary_values(warehouse)


CREATE_SUMMARIES_SQL = _build_summary_values_sql(
    {
        **_SUMMARY_TABLES_SQL,
        "dw_top_items_by_playtime": summaries.TOP_ITEMS_BY_PLAYTIME_WITH_NULL_SQL,
    }
)


def quarantine_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw batch and return the quarantined records with their rejection reason and source line."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    loading.quarantine_log_records(Tables(spark, folder).log_lines, lake)
    return lake.read(loading.QUARANTINE, schemas.QUARANTINE_SCHEMA)


def merge_resent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw batch into a copy of the log and return the result with each row's origin."""
    tables = Tables(spark, folder)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake.write(tables.log, lake.log_name)
    loading.merge_resent_events(tables.log_lines, lake)
    return loading.log_with_origin(lake)


def upsert_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the subscriber export into the registry and return each device with its upsert outcome."""
    tables = Tables(spark, folder)
    registry = incremental.Registry(tables.lake, new_scratch_path(spark, "registry"))
    registry.initialize()
    registry.upsert(tables.registry_lines)
    return registry.read()


UPSERT_REGISTRY_SQL = f"""
SELECT userid, device_type, coalesce(new_days, previous_days) AS days, previous_days,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN exported IS NULL THEN 'absent'
            WHEN days IS DISTINCT FROM previous_days THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT userid, device_type, max(days) AS previous_days, true AS was_stored FROM lake_users GROUP BY 1, 2)
FULL JOIN (
    SELECT userid, device_type, max(days) AS new_days, true AS exported
    FROM ({cleaning.CLEAN_USERS_SQL}) GROUP BY 1, 2
) USING (userid, device_type)
"""


def restate_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily usage table, restate the dates affected by the raw batch and return the table."""
    tables = Tables(spark, folder)
    daily_usage = incremental.DailyUsage(
        tables.lake, new_scratch_path(spark, "daily-usage"), tables.rules
    )
    daily_usage.initialize()
    daily_usage.restate(tables.log_lines, _DELIVERY)
    return daily_usage.read()


def upsert_behavior_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the segment table, upsert the users in the raw batch and return previous and current segments."""
    tables = Tables(spark, folder)
    segments = incremental.BehaviorSegments(
        tables.lake, new_scratch_path(spark, "segments"), tables.rules
    )
    segments.initialize()
    segments.upsert(tables.log_lines, _DELIVERY)
    measures = ["total_events", "total_watch_sec", "iptv_sessions", "zapping_ratio"]
    return segments.effect_of(_DELIVERY).select(
        *schemas.USERS_SCHEMA.names, *measures, "segment", "previous_segment", "touched"
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))


def _publish_to_warehouse(tables: Tables) -> Warehouse:
    warehouse = _create_scratch_warehouse(tables.spark)
    rules = tables.rules
    jobs = [
        lambda: publishing.publish_behavior(tables.lake, warehouse, rules),
        lambda: publishing.publish_usage(tables.lake, warehouse, rules),
    ]
    run_concurrently(tables.spark, jobs)
    return warehouse
