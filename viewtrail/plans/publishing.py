"""Jobs that compute the behaviour and usage tables from the lake and publish them to a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from viewtrail.operators import behavior, events, usage
from viewtrail.rules import DEFAULT_RULES, IPTV_FUNNEL, VOD_FUNNEL, Rules
from viewtrail.session import checkpointed, run_concurrently
from viewtrail.sources.lake import Lake
from viewtrail.sources.warehouse import Warehouse


def publish_behavior(
    lake: Lake, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the nine behaviour tables.

    The log is shuffled only once, to pair consecutive events. All seven per-user tables are derived
    from a single aggregation of the materialized paired log.
    """
    log, users = lake.log(), lake.users()

    def publish_base_table() -> None:
        warehouse.write(events.base_svc(log, rules), "dw_base_svc")

    def publish_paired_log_and_user_tables() -> None:
        with warehouse.written(
            events.paired_log(log, rules), "dw_paired_log"
        ) as paired_log:
            activity = checkpointed(behavior.user_activity(paired_log, rules))
            _write_tables(warehouse, _build_per_user_tables(activity, users, rules))

    run_concurrently(
        lake.spark, [publish_base_table, publish_paired_log_and_user_tables]
    )


def publish_usage(
    lake: Lake, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the six usage tables. Each reads only the two or three log columns it needs."""
    log = lake.log()
    tables = {
        "dw_usage_by_user": usage.usage_by_user(log),
        "dw_usage_by_device": usage.usage_by_device(log),
        "dw_user_segment_count": usage.user_segment_count(lake.users(), rules),
        "dw_event_count": usage.event_count(log),
        "dw_active_days": usage.active_days(log),
        "dw_content_diversity": usage.content_diversity(log),
    }
    _write_tables(warehouse, tables)


def _build_per_user_tables(
    activity: DataFrame, users: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    return {
        "dw_user_service_cnt": activity.select("userid", *behavior.SERVICE_COLUMNS),
        "dw_vod_funnel_user": behavior.funnel_from_activity(activity, VOD_FUNNEL),
        "dw_iptv_funnel_user": behavior.funnel_from_activity(activity, IPTV_FUNNEL),
        "dw_user_sessions": activity.select("userid", *behavior.SESSION_COLUMNS),
        "dw_explore_play": activity.select("userid", *behavior.EXPLORE_COLUMNS),
        "dw_features": behavior.with_segment(
            behavior.features_from_activity(activity, users), rules
        ),
        "dw_inactive_hard": behavior.inactive_no_log(activity, users),
    }


def _write_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.write, df, name) for name, df in tables.items()],
    )
