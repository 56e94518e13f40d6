"""Jobs that build the thirteen dashboard summaries from the published tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewtrail.operators import summaries
from viewtrail.rules import IPTV_FUNNEL, VOD_FUNNEL
from viewtrail.session import checkpointed, run_concurrently
from viewtrail.sources.warehouse import Warehouse


class Source(NamedTuple):
    """A published table, optionally pre-aggregated by ``condense`` once for all summaries that use it."""

    table: str
    condense: Callable[[DataFrame], DataFrame] | None = None

    def open(self, warehouse: Warehouse, events: DataFrame) -> DataFrame:
        """Load the source. The largest table is passed in as ``events`` to avoid reading it again."""
        df = events if self.table == _EVENTS.table else warehouse.read(self.table)
        return checkpointed(self.condense(df)) if self.condense else df


class Summary(NamedTuple):
    """A summary's transformation and its source tables."""

    compute: Callable[..., DataFrame]
    sources: list[Source]


_EVENT_COLUMNS = (
    "userid",
    "itemid",
    "realtimeplaying",
    "sessiontimestamp",
    "service",
    "hour",
    "weekday",
)
_EVENTS = Source("dw_base_svc")
_HOURS = _EVENTS._replace(condense=partial(summaries.time_profile, period="hour"))
_WEEKDAYS = _EVENTS._replace(condense=partial(summaries.time_profile, period="weekday"))
_ITEMS = _EVENTS._replace(condense=summaries.item_totals)
_SERVICE_COUNTS = Source("dw_user_service_cnt")

SUMMARIES = {
    "dw_active_days_summary": Summary(
        summaries.active_days_summary, [Source("dw_active_days")]
    ),
    "dw_events_by_hour": Summary(partial(summaries.events_by, period="hour"), [_HOURS]),
    "dw_usage_by_hour": Summary(partial(summaries.usage_by, period="hour"), [_HOURS]),
    "dw_events_by_weekday": Summary(
        partial(summaries.events_by, period="weekday"), [_WEEKDAYS]
    ),
    "dw_usage_by_weekday": Summary(
        partial(summaries.usage_by, period="weekday"), [_WEEKDAYS]
    ),
    "dw_user_count_by_month": Summary(summaries.user_count_by_month, [_EVENTS]),
    "dw_top_items_by_playtime": Summary(
        partial(summaries.top_items, measure="total_playing"), [_ITEMS]
    ),
    "dw_top_items_by_userid": Summary(
        partial(summaries.top_items, measure="total_user"), [_ITEMS]
    ),
    "dw_total_events_by_service": Summary(
        summaries.total_events_by_service, [_SERVICE_COUNTS]
    ),
    "dw_avg_ratio_by_service": Summary(
        summaries.avg_ratio_by_service, [_SERVICE_COUNTS]
    ),
    "dw_vod_conv": Summary(
        partial(summaries.funnel_conversion, funnel=VOD_FUNNEL),
        [Source("dw_vod_funnel_user")],
    ),
    "dw_iptv_conv": Summary(
        partial(summaries.funnel_conversion, funnel=IPTV_FUNNEL),
        [Source("dw_iptv_funnel_user")],
    ),
    "dw_user_segment_summary": Summary(
        summaries.user_segment_summary,
        [Source("dw_features"), Source("dw_inactive_hard")],
    ),
}

_FIRST_SUMMARIES = {
    **SUMMARIES,
    "dw_top_items_by_playtime": Summary(
        partial(summaries.top_items, measure="total_playing", with_null=True), [_ITEMS]
    ),
    "dw_user_count_by_month": Summary(
        lambda log: summaries.user_count_by_month(log).select(
            "month", "year", "user_count"
        ),
        [_EVENTS],
    ),
}


def refresh_summaries(warehouse: Warehouse) -> None:
    """Create or overwrite all summaries. The first failure stops the job and is raised."""
    _write_summaries(
        warehouse,
        warehouse.fetch(_EVENTS.table, *_EVENT_COLUMNS),
        SUMMARIES,
        "overwrite",
    )


def initialize_summaries(warehouse: Warehouse) -> DataFrame:
    """Create the summary tables; fail without writing if any already exist.

    To help validate a new installation, the initial play time ranking includes the null item, and
    event counts per hour and service are returned without being stored.
    """
    existing = [name for name in SUMMARIES if warehouse.exists(name)]
    if existing:
        raise FileExistsError(
            f"summaries exist already, refresh them instead: {', '.join(existing)}"
        )
    events = warehouse.fetch(_EVENTS.table, *_EVENT_COLUMNS)
    _write_summaries(warehouse, events, _FIRST_SUMMARIES, "error")
    return summaries.hour_service_counts(events)


def _write_summaries(
    warehouse: Warehouse, events: DataFrame, wanted: Mapping[str, Summary], mode: str
) -> None:
    # Load every source first so that a missing one fails the job before anything is written.
    required_sources = list(
        {source for summary in wanted.values() for source in summary.sources}
    )
    dfs = run_concurrently(
        warehouse.spark,
        [partial(source.open, warehouse, events) for source in required_sources],
    )
    df_by_source = dict(zip(required_sources, dfs))

    def write_summary(name: str) -> None:
        compute, sources = wanted[name]
        warehouse.write(
            compute(*(df_by_source[source] for source in sources)), name, mode
        )

    run_concurrently(warehouse.spark, [partial(write_summary, name) for name in wanted])
