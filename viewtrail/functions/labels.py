"""The business rules as CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrail.rules import DEFAULT_RULES, NAMED_SERVICES, OTHER, Rules

INACTIVE_SEGMENT = "inactive_no_log"


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE expression that returns the first label whose condition is true."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def in_services(rules: Rules, *services: str) -> Column:
    """Check whether ``event`` belongs to any of ``services``. Supports Parquet predicate pushdown."""
    return F.col("event").isin(
        [event for name in services for event in rules.service_events.get(name, ())]
    )


def service_of(rules: Rules = DEFAULT_RULES) -> Column:
    """Map ``event`` to its service by exact name match. Unknown and null events map to ``Other``."""
    return first_matching_label(
        {service: in_services(rules, service) for service in NAMED_SERVICES}, OTHER
    )


def tenure_band(rules: Rules = DEFAULT_RULES) -> Column:
    """Map ``days`` subscribed to a tenure band. Null tenure defaults to ``loyal_user``."""
    days = F.col("days")
    bands = {
        "new_user": days < rules.mid_tenure_days,
        "mid_user": days < rules.loyal_tenure_days,
    }
    return first_matching_label(bands, "loyal_user")


def classify_segment(rules: Rules = DEFAULT_RULES) -> Column:
    """Assign a behaviour segment based on the user feature columns."""
    vod_plays = F.col("play_vod_cnt")
    is_regular_viewer = F.col("iptv_sessions") >= rules.regular_channel_sessions
    is_frequent_browser = F.col("explore_events") >= rules.explorer_events
    segments = {
        "heavy_vod": (F.col("vod_ratio") >= rules.heavy_share)
        & (vod_plays >= rules.heavy_plays),
        "heavy_iptv": is_regular_viewer & (F.col("iptv_ratio") >= rules.heavy_share),
        "zapper": is_regular_viewer & (F.col("zapping_ratio") >= rules.zapper_share),
        "explorer": is_frequent_browser & (vod_plays <= rules.explorer_max_plays),
        "inactive": F.col("total_events") < rules.active_events,
    }
    return first_matching_label(segments, "mixed")
