"""Business rules: event-to-service mapping, session definitions and segment thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

OTHER = "Other"
NAMED_SERVICES = ("VOD", "IPTV", "Timeshift", "System")
SERVICES = (*NAMED_SERVICES, OTHER)

# Event names per service, spelt exactly as the set-top boxes emit them.
SERVICE_EVENTS = {
    "VOD": (
        "StartVOD",
        "PlayVOD",
        "StopVOD",
        "PauseVOD",
        "NextVOD",
        "PreviousVOD",
        "EnterVOD",
        "EnterDetailVOD",
        "EnterFolderVOD",
        "EnterSearchVOD",
        "SearchVOD",
        "ChangeModule",
        "RemoveFavorite",
        "InsertFavorite",
    ),
    "IPTV": (
        "EnterIPTV",
        "StartChannel",
        "StopChannel",
        "ShowChannelList",
        "ExitChannelList",
        "FavouriteChannelList",
        "ShowEPG",
        "ExitEPG",
        "Show schedule",
        "ExitSchedule",
        "PiPSwitch",
        "ExitPIP",
    ),
    "Timeshift": ("StartTimeshift", "StopTimeshift"),
    "System": (
        "Standby",
        "Turn on from Stanby",
        "SetAlarm",
        "GetDRMKeySuccessful",
        "GetDRMKeyFailed",
    ),
}

# Events that count as browsing the VOD catalogue.
EXPLORE_EVENTS = ("EnterSearchVOD", "EnterFolderVOD", "SearchVOD", "EnterDetailVOD")

# Events emitted when a set-top box starts a channel or title.
START_EVENTS = ("StartChannel", "StartVOD")

MAX_CONFIGURED_EVENTS = 10_000


@dataclass(frozen=True)
class SessionKind:
    """A viewing session definition: one of the opening events immediately followed by the closing event."""

    service: str
    column: str
    opening: tuple[str, ...]
    closing: str


SESSION_KINDS = (
    SessionKind("VOD", "vod_session_sec", ("PlayVOD", "StartVOD"), "StopVOD"),
    SessionKind("IPTV", "iptv_session_sec", ("StartChannel",), "StopChannel"),
    SessionKind("Timeshift", "ts_session_sec", ("StartTimeshift",), "StopTimeshift"),
)


@dataclass(frozen=True)
class FunnelStep:
    """A funnel step: its name in conversion reports, its event, and its column in the per-user table."""

    name: str
    event: str
    column: str


@dataclass(frozen=True)
class Funnel:
    """The ordered funnel steps for a service, from entry to the end of playback."""

    service: str
    steps: tuple[FunnelStep, ...]


VOD_FUNNEL = Funnel(
    "VOD",
    (
        FunnelStep("enter", "EnterVOD", "enter_vod"),
        FunnelStep("start", "StartVOD", "start_vod"),
        FunnelStep("play", "PlayVOD", "play_vod"),
        FunnelStep("stop", "StopVOD", "stop_vod"),
    ),
)

IPTV_FUNNEL = Funnel(
    "IPTV",
    (
        FunnelStep("enter", "EnterIPTV", "enter_iptv"),
        FunnelStep("start", "StartChannel", "start_ch"),
        FunnelStep("stop", "StopChannel", "stop_ch"),
    ),
)


@dataclass(frozen=True)
class Rules:
    """Configurable event mappings and thresholds, for example ``Rules(zap_sec=30)``."""

    service_events: Mapping[str, tuple[str, ...]] = field(
        default_factory=SERVICE_EVENTS.copy
    )
    explore_events: tuple[str, ...] = EXPLORE_EVENTS

    # A channel session shorter than this counts as a zap (a quick channel change).
    zap_sec: int = 60
    # An inactivity gap longer than this ends a visit.
    visit_gap_sec: int = 1800
    # A channel session longer than this is treated as a clock error and excluded from the ratings.
    max_channel_sec: int = 86_400

    # Behaviour segment thresholds; see `functions.labels.classify_segment`.
    heavy_share: float = 0.6
    heavy_plays: int = 10
    regular_channel_sessions: int = 10
    zapper_share: float = 0.7
    explorer_events: int = 5
    explorer_max_plays: int = 5
    active_events: int = 5

    # Minimum days subscribed for the mid and loyal tenure bands.
    mid_tenure_days: int = 30
    loyal_tenure_days: int = 180

    def __post_init__(self) -> None:
        unknown_services = set(self.service_events) - set(NAMED_SERVICES)
        if unknown_services:
            raise ValueError(
                f"unknown services {unknown_services}; expected some of {NAMED_SERVICES}"
            )

    def with_services(self, event_services: DataFrame) -> Rules:
        """Return a copy of these rules using the mapping in an ``(event, service)`` configuration table.

        The table is compiled into a CASE expression, so labelling events does not require a join.
        """
        rows = event_services.select("event", "service").take(MAX_CONFIGURED_EVENTS + 1)
        if len(rows) > MAX_CONFIGURED_EVENTS:
            raise ValueError(
                f"an event configuration may name at most {MAX_CONFIGURED_EVENTS} events"
            )
        events_by_service = {
            service: tuple(sorted(row.event for row in rows if row.service == service))
            for service in sorted({row.service for row in rows})
        }
        return replace(self, service_events=events_by_service)


DEFAULT_RULES = Rules()
