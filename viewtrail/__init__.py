"""Viewer-behaviour analytics for the usage logs of live-TV and on-demand set-top boxes."""

from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import build_session
from viewtrail.sources.lake import Lake

__all__ = ["DEFAULT_RULES", "Lake", "Rules", "build_session"]
