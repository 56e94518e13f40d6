"""Resumable end-to-end pipeline: load raw files into the lake, publish tables and refresh summaries."""

from __future__ import annotations

import hashlib
import logging
from functools import partial

from viewtrail.plans.dashboard import refresh_summaries
from viewtrail.plans.loading import build_lake
from viewtrail.plans.publishing import publish_behavior, publish_usage
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.sources import files
from viewtrail.sources.lake import Lake
from viewtrail.sources.landing import LOG_FILE_PREFIX, REGISTRY_FILE
from viewtrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def nightly_run(
    landing_folder: str, lake: Lake, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Run the stages in order and return the names of those that ran.

    Each completed stage writes a marker under ``_runs`` in the lake. If the latest run with the same
    arguments and input files is incomplete, it resumes from the first stage without a marker; otherwise
    a new run starts. Stages overwrite all their outputs, so an interrupted stage is safe to rerun.
    """
    stages = {
        "build_lake": partial(build_lake, landing_folder, lake),
        "publish_behavior": partial(publish_behavior, lake, warehouse, rules),
        "publish_usage": partial(publish_usage, lake, warehouse, rules),
        "refresh_summaries": partial(refresh_summaries, warehouse),
    }
    listing = files.list_file_metadata(lake.spark, landing_folder)
    input_files = [
        file
        for file in listing
        if file[0] == REGISTRY_FILE or file[0].startswith(LOG_FILE_PREFIX)
    ]
    run_key = repr(
        (files.join_path(landing_folder), input_files, warehouse.address, rules)
    )
    runs_path = files.join_path(
        lake.root, "_runs", hashlib.sha256(run_key.encode()).hexdigest()[:16]
    )

    run_number = max(map(int, files.list_names(lake.spark, runs_path)), default=1)
    completed = files.list_names(
        lake.spark, files.join_path(runs_path, str(run_number))
    )
    if set(completed) >= set(stages):
        run_number, completed = run_number + 1, []

    pending = [name for name in stages if name not in completed]
    for name in pending:
        logger.info("run %d: starting %s", run_number, name)
        stages[name]()
        files.touch(lake.spark, files.join_path(runs_path, str(run_number), name))
    return pending
