"""Readers for a directory of Parquet tables containing a lake snapshot, a raw delivery and the configuration."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.sources.lake import Lake
from viewtrail.sources.landing import LOG_FILE_PREFIX


@dataclass(frozen=True)
class Tables:
    """Input tables for the built-in queries, each stored in ``folder`` as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @cached_property
    def lake(self) -> Lake:
        """A `Lake` rooted at ``folder`` for jobs to read from."""
        return Lake(
            self.spark,
            self.folder,
            log_name="lake_log.parquet",
            users_name="lake_users.parquet",
        )

    @cached_property
    def log(self) -> DataFrame:
        """The stored events."""
        return self.lake.log()

    @cached_property
    def users(self) -> DataFrame:
        """The stored subscriber registry."""
        return self.lake.users()

    @cached_property
    def exports(self) -> DataFrame:
        """The archive of dated subscriber exports."""
        return self.lake.read(
            "registry_exports.parquet", schemas.REGISTRY_EXPORTS_SCHEMA
        )

    @cached_property
    def landed_lines(self) -> DataFrame:
        """The lines of all files in the raw delivery, including non-log files."""
        return self.lake.read("log_lines.parquet", schemas.LOG_LINES_SCHEMA)

    @cached_property
    def log_lines(self) -> DataFrame:
        """The lines of the delivery's log files."""
        return self.landed_lines.filter(F.col("file_name").startswith(LOG_FILE_PREFIX))

    @cached_property
    def registry_lines(self) -> DataFrame:
        """The lines of the delivery's subscriber export."""
        return self.lake.read("registry_lines.parquet", schemas.REGISTRY_LINES_SCHEMA)

    @cached_property
    def rules(self) -> Rules:
        """The default rules with the event-to-service mapping stored in ``folder``."""
        return DEFAULT_RULES.with_services(
            self.lake.read("event_services.parquet", schemas.EVENT_SERVICES_SCHEMA)
        )
