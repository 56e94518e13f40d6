"""Jobs that ingest raw deliveries into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.operators import cleaning, quality
from viewtrail.session import cached, run_concurrently
from viewtrail.sources import landing
from viewtrail.sources.days import DateFilter
from viewtrail.sources.lake import Lake

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def build_lake(landing_folder: str, lake: Lake) -> None:
    """Overwrite the log, users and enriched datasets with the contents of a landing folder.

    The enriched dataset is built by joining the stored log and users, so the raw text is parsed only once.
    """
    log = cleaning.clean_log(landing.scan_log_files(lake.spark, landing_folder))
    users = cleaning.clean_users(
        landing.scan_registry_lines(lake.spark, landing_folder)
    )
    writes = [
        lambda: lake.write_events(log, lake.log_name),
        lambda: lake.write(users, lake.users_name),
    ]
    run_concurrently(lake.spark, writes)
    lake.write_events(cleaning.enrich_log(lake.log(), lake.users()), lake.enriched_name)


def quarantine_log_records(lines: DataFrame, lake: Lake) -> None:
    """Validate numbered raw lines, writing valid events to `ACCEPTED` and rejected records to `QUARANTINE`.

    A rejected record keeps its source location, rejection reason and raw line, so it can be repaired and resent.
    """
    is_rejected = F.col("reason").isNotNull()
    records = quality.with_rejection_reason(cleaning.decode_log_records(lines))
    records = records.withColumn("line", F.when(is_rejected, F.col("line")))
    with cached(
        cleaning.clean_records(records, keep=schemas.QUARANTINE_SCHEMA.names)
    ) as validated:
        lake.write(
            validated.filter(~is_rejected).select(*schemas.LOG_SCHEMA.names), ACCEPTED
        )
        lake.write(
            validated.filter(is_rejected).select(*schemas.QUARANTINE_SCHEMA.names),
            QUARANTINE,
        )


def merge_resent_events(lines: DataFrame, lake: Lake) -> None:
    """Deduplicate a raw delivery and append the events that are not already in the stored log.

    Existing files are never rewritten. An interrupted run may have appended some of the events; the next run
    finds them in the log and appends only the rest.
    """
    if lake.is_streamed(lake.log_name):
        raise ValueError(
            f"{lake.path(lake.log_name)} is fed by a stream; its readers would miss merged rows"
        )
    with cached(cleaning.clean_log(lines).distinct()) as incoming:
        new_events = quality.find_new_rows(
            incoming, lake.log_around(DateFilter.of(incoming, "sessiontimestamp"))
        )
        lake.write_events(
            new_events.withColumn("origin", F.lit("inserted")),
            lake.log_name,
            mode="append",
        )


def log_with_origin(lake: Lake) -> DataFrame:
    """Read the log with an ``origin`` column: ``inserted`` for rows added by a merge, otherwise ``stored``."""
    log = lake.read(
        lake.log_name, StructType([*schemas.LOG_SCHEMA]).add("origin", "string")
    )
    return log.fillna({"origin": "stored"})
