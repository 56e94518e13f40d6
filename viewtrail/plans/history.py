"""Subscriber registry history (SCD Type 2) and point-in-time event enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.operators import subscriptions
from viewtrail.sources.lake import Lake
from viewtrail.sources.stored import KeyedTable

_VERSION_DDL = (
    "userid string, device_type string, days bigint, valid_from date, valid_to date"
)


class RegistryHistory:
    """Version history of each set-top box, stored under ``folder``.

    Exports are applied oldest first, any number at a time. An update writes only previously open or
    new versions, and takes effect only once it is complete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._own = Lake(spark, folder)
        schema = StructType.fromDDL(f"{_VERSION_DDL}, last_listed date")
        self._table = KeyedTable(
            spark,
            self._own.path("history"),
            schema,
            [*subscriptions.BOX_KEY_COLUMNS, "valid_from"],
        )

    def update(self, exports: DataFrame) -> None:
        """Apply exports newer than the latest applied export and ignore the rest."""
        open_versions = self._table.read().filter(F.col("valid_to").isNull())
        applied_dates = [
            row.last_listed
            for row in open_versions.select("last_listed").distinct().collect()
        ]
        new_dates = [
            day
            for day in subscriptions.export_dates(exports)
            if all(day > latest for latest in applied_dates)
        ]
        if new_dates:
            new_exports = exports.filter(F.col("export_date") >= F.lit(new_dates[0]))
            self._table.upsert(
                subscriptions.box_versions(
                    new_exports, open_versions, applied_dates + new_dates
                ),
                str(new_dates[-1]),
            )

    def read(self) -> DataFrame:
        """Return one row per version, valid from ``valid_from`` to ``valid_to`` (exclusive; null if open-ended)."""
        return self._table.read().drop("last_listed")

    def enrich(self, log: DataFrame) -> None:
        """Overwrite the enriched events with an as-of join of ``log`` to the stored history."""
        self._own.write_events(
            subscriptions.enrich_as_of(log, self.read()), self._own.enriched_name
        )

    def enriched(self) -> DataFrame:
        """Read the enriched events, each with its user's registry version and tenure as of the event date."""
        schema = StructType(
            [*StructType.fromDDL(_VERSION_DDL), *schemas.LOG_SCHEMA[1:]]
        )
        return self._own.read(self._own.enriched_name, schema)
