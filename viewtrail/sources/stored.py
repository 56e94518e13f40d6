"""Two Parquet table layouts that let incremental jobs restart safely after any interruption.

Writes are idempotent: each is labelled with its source delivery or micro-batch, and replaying a label never
duplicates rows. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail.sources import files
from viewtrail.sources.days import WEEK_COLUMN, DateFilter, repartition_by_week

TOMBSTONE_COLUMN = "_removed"
COMPACT_AFTER = 50

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a file name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
        )
    return label


def replace_partitions(df: DataFrame, folder: str, *partition_cols: str) -> None:
    """Overwrite only the partitions of ``folder`` for which ``df`` has rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(folder)


def read_partitions(
    spark: SparkSession, folder: str, schema: StructType, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partition directories without listing others. Return an empty DataFrame if none are given."""
    if not partitions:
        return spark.createDataFrame([], schema).limit(0)
    paths = [files.join_path(folder, partition) for partition in partitions]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


@dataclass(frozen=True)
class HistoryTable:
    """A history table partitioned as ``folder/week=.../batch=...``, so each batch reads only the dates it affects."""

    spark: SparkSession
    folder: str
    schema: StructType
    time: str

    def record(self, rows: DataFrame, label: str) -> None:
        """Write one batch, overwriting the output of any previous attempt."""
        labelled_df = rows.select(*self.schema.names, F.lit(label).alias("batch"))
        replace_partitions(
            repartition_by_week(labelled_df, self.time, "batch"),
            self.folder,
            WEEK_COLUMN,
            "batch",
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._weeks()).select(*self.schema.names)

    def around(self, rows: DataFrame, label: str, margin_days: int = 0) -> DataFrame:
        """Read the history for the dates in ``rows``, excluding batch ``label``. The result may include other dates."""
        if not self._weeks():
            return self.read()
        date_filter = DateFilter.of(rows, self.time, margin_days)
        return self.in_weeks(date_filter, label).filter(
            date_filter.may_touch(self.time)
        )

    def in_weeks(self, date_filter: DateFilter, label: str) -> DataFrame:
        """Read the history for the weeks in ``date_filter``, excluding batch ``label``."""
        target_partitions = {
            f"{WEEK_COLUMN}={week or _NULL_PARTITION}" for week in date_filter.weeks
        }
        history = self._scan(
            [week for week in self._weeks() if week in target_partitions]
        )
        return history.filter(F.col("batch") != label).select(*self.schema.names)

    def _weeks(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith(f"{WEEK_COLUMN}=")
        ]

    def _scan(self, week_partitions: Sequence[str]) -> DataFrame:
        schema = (
            StructType([*self.schema]).add(WEEK_COLUMN, "date").add("batch", "string")
        )
        return read_partitions(self.spark, self.folder, schema, week_partitions)


class Commit(NamedTuple):
    """A committed write; ``kind`` is ``snapshot`` for the full table or ``changes`` for an upsert."""

    version: int
    kind: str
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where an upsert replaces all rows for the incoming keys without rewriting other keys.

    Each write goes to a new ``version=N`` directory and becomes visible atomically once its marker exists in
    ``_commits``. Readers merge the changes into the latest snapshot, and the table is compacted after
    ``compact_after`` upserts. Set it to None for a table that grows with every upsert: compaction then runs
    whenever the number of writes has doubled, which keeps the amortized cost per upsert constant.
    Old versions are never deleted here because readers may still be using them; `superseded` lists them.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int | None = COMPACT_AFTER

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._commits())

    def replace(self, rows: DataFrame, label: str = "snapshot") -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(rows, "snapshot", label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows`` unless ``label`` is already committed. A row with `TOMBSTONE_COLUMN` set deletes its key."""
        if self.has(label):
            return
        self._commit(rows, "changes", label)
        active_commits = self._current()
        if len(active_commits) > (
            self.compact_after or max(COMPACT_AFTER, active_commits[0].version)
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot to speed up reads."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first commit."""
        versions = [commit.version for commit in self._current()]
        schema = (
            StructType([*self.schema])
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("version", "long")
        )
        rows = read_partitions(
            self.spark, self.folder, schema, [f"version={n}" for n in versions]
        )
        if len(versions) > 1:
            latest_versions = (
                rows.filter(F.col("version") > versions[0])
                .groupBy(F.struct(*self.keys).alias("_key"))
                .agg(F.max("version").alias("_newest"))
            )
            is_superseded = (F.struct(*self.keys) == F.col("_key")) & (
                F.col("version") < F.col("_newest")
            )
            rows = rows.join(latest_versions, is_superseded, "left_anti")
        return rows.filter(~F.col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need."""
        superseded_commits = sorted(set(self._commits()) - set(self._current()))
        return [
            files.join_path(self.folder, f"version={commit.version}")
            for commit in superseded_commits
        ]

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        version = max((commit.version for commit in self._commits()), default=0) + 1
        marker_path = files.join_path(
            self.folder, "_commits", f"{version}.{kind}.{validate_label(label)}"
        )
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        output_df = rows.select(
            *self.schema.names, is_tombstone.alias(TOMBSTONE_COLUMN)
        )
        output_df.write.mode("overwrite").parquet(
            files.join_path(self.folder, f"version={version}")
        )
        files.touch(self.spark, marker_path)

    def _commits(self) -> list[Commit]:
        markers = files.list_names(self.spark, files.join_path(self.folder, "_commits"))
        parts = (marker.split(".", 2) for marker in markers)
        return sorted(
            Commit(int(version), kind, label) for version, kind, label in parts
        )

    def _current(self) -> list[Commit]:
        commits = self._commits()
        snapshot_version = max(
            (commit.version for commit in commits if commit.kind == "snapshot"),
            default=0,
        )
        return [commit for commit in commits if commit.version >= snapshot_version]
