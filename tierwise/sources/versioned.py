"""Versioned Parquet tables with atomic, idempotent commits.

Each version is written to its own directory and becomes visible only once it has a commit marker.
A job that fails mid-write therefore leaves the previous version readable, and replaying a committed
version is a no-op. Each table supports a single writer at a time. A job deletes the superseded versions
it wrote itself, so they do not accumulate in long-running streams; versions from earlier runs are never deleted.
"""

import posixpath
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tierwise.functions.columns import quoted
from tierwise.operators.ordering import get_latest_rows
from tierwise.session import create_small_dataframe
from tierwise.sources import files

# Compact the table into a new snapshot after this many change sets to keep reads cheap.
MAX_CHANGE_SETS = 16
_COMMIT_MARKER = "_COMMITTED"
_CHANGE_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]


class VersionedFolders:
    """Manages version subdirectories and their commit markers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written: set[int] = set()

    def path(self, version: int) -> str:
        """Return the directory path for a version."""
        return files.join(self.folder, f"{version:010d}")

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = files.glob_paths(
            self.spark, files.join(self.folder, "*", _COMMIT_MARKER)
        )
        return [
            int(posixpath.basename(posixpath.dirname(marker))) for marker in markers
        ]

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return files.exists(self.spark, files.join(self.path(version), _COMMIT_MARKER))

    def finish(self, version: int) -> None:
        """Commit a version by writing its marker file."""
        files.write_text(self.spark, files.join(self.path(version), _COMMIT_MARKER), "")
        self._written.add(version)

    def retire(self, before: int, keep: Collection[int] = ()) -> None:
        """Delete versions older than ``before`` that this instance committed, except those in ``keep``."""
        for version in sorted(v for v in self._written if v < before and v not in keep):
            files.remove_created_dir(self.spark, self.path(version))
            self._written.remove(version)


class AppendOnlyTable(VersionedFolders):
    """An append-only table that stores one batch per version."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        super().__init__(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, version: int, df: DataFrame) -> None:
        """Append a batch, unless this version is already committed."""
        if not self.has(version):
            df.select(*map(quoted, self.schema.names)).write.mode("overwrite").parquet(
                self.path(version)
            )
            self.finish(version)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = [
            self.path(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class VersionedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus later change sets.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._snapshots = AppendOnlyTable(
            spark, files.join(folder, "snapshots"), schema
        )
        self.schema = self._snapshots.schema
        self._changes = AppendOnlyTable(
            spark,
            files.join(folder, "changes"),
            StructType([*self.schema, *_CHANGE_FIELDS]),
        )
        self.keys = list(keys)

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, keys: Sequence[str]
    ) -> "VersionedTable | None":
        """Return the table in ``folder``, or None if it has no committed snapshot at version 0."""
        snapshots = VersionedFolders(spark, files.join(folder, "snapshots"))
        return (
            cls(spark, folder, spark.read.parquet(snapshots.path(0)).schema, keys)
            if snapshots.has(0)
            else None
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return (
            max(self._snapshots.versions() + self._changes.versions(), default=-1) + 1
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version (a list of at most one) and the change set versions after it.

        Scanning backwards keeps the cost independent of how many versions a long-running stream has accumulated.
        """
        change_versions = []
        for version in reversed(
            range(self.next_version() if before is None else before)
        ):
            if self._snapshots.has(version):
                return [version], change_versions
            if self._changes.has(version):
                change_versions.append(version)
        return [], change_versions

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        snapshot_versions, change_versions = self._parts(before)
        snapshot_df = self._snapshots.read(snapshot_versions)
        if not change_versions:
            return snapshot_df
        upserted_df = (
            self._last_changes(change_versions)
            .filter(~col("_deleted"))
            .drop("_deleted")
        )
        return upserted_df.unionByName(
            snapshot_df.join(
                self._changes.read(change_versions), self.keys, "left_anti"
            )
        )

    def _last_changes(self, versions: Sequence[int]) -> DataFrame:
        changes_df = self._changes.read(versions)
        return (
            get_latest_rows(changes_df, self.keys, ["_version"])
            if len(versions) > 1
            else changes_df
        ).drop("_version")

    def written(self, *versions: int) -> DataFrame:
        """Return the latest row per key from the given upsert versions, including rows marked as deleted."""
        return self._last_changes(versions).drop("_deleted")

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``df``, unless this version is already committed.

        The previous snapshot and its later change sets are retained for active readers and for replaying this version.
        Version 0 is also retained because :meth:`find` uses it to detect the table.
        """
        previous_snapshot, _ = self._parts(version)
        self._snapshots.append(version, df)
        if previous_snapshot:
            self._snapshots.retire(before=previous_snapshot[0], keep=[0])
            self._changes.retire(before=previous_snapshot[0] + 1)

    def upsert(
        self, version: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, unless this version is already committed.

        Rows matching ``delete_where`` delete their keys instead.
        """
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes_df = df.withColumns(
            {"_version": lit(version).cast("bigint"), "_deleted": is_deleted}
        )
        self._changes.append(version, changes_df)
        if len(self._parts(version + 1)[1]) >= MAX_CHANGE_SETS:
            self.replace(version, self.read(version + 1))
