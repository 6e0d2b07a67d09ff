"""Versioned Parquet tables for incremental jobs, stored as one folder per version.

Each version is published atomically and is immutable. A failed write leaves the table
unchanged, and writing a version that already exists is a no-op, which gives streaming batches
exactly-once semantics.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sitebook.operators.joins import (
    skew_aware_join,
    estimate_size_bytes,
    sort_for_write,
    exclude_keys,
)
from sitebook.storage import Folder, atomic_publish

_FULL = "full"
_CHANGES = "changes"
_MERGED = "merged"
_APPENDED = "appended"

# Compaction rewrites the full snapshot only once the change sets reach this fraction of its size.
_REWRITE_THRESHOLD = 0.25


class _VersionedFolders:
    """Base class for tables stored as ``<version>-<kind>`` subfolders that share a schema."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._schema: StructType | None = None
        self._written: set[int] = set()

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version exists, considering only those below ``before`` if given."""
        return bool(self._versions(before))

    def _versions(self, before: int | None = None) -> dict[int, str]:
        name_parts = (name.split("-") for name in self.folder.names())
        versions = {int(number): kind for number, kind in name_parts}
        return {n: kind for n, kind in versions.items() if before is None or n < before}

    def _subfolder(self, version: int, kind: str) -> Folder:
        return self.folder / f"{version:010d}-{kind}"

    def _publish(self, df: DataFrame, version: int | None, kind: str) -> None:
        published_versions = self._versions()
        if version is None:
            version = max(published_versions, default=-1) + 1
        if version not in published_versions:
            with atomic_publish(self._subfolder(version, kind)) as path:
                df.write.parquet(path)
            self._schema = df.schema
            self._written.add(version)

    def _load(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        paths = [
            self._subfolder(version, kind).path for version, kind in versions.items()
        ]
        self._schema = self._schema or self.folder.spark.read.parquet(paths[-1]).schema
        return self.folder.spark.read.schema(self._schema).parquet(*paths)


class AppendLog(_VersionedFolders):
    """An append-only table."""

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self._publish(df, version, _APPENDED)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those appended in versions below ``before``."""
        return self._load(self._versions(before))


class VersionedTable(_VersionedFolders):
    """A table overwritten by publishing a new full snapshot, without affecting active readers."""

    def rewrite(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df, version, _FULL)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._load(self._live(before))

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy can delete."""
        return [
            self._subfolder(version, kind).path
            for version, kind in self._dead().items()
        ]

    def remove_own_superseded(self) -> None:
        """Delete only the superseded versions that were written by this instance."""
        for version, kind in self._dead().items():
            if version in self._written:
                self._subfolder(version, kind).remove()

    def _dead(self) -> dict[int, str]:
        live_versions = self._live(None)
        older_versions = self._versions(before=max(live_versions, default=0))
        return {
            version: kind
            for version, kind in older_versions.items()
            if version not in live_versions
        }

    def _live(self, before: int | None) -> dict[int, str]:
        """Return the latest full snapshot and later versions not superseded by compaction."""
        versions = self._versions(before)

        def get_latest_version(*kinds: str) -> int:
            return max(
                (version for version, kind in versions.items() if kind in kinds),
                default=0,
            )

        snapshot_version = get_latest_version(_FULL)
        start_version = get_latest_version(_FULL, _MERGED)
        return {
            n: kind
            for n, kind in versions.items()
            if n == snapshot_version or n >= start_version
        }


class KeyedTable(VersionedTable):
    """A merge-on-read table that supports upserts by key, writing only the new rows.

    It consists of a full snapshot and subsequent change sets. Once there are ``max_change_sets``
    change sets, the next upsert compacts them into one to keep reads cheap. The snapshot is
    rewritten only when they reach ``_REWRITE_THRESHOLD`` of its size. Files are sorted by key, so
    point lookups avoid a full scan, and reads shuffle few unchanged rows.
    """

    def __init__(self, folder: Folder, key: str, max_change_sets: int = 16):
        super().__init__(folder)
        self.key = key
        self.max_change_sets = max_change_sets

    def rewrite(self, df: DataFrame, version: int | None = None) -> None:
        super().rewrite(sort_for_write(df, self.key), version)

    def read(self, before: int | None = None) -> DataFrame:
        return self._apply(*self._parts(before))

    def read_with_replaced(self, before: int | None = None) -> DataFrame:
        """Read the table without merging, which avoids a join but may include superseded rows.

        This is sufficient for callers that take the maximum row per key, provided that
        rows are only ever replaced by greater ones.
        """
        return self._load(self._live(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Keys must not be null."""
        live_versions = self._live(version)
        if not live_versions:
            self.rewrite(df, version)
        elif len(live_versions) <= self.max_change_sets:
            changes = df.select(
                *self._load(live_versions).columns
            ).sortWithinPartitions(self.key)
            self._publish(changes, version, _CHANGES)
        else:
            self._compact(df, version)

    def _compact(self, df: DataFrame, version: int | None) -> None:
        snapshot, *change_sets = self._parts(version)
        if sum(
            map(estimate_size_bytes, change_sets)
        ) < _REWRITE_THRESHOLD * estimate_size_bytes(snapshot):
            merged_changes = self._apply(*change_sets, df)
            self._publish(sort_for_write(merged_changes, self.key), version, _MERGED)
        else:
            self.rewrite(self._apply(snapshot, *change_sets, df), version)

    def _parts(self, before: int | None) -> list[DataFrame]:
        return [
            self._load({version: kind}) for version, kind in self._live(before).items()
        ]

    def _apply(self, base_df: DataFrame, *change_sets: DataFrame) -> DataFrame:
        if not change_sets:
            return base_df
        indexed_change_sets = (
            df.withColumn("_set", lit(n)) for n, df in enumerate(change_sets)
        )
        changes = reduce(DataFrame.unionByName, indexed_change_sets)
        latest_set_by_key = changes.groupBy(self.key).agg(F.max("_set").alias("_set"))
        unchanged_df = exclude_keys(base_df, latest_set_by_key, self.key)
        upserted_df = skew_aware_join(
            changes, latest_set_by_key, [self.key, "_set"], "left_semi"
        ).drop("_set")
        return unchanged_df.unionByName(upserted_df).select(*base_df.columns)
