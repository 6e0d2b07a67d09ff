"""Stage snapshots so that a run has stable inputs while the sources are republished."""

from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from sitebook.sources.snapshots import Snapshots
from sitebook.storage import Folder

SNAPSHOT_KEYS = {
    "legal_units": "siren",
    "establishments": "siret",
    "geolocation": "siret",
}

_COMPLETE_MARKER = "_STAGED"


class StagedCopy(NamedTuple):
    """A complete copy of a snapshot, with the ``action`` taken: ``staged`` or ``reused``."""

    name: str
    path: str
    action: str


class StagingArea:
    """A staging directory with one subdirectory per snapshot and copy attempt.

    An attempt is valid only once it has a completion marker, written after its last file is
    committed. Interrupted attempts are skipped, so nothing has to be repaired or replaced.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def stage(self, sources: Snapshots) -> list[StagedCopy]:
        """Copy snapshots that are not yet staged, failing before any write if one is missing."""
        existing = {name: self._complete_copy(name) for name in sources._fields}
        pending = {
            name: self.folder.spark.read.parquet(source)
            for name, source in sources._asdict().items()
            if existing[name] is None
        }
        return [
            existing[name] or self._copy(name, pending[name])
            for name in sources._fields
        ]

    def write(self, name: str, df: DataFrame, path: str) -> None:
        """Write one snapshot unchanged, with all its rows and columns."""
        df.write.parquet(path)

    def _complete_copy(self, name: str) -> StagedCopy | None:
        snapshot_dir = self.folder / name
        for attempt in snapshot_dir.names():
            if (snapshot_dir / attempt / _COMPLETE_MARKER).exists():
                return StagedCopy(name, (snapshot_dir / attempt).path, "reused")
        return None

    def _copy(self, name: str, df: DataFrame) -> StagedCopy:
        attempt_dir = self.folder / name / f"copy-{uuid4().hex}"
        self.write(name, df, attempt_dir.path)
        attempt_dir.mark(_COMPLETE_MARKER)
        return StagedCopy(name, attempt_dir.path, "staged")


def describe_copies(spark: SparkSession, copies: list[StagedCopy]) -> DataFrame:
    """Return row and key counts per staged copy, to reconcile with the publisher's figures."""

    def compute_stats(copy: StagedCopy) -> DataFrame:
        key = col(SNAPSHOT_KEYS[copy.name])
        return spark.read.parquet(copy.path).agg(
            lit(copy.name).alias("snapshot_name"),
            lit(copy.action).alias("action"),
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
            count_if(key.isNull()).alias("null_key_count"),
        )

    return reduce(DataFrame.unionByName, map(compute_stats, copies))
