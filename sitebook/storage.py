"""File system helpers for directory listing, atomic publishing and intermediate tables.

All paths go through Spark's Hadoop file system, using the session's credentials.
Nothing is ever overwritten, and only directories created here are removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class Folder:
    """A path on any file system that Spark can read. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.create((self / name)._location, False).close()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def move_to(self, target: "Folder") -> None:
        """Rename the directory so that all its files appear at ``target`` atomically."""
        target.require_absent()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only for directories created by this run."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Defer ``remove`` until application exit, as lazy DataFrames may still read the files."""
        self._files.deleteOnExit(self._location)


@contextmanager
def temporary_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a hidden temporary directory, and delete it with any remaining contents on exit."""
    temp_dir = parent / f"_draft-{uuid4().hex}"
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def atomic_publish(target: Folder) -> Iterator[str]:
    """Yield a temporary path that is renamed to ``target`` only if the block succeeds.

    Readers and restarted jobs can therefore assume that an existing directory is complete.
    """
    target.require_absent()
    with temporary_folder(target.parent) as temp_dir:
        yield temp_dir.path
        temp_dir.move_to(target)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitebook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path in the shared directory."""
    return shared_folder(spark) / f"sitebook/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return a job's output directory: ``path`` if given, otherwise a new shared directory."""
    return Folder(spark, path) if path else new_folder(spark, prefix)


@contextmanager
def materialization_scope() -> Iterator[None]:
    """Delete data materialized in the block on block exit rather than on application exit.

    A long-running stream would otherwise accumulate intermediate files from every batch.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it gives
    downstream steps column pruning, filter pushdown and accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "step")
    rows.write.parquet(folder.path)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)
