"""Shared streaming components: the file source, deduplication and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sitebook.operators.joins import prefilter_sorted_by_keys
from sitebook.sinks.tables import AppendLog
from sitebook.storage import Folder, materialize, materialization_scope


def read_feed(input_dir: Folder, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or any of its subdirectories."""
    reader = input_dir.spark.readStream.schema(schema)
    return reader.option("recursiveFileLookup", True).parquet(input_dir.path)


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory.

    Spark retries an uncommitted batch with the same ID. To stay idempotent, ``store`` reads its
    tables as they were before the batch's version and writes that version, and a table that
    already has the version ignores the write. Version 0 is reserved for the initial load.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self) -> None:
        """Write the initial contents of the job's tables, if any."""

    @abstractmethod
    def plan(self, *feeds: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input feeds."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Update the job's tables with one micro-batch of the plan's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 hour"``."""
        self.prepare()
        writer = self.plan(*feeds).writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*feeds, availableNow=True).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Cache eagerly so the batch is read once and downstream joins have size statistics.
        batch.persist().count()
        try:
            with materialization_scope():
                self.store(batch, batch_id + 1)
        finally:
            batch.unpersist()


class DeduplicatingStreamingJob(StreamingJob):
    """A job that processes each update exactly once, even if it arrives late or out of order.

    There is no watermark. Processed IDs are logged by ``received_at`` date, which is the same for
    all duplicates of an update, so a batch reads the log only for the dates it contains.
    """

    def __init__(self, folder: Folder, columns: Sequence[str]):
        super().__init__(folder)
        self.columns = columns
        self.seen = AppendLog(folder / "seen")

    @abstractmethod
    def store_new(self, updates: DataFrame, version: int) -> None:
        """Like ``store``, but given only new updates, with ``update_id`` and the job's columns."""

    def plan(self, updates: DataFrame) -> DataFrame:
        arrival_day = unix_date(to_date("received_at")).alias("arrival_day")
        return updates.select("update_id", *self.columns, arrival_day)

    def store(self, batch: DataFrame, version: int) -> None:
        new_updates = batch.distinct()
        if self.seen.exists(before=version):
            seen = prefilter_sorted_by_keys(
                self.seen.read(before=version), batch, "arrival_day"
            )
            new_updates = new_updates.join(seen, "update_id", "left_anti")
        new_updates = materialize(new_updates)
        self.store_new(new_updates.drop("arrival_day"), version)
        new_ids = new_updates.select("arrival_day", "update_id")
        self.seen.append(new_ids.sortWithinPartitions("arrival_day"), version)
