"""Backfill a streaming job by replaying feeds stored as tables."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from sitebook.maintenance.records import assign_arrival_batch
from sitebook.storage import Folder, temporary_folder
from sitebook.streaming.base import StreamingJob, read_feed


class StoredFeed(NamedTuple):
    """A feed stored as a table, with the name of its arrival timestamp column."""

    name: str
    rows: DataFrame
    arrived_at: str


def replay(job: StreamingJob, *feeds: StoredFeed, batches: int) -> DataFrame:
    """Replay the feeds in arrival order, run the job on each batch, and return its result.

    Files land in ``inbox/<feed name>`` under the job's directory. The job resumes from its
    checkpoint for each batch, so it can later continue with live files that arrive there.
    """
    input_dirs = [job.folder / "inbox" / feed.name for feed in feeds]
    for input_dir in input_dirs:
        input_dir.create()
    streams = [
        read_feed(input_dir, feed.rows.schema)
        for input_dir, feed in zip(input_dirs, feeds)
    ]

    with temporary_folder(job.folder) as temp_dir:
        feed_batches = [
            _write_feed_batches(feed, temp_dir / feed.name, batches) for feed in feeds
        ]
        for batch_idx in range(batches):
            for input_dir, batch_dirs in zip(input_dirs, feed_batches):
                if batch_dirs[batch_idx].exists():
                    batch_dirs[batch_idx].move_to(
                        input_dir / f"replay-{batch_idx}-{uuid4().hex}"
                    )
            job.catch_up(*streams)
    return job.read()


def _write_feed_batches(feed: StoredFeed, folder: Folder, batches: int) -> list[Folder]:
    """Write one partition per batch in one parallel pass. Only the first is guaranteed to exist."""
    batched = feed.rows.withColumn(
        "delivery", assign_arrival_batch(feed.rows, feed.arrived_at, batches)
    )
    batched.write.partitionBy("delivery").parquet(folder.path)
    batch_dirs = [folder / f"delivery={batch_idx}" for batch_idx in range(batches)]
    if not batch_dirs[0].exists():
        feed.rows.limit(0).write.parquet(batch_dirs[0].path)
    return batch_dirs
