"""Monitor the update feed with daily counts and per-owner edit bursts.

Neither job uses an event-time watermark: replayed updates can be years old and must still count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, to_date, when

from sitebook.functions.dates import to_interval, time_bucket
from sitebook.layout import CLOSED, UPDATED_AT, POSTAL_CODE, STATE
from sitebook.operators.joins import prefilter_sorted_by_keys
from sitebook.plans.sites import site_field
from sitebook.sinks.tables import KeyedTable, VersionedTable
from sitebook.storage import Folder
from sitebook.streaming.base import DeduplicatingStreamingJob

LATE_AFTER = timedelta(hours=72)
BURST_GAP = timedelta(minutes=30)


class DailyActivity(DeduplicatingStreamingJob):
    """Counts updates, closed records and late arrivals by event date and department.

    Each batch adds its new updates to the stored counts, regardless of their event date.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, ["received_at", UPDATED_AT, POSTAL_CODE, STATE])
        self.counts = VersionedTable(folder / "counts")

    def store_new(self, updates: DataFrame, version: int) -> None:
        group_keys = ["event_day", "department"]
        is_late = col("received_at") > col(UPDATED_AT) + to_interval(LATE_AFTER)
        by_day = updates.groupBy(
            to_date(UPDATED_AT).alias("event_day"), site_field("department")
        )
        counts = by_day.agg(
            count("*").alias("update_count"),
            count_if(col(STATE) == CLOSED).alias("closed_count"),
            count_if(is_late).alias("late_count"),
        )
        if self.counts.exists(before=version):
            combined = counts.union(self.counts.read(before=version))
            counts = combined.groupBy(*group_keys).sum().toDF(*counts.columns)
        self.counts.rewrite(counts, version)

    def read(self) -> DataFrame:
        return self.counts.read()


class OwnerEditBursts(DeduplicatingStreamingJob):
    """Sessionizes each owner's edits into bursts with no gap longer than ``BURST_GAP``.

    A late edit may merge two stored sessions. Spark's session windows could only support that by
    retaining and re-emitting every session indefinitely. Instead, sessions are stored per owner
    and day, a batch rewrites only the affected days, and those spanning midnight merge on read.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, ["siren", UPDATED_AT, STATE])
        self.bursts = KeyedTable(folder / "bursts", "owner_day")

    def plan(self, updates: DataFrame) -> DataFrame:
        return super().plan(updates.dropna(subset="siren"))

    def store_new(self, updates: DataFrame, version: int) -> None:
        owner_day = concat_ws("/", to_date(UPDATED_AT), "siren")
        edits = updates.withColumns(
            {"siren": site_field("siren"), "owner_day": owner_day}
        )
        # Edits in the same BURST_GAP-wide bucket always share a session. Pre-aggregating them
        # limits each owner's window partition to a few dozen rows per day, regardless of volume.
        bucket = time_bucket(col(UPDATED_AT), BURST_GAP).alias("slot")
        sessions = (
            edits.groupBy("owner_day", "siren", bucket)
            .agg(
                F.min(UPDATED_AT).alias("burst_start"),
                F.max(UPDATED_AT).alias("burst_end"),
                count("*").alias("update_count"),
                count_if(col(STATE) == CLOSED).alias("closed_count"),
            )
            .drop("slot")
        )
        if self.bursts.exists(before=version):
            stored = prefilter_sorted_by_keys(
                self.bursts.read(before=version), edits, "owner_day"
            )
            affected_keys = edits.select("owner_day").distinct()
            sessions = sessions.unionByName(
                stored.join(affected_keys, "owner_day", "left_semi")
            )
        self.bursts.replace(_merge_sessions(sessions, "owner_day", "siren"), version)

    def read(self) -> DataFrame:
        return _merge_sessions(self.bursts.read(), "siren")


def _merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``BURST_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = col("burst_start") <= previous_end + to_interval(BURST_GAP)
    return (
        sessions.withColumn(
            "opens_at", when(same_session, None).otherwise(col("burst_start"))
        )
        .withColumn("burst_start", F.max("opens_at").over(window))
        .groupBy(*keys, "burst_start")
        .agg(
            F.max("burst_end").alias("burst_end"),
            F.sum("update_count").alias("update_count"),
            F.sum("closed_count").alias("closed_count"),
        )
    )
