"""Stream-stream join of succession links with the successor updates that confirm them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, lit, sequence, xxhash64

from sitebook.functions.dates import to_interval, time_bucket
from sitebook.functions.text import as_text
from sitebook.layout import UPDATED_AT, LINK_UPDATED_AT, PREDECESSOR, SUCCESSOR
from sitebook.operators.joins import (
    skew_aware_join,
    prefilter_sorted_by_keys,
    prefilter_by_keys,
)
from sitebook.plans.sites import site_field
from sitebook.sinks.tables import AppendLog
from sitebook.storage import Folder, materialize
from sitebook.streaming.base import StreamingJob

CONFIRMATION_WINDOW = timedelta(hours=72)


class ConfirmedSuccessions(StreamingJob):
    """Appends each pair of a link and an update of its successor within the confirmation window.

    Either side may arrive arbitrarily late, so state can never be evicted. Spark's built-in
    stream-stream join would keep it all in the state store, with a hot site's rows in one task.
    Instead, both sides go to a Parquet log by time slot, and a batch reads only nearby slots.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.events = AppendLog(folder / "events")
        self.pairs = AppendLog(folder / "pairs")

    def plan(self, links: DataFrame, updates: DataFrame) -> DataFrame:
        """Union both feeds into site events. Only update events have an ``update_id``."""
        link_events = links.select(
            as_text(SUCCESSOR).alias("new_siret"),
            col(LINK_UPDATED_AT).alias("time"),
            as_text(PREDECESSOR).alias("old_siret"),
        )
        update_events = updates.select(
            as_text("siret").alias("new_siret"),
            col(UPDATED_AT).alias("time"),
            "update_id",
            site_field("code_postal"),
        )
        return link_events.unionByName(update_events, allowMissingColumns=True).dropna(
            subset="time"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        flagged_events = batch.withColumn("is_new", lit(True))
        if self.events.exists(before=version):
            candidates = _get_candidate_events(self.events.read(before=version), batch)
            flagged_events = flagged_events.union(
                candidates.withColumn("is_new", lit(False))
            )
        events = materialize(
            flagged_events.groupBy(*batch.columns).agg(
                bool_and("is_new").alias("is_new")
            )
        )
        new = events.filter("is_new")
        existing = events.filter(~col("is_new"))
        sorted_events = new.select(
            *batch.columns, _event_time_slot()
        ).sortWithinPartitions("slot")
        self.events.append(sorted_events, version)
        self.pairs.append(
            _join_confirming_updates(new, events).union(
                _join_confirming_updates(existing, new)
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.pairs.read()


def _event_time_slot() -> Column:
    return time_bucket(col("time"), CONFIRMATION_WINDOW).alias("slot")


def _explode_adjacent_slots() -> Column:
    return explode(sequence(_event_time_slot() - 1, _event_time_slot() + 1)).alias(
        "slot"
    )


def _get_candidate_events(event_log: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a superset of the logged events that the batch may duplicate or join with."""
    site_slot_hash = xxhash64("new_siret", "slot")
    lookup_keys = batch.select("new_siret", _explode_adjacent_slots()).withColumn(
        "key", site_slot_hash
    )
    keyed_events = prefilter_sorted_by_keys(event_log, lookup_keys, "slot").withColumn(
        "key", site_slot_hash
    )
    return prefilter_by_keys(keyed_events, lookup_keys, "key").select(*batch.columns)


def _join_confirming_updates(
    link_events: DataFrame, update_events: DataFrame
) -> DataFrame:
    """Join the links in ``link_events`` to the updates in ``update_events`` that confirm them.

    The join key includes the time slot, so a link is compared only with updates within a few days.
    """
    links = link_events.filter(col("update_id").isNull()).select(
        "old_siret",
        "new_siret",
        col("time").alias("link_time"),
        _explode_adjacent_slots(),
    )
    updates = update_events.filter(col("update_id").isNotNull()).select(
        "new_siret",
        "update_id",
        col("time").alias("update_time"),
        "code_postal",
        _event_time_slot(),
    )
    joined = skew_aware_join(
        links,
        updates,
        ["new_siret", "slot"],
        "inner",
        spread_by=links.columns,
        right_repeats=True,
    )
    within_window = F.abs(col("update_time") - col("link_time")) <= to_interval(
        CONFIRMATION_WINDOW
    )
    return joined.filter(within_window).select(
        "old_siret", "new_siret", "link_time", "update_id", "update_time", "code_postal"
    )
