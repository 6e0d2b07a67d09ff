"""Streaming jobs that produce extract rows and sales leads from site updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from sitebook.layout import REQUIRED_ESTABLISHMENT_COLUMNS
from sitebook.operators.columns import move_columns_to_front
from sitebook.operators.joins import prefilter_sorted_by_keys
from sitebook.plans.extract import Enrichment, with_district_label
from sitebook.plans.sites import (
    filter_active,
    get_site_districts,
    site_field,
    select_sites,
)
from sitebook.sinks.tables import AppendLog, KeyedTable
from sitebook.storage import Folder
from sitebook.streaming.base import DeduplicatingStreamingJob, StreamingJob


class EnrichedUpdates(DeduplicatingStreamingJob):
    """Enriches each update and appends the resulting extract rows to a Parquet table.

    Joins run per batch because stream-static joins would aggregate and shuffle the national
    tables on every batch. Those tables are reduced to lookups and stored once, on the first run,
    and each batch looks up only its own keys.
    """

    def __init__(self, folder: Folder, enrichment: Enrichment):
        super().__init__(folder, REQUIRED_ESTABLISHMENT_COLUMNS)
        self.enrichment = enrichment
        self.lookups = KeyedTable(folder / "names", "siren"), KeyedTable(
            folder / "codes", "siret"
        )
        self.rows = AppendLog(folder / "extract_rows")

    def prepare(self) -> None:
        for table, lookup in zip(self.lookups, self.enrichment.lookups()):
            table.rewrite(lookup, version=0)

    def store_new(self, updates: DataFrame, version: int) -> None:
        keys = updates.select(site_field("siren"), site_field("siret"))
        lookups = (
            prefilter_sorted_by_keys(table.read(), keys, table.key)
            for table in self.lookups
        )
        enriched = self.enrichment.from_lookups(updates, *lookups, keep=["update_id"])
        self.rows.append(move_columns_to_front(enriched, ["update_id"]), version)

    def read(self) -> DataFrame:
        return self.rows.read()


class NewDistrictLeads(StreamingJob):
    """Emits a lead on the first update of each active, public district site not in the snapshot.

    District sirets missing from the snapshot are stored once, on the first run. The leads table
    also serves as deduplication state, so each site is emitted only once.
    """

    def __init__(
        self,
        folder: Folder,
        establishments: DataFrame,
        geolocation: DataFrame,
        labels: DataFrame | None,
    ):
        super().__init__(folder)
        self.establishments = establishments
        self.geolocation = geolocation
        self.labels = labels
        self.awaited = KeyedTable(folder / "awaited", "siret")
        self.leads = AppendLog(folder / "leads")

    def prepare(self) -> None:
        candidates = get_site_districts(self.geolocation).join(
            select_sites(self.establishments), "siret", "left_anti"
        )
        self.awaited.rewrite(candidates, version=0)

    def plan(self, updates: DataFrame) -> DataFrame:
        event = struct(
            "received_at", "update_id", *map(site_field, ("siren", "code_postal"))
        )
        public_updates = filter_active(updates).filter(site_field("is_public"))
        return public_updates.select(site_field("siret"), event.alias("sighting"))

    def store(self, batch: DataFrame, version: int) -> None:
        candidates = prefilter_sorted_by_keys(self.awaited.read(), batch, "siret")
        if self.leads.exists(before=version):
            emitted = prefilter_sorted_by_keys(
                self.leads.read(before=version), batch, "siret"
            )
            candidates = candidates.join(emitted, "siret", "left_anti")
        first_events = batch.groupBy("siret").agg(F.min("sighting").alias("first"))
        leads = first_events.join(candidates, "siret").select(
            "siret", "first.*", "qpv_code"
        )
        labelled = with_district_label(leads, self.labels).sortWithinPartitions("siret")
        self.leads.append(
            move_columns_to_front(labelled, ["siret", "update_id"]), version
        )

    def read(self) -> DataFrame:
        return self.leads.read()
