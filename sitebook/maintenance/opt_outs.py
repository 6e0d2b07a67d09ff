"""A stored contact list from which sites are deleted when their owners opt out."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitebook.layout import OPTED_OUT
from sitebook.maintenance.records import (
    VERSION_COLUMNS,
    union_stock_and_updates,
    get_current_records,
)
from sitebook.operators.joins import skew_aware_join, prefilter_by_keys, exclude_keys
from sitebook.plans.sites import site_field, select_sites
from sitebook.sinks.tables import AppendLog, VersionedTable
from sitebook.storage import Folder

log = logging.getLogger(__name__)


class ContactStore:
    """Stores the ``contacts`` table (one row per site) and the ``deleted`` log of purged sirets."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder / "contacts")
        self.deleted = AppendLog(folder / "deleted")

    def load(self, establishments: DataFrame) -> None:
        """Initialize the store from a stock snapshot, unless it is already initialized."""
        self.table.rewrite(
            select_sites(establishments, "siren", "code_postal", "ville"), version=0
        )

    def purge(
        self, establishments: DataFrame, updates: DataFrame, legal_units: DataFrame
    ) -> None:
        """Delete sites whose current record or legal unit is marked as opted out.

        Sirets are logged before the table is rewritten to exclude all logged sirets, so the next
        run completes an interrupted purge. The rewrite is skipped if there is nothing to delete.
        Superseded versions written by this run are removed; those from earlier runs are reported
        in a warning and listed by ``table.superseded()``.
        """
        contacts = self.table.read()
        opted_out_units = legal_units.filter(
            col("statutDiffusionUniteLegale") == OPTED_OUT
        )
        opted_out_sirens = opted_out_units.select(site_field("siren")).distinct()

        site_opt_outs = contacts.join(
            _get_opted_out_sites(establishments, updates), "siret", "left_semi"
        )
        unit_opt_outs = skew_aware_join(
            contacts, opted_out_sirens, "siren", "left_semi", spread_by=["siret"]
        )
        sirets_to_delete = (
            site_opt_outs.select("siret")
            .union(unit_opt_outs.select("siret"))
            .distinct()
        )
        if self.deleted.exists():
            sirets_to_delete = sirets_to_delete.join(
                self.deleted.read(), "siret", "left_anti"
            )

        self.deleted.append(sirets_to_delete)
        deleted = self.deleted.read()
        if (
            not prefilter_by_keys(contacts, deleted, "siret")
            .join(deleted, "siret")
            .isEmpty()
        ):
            self.table.rewrite(exclude_keys(contacts, deleted, "siret"))
        self.table.remove_own_superseded()
        for path in self.table.superseded():
            log.warning("%s still holds purged contacts and should be removed", path)

    def read(self) -> DataFrame:
        return self.table.read()


def _get_opted_out_sites(establishments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return currently opted-out sites, without shuffling public sites that have no updates."""
    is_public = site_field("is_public")
    candidates = establishments.filter(~is_public).union(
        prefilter_by_keys(establishments, updates, "siret")
    )
    records = union_stock_and_updates(candidates, updates).select(
        "siret", *VERSION_COLUMNS, is_public
    )
    return get_current_records(records).filter(~col("is_public"))
