"""Persistent tables maintained from the update feed and the monthly geolocation releases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from sitebook.layout import UPDATED_AT, REQUIRED_ESTABLISHMENT_COLUMNS
from sitebook.maintenance.records import (
    VERSION_COLUMNS,
    get_newer_records,
    to_stock_records,
)
from sitebook.operators.rows import first_per_group
from sitebook.plans.extract import Enrichment
from sitebook.sinks.tables import KeyedTable, VersionedTable
from sitebook.storage import Folder, materialize

# Code columns stored per site. Deduplication keeps the row that sorts first on these columns.
RELEASE_CODES = ("qualite_xy", "plg_qp24", "plg_code_commune")


class EstablishmentStore:
    """Stores the current record of every site, with all stock columns and an ``update_id``."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, "siret")

    def load(self, establishments: DataFrame) -> None:
        """Initialize the store from a stock snapshot, unless it is already initialized."""
        self.table.rewrite(to_stock_records(establishments.distinct()), version=0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, writing only new sites and newer records."""
        self.table.replace(get_newer_records(updates, self.table.read_with_replaced()))

    def read(self) -> DataFrame:
        return self.table.read()


class ExtractStore:
    """Stores a national extract and tracks the source record version of each row."""

    def __init__(self, folder: Folder, enrichment: Enrichment):
        self.table = KeyedTable(folder, "siret")
        self.enrichment = enrichment

    def load(self, establishments: DataFrame) -> None:
        """Build the initial extract from a stock snapshot, unless the table already exists."""
        if not self.table.exists():
            projected = establishments.select(
                *REQUIRED_ESTABLISHMENT_COLUMNS, UPDATED_AT
            )
            records = materialize(to_stock_records(projected.distinct()))
            self.table.rewrite(self.enrichment.of_stock(records, keep=VERSION_COLUMNS))

    def refresh(self, updates: DataFrame) -> None:
        """Re-enrich only the sites that have a newer record, and replace all their rows."""
        changed = materialize(
            get_newer_records(updates, self.table.read_with_replaced())
        )
        self.table.replace(self.enrichment.of_updates(changed, keep=VERSION_COLUMNS))

    def read(self) -> DataFrame:
        return self.table.read().drop(*VERSION_COLUMNS)


class GeolocationStore:
    """Stores one row of codes per site seen in any release, with its latest ``merge_action``."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder)

    def load(self, release: DataFrame) -> None:
        """Initialize the store from a release, unless it is already initialized."""
        merge_action = lit("inserted").alias("merge_action")
        self.table.rewrite(
            _deduplicate_release_codes(release).select("*", merge_action), version=0
        )

    def merge(self, release: DataFrame) -> None:
        """Upsert a release's codes, retaining stored sites that are missing from the release.

        A release covers nearly every site, so the table is rewritten with one full outer join.
        """
        stored = self.table.read().alias("stored")
        released = _deduplicate_release_codes(release).alias("released")
        old = _join_side_codes("stored")
        new = _join_side_codes("released")
        merge_action = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "retained")
            .when(old == new, "unchanged")
            .otherwise("updated")
        )
        merged = stored.join(released, "siret", "full").select(
            "siret",
            coalesce(new, old).alias("codes"),
            merge_action.alias("merge_action"),
        )
        self.table.rewrite(merged.select("siret", "codes.*", "merge_action"))

    def read(self) -> DataFrame:
        return self.table.read()


def _deduplicate_release_codes(release: DataFrame) -> DataFrame:
    site_codes = release.filter(col("siret").isNotNull()).select(
        "siret", *RELEASE_CODES
    )
    sort_order = [asc_nulls_last(code) for code in RELEASE_CODES]
    return first_per_group(site_codes, ["siret"], sort_order, 1, "place").drop("place")


def _join_side_codes(table_alias: str) -> Column:
    """Return a struct of the codes from one side of the join, or null if it has no match."""
    codes = struct(*(f"{table_alias}.{code}" for code in RELEASE_CODES))
    return when(isnotnull(f"{table_alias}.siret"), codes)
