"""Read the Parquet tables of one register release."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import GEOLOCATION_CODES, GEOLOCATION_MEASURES
from sitebook.operators.columns import require_columns, resolve_columns


class Snapshots(NamedTuple):
    """Paths to the three source snapshots of an extract."""

    legal_units: str
    establishments: str
    geolocation: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "Snapshots":
        return cls(*(table_path(data_dir, name) for name in cls._fields))

    def read(self, spark: SparkSession) -> tuple[DataFrame, ...]:
        """Read the raw legal unit, establishment and geolocation snapshots."""
        return tuple(spark.read.parquet(path) for path in self)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def normalize_release(release: DataFrame) -> DataFrame:
    """Lowercase geolocation column names, and cast codes to string and measures to double."""
    types = {name.lower(): "string" for name in GEOLOCATION_CODES}
    types |= dict.fromkeys(GEOLOCATION_MEASURES, "double")
    return require_columns(resolve_columns(release, types), ["siret"], "geolocation")


class Register:
    """A directory with one ``<table>.parquet`` per table. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table without any transformation."""
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @cached_property
    def establishments(self) -> DataFrame:
        """The site snapshot. Rows with the same siret are exact duplicates."""
        return self.table("establishments")

    @cached_property
    def legal_units(self) -> DataFrame:
        """The legal unit snapshot. A siren may appear multiple times with different names."""
        return self.table("legal_units")

    @cached_property
    def geolocation(self) -> DataFrame:
        """The latest geolocation release. A siret may have zero or more positions."""
        return normalize_release(self.table("geolocation"))

    @cached_property
    def prior_geolocation(self) -> DataFrame:
        """The previous month's geolocation release."""
        return normalize_release(self.table("geolocation_prior"))

    @cached_property
    def updates(self) -> DataFrame:
        """Full site records changed since the snapshot. Rows sharing an update_id are identical."""
        return self.table("establishment_updates")

    @cached_property
    def succession_links(self) -> DataFrame:
        """Links from a site to the successor that took over its business."""
        return self.table("succession_links")

    @cached_property
    def labels(self) -> DataFrame:
        """The manually maintained district lookup (``qpv_code``, ``nom_qpv``). Codes may repeat."""
        return self.table("zone_labels").selectExpr(
            "code_qp AS qpv_code", "lib_qp AS nom_qpv"
        )

    @cached_property
    def atlas(self) -> DataFrame:
        """The district boundaries, with one GeoJSON file per row in ``content``."""
        return self.table("zone_outlines")
