"""Jobs that build the extract and prepare its inputs from a directory of register tables.

Export jobs write to ``output_dir`` and return the rows written. The default output is a new
directory under the cluster's shared folder.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from sitebook.functions.dates import try_parse_date
from sitebook.layout import CREATED_ON, DEFAULT_DEPARTMENT, POSTAL_CODE, STOCK_DATE
from sitebook.operators.rows import min_per_key
from sitebook.plans.extract import enrich, build_department_extracts
from sitebook.plans.labels import prepare_delivery_label_file
from sitebook.plans.prepare import (
    clean_establishments,
    select_geolocation_codes,
    get_owner_names,
)
from sitebook.plans.sourcing import SourcingRun
from sitebook.sinks.csv_files import read_spreadsheet_csv, write_spreadsheet_csv
from sitebook.sinks.export import export_by_department
from sitebook.sources.label_files import parse_label_entries, read_labels
from sitebook.sources.snapshots import Register, Snapshots
from sitebook.storage import Folder, output_folder


def sourcing_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    department: str | None = DEFAULT_DEPARTMENT,
    mainland_only: bool = True,
    as_of: date = STOCK_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one department's sites with owner, address, age and priority-district status."""
    run = SourcingRun(
        Snapshots.in_folder(data_dir),
        output_folder(spark, output_dir, "extract").path,
        prepare_delivery_label_file(spark, data_dir),
        department=department,
        mainland_only=mainland_only,
        as_of=as_of,
    )
    return run.execute(spark).read()


def sourcing_extract_france(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STOCK_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the national extract."""
    return sourcing_extract(
        spark, data_dir, department=None, as_of=as_of, output_dir=output_dir
    )


def sourcing_extract_repaired(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STOCK_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the national extract after applying confirmed repairs to IDs and postal codes."""
    run = SourcingRun(
        Snapshots.in_folder(data_dir),
        output_folder(spark, output_dir, "extract").path,
        prepare_delivery_label_file(spark, data_dir),
        department=None,
        as_of=as_of,
        repair=True,
    )
    return run.execute(spark).read()


def sourcing_extract_overseas(
    spark: SparkSession,
    data_dir: str,
    *,
    department: str = "974",
    as_of: date = STOCK_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export an overseas department, keeping its geolocation in any coordinate system."""
    return sourcing_extract(
        spark,
        data_dir,
        department=department,
        mainland_only=False,
        as_of=as_of,
        output_dir=output_dir,
    )


def sourcing_extract_by_department(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STOCK_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export every department separately, from a single pass over the snapshots."""
    started_at = datetime.now()
    labels = read_labels(spark, prepare_delivery_label_file(spark, data_dir))
    snapshots = Snapshots.in_folder(data_dir).read(spark)
    extracts = build_department_extracts(*snapshots, labels, as_of=as_of)
    exports = export_by_department(
        extracts, output_folder(spark, output_dir, "extract"), started_at
    )
    if not exports:
        return extracts.limit(0)
    exported_df = spark.read.parquet(
        *(export.parquet.path for export in exports.values())
    )
    return exported_df.select(substring("code_postal", 1, 2).alias("department"), "*")


def extract_without_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    department: str | None = DEFAULT_DEPARTMENT,
    as_of: date = STOCK_DATE,
    label_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a department without a usable label file, so labels fall back to district codes."""
    output = output_folder(spark, output_dir, "extract")
    label_file = label_file or (Folder(spark, data_dir) / "labels.csv").path
    run = SourcingRun(
        Snapshots.in_folder(data_dir),
        output.path,
        label_file,
        department=department,
        as_of=as_of,
    )
    return run.execute(spark).read()


def enrich_establishments(
    spark: SparkSession,
    data_dir: str,
    *,
    department: str | None = DEFAULT_DEPARTMENT,
    as_of: date = STOCK_DATE,
) -> DataFrame:
    """Enrich one department's sites and keep the raw geolocation codes, without exporting."""
    labels = read_labels(spark, prepare_delivery_label_file(spark, data_dir))
    snapshots = Snapshots.in_folder(data_dir).read(spark)
    return enrich(*snapshots, labels, department=department, as_of=as_of)


def prepare_legal_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national owner name lookup, with one row per siren."""
    return get_owner_names(Register(spark, data_dir).legal_units)


def prepare_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the national establishments snapshot, without enrichment."""
    return clean_establishments(Register(spark, data_dir).establishments)


def prepare_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the mainland rows of the last two geolocation releases under an all-string schema."""
    register = Register(spark, data_dir)
    latest, prior = (
        select_geolocation_codes(register.table(name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in ("geolocation", "geolocation_prior")
    )
    return latest.unionByName(prior, allowMissingColumns=True)


def resolve_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each publisher's label file into a lookup with one label per district code."""
    entries = parse_label_entries(Register(spark, data_dir).table("zone_label_files"))
    return min_per_key(entries, ["file_name", "qpv_code"], "nom_qpv")


def spreadsheet_csv_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every site's raw address to spreadsheet-compatible CSV and read it back."""
    addresses = Register(spark, data_dir).establishments.select(
        "siret",
        "siren",
        "etablissementSiege",
        try_parse_date(col(CREATED_ON)).alias(CREATED_ON),
        "complementAdresseEtablissement",
        "numeroVoieEtablissement",
        "libelleVoieEtablissement",
        POSTAL_CODE,
        "libelleCommuneEtablissement",
    )
    csv_dir = output_folder(spark, output_dir, "addresses") / "addresses.csv"
    write_spreadsheet_csv(addresses, csv_dir.path)
    return read_spreadsheet_csv(spark, csv_dir.path, addresses.schema)
