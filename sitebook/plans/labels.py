"""Build the CSV label lookup used by the main job."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.sinks.csv_files import write_label_lookup
from sitebook.sources.atlas import atlas_labels
from sitebook.sources.snapshots import table_path
from sitebook.sources.text_files import read_text_files
from sitebook.storage import Folder, new_folder, atomic_publish


def publish_atlas_labels(
    spark: SparkSession, atlas_path: str, lookup_path: str
) -> DataFrame:
    """Write each GeoJSON feature's code and label to CSV, and return them."""
    labels = atlas_labels(read_text_files(spark, atlas_path))
    with atomic_publish(Folder(spark, lookup_path)) as path:
        write_label_lookup(labels, path)
    return labels


def prepare_delivery_label_file(spark: SparkSession, data_dir: str) -> str | None:
    """Write the ``zone_labels`` table to a temporary CSV lookup and return its path.

    Returns None if the delivery does not include that table.
    """
    source_path = table_path(data_dir, "zone_labels")
    if not Folder(spark, source_path).exists():
        return None
    lookup_dir = new_folder(spark, "labels")
    write_label_lookup(spark.read.parquet(source_path), lookup_dir.path)
    lookup_dir.remove_at_exit()
    return lookup_dir.path
