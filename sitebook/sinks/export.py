"""Export an extract as Parquet for analysis and as CSV for spreadsheets.

The CSV is generated from the committed Parquet files, so the joins run only once without
caching, and both exports contain the same rows even if the job restarts between writes.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from sitebook.layout import WHOLE_COUNTRY
from sitebook.sinks.csv_files import write_spreadsheet_csv
from sitebook.storage import Folder, temporary_folder, atomic_publish


@dataclass(frozen=True)
class Export:
    """The output folders ``sourcing_<department>_<run start time>.parquet`` and ``.csv``."""

    parquet: Folder
    csv: Folder

    @classmethod
    def named(
        cls, output: Folder, department: str | None, started_at: datetime
    ) -> "Export":
        stem = f"sourcing_{department or WHOLE_COUNTRY}_{started_at:%Y%m%d_%H%M}"
        return cls(output / f"{stem}.parquet", output / f"{stem}.csv")

    def write_parquet(self, extract: DataFrame) -> None:
        with atomic_publish(self.parquet) as path:
            extract.write.parquet(path, compression="snappy")

    def write_csv(self) -> None:
        with atomic_publish(self.csv) as path:
            write_spreadsheet_csv(self.read(), path)

    def read(self) -> DataFrame:
        """Read the Parquet export."""
        return self.parquet.spark.read.parquet(self.parquet.path)


def export_by_department(
    extracts: DataFrame, output: Folder, started_at: datetime
) -> dict[str, Export]:
    """Export each ``department`` as Parquet and CSV, using one partitioned write per format.

    The rebalance hint keeps the file count per department low while splitting large
    departments across tasks. Exports are published one at a time, and an empty
    ``_SUCCESS_<run start time>`` marker file signals that all of them are complete.
    """
    with temporary_folder(output) as staging_dir:
        parquet_dir = staging_dir / "parquet"
        csv_dir = staging_dir / "csv"
        rebalanced_df = extracts.hint("rebalance", "department")
        rebalanced_df.write.partitionBy("department").parquet(
            parquet_dir.path, compression="snappy"
        )
        staged_df = output.spark.read.schema(extracts.schema).parquet(parquet_dir.path)
        write_spreadsheet_csv(staged_df, csv_dir.path, partition_by=["department"])

        exports = {}
        for partition in parquet_dir.names():
            department = partition.removeprefix("department=")
            exports[department] = Export.named(output, department, started_at)
            (parquet_dir / partition).move_to(exports[department].parquet)
            (csv_dir / partition).move_to(exports[department].csv)
        output.mark(f"_SUCCESS_{started_at:%Y%m%d_%H%M}")
        return exports
