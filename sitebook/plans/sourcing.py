"""Main job: read the snapshots, build the extract and export it as Parquet and CSV."""

import hashlib
import json
import logging
from dataclasses import astuple, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import DEFAULT_DEPARTMENT
from sitebook.plans.extract import enrich, export_layout
from sitebook.quality.identifiers import with_confirmed_repairs
from sitebook.sinks.export import Export
from sitebook.sources.label_files import read_labels
from sitebook.sources.snapshots import Snapshots, normalize_release
from sitebook.sources.staging import StagingArea
from sitebook.storage import Folder, shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourcingRun:
    """A single run of the main job, identified by its configuration and start time.

    Attributes:
        snapshots: the three read-only Parquet inputs.
        output_dir: destination directory for the Parquet and CSV exports.
        label_file: an optional CSV lookup of district labels.
        department: a postal code prefix; None or the empty string means the whole country.
        mainland_only: use only Lambert-93 geolocation. Disable for overseas departments.
        as_of: reference date for the age of active sites. Defaults to the run's start date.
        repair: before enrichment, apply ID and postal code repairs confirmed by another source.
        started_at: timestamp used in the export names. Defaults to the current time.
    """

    snapshots: Snapshots
    output_dir: str
    label_file: str | None = None
    department: str | None = DEFAULT_DEPARTMENT
    mainland_only: bool = True
    as_of: date | None = None
    repair: bool = False
    started_at: datetime = field(default_factory=datetime.now)

    def __post_init__(self):
        if self.department and not self.department.isalnum():
            raise ValueError(f"{self.department!r} is not a department code")

    def execute(self, spark: SparkSession) -> Export:
        """Write both exports directly from the snapshots, failing if either already exists."""
        export = self._unused_export(spark)
        export.write_parquet(self._extract(spark, self.snapshots))
        export.write_csv()
        return export

    def execute_restartably(self, spark: SparkSession) -> Export:
        """Write both exports from staged snapshots, resuming after the last completed step.

        Staged copies are retained on failure, so a restart reads the same data even if the
        snapshots have since been republished. They are removed only once both exports complete.
        """
        staging_dir = self.staging_folder(spark)
        export = (
            self.export(spark) if staging_dir.exists() else self._unused_export(spark)
        )
        staged_copies = StagingArea(staging_dir).stage(self.snapshots)
        for copy in staged_copies:
            log.info("Snapshot %s %s at %s", copy.name, copy.action, copy.path)

        if not export.parquet.exists():
            export.write_parquet(
                self._extract(spark, Snapshots(*(copy.path for copy in staged_copies)))
            )
        if not export.csv.exists():
            export.write_csv()
        staging_dir.remove()
        return export

    def export(self, spark: SparkSession) -> Export:
        """Return the export destination for this run."""
        return Export.named(
            Folder(spark, self.output_dir), self.department, self.started_at
        )

    def staging_folder(self, spark: SparkSession) -> Folder:
        """Return this run's unique staging directory, named after a hash of its fields."""
        run_hash = hashlib.sha256(
            json.dumps(astuple(self), default=str).encode()
        ).hexdigest()
        return shared_folder(spark) / f"sitebook/staging-{run_hash}"

    def _extract(self, spark: SparkSession, snapshots: Snapshots) -> DataFrame:
        legal_units, establishments, geolocation = snapshots.read(spark)
        if self.repair:
            normalized_geo = normalize_release(geolocation)
            establishments = with_confirmed_repairs(
                establishments, legal_units, normalized_geo
            )
        enriched = enrich(
            legal_units,
            establishments,
            geolocation,
            read_labels(spark, self.label_file),
            department=self.department,
            mainland_only=self.mainland_only,
            as_of=self.as_of or self.started_at.date(),
        )
        return export_layout(enriched)

    def _unused_export(self, spark: SparkSession) -> Export:
        export = self.export(spark)
        export.parquet.require_absent()
        export.csv.require_absent()
        return export
