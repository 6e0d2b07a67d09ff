"""Entry points that backfill the streaming jobs from a directory of register tables.

Each job replays the stored feed, split into ``batches`` batches, and returns the final result.
Its checkpoint and tables are kept in ``output_dir``, which defaults to a new subdirectory of
the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.layout import FEED_DATE, LINK_UPDATED_AT
from sitebook.plans.extract import Enrichment
from sitebook.sources.snapshots import Register
from sitebook.storage import output_folder
from sitebook.streaming.activity import DailyActivity, OwnerEditBursts
from sitebook.streaming.extract import EnrichedUpdates, NewDistrictLeads
from sitebook.streaming.replay import StoredFeed, replay
from sitebook.streaming.stock import ClosureAlerts, DepartmentCounts
from sitebook.streaming.successions import ConfirmedSuccessions

DEFAULT_BATCHES = 3


def stream_enrich_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = FEED_DATE,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each incoming site record and append it to the extract table."""
    register = Register(spark, data_dir)
    enrichment = Enrichment(
        register.legal_units, register.geolocation, register.labels, as_of
    )
    job = EnrichedUpdates(output_folder(spark, output_dir, "enriched"), enrichment)
    return replay(job, _get_update_feed(register), batches=batches)


def stream_department_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain site counts per department as sites open, close and change postal code."""
    register = Register(spark, data_dir)
    job = DepartmentCounts(
        output_folder(spark, output_dir, "counts"), register.establishments
    )
    return replay(job, _get_update_feed(register), batches=batches)


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the feed's updates, closed records and late arrivals per day and department."""
    job = DailyActivity(output_folder(spark, output_dir, "activity"))
    return replay(job, _get_update_feed(Register(spark, data_dir)), batches=batches)


def stream_closure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a site closes or reopens."""
    register = Register(spark, data_dir)
    job = ClosureAlerts(
        output_folder(spark, output_dir, "alerts"), register.establishments
    )
    return replay(job, _get_update_feed(register), batches=batches)


def stream_new_zone_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one lead for each newly registered active site in a priority district."""
    register = Register(spark, data_dir)
    folder = output_folder(spark, output_dir, "leads")
    job = NewDistrictLeads(
        folder, register.establishments, register.geolocation, register.labels
    )
    return replay(job, _get_update_feed(register), batches=batches)


def stream_owner_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize each owner's edits into bursts, so a reorganisation yields one notification."""
    job = OwnerEditBursts(output_folder(spark, output_dir, "bursts"))
    return replay(job, _get_update_feed(Register(spark, data_dir)), batches=batches)


def stream_confirmed_successions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Match newly published succession links with the successor's updates."""
    register = Register(spark, data_dir)
    job = ConfirmedSuccessions(output_folder(spark, output_dir, "successions"))
    links = StoredFeed("links", register.succession_links, LINK_UPDATED_AT)
    return replay(job, links, _get_update_feed(register), batches=batches)


def _get_update_feed(register: Register) -> StoredFeed:
    return StoredFeed("updates", register.updates, "received_at")
