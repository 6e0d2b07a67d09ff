"""Test streaming jobs with crashes, redelivered rows and out-of-order files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from sitebook import Register
from sitebook.layout import FEED_DATE
from sitebook.maintenance.records import assign_arrival_batch
from sitebook.plans.extract import Enrichment
from sitebook.statements import load_sql
from sitebook.storage import Folder
from sitebook.streaming import jobs
from sitebook.streaming.activity import DailyActivity, OwnerEditBursts
from sitebook.streaming.base import read_feed
from sitebook.streaming.extract import EnrichedUpdates, NewDistrictLeads
from sitebook.streaming.stock import ClosureAlerts, DepartmentCounts
from sitebook.streaming.successions import ConfirmedSuccessions
from tests.support import assert_matches_sql

JOBS = {
    "stream_enrich_updates": lambda folder, r: EnrichedUpdates(
        folder, Enrichment(r.legal_units, r.geolocation, r.labels, FEED_DATE)
    ),
    "stream_department_counts": lambda folder, r: DepartmentCounts(
        folder, r.establishments
    ),
    "stream_daily_activity": lambda folder, _: DailyActivity(folder),
    "stream_owner_edit_bursts": lambda folder, _: OwnerEditBursts(folder),
    "stream_confirmed_successions": lambda folder, _: ConfirmedSuccessions(folder),
    "stream_closure_alerts": lambda folder, r: ClosureAlerts(folder, r.establishments),
    "stream_new_zone_leads": lambda folder, r: NewDistrictLeads(
        folder, r.establishments, r.geolocation, r.labels
    ),
}
ORDER_DEPENDENT_JOBS = {"stream_closure_alerts", "stream_new_zone_leads"}


@pytest.fixture(scope="module")
def register(spark, awkward_delivery):
    return Register(spark, awkward_delivery)


def fail_after_first_write(patch):
    """Make the micro-batch fail after its first table write, before Spark commits the batch."""
    original_move_to = Folder.move_to

    def publish_and_crash(source, target):
        original_move_to(source, target)
        raise ConnectionError("the cluster went away")

    patch.setattr(Folder, "move_to", publish_and_crash)


@pytest.mark.parametrize("name", JOBS)
def test_processes_rows_exactly_once(spark, register, tmp_path, monkeypatch, name):
    feeds = [register.updates]
    if name == "stream_confirmed_successions":
        feeds.insert(0, register.succession_links)
    input_dirs = [Folder(spark, tmp_path / f"inbox-{n}") for n in range(len(feeds))]

    def write_batches(*batch_ids: int):
        for feed_df, input_dir in zip(feeds, input_dirs):
            if name in ORDER_DEPENDENT_JOBS:
                batch_id = assign_arrival_batch(feed_df, "received_at", 3)
            else:
                batch_id = pmod(F.hash(*feed_df.columns), lit(3))
            feed_df.filter(batch_id.isin(*batch_ids)).write.mode("append").parquet(
                input_dir.path
            )

    def restart_job():
        job = JOBS[name](Folder(spark, tmp_path / "job"), register)
        job.catch_up(
            *(
                read_feed(input_dir, feed_df.schema)
                for feed_df, input_dir in zip(feeds, input_dirs)
            )
        )
        return job

    write_batches(0)
    restart_job()
    write_batches(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        fail_after_first_write(patch)
        restart_job()
    write_batches(2, 0)

    assert_matches_sql(
        restart_job().read(), load_sql("sitebook.streaming", name), register.data_dir
    )


@pytest.mark.parametrize(
    "name",
    ["stream_enrich_updates", "stream_daily_activity", "stream_owner_edit_bursts"],
)
def test_job_resumed_with_backfilled_updates_counts_each_once(
    spark, register, tmp_path, name
):
    partial_dir = Path(shutil.copytree(register.data_dir, tmp_path / "later half"))
    updates = pq.read_table(partial_dir / "establishment_updates.parquet").sort_by(
        "received_at"
    )
    pq.write_table(
        updates.slice(len(updates) // 2), partial_dir / "establishment_updates.parquet"
    )

    for data_dir in (str(partial_dir), register.data_dir):
        result_df = getattr(jobs, name)(
            spark, data_dir, batches=2, output_dir=str(tmp_path / "job")
        )

    assert_matches_sql(
        result_df, load_sql("sitebook.streaming", name), register.data_dir
    )
    assert not (tmp_path / "job/checkpoint/state").exists()
