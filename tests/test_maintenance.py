"""Test that stored tables converge regardless of batching, ordering, replays or interruptions."""

import re
from datetime import date, datetime

import pytest

from sitebook import Register
from sitebook.analytics.districts import find_recent_prospects
from sitebook.layout import FEED_DATE, STOCK_DATE
from sitebook.maintenance.changes import detect_prospect_changes
from sitebook.maintenance.opt_outs import ContactStore
from sitebook.maintenance.records import (
    union_stock_and_updates,
    assign_arrival_batch,
    get_current_records,
)
from sitebook.maintenance.stores import (
    EstablishmentStore,
    ExtractStore,
    GeolocationStore,
)
from sitebook.plans.extract import Enrichment
from sitebook.sinks.tables import VersionedTable
from sitebook.storage import Folder
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.tables import (
    make_geolocation_df,
    make_establishments_df,
    make_legal_units_df,
    updates,
)

OLD = datetime(2025, 1, 1)
NEW = datetime(2026, 1, 10)


def read_latest_output(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.iterdir())))


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_delivery, tmp_path
):
    register = Register(spark, awkward_delivery)
    store = EstablishmentStore(Folder(spark, tmp_path))
    store.load(register.establishments)
    batch_col = assign_arrival_batch(register.updates, "received_at", 3)

    for batch_id in (2, 0, 1, 0):
        store.merge(register.updates.filter(batch_col == batch_id))

    expected = get_current_records(
        union_stock_and_updates(register.establishments, register.updates)
    )
    assert store.read().columns == [*register.establishments.columns, "update_id"]
    assert_same_rows(store.read(), expected.drop("received_at"))
    assert read_latest_output(spark, tmp_path).isEmpty()


def test_batch_ids_follow_arrival_order(spark, awkward_delivery):
    feed = Register(spark, awkward_delivery).updates
    arrivals = (
        feed.select("received_at", assign_arrival_batch(feed, "received_at", 3))
        .distinct()
        .collect()
    )
    batch_ids = [batch_id for _, batch_id in sorted(arrivals)]
    assert batch_ids == sorted(batch_ids) and set(batch_ids) == {0, 1, 2}


def test_refresh_rewrites_all_rows_of_changed_sites_only(spark, tmp_path):
    geolocation = make_geolocation_df(
        dict(siret="twice", zone="QN07801A"), dict(siret="twice")
    )
    enrichment = Enrichment(
        make_legal_units_df(dict(name="ACME")), geolocation, None, date(2026, 2, 1)
    )
    store = ExtractStore(Folder(spark, tmp_path), enrichment)
    store.load(
        make_establishments_df(
            dict(siret="twice"),
            dict(siret="stale"),
            dict(siret="calm"),
            dict(siret="calm"),
        )
    )
    feed = updates(
        dict(id=1, siret="twice", town="POISSY", edited=NEW),
        dict(id=2, siret="stale", town="POISSY", edited=OLD),
        dict(id=3, siret="new", town="POISSY", edited=OLD),
    )

    store.refresh(feed)
    assert collect_sorted_rows(read_latest_output(spark, tmp_path), "siret") == [
        ("new",),
        ("twice",),
        ("twice",),
    ]
    store.refresh(feed)
    assert read_latest_output(spark, tmp_path).isEmpty()

    assert collect_sorted_rows(store.read(), "siret", "ville", "is_qpv") == [
        ("calm", "VERSAILLES", False),
        ("new", "POISSY", False),
        ("stale", "VERSAILLES", False),
        ("twice", "POISSY", False),
        ("twice", "POISSY", True),
    ]


def test_geolocation_merge_is_idempotent(spark, awkward_delivery, tmp_path):
    register = Register(spark, awkward_delivery)
    store = GeolocationStore(Folder(spark, tmp_path))
    store.load(register.prior_geolocation)
    store.merge(register.geolocation)
    after_first_merge = store.read()

    store.merge(register.geolocation)

    assert_same_rows(
        store.read().drop("merge_action"), after_first_merge.drop("merge_action")
    )
    assert set(collect_sorted_rows(store.read(), "merge_action")) == {
        ("retained",),
        ("unchanged",),
    }


def test_geolocation_merge_deduplicates_before_shuffling_each_code_once(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_rewrite = VersionedTable.rewrite

    def capture_plan_and_rewrite(table, rows, version=None):
        plans.append(get_physical_plan(rows))
        original_rewrite(table, rows, version)

    monkeypatch.setattr(VersionedTable, "rewrite", capture_plan_and_rewrite)
    store = GeolocationStore(Folder(spark, tmp_path))
    store.load(make_geolocation_df(dict(siret="1"), dict(siret="2")))
    store.merge(make_geolocation_df(dict(siret="2"), dict(siret="3")))

    shuffle_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", "".join(plans))
    assert shuffle_column_counts == ["4"] * 3
    assert all("row_number(), 1, Partial" in plan for plan in plans)


def test_geolocation_merge_sorts_nulls_last_and_distinguishes_missing_sites(
    spark, tmp_path
):
    null_codes = dict(quality=None, zone=None, commune=None)
    initial_rows = [
        dict(siret="wiped"),
        dict(siret="blank", **null_codes),
        dict(siret="gone", **null_codes),
    ]
    incoming_rows = [
        dict(siret=siret, **null_codes)
        for siret in ("wiped", "blank", "new", "several")
    ]
    incoming_rows += [
        dict(siret="several", quality="2", zone=""),
        dict(siret="several", zone=None),
    ]
    incoming_rows += [
        dict(siret="several", commune=None),
        dict(siret="several", commune=""),
    ]
    store = GeolocationStore(Folder(spark, tmp_path))

    store.load(make_geolocation_df(*initial_rows * 2, dict(siret=None)))
    store.merge(make_geolocation_df(*incoming_rows * 2, dict(siret=None)))

    expected = [
        ("blank", None, None, None, "unchanged"),
        ("gone", None, None, None, "retained"),
        ("new", None, None, None, "inserted"),
        ("several", "11", "HZ", "", "inserted"),
        ("wiped", None, None, None, "updated"),
    ]
    assert_same_rows(store.read(), expected)
    store.merge(make_geolocation_df())
    assert_same_rows(store.read(), [(*row[:-1], "retained") for row in expected])


def test_interrupted_purge_completes_on_retry_and_logs_each_site_once(
    spark, tmp_path, monkeypatch
):
    sites = make_establishments_df(
        dict(siret="public", diffusion=None, siren=None),
        dict(siret="hidden", diffusion="P"),
        dict(siret="hid later"),
        dict(siret="came back", diffusion="P"),
        dict(siret="owner hid", siren="2"),
    )
    feed = updates(
        dict(id=1, siret="hid later", diffusion="P", edited=NEW),
        dict(id=2, siret="came back", edited=NEW),
        dict(id=3, siret="public", diffusion="P", edited=OLD),
        dict(id=4, siret="never stored", diffusion="P"),
    )
    legal_units = make_legal_units_df(
        dict(siren="2"), dict(siren="2", diffusion="P"), dict(siren=None, diffusion="P")
    )
    store = ContactStore(Folder(spark, tmp_path))
    store.load(sites)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "rewrite")
        store.purge(sites, feed, legal_units)
    for _ in range(2):
        store.purge(sites, feed, legal_units)
        assert collect_sorted_rows(store.read(), "siret") == [
            ("came back",),
            ("public",),
        ]
        assert collect_sorted_rows(store.deleted.read()) == [
            ("hid later",),
            ("hidden",),
            ("owner hid",),
        ]


def test_purge_deletes_only_current_run_versions_and_skips_noop_rewrites(
    spark, tmp_path, caplog
):
    sites = make_establishments_df(
        dict(siret="public"), dict(siret="later"), dict(siret="hidden", diffusion="P")
    )
    store = ContactStore(Folder(spark, tmp_path))
    store.load(sites)
    for _ in range(2):
        store.purge(sites, updates(), make_legal_units_df())
        assert [path.name for path in (tmp_path / "contacts").iterdir()] == [
            "0000000001-full"
        ]
    stored_contacts = spark.read.parquet(f"{tmp_path}/contacts/*")
    assert collect_sorted_rows(stored_contacts, "siret") == [("later",), ("public",)]

    feed = updates(dict(id=1, siret="later", diffusion="P", edited=NEW))
    ContactStore(Folder(spark, tmp_path)).purge(sites, feed, make_legal_units_df())
    assert (tmp_path / "contacts/0000000001-full").exists()
    assert "0000000001-full still holds purged contacts" in caplog.text


def test_prospect_changes_match_snapshot_diff(spark, awkward_delivery):
    register = Register(spark, awkward_delivery)
    sites = register.establishments
    feed = register.updates
    geolocation = register.geolocation

    def get_prospect_sirets(records, as_of) -> set:
        prospects = find_recent_prospects(
            records, register.legal_units, geolocation, None, as_of, max_years=3
        )
        return set(collect_sorted_rows(prospects, "siret"))

    old = get_prospect_sirets(sites, STOCK_DATE)
    new = get_prospect_sirets(
        get_current_records(union_stock_and_updates(sites, feed)), FEED_DATE
    )
    changes = detect_prospect_changes(
        sites, feed, geolocation, STOCK_DATE, FEED_DATE, max_years=3
    )

    assert (
        set(collect_sorted_rows(changes.filter("change_type = 'joined'"), "siret"))
        == new - old
        != set()
    )
    assert (
        set(collect_sorted_rows(changes.filter("change_type = 'left'"), "siret"))
        == old - new
        != set()
    )
