"""Tests that compare samples and sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from sitebook import Register
from sitebook.analytics import jobs, sketches
from sitebook.analytics.districts import stratified_sample
from tests.support import get_sample_dir, query_duckdb, collect_sorted_rows
from tests.tables import make_geolocation_df


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_delivery):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_delivery


def test_stratified_sample_covers_every_department(spark, data_dir):
    strata = defaultdict(set)
    samples_by_department = defaultdict(list)
    population_sql = (
        "SELECT department, siret, qpv_code FROM sites WHERE is_active AND is_qpv"
    )
    for department, *site in query_duckdb(population_sql, data_dir):
        strata[department].add(tuple(site))
    for row in jobs.zone_verification_sample(spark, data_dir).collect():
        samples_by_department[row.department].append(row)

    assert samples_by_department.keys() == strata.keys()
    for department, rows in samples_by_department.items():
        stratum_size = len(strata[department])
        assert sorted(row.draw_number for row in rows) == list(
            range(1, min(stratum_size, 20) + 1)
        )
        assert len(
            {(row.siret, row.qpv_code) for row in rows} & strata[department]
        ) == len(rows)
        assert {(row.stratum_size, row.sample_weight) for row in rows} == {
            (stratum_size, stratum_size / len(rows))
        }


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_delivery):
    register = Register(spark, awkward_delivery)
    sites_df = register.establishments

    def draw_sample(establishments_df, seed):
        return collect_sorted_rows(
            stratified_sample(establishments_df, register.geolocation, 5, seed)
        )

    assert (
        draw_sample(sites_df, 1)
        == draw_sample(sites_df.union(sites_df).repartition(7), 1)
        != draw_sample(sites_df, 2)
    )


def test_distinct_owner_estimates_are_within_tolerance(spark, data_dir):
    counts_sql = "is_qpv, count(*), count(DISTINCT siren) FROM sites WHERE is_active GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2:]
        for row in query_duckdb(
            f"SELECT department, {counts_sql} UNION SELECT 'FRANCE', {counts_sql}",
            data_dir,
        )
    }
    estimates = jobs.approx_distinct_owners(spark, data_dir).collect()

    assert len(estimates) == len(exact_counts)
    for row in estimates:
        site_count, owner_count = exact_counts[row.department, row.is_qpv]
        assert row.active_count == site_count
        assert row.owner_estimate == pytest.approx(owner_count, rel=0.05, abs=2)


def test_owner_sketches_have_bounded_size_and_count_shared_owners_once(spark):
    sites_df = spark.range(400_000).selectExpr(
        "string(id) AS siret",
        "string(id DIV 2) AS siren",
        "string(75000 + id % 2 * 3000) AS codePostalEtablissement",
        "'A' AS etatAdministratifEtablissement",
    )
    sketches_df = sketches.build_owner_sketches(sites_df, make_geolocation_df())
    duplicated_input_sketches_df = sketches.build_owner_sketches(
        sites_df.union(sites_df).repartition(3), make_geolocation_df()
    )

    assert all(len(row.owners) < 140_000 for row in sketches_df.collect())
    estimates = collect_sorted_rows(sketches.estimate_distinct_owners(sketches_df))
    assert [row[-1] for row in estimates] == pytest.approx([200_000] * 3, rel=0.03)
    assert estimates == collect_sorted_rows(
        sketches.estimate_distinct_owners(duplicated_input_sketches_df)
    )


def test_age_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    ages_by_division = dict(
        query_duckdb(
            "SELECT division, list_sort(list(coalesce(closed, DATE '2026-01-01') - created)) "
            "FROM sites WHERE created IS NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    estimates = jobs.approx_age_percentiles(spark, data_dir).collect()

    assert Counter(row.division for row in estimates) == dict.fromkeys(
        ages_by_division, 6
    )
    for row in estimates:
        sorted_ages = ages_by_division[row.division]
        min_rank = bisect_left(sorted_ages, row.age_days) + 1
        max_rank = bisect_right(sorted_ages, row.age_days)
        tolerance = 1 + 0.005 * len(sorted_ages)
        assert row.site_count == len(sorted_ages) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percent_level / 100 * len(sorted_ages)
            <= max_rank + tolerance
        )


def assert_heavy_hitters(heavy_hitters, exact_counts: dict[str, int]):
    total_rows = sum(exact_counts.values())
    estimates = {row.siren: row.row_estimate for row in heavy_hitters}
    assert {row.total_rows for row in heavy_hitters} == {total_rows}
    assert {
        siren for siren, count in exact_counts.items() if count >= 0.001 * total_rows
    } <= estimates.keys()
    for siren, estimate in estimates.items():
        assert (
            exact_counts[siren]
            >= 0.0005 * total_rows
            >= abs(estimate - exact_counts[siren])
        )


def test_approx_largest_owners_finds_all_heavy_hitters(spark, data_dir):
    exact_counts = query_duckdb(
        "SELECT siren, count(*) FROM establishments WHERE siren NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_heavy_hitters(
        jobs.approx_largest_owners(spark, data_dir).collect(), dict(exact_counts)
    )


def test_finds_owners_at_frequency_threshold_in_long_tailed_data(spark):
    row_id = col("id")
    siren = (
        when(row_id % 1_000 < 5, row_id % 1_000)
        .when(row_id % 2_500 == 7, 7)
        .otherwise(row_id + 10)
    )
    sites_df = spark.range(0, 1_000_000, numPartitions=9).select(
        siren.cast("string").alias("siren")
    )
    heavy_hitters = sketches.find_frequent_owners(sites_df, 0.001).collect()
    assert sorted(row.siren for row in heavy_hitters) == list("01234")
    assert all(abs(row.row_estimate - 1_000) <= 500 for row in heavy_hitters)


def test_approx_largest_owners_is_empty_for_empty_input(spark, empty_delivery):
    assert jobs.approx_largest_owners(spark, empty_delivery).collect() == []
