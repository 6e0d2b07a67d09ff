"""Test model accuracy on held-out data and correctness on small datasets with known results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, least, lit

from sitebook import Register
from sitebook.layout import STOCK_DATE
from sitebook.models import jobs
from sitebook.models.activity_names import predict_divisions_from_names
from sitebook.models.closure_risk import predict_closure_risk
from sitebook.models.clustering import assign_territories, with_clusters
from sitebook.models.district_effect import estimate_matched_survival_effect
from sitebook.models.district_status import estimate_district_probabilities
from sitebook.models.forecast import forecast_monthly_openings
from sitebook.models.suspicion import rank_suspicious_sites
from tests.support import (
    assert_same_rows,
    get_sample_dir,
    query_duckdb,
    collect_sorted_rows,
)
from tests.tables import (
    make_geolocation_df,
    make_establishments_df,
    make_legal_units_df,
)

SAMPLE_SCALE = "sf0.01"

# Job name -> (key column, SQL fragment for the expected keys, non-null output column).
COVERAGE = {
    "closure_risk_model": (
        "siret",
        "FROM sites WHERE coalesce(closed, created) >= created",
        "risk",
    ),
    "zone_status_imputation": ("siret", "FROM sites", "qpv_probability"),
    "activity_from_name": (
        "siren",
        "FROM legal_units WHERE siren NOT NULL AND denominationUniteLegale <> '' GROUP BY 1",
        "predicted_division",
    ),
    "zone_typology": (
        "qpv_code",
        "FROM sites WHERE is_qpv GROUP BY 1 HAVING count(division) >= 5",
        "zone_type",
    ),
    "prospecting_territories": (
        "siret",
        "FROM located_sites WHERE is_qpv",
        "territory",
    ),
    "suspicious_zone_registrations": (
        "siret",
        "FROM sites WHERE is_active AND is_qpv",
        "suspicion_rank",
    ),
}


@pytest.fixture(scope="module")
def sample_sites():
    rows = query_duckdb(
        "SELECT siret, division, qpv_code FROM sites", get_sample_dir(SAMPLE_SCALE)
    )
    return pd.DataFrame(rows, columns=["siret", "division", "qpv_code"])


def get_train_test_splits(result: pd.DataFrame):
    return (result[result.split_name == name] for name in ("train", "test"))


@pytest.mark.parametrize("name", COVERAGE)
def test_model_scores_all_eligible_rows_on_edge_case_input(
    spark, awkward_delivery, empty_delivery, name
):
    key, source_sql, output_col = COVERAGE[name]
    result = getattr(jobs, name)(spark, awkward_delivery)
    assert_same_rows(
        result.dropna(subset=output_col).select(key),
        query_duckdb(f"SELECT {key} {source_sql}", awkward_delivery),
    )
    assert getattr(jobs, name)(spark, empty_delivery).isEmpty()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_closure_risk_outperforms_division_rate_baseline(spark, sample_sites):
    risks = (
        jobs.closure_risk_model(spark, get_sample_dir(SAMPLE_SCALE))
        .toPandas()
        .merge(sample_sites)
    )
    train, test = get_train_test_splits(risks)
    closure_rates = train.closed_early.astype(float).groupby(train.division).mean()
    baseline = test.division.map(closure_rates).fillna(train.closed_early.mean())

    assert risks.risk.between(0, 1).all()
    assert (risks.closed_early.isna() == (risks.split_name == "score")).all()
    assert (
        compute_roc_auc(test.closed_early, test.risk)
        > compute_roc_auc(test.closed_early, baseline) + 0.03
    )


def test_closure_risk_has_no_leakage_from_held_out_years():
    def predict_risks(holdout_state: str):
        sites = make_establishments_df(
            *(
                dict(siret=f"a{n}", activity="56.17K", state="F", since="2018-12-31")
                for n in range(20)
            ),
            *(dict(siret=f"b{n}", state="F", since="2019-01-01") for n in range(20)),
            *(
                dict(
                    siret=f"c{n}",
                    created="2020-01-01",
                    state=holdout_state,
                    since="2020-06-01",
                )
                for n in range(20)
            ),
        )
        return {
            row.siret: row
            for row in predict_closure_risk(
                sites, make_legal_units_df(), make_geolocation_df(), 2020, 2023
            ).collect()
        }

    risks_if_closed = predict_risks("F")
    risks_if_active = predict_risks("A")
    assert [risks_if_closed[siret][1:3] for siret in ("a0", "b0", "c0")] == [
        ("train", True),
        ("train", False),
        ("test", True),
    ]
    assert (
        risks_if_closed["a0"].risk
        > risks_if_closed["c0"].risk
        == pytest.approx(risks_if_active["c0"].risk)
    )


def test_district_status_outperforms_national_rate_baseline(spark):
    train, test = get_train_test_splits(
        jobs.zone_status_imputation(spark, get_sample_dir(SAMPLE_SCALE)).toPandas()
    )
    labels = test.known_qpv.astype(float)
    assert ((labels - test.qpv_probability) ** 2).mean() < 0.35 * (
        (labels - train.known_qpv.mean()) ** 2
    ).mean()


def test_district_status_uses_only_training_neighbours():
    sites = make_establishments_df(
        *(
            dict(siret=siret, street="DANS")
            for siret in ("11", "12", "13", "10", "unlocated")
        ),
        *(dict(siret=siret, street="HORS") for siret in ("21", "22", "23", "20")),
    )
    geolocation = make_geolocation_df(
        *(dict(siret=siret, zone="QN07801A") for siret in ("11", "12", "13", "20")),
        *(dict(siret=siret, zone="HZ") for siret in ("11", "21", "22", "23", "10")),
        dict(siret="unlocated", zone=""),
    )
    predictions = {
        row.siret: row[1:]
        for row in estimate_district_probabilities(sites, geolocation).collect()
    }
    assert predictions["unlocated"] == ("score", None, pytest.approx(1, abs=0.05))
    assert predictions["10"] == ("test", False, predictions["unlocated"][2])
    assert predictions["20"] == ("test", True, pytest.approx(0, abs=0.05))


def test_division_prediction_outperforms_majority_class_baseline(spark):
    train, test = get_train_test_splits(
        jobs.activity_from_name(spark, get_sample_dir(SAMPLE_SCALE)).toPandas()
    )
    baseline_accuracy = (test.known_division == train.known_division.mode()[0]).mean()
    assert (
        test.known_division == test.predicted_division
    ).mean() > baseline_accuracy + 0.4


def test_division_prediction_ignores_case_and_uses_only_training_rows():
    legal_units = make_legal_units_df(
        *(dict(siren=f"{n}2", name=f"ÉPICERIE N{n}") for n in range(4)),
        *(dict(siren=f"{n}3", name=f"TAXIS M{n}", activity="49.17K") for n in range(5)),
        *(dict(siren=f"{n}0", name="TAXIS", activity="99.17K") for n in range(9)),
        dict(siren="shop", name="l'épicerie", activity=None),
        dict(siren="wordless", name=" ", activity=None),
    )
    predictions = dict(
        collect_sorted_rows(
            predict_divisions_from_names(legal_units), "siren", "predicted_division"
        )
    )
    assert [predictions[siren] for siren in ("shop", "10", "wordless")] == [
        "47",
        "49",
        "49",
    ]


def assert_compact_clusters(
    points: np.ndarray, labels: np.ndarray, num_clusters: int, max_inertia_ratio: float
):
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= max_inertia_ratio * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_district_type_clusters_are_compact(spark, sample_sites):
    types = jobs.zone_typology(spark, get_sample_dir(SAMPLE_SCALE)).toPandas()
    counts = (
        pd.crosstab(sample_sites.qpv_code, sample_sites.division)
        .loc[types.qpv_code]
        .to_numpy()
    )
    assert (counts.sum(axis=1) == types.site_count).all()
    assert_compact_clusters(
        counts / counts.sum(axis=1, keepdims=True), types.zone_type.to_numpy(), 4, 0.85
    )


def test_territories_are_compact(spark):
    sites = jobs.prospecting_territories(spark, get_sample_dir(SAMPLE_SCALE)).toPandas()
    assert_compact_clusters(
        sites[["x", "y"]].to_numpy(), sites.territory.to_numpy(), 20, 0.04
    )


def test_territories_are_compact_and_cover_all_sites_on_large_sample(spark):
    register = Register(spark, get_sample_dir("sf0.1"))
    sites = assign_territories(register.establishments, register.geolocation, 20)
    sites = sites.toPandas()
    expected = query_duckdb(
        "SELECT siret, x, y FROM located_sites WHERE is_qpv", register.data_dir
    )

    assert len(sites[["x", "y"]].drop_duplicates()) > 2_000
    assert_same_rows(sites[["siret", "x", "y"]].itertuples(index=False), expected)
    assert_compact_clusters(
        sites[["x", "y"]].to_numpy(), sites.territory.to_numpy(), 20, 0.04
    )


@pytest.mark.parametrize("distinct", [1, 3, 20, 25])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    # With highly uneven spacing and weights, random initialization can easily leave a cluster empty.
    coordinate = F.pow(lit(10.0), least("id", lit(distinct - 1)))
    clustered = with_clusters(
        spark.range(500).select(array(coordinate).alias("point")), "point", 20
    )
    assert {row.cluster for row in clustered.collect()} == set(range(min(distinct, 20)))


def test_forecast_outperforms_seasonal_naive_baseline(spark):
    forecasts = jobs.openings_forecast(spark, get_sample_dir(SAMPLE_SCALE)).toPandas()
    expected_totals = query_duckdb(
        "SELECT department, count(*) FILTER (year(created) = 2025), "
        "count(*) FILTER (year(created) = 2024) FROM sites WHERE department NOT NULL GROUP BY 1",
        get_sample_dir(SAMPLE_SCALE),
    )
    totals = forecasts.groupby("department")[
        ["actual_openings", "last_year_openings"]
    ].sum()
    assert_same_rows(totals.itertuples(), expected_totals)
    squared_errors = (
        forecasts[["forecast_openings", "last_year_openings"]].sub(
            forecasts.actual_openings, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.forecast_openings.sum()
        < 0.75 * squared_errors.last_year_openings.sum()
    )


def test_forecast_captures_trend_and_seasonality_without_target_year_leakage():
    openings_by_year = {2020: 256, 2021: 320, 2022: 400, 2023: 500, 2024: 625}
    sites = make_establishments_df(
        *(
            dict(siret=f"{year}-{n}", created=f"{year}-09-15")
            for year in openings_by_year
            for n in range(openings_by_year[year])
        ),
        *(dict(siret=f"new-{n}", created="2025-03-01") for n in range(50)),
        dict(siret="undated", postal="01000", created=None),
    )
    forecasts = forecast_monthly_openings(sites, 2025).collect()
    assert len(forecasts) == 24
    nonzero_forecasts = [
        (row.department, row.month_start.month, row.forecast_openings)
        for row in forecasts
        if row.forecast_openings != 0
    ]
    assert nonzero_forecasts == [("78", 9, pytest.approx(625 * 1.25))]


def test_matching_removes_confounding_by_activity():
    # Closure rates are 50% for restaurants and 10% for shops regardless of location, but the
    # district has mostly restaurants, so activity confounds the crude difference.
    groups = [
        ("in", "56.17K", 80, 40),
        ("in", "47.17K", 20, 2),
        ("out", "56.17K", 20, 10),
        ("out", "47.17K", 80, 8),
    ]
    rows = [
        dict(
            siret=f"{location}-{activity}-{n}",
            activity=activity,
            state="F" if n < closed_count else "A",
            since="2017-06-01",
        )
        for location, activity, site_count, closed_count in groups
        for n in range(site_count)
    ]
    rows += [
        dict(siret="in-unmatched", activity="01.17K"),
        dict(siret="in-unknown", state="F", since="n/a"),
    ]
    zones = {"in": "QN07801A", "out": "HZ"}
    geolocation = make_geolocation_df(
        *(dict(siret=r["siret"], zone=zones[r["siret"].split("-")[0]]) for r in rows)
    )
    # Sites with unknown district status or in another department must not be used as controls.
    rows += [
        dict(siret=f"unlocated-{n}", state="F", since="2016-02-01") for n in range(50)
    ]
    rows += [dict(siret="elsewhere", postal="01000", state="F", since="2016-02-01")]
    geolocation = geolocation.union(
        make_geolocation_df(dict(siret="elsewhere"), dict(siret="unlocated-0", zone=""))
    )

    year_1, year_3 = sorted(
        estimate_matched_survival_effect(
            make_establishments_df(*rows),
            make_legal_units_df(),
            geolocation,
            [1, 3],
            STOCK_DATE,
        ).collect()
    )

    assert (year_1.survival_inside, year_1.effect) == (1.0, 0.0)
    assert (year_3.district_sites, year_3.matched_sites, year_3.comparable_sites) == (
        101,
        100,
        100,
    )
    assert year_3.crude_difference < -0.2
    assert year_3.effect == pytest.approx(0)
    assert year_3.effect_low < -0.1 < 0.1 < year_3.effect_high


def test_letterbox_head_office_ranks_as_most_suspicious():
    regular_sites = [
        dict(siret=f"shop-{n}", siren=f"s{n}", number=str(10 + n)) for n in range(40)
    ]
    letterbox_sites = [
        dict(siret=f"box-{n}", siren=f"b{n}", staff="NN", created="2025-03-02")
        for n in range(6)
    ]
    masked_site = dict(
        siret="masked", siren="s0", head=False, number="[ND]", created=None
    )
    factory_site = dict(
        siret="factory", siren="b0", head=False, staff="21", street="AILLEURS"
    )
    district_sites = [*regular_sites, *letterbox_sites, masked_site]
    legal_units = make_legal_units_df(
        *(
            dict(
                siren=row["siren"],
                created="2016-01-01" if row is letterbox_sites[0] else "2025-03-02",
            )
            for row in district_sites
        )
    )
    geolocation = make_geolocation_df(
        *(dict(siret=row["siret"], zone="QN07801A") for row in district_sites)
    )

    ranked = {
        row.siret: row
        for row in rank_suspicious_sites(
            make_establishments_df(*district_sites, factory_site),
            legal_units,
            geolocation,
        ).collect()
    }

    assert [
        ranked[siret].suspicion_rank
        for siret in ("box-0", "box-1", "box-5", "shop-3", "masked")
    ] == [1, 2, 2, 7, 7]
    assert ranked["box-0"][-5:] == (5, 5, 1, 9, 0)
    assert (ranked["shop-3"].suspicion_score, ranked["shop-3"].main_reason) == (
        0.0,
        None,
    )
