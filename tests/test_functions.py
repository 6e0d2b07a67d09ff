"""Test column expressions against plain Python reference results."""

import math
import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sitebook.functions.dates import days_to_years, try_parse_date, time_bucket
from sitebook.functions.text import normalize_address_part, normalize_name, strip
from sitebook.spatial.positions import fill_missing_lon_lat
from tests.support import collect_sorted_rows
from tests.tables import make_geolocation_df


def assert_column_mapping(spark, column_fn, cases: dict, data_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def test_try_parse_date_accepts_only_year_month_day(spark):
    invalid_dates = [
        "2021-02-30",
        "2020",
        "2020-01",
        "05/01/2020",
        "2020-01-05T00:00:00",
        "20-1-5",
    ]
    invalid_dates += [
        " 2020-01-05",
        "2020-01-05 ",
        "2020-01-05\n",
        "+2020-01-05",
        "٢٠٢٠-01-05",
        "",
        None,
    ]
    valid_dates = dict.fromkeys(["2020-01-05", "2020-1-5"], date(2020, 1, 5))
    assert_column_mapping(
        spark, try_parse_date, valid_dates | dict.fromkeys(invalid_dates)
    )


def test_days_to_years_matches_decimal_rounding(spark):
    years = spark.range(-730_000, 730_000).select(
        days_to_years(col("id")).cast("string").alias("fast"),
        F.round(col("id") / 365.25, 1).cast("string").alias("decimal"),
    )
    assert years.filter("fast != decimal").isEmpty()


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    unchanged = f"\N{ZERO WIDTH SPACE}a{separators}"
    assert_column_mapping(
        spark,
        strip,
        {
            f"{whitespace}a\tb{whitespace}": "a\tb",
            whitespace: "",
            unchanged: unchanged,
            None: None,
        },
    )


def test_address_and_name_normalization(spark):
    assert_column_mapping(
        spark,
        normalize_address_part,
        {"\tdes  prés ": "DES  PRÉS", " [nd]": None, "\xa0": None},
    )
    assert_column_mapping(
        spark, normalize_name, {"L’Œuf & Cie n°2": "LŒUFCIEN2", "é-É": "ÉÉ"}
    )


def test_time_bucket_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    # The last two timestamps fall in New Zealand's DST gap and overlap, respectively.
    timestamps = [
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, 0, 30),
    ]
    timestamps += [datetime(2025, 9, 28, 2, 30), datetime(2025, 4, 6, 2, 30)]
    interval = timedelta(minutes=30)
    expected = {ts: (ts - datetime(1970, 1, 1)) // interval for ts in timestamps}
    assert_column_mapping(
        spark, lambda ts: time_bucket(ts, interval), expected, "timestamp_ntz"
    )


def to_lambert93(longitude: float, latitude: float) -> tuple[float, float]:
    # Published derived constants for the Lambert-93 projection.
    n = 0.725607765053267
    c = 11754255.426096
    pole_x = 700000.0
    pole_y = 12655612.049876
    e = 0.0818191910428158
    phi = math.radians(latitude)
    ellipsoid_correction = ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (
        e / 2
    )
    radius = c * (math.tan(math.pi / 4 + phi / 2) * ellipsoid_correction) ** -n
    angle = n * math.radians(longitude - 3)
    return pole_x + radius * math.sin(angle), pole_y - radius * math.cos(angle)


def test_fill_missing_lon_lat_inverts_lambert93_projection():
    points = [
        (lon, lat) for lon in (-5.1, 0.0, 3.0, 9.5) for lat in (-20.0, 41.3, 46.5, 51.1)
    ]
    rows = (
        dict(zip("xy", to_lambert93(*point)), siret=str(n))
        for n, point in enumerate(points)
    )
    for row in fill_missing_lon_lat(make_geolocation_df(*rows)).collect():
        assert (row.longitude, row.latitude) == pytest.approx(
            points[int(row.siret)], abs=1e-9
        )


def test_fill_missing_lon_lat_keeps_existing_values_and_converts_only_lambert93():
    filled = fill_missing_lon_lat(
        make_geolocation_df(
            dict(siret="given", longitude=999.0, latitude=0.0),
            dict(
                siret="converted",
                x=700_000.0,
                y=6_600_000.0,
                longitude=1.0,
                latitude=math.nan,
            ),
            dict(siret="missing", epsg="2975"),
            dict(siret="missing", epsg=None),
            dict(siret="missing", x=math.inf, longitude=1.0),
        )
    )
    assert collect_sorted_rows(filled) == [
        ("converted", 3.0, pytest.approx(46.5, abs=1e-12), "converted"),
        ("given", 999.0, 0.0, "given"),
        *[("missing", None, None, "missing")] * 3,
    ]
