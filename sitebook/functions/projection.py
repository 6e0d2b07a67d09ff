"""Convert Lambert-93 coordinates in metres to longitude and latitude.

Uses the Lambert conformal conic projection formulas from Snyder, "Map Projections:
A Working Manual" (1987), chapter 15.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan,
    atan2,
    atanh,
    coalesce,
    degrees,
    hypot,
    lit,
    log,
    sinh,
    tanh,
)

# GRS80 ellipsoid parameters.
_SEMI_MAJOR_AXIS = 6_378_137.0
_FLATTENING = 1 / 298.257222101

# Lambert-93 projection parameters, in degrees and metres.
_STANDARD_PARALLELS = (44.0, 49.0)
_ORIGIN_LATITUDE = 46.5
_ORIGIN_LONGITUDE = 3.0
_FALSE_EASTING = 700_000.0
_FALSE_NORTHING = 6_600_000.0

_E2 = _FLATTENING * (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_E2)

# Each iteration reduces the latitude error by a factor of about 150.
_LATITUDE_ITERATIONS = 7


def _isometric_latitude(latitude_deg: float) -> float:
    sin_latitude = math.sin(math.radians(latitude_deg))
    return math.atanh(sin_latitude) - _ECCENTRICITY * math.atanh(
        _ECCENTRICITY * sin_latitude
    )


def _parallel_radius(latitude_deg: float) -> float:
    latitude_rad = math.radians(latitude_deg)
    return (
        _SEMI_MAJOR_AXIS
        * math.cos(latitude_rad)
        / math.sqrt(1 - _E2 * math.sin(latitude_rad) ** 2)
    )


_SOUTH, _NORTH = _STANDARD_PARALLELS
_CONE_CONSTANT = math.log(_parallel_radius(_SOUTH) / _parallel_radius(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_POLE_NORTHING = _FALSE_NORTHING + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(_ORIGIN_LATITUDE)
)


def lambert93_longitude(x: Column, y: Column) -> Column:
    return _ORIGIN_LONGITUDE + degrees(
        atan2(x - _FALSE_EASTING, _POLE_NORTHING - y) / _CONE_CONSTANT
    )


def lambert93_latitude(x: Column, y: Column) -> Column:
    radius = hypot(x - _FALSE_EASTING, _POLE_NORTHING - y)
    # The logarithm is null at the pole itself, where the isometric latitude is infinite.
    isometric = coalesce(
        -log(radius / _EQUATOR_RADIUS) / _CONE_CONSTANT, lit(float("inf"))
    )
    corrected = isometric
    for _ in range(_LATITUDE_ITERATIONS):
        corrected = isometric + _ECCENTRICITY * atanh(_ECCENTRICITY * tanh(corrected))
    return degrees(atan(sinh(corrected)))
