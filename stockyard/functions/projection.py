"""Map projections as column expressions (Snyder, *Map Projections: A Working Manual*, 1987).

* Lambert-93 (EPSG 2154): Lambert conformal conic with two standard
  parallels on the GRS80 ellipsoid, no datum shift.
* Web Mercator (EPSG 3857, also labelled 3785): spherical Mercator.

The projection constants are derived once, in Python, from the defining
parameters and enter the plans as literals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid: semi-major axis (m) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
# Lambert-93 defining parameters: standard parallels, origin, false origin.
L93_LAT1, L93_LAT2 = 44.0, 49.0
L93_LAT0, L93_LON0 = 46.5, 3.0
L93_X0, L93_Y0 = 700000.0, 6600000.0
# Web Mercator sphere radius (m).
MERCATOR_R = 6378137.0


def _lcc_constants():
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (L93_LAT1, L93_LAT2, L93_LAT0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    c = GRS80_A * big_f
    rho0 = c * t(p0) ** n
    return e, n, c, L93_Y0 + rho0


L93_E, L93_N, L93_C, L93_YS = _lcc_constants()


def lambert93(lon, lat) -> Column:
    """struct(x, y) in Lambert-93 metres from longitude and latitude in degrees."""
    phi = F.radians(lat)
    es = F.lit(L93_E) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(L93_E / 2))
    rho = F.lit(L93_C) * F.pow(t, F.lit(L93_N))
    theta = F.lit(L93_N) * F.radians(lon - F.lit(L93_LON0))
    return F.struct((F.lit(L93_X0) + rho * F.sin(theta)).alias("x"), (F.lit(L93_YS) - rho * F.cos(theta)).alias("y"))


def lambert93_metres(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lambert93`` for arrays of coordinates."""
    phi = np.radians(lat)
    es = L93_E * np.sin(phi)
    t = np.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (L93_E / 2)
    rho, theta = L93_C * t**L93_N, L93_N * np.radians(lon - L93_LON0)
    return L93_X0 + rho * np.sin(theta), L93_YS - rho * np.cos(theta)


def lambert93_inverse(x, y, rounds: int = 5) -> Column:
    """struct(x=longitude, y=latitude) in degrees from Lambert-93 metres.

    Latitude is found by fixed-point iteration folded with ``aggregate`` so
    the expression does not grow with the number of rounds; five rounds reach
    about 1e-13 degrees.
    """
    dx = x - F.lit(L93_X0)
    dy = F.lit(L93_YS) - y
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    t = F.pow(rho / F.lit(L93_C), F.lit(1.0 / L93_N))
    lon = F.degrees(theta / F.lit(L93_N)) + F.lit(L93_LON0)
    phi0 = F.lit(math.pi / 2) - 2 * F.atan(t)

    def step(phi, _):
        es = F.lit(L93_E) * F.sin(phi)
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(L93_E / 2)))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), phi0, step)
    return F.struct(lon.alias("x"), F.degrees(phi).alias("y"))


def lambert93_degrees(x: np.ndarray, y: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``lambert93_inverse`` for arrays of coordinates."""
    dx, dy = x - L93_X0, L93_YS - y
    t = (np.hypot(dx, dy) / L93_C) ** (1 / L93_N)
    phi = math.pi / 2 - 2 * np.arctan(t)
    for _ in range(rounds):
        es = L93_E * np.sin(phi)
        phi = math.pi / 2 - 2 * np.arctan(t * ((1 - es) / (1 + es)) ** (L93_E / 2))
    return np.degrees(np.arctan2(dx, dy) / L93_N) + L93_LON0, np.degrees(phi)


def web_mercator(lon, lat) -> Column:
    """struct(x, y) in Web Mercator metres; NULLs where the projection is undefined.

    Both are NULL when either input is NULL, when latitude is ±90 or beyond,
    or when longitude lies outside −180..180.
    """
    ok = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) < 90) & (lon >= -180) & (lon <= 180)
    x = F.lit(MERCATOR_R) * F.radians(lon)
    y = F.lit(MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.struct(F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))


def to_lambert93(geom) -> Column:
    """Geometries in degrees with every vertex in Lambert-93 metres, structure and order kept."""
    from stockyard.functions.flat import map_flat

    return map_flat(geom, lambert93_metres)
