"""Transverse Mercator conversion as column expressions.

UTM zone 33 north (central meridian 15 deg E, scale 0.9996, false easting
500,000 m, false northing 0) on the GRS 80 ellipsoid, with no datum shift
to WGS 84. The series are Krueger's, as given by Karney (2011),
"Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85;
terms up to n^4 keep the error far below a millimetre across Norway.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS 80 semi-major axis (m) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
# UTM zone 33 north.
UTM33_LON0 = 15.0
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def _constants(a: float = GRS80_A, inv_f: float = GRS80_INV_F):
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    big_a = a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)
    # Series coefficients of Krueger's expansion in the third flattening n.
    alpha = [
        n / 2.0 - 2.0 * n**2 / 3.0 + 5.0 * n**3 / 16.0 + 41.0 * n**4 / 180.0,
        13.0 * n**2 / 48.0 - 3.0 * n**3 / 5.0 + 557.0 * n**4 / 1440.0,
        61.0 * n**3 / 240.0 - 103.0 * n**4 / 140.0,
        49561.0 * n**4 / 161280.0,
    ]
    beta = [
        n / 2.0 - 2.0 * n**2 / 3.0 + 37.0 * n**3 / 96.0 - n**4 / 360.0,
        n**2 / 48.0 + n**3 / 15.0 - 437.0 * n**4 / 1440.0,
        17.0 * n**3 / 480.0 - 37.0 * n**4 / 840.0,
        4397.0 * n**4 / 161280.0,
    ]
    delta = [
        2.0 * n - 2.0 * n**2 / 3.0 - 2.0 * n**3 + 116.0 * n**4 / 45.0,
        7.0 * n**2 / 3.0 - 8.0 * n**3 / 5.0 - 227.0 * n**4 / 45.0,
        56.0 * n**3 / 15.0 - 136.0 * n**4 / 35.0,
        4279.0 * n**4 / 630.0,
    ]
    return n, big_a, alpha, beta, delta


def utm_to_lonlat(
    easting: Column,
    northing: Column,
    lon0: float = UTM33_LON0,
    k0: float = UTM_K0,
    false_easting: float = UTM_FALSE_EASTING,
    false_northing: float = UTM_FALSE_NORTHING,
) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of projected coordinates."""
    _, big_a, _, beta, delta = _constants()
    xi = (northing - F.lit(false_northing)) / F.lit(k0 * big_a)
    eta = (easting - F.lit(false_easting)) / F.lit(k0 * big_a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(delta, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(lon0) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(lat)


def lonlat_to_utm(
    lon: Column,
    lat: Column,
    lon0: float = UTM33_LON0,
    k0: float = UTM_K0,
    false_easting: float = UTM_FALSE_EASTING,
    false_northing: float = UTM_FALSE_NORTHING,
) -> tuple[Column, Column]:
    """(easting, northing) of geographic degrees; the inverse of ``utm_to_lonlat``."""
    n, big_a, alpha, _, _ = _constants()
    c = 2.0 * math.sqrt(n) / (1.0 + n)
    phi = F.radians(lat)
    dlam = F.radians(lon - F.lit(lon0))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(c) * F.atanh(F.lit(c) * s))
    xi_p = F.atan2(t, F.cos(dlam))
    eta_p = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(alpha, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    easting = F.lit(false_easting) + F.lit(k0 * big_a) * eta
    northing = F.lit(false_northing) + F.lit(k0 * big_a) * xi
    return easting, northing
