"""Inverse Lambert conformal conic projection as Spark column expressions.

Formulas from Snyder, *Map Projections: A Working Manual* (USGS 1987),
ch. 15 (ellipsoidal LCC, two standard parallels) and eq. 3-5 (geodetic
latitude from conformal latitude as a closed series, so no iteration is
needed inside an expression). Constants are computed once on the driver from
the projection parameters; each vertex is then pure arithmetic in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic on an ellipsoid."""
    lat_1: float
    lat_2: float
    lat_0: float
    lon_0: float
    false_easting_m: float = 0.0
    false_northing_m: float = 0.0
    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101
    unit_m: float = 1.0

    @property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of Snyder eqs. 15-8 to 15-10."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat_1, self.lat_2, self.lat_0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        a_f = self.semi_major_m * big_f
        return n, a_f, a_f * t0 ** n

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        """Degrees to projected units (used to check round trips)."""
        n, a_f, rho0 = self.constants()
        phi, lam = math.radians(lat), math.radians(lon)
        rho = a_f * self._t(phi) ** n
        theta = n * (lam - math.radians(self.lon_0))
        x = rho * math.sin(theta) + self.false_easting_m
        y = rho0 - rho * math.cos(theta) + self.false_northing_m
        return x / self.unit_m, y / self.unit_m


# The public zone outlines' system: NAD83 / New York Long Island in US survey feet.
NEW_YORK_LONG_ISLAND_FTUS = LambertConic(
    lat_1=40.0 + 40.0 / 60.0,
    lat_2=41.0 + 2.0 / 60.0,
    lat_0=40.0 + 10.0 / 60.0,
    lon_0=-74.0,
    false_easting_m=300000.0,
    false_northing_m=0.0,
    unit_m=US_SURVEY_FOOT_M,
)


def inverse_lcc(x: Column, y: Column, proj: LambertConic) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees for projected coordinates x, y."""
    n, a_f, rho0 = proj.constants()
    e2 = proj.e ** 2
    e4, e6, e8 = e2 * e2, e2 ** 3, e2 ** 4
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    sign = 1.0 if n > 0 else -1.0
    xm = x * F.lit(proj.unit_m) - F.lit(proj.false_easting_m)
    dy = F.lit(rho0) - (y * F.lit(proj.unit_m) - F.lit(proj.false_northing_m))
    rho = F.lit(sign) * F.sqrt(xm * xm + dy * dy)
    theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * dy)
    t = F.pow(rho / F.lit(a_f), F.lit(1.0 / n))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    phi = (chi + F.lit(c2) * F.sin(F.lit(2.0) * chi) + F.lit(c4) * F.sin(F.lit(4.0) * chi)
           + F.lit(c6) * F.sin(F.lit(6.0) * chi) + F.lit(c8) * F.sin(F.lit(8.0) * chi))
    lon = F.degrees(theta / F.lit(n)) + F.lit(proj.lon_0)
    return lon, F.degrees(phi)


def reproject_multipolygon(geometry: Column, proj: LambertConic | None) -> Column:
    """Maps every [x, y] of a polygons/rings/points array to [lon, lat]; None keeps it."""
    if proj is None:
        return geometry

    def point(pt):
        lon, lat = inverse_lcc(pt.getItem(0), pt.getItem(1), proj)
        return F.array(lon, lat)

    return F.transform(geometry, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, point)))
