"""Geodesy as column expressions: great-circle distance, boxes and grid cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """A closed latitude/longitude rectangle; all four edges are inside."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Landmark:
    """A named point distances are measured to."""

    name: str
    lat: float
    lon: float


# The Catalonia bounding box used by the region reports.
CATALONIA = Box(lat_min=40.294028, lat_max=42.924299, lon_min=0.500251, lon_max=3.567923)

# The three reference airports of the distance report, as (name, lat, lon).
# The Barcelona point sits about 75 km north of the airport itself (41.2974,
# 2.0833); it is kept as published so distances stay comparable with earlier
# reports.  Pass other landmarks to the operators to measure elsewhere.
LANDMARKS: tuple[Landmark, ...] = (
    Landmark("barcelona", 41.9774, 2.0800),
    Landmark("tarragona", 41.1184, 1.2500),
    Landmark("girona", 41.9028, 2.8214),
)

# The point the feed is queried around (its receiver range is measured from here).
FEED_QUERY_POINT = Landmark("feed", 41.3, 2.1)


def _col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), capped at 1 so rounding
    near antipodes cannot make √(1 − a) NaN, and d = 2R · atan2(√a, √(1 − a)).
    A NULL coordinate gives NULL (the cap is a CASE, which keeps NULL).
    Arguments may be column names, Columns or plain numbers.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    d_phi = phi2 - phi1
    d_lambda = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def has_position(lat="lat", lon="lon") -> Column:
    """True when both coordinates are known and not both 0, the receivers' placeholder; never NULL."""
    lat_c, lon_c = _col(lat), _col(lon)
    return lat_c.isNotNull() & lon_c.isNotNull() & ~((lat_c == 0) & (lon_c == 0))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2: degrees clockwise from north, from 0 to below 360.

    The bearing to the point itself is 0; a NULL coordinate gives NULL.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    d_lambda = F.radians(_col(lon2)) - F.radians(_col(lon1))
    angle = F.degrees(F.atan2(F.sin(d_lambda) * F.cos(phi2),
                              F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(d_lambda)))
    turned = F.when(angle < 0, angle + 360).otherwise(angle)
    return F.when(turned >= 360, F.lit(0.0)).otherwise(turned)


def in_box(box: Box, lat="lat", lon="lon") -> Column:
    """True when the point lies in the box, edges inclusive; NULL coordinates give NULL (dropped by a filter)."""
    lat_c, lon_c = _col(lat), _col(lon)
    return (lat_c.between(box.lat_min, box.lat_max)) & (lon_c.between(box.lon_min, box.lon_max))


def grid_cell(value, cells_per_degree: float) -> Column:
    """Index of the grid cell holding ``value``: floor(value × cells_per_degree) as BIGINT."""
    return F.floor(_col(value) * F.lit(float(cells_per_degree))).cast("bigint")


def lon_cells(lo, hi, cells_per_degree: int) -> Column:
    """The grid cells from longitude ``lo`` to ``hi``, each once, numbered alike on both sides of the 180th meridian."""
    cells = F.sequence(grid_cell(lo, cells_per_degree), grid_cell(hi, cells_per_degree))
    return F.array_distinct(F.transform(cells, lambda c: F.pmod(c, F.lit(360 * cells_per_degree).cast("bigint"))))


def lon_cell(lon, cells_per_degree: int) -> Column:
    """The cell of :func:`lon_cells` that holds ``lon``."""
    return F.pmod(grid_cell(lon, cells_per_degree), F.lit(360 * cells_per_degree).cast("bigint"))


def lon_reach(lat, d_lat: float) -> Column:
    """Degrees of longitude that points within ``d_lat`` degrees of arc can lie apart; 180 where a pole is in reach."""
    edge = F.abs(_col(lat)) + F.lit(d_lat)
    return F.when(edge < 90, F.least(F.lit(d_lat) / F.cos(F.radians(edge)), F.lit(180.0))).otherwise(F.lit(180.0))
