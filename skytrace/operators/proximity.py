"""Aircraft-to-aircraft proximity within a snapshot, without enumerating all pairs.

Rows are placed on a grid of a third of a degree, about four times the usual
separation distance, so few rows reach other cells.  Each row is also sent, as a
probe, to the other cells that could hold a row within that distance (the latitude
bands in reach, over the longitude span the distance covers at the highest
latitude the pair can reach, across the 180th meridian too), keeping only those
that sort after its own.  Rows meet in equi-joins on (timestamp, band, cell), so
only rows of one instant that are geographically close are ever compared; the
exact distance and altitude tests follow.  A pair of rows in different cells is
met once, through the probe from the earlier cell.  Rows are shuffled once, to
their cells: repeated rows are dropped and the pairs of a cell are met there,
and only the probes travel further.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.callsign import callsign
from skytrace.functions.geo import EARTH_RADIUS_KM, haversine_km, lon_cell, lon_cells, lon_reach

SEPARATION_KM = 9.26
SEPARATION_FT = 1000.0
_CELLS_PER_DEGREE = 3


def conflict_candidates(positions: DataFrame) -> DataFrame:
    """Distinct (timestamp, callsign, lat, lon, alt_baro, band, cell) rows with every field present, dealt by cell."""
    band, cell = F.floor(F.col("lat") * _CELLS_PER_DEGREE).cast("long"), lon_cell("lon", _CELLS_PER_DEGREE)
    return (positions.select("timestamp", callsign("flight").alias("callsign"), "lat", "lon", "alt_baro")
            .where(F.col("timestamp").isNotNull() & F.col("callsign").isNotNull()
                   & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                   & F.col("alt_baro").isNotNull())
            .withColumns({"band": band.cast("int"), "cell": cell.cast("int")})
            .repartition("timestamp", "band", "cell").distinct())


def _side(rows: DataFrame, side: str) -> DataFrame:
    """The rows with the names that they have on one side of a pair."""
    return rows.select(F.col("timestamp").alias("ts"), "band", "cell", F.col("callsign").alias(f"cs_{side}"),
                       F.col("lat").alias(f"lat_{side}"), F.col("lon").alias(f"lon_{side}"),
                       F.col("alt_baro").alias(f"alt_{side}"))


def _probes(rows: DataFrame, max_km: float) -> DataFrame:
    """Each row once per cell, from its own on, that could hold a row within ``max_km``; ``away`` says that it is another cell."""
    cpd = _CELLS_PER_DEGREE
    d_lat = math.degrees(max_km / EARTH_RADIUS_KM) * 1.01
    d_lon = lon_reach("lat", d_lat)
    lowest, highest = (F.floor((F.col("lat") + d) * cpd).cast("int") for d in (-d_lat, d_lat))
    cells = lon_cells(F.col("lon") - d_lon, F.col("lon") + d_lon, cpd)
    return (rows.withColumns({"_home_band": F.col("band"), "_home_cell": F.col("cell"), "_cells": cells.cast("array<int>")})
            .withColumn("band", F.explode(F.sequence(lowest, highest)))
            .withColumn("cell", F.explode("_cells"))
            .where(F.struct("band", "cell") >= F.struct("_home_band", "_home_cell"))
            .withColumn("away", F.struct("band", "cell") != F.struct("_home_band", "_home_cell"))
            .drop("_cells", "_home_band", "_home_cell"))


def separation_conflicts(positions: DataFrame, max_km: float = SEPARATION_KM,
                         max_ft: float = SEPARATION_FT) -> DataFrame:
    """One row per (timestamp, callsign_a < callsign_b) closer than ``max_km`` and ``max_ft``.

    ``distance_km`` and ``vertical_ft`` are the smallest distance and the
    smallest altitude difference over the conflicting row pairs.
    """
    rows = conflict_candidates(positions)
    place = ["ts", "band", "cell"]
    within = _side(rows, "a").join(_side(rows, "b"), place).where(F.col("cs_a") < F.col("cs_b"))
    across = (_side(_probes(rows, max_km).where("away"), "a").join(_side(rows, "b"), place)
              .where(F.col("cs_a") != F.col("cs_b")))
    pairs = (within.unionByName(across)
             .select("ts", F.least("cs_a", "cs_b").alias("cs_lo"), F.greatest("cs_a", "cs_b").alias("cs_hi"),
                     "lat_a", "lon_a", "alt_a", "lat_b", "lon_b", "alt_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    vertical = F.abs(F.col("alt_a") - F.col("alt_b"))
    close = (pairs.select("ts", "cs_lo", "cs_hi", dist.alias("d"), vertical.alias("v"))
             .where((F.col("v") < max_ft) & (F.col("d") < max_km)))
    return (close.groupBy(F.col("ts").alias("timestamp"), F.col("cs_lo").alias("callsign_a"),
                          F.col("cs_hi").alias("callsign_b"))
            .agg(F.min("d").alias("distance_km"), F.min("v").alias("vertical_ft")))
