"""Spatial operators: regions, landmark distances, nearest airport, radius and sector joins.

Reference tables (airports, sectors) are small and do not grow with the
feed.  Two strategies are used, both exact:

* **Per-batch vectorized search** (:func:`nearest_point`): a reference table
  whose row count is checked against a bound is shipped with the function,
  so finding the nearest airport is a projection with no join and no shuffle.
* **Grid-cell equi-joins** (:func:`points_within_radius`,
  :func:`points_in_boxes`): each reference shape is expanded to the grid
  cells that can contain a match, each observation gets its own cell, and
  the two meet in an equi-join followed by the exact test.  Spark picks the
  kind of join by the sizes it finds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.partitioning import spread_small_input
from skytrace.functions.geo import (
    CATALONIA,
    EARTH_RADIUS_KM,
    LANDMARKS,
    Box,
    Landmark,
    grid_cell,
    haversine_km,
    in_box,
    lon_cell,
    lon_cells,
    lon_reach,
)

# Most reference points sent to the tasks (24 bytes each and their keys); the world has under 100,000 airports.
MAX_REFERENCE_ROWS = 1_000_000


def region_filter(df: DataFrame, box: Box = CATALONIA, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows inside ``box`` (edges inclusive); NULL coordinates drop out."""
    return df.where(in_box(box, lat, lon))


def with_landmark_distances(df: DataFrame, landmarks: tuple[Landmark, ...] = LANDMARKS,
                            lat: str = "lat", lon: str = "lon",
                            suffix: str = "_distance") -> DataFrame:
    """Append ``<name><suffix>``: great-circle km from (lat, lon) to each landmark.

    One projection with literal coordinates, so Spark folds the landmark
    terms and the whole step stays in generated code.
    """
    return df.withColumns({
        f"{m.name}{suffix}": haversine_km(F.col(lat), F.col(lon), m.lat, m.lon) for m in landmarks
    })


def reference_points(ref: DataFrame, key: str, lat: str = "lat", lon: str = "lon",
                     max_rows: int = MAX_REFERENCE_ROWS) -> list[tuple[str, float, float]]:
    """Rows (key, lat, lon) of a small reference table, after checking its size."""
    rows = (ref.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(key, lat, lon).limit(max_rows + 1).collect())
    if len(rows) > max_rows:
        raise ValueError(f"reference table has more than {max_rows} rows")
    return sorted((r[0], float(r[1]), float(r[2])) for r in rows)


def nearest_point(points: list[tuple[str, float, float]], lat="lat", lon="lon",
                  radius_km: float = EARTH_RADIUS_KM) -> Column:
    """STRUCT<distance_km, key> of the nearest reference point (smaller key on equal distance).

    Evaluated as an Arrow-batched pandas UDF.  The positions of a batch are
    taken by 1-degree cell: only points that can be nearest to one of them
    (by the triangle inequality, from the middle of the cell) are compared
    with each.  Points are sorted by key, so the first minimum is the smallest
    key on equal distance.  NULL when a coordinate is NULL or there are no
    points.
    """
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    if not points:
        return F.lit(None).cast("struct<distance_km:double,key:string>")
    ordered = sorted(points)
    keys = np.array([p[0] for p in ordered], dtype=object)
    ref_phi = np.radians(np.array([p[1] for p in ordered], dtype=float))
    ref_lam = np.radians(np.array([p[2] for p in ordered], dtype=float))

    def km(phi, lam, p_phi, p_lam):
        a = np.sin((p_phi - phi) / 2) ** 2 + np.cos(phi) * np.cos(p_phi) * np.sin((p_lam - lam) / 2) ** 2
        a = np.minimum(a, 1.0)
        return 2 * radius_km * np.arctan2(np.sqrt(a), np.sqrt(1 - a))

    @F.pandas_udf("struct<distance_km:double,key:string>")
    def nearest(lat_s: pd.Series, lon_s: pd.Series) -> pd.DataFrame:
        lats, lons = lat_s.to_numpy(dtype=float, na_value=np.nan), lon_s.to_numpy(dtype=float, na_value=np.nan)
        phi, lam = np.radians(lats), np.radians(lons)
        best, best_i = np.full(len(lats), np.nan), np.full(len(lats), -1)
        known = np.flatnonzero(np.isfinite(lats) & np.isfinite(lons))
        cells = np.floor(lats[known]) * 1000 + np.floor(lons[known])
        known = known[np.argsort(cells, kind="stable")]
        starts = np.flatnonzero(np.diff(np.sort(cells), prepend=np.nan) != 0)
        for rows in np.split(known, starts[1:]):
            if not len(rows):
                continue
            mid_phi, mid_lam = phi[rows].mean(), lam[rows].mean()
            from_mid = km(mid_phi, mid_lam, ref_phi, ref_lam)
            reach = from_mid.min() + 2 * km(mid_phi, mid_lam, phi[rows], lam[rows]).max() + 0.001
            near = np.flatnonzero(from_mid <= reach)
            for some in np.array_split(rows, len(rows) * len(near) // 4_000_000 + 1):
                d = km(phi[some][:, None], lam[some][:, None], ref_phi[near], ref_lam[near])
                i = np.argmin(d, axis=1)
                best[some], best_i[some] = d[np.arange(len(some)), i], near[i]
        return pd.DataFrame({"distance_km": best, "key": np.where(best_i < 0, None, keys[best_i])})

    return F.when(lat_c.isNotNull() & lon_c.isNotNull(), nearest(lat_c, lon_c))


def with_nearest_airport(df: DataFrame, airports: DataFrame, lat: str = "lat", lon: str = "lon",
                         key_name: str = "icao", distance_name: str = "distance_km") -> DataFrame:
    """Append the nearest airport's ``icao`` and the distance to it."""
    nearest = nearest_point(reference_points(airports, "icao"), lat, lon)
    return (spread_small_input(df).withColumn("_nearest", nearest)
            .withColumn(key_name, F.col("_nearest.key"))
            .withColumn(distance_name, F.col("_nearest.distance_km"))
            .drop("_nearest"))


def _cell_range(lo: Column, hi: Column, cells_per_degree: float) -> Column:
    return F.sequence(grid_cell(lo, cells_per_degree), grid_cell(hi, cells_per_degree))


def _reachable_cells(refs: DataFrame, radius_km: float, key: str, lat: str, lon: str, cells_per_degree: int) -> DataFrame:
    """Each reference point (_ref_key, _ref_lat, _ref_lon) with every grid cell that its radius can touch."""
    d_lat = math.degrees(radius_km / EARTH_RADIUS_KM)
    ref_lat = F.col("_ref_lat")
    return (refs.select(F.col(key).alias("_ref_key"), F.col(lat).alias("_ref_lat"),
                        F.col(lon).alias("_ref_lon"))
            .where(ref_lat.isNotNull() & F.col("_ref_lon").isNotNull())
            .withColumn("_d_lon", lon_reach(ref_lat, d_lat))
            .withColumn("_cell_lat", F.explode(_cell_range(ref_lat - d_lat, ref_lat + d_lat,
                                                           cells_per_degree)))
            .withColumn("_cell_lon", F.explode(lon_cells(F.col("_ref_lon") - F.col("_d_lon"),
                                                        F.col("_ref_lon") + F.col("_d_lon"),
                                                        cells_per_degree)))
            .drop("_d_lon"))


def with_nearest_within(df: DataFrame, refs: DataFrame, radius_km: float, place: str, out: str, key: str = "icao",
                        cells_per_degree: int = 2) -> DataFrame:
    """Append ``out``: the key of the reference point nearest to the struct ``place`` (lat, lon), if within ``radius_km``.

    The smaller key wins on equal distance; NULL when none is near or the
    place is unknown.  Every row stays: it meets the points listed for its own
    grid cell in one equi-join.
    """
    listed = (_reachable_cells(refs, radius_km, key, "lat", "lon", cells_per_degree)
              .groupBy("_cell_lat", "_cell_lon")
              .agg(F.collect_list(F.struct("_ref_key", "_ref_lat", "_ref_lon")).alias("_near")))
    at = F.col(place)
    away = F.transform("_near", lambda r: F.struct(haversine_km(at["lat"], at["lon"], r["_ref_lat"], r["_ref_lon"]).alias("km"),
                                                   r["_ref_key"].alias("key")))
    return (df.withColumn("_cell_lat", grid_cell(at["lat"], cells_per_degree))
            .withColumn("_cell_lon", lon_cell(at["lon"], cells_per_degree))
            .join(listed, ["_cell_lat", "_cell_lon"], "left")
            .withColumn(out, F.array_min(F.filter(away, lambda a: a["km"] <= radius_km))["key"])
            .drop("_cell_lat", "_cell_lon", "_near"))


def points_within_radius(df: DataFrame, refs: DataFrame, radius_km: float, key: str = "icao",
                         lat: str = "lat", lon: str = "lon", cells_per_degree: int = 2,
                         distance_name: str = "distance_km") -> DataFrame:
    """Pairs (row of ``df``, reference point) within ``radius_km``, with ``key`` and the distance.

    Each reference point is expanded to the grid cells its bounding box
    touches; a row meets only the points listed for its own cell.  Rows with
    NULL coordinates match nothing.
    """
    expanded = _reachable_cells(refs, radius_km, key, lat, lon, cells_per_degree)
    cells = (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .withColumn("_cell_lat", grid_cell(lat, cells_per_degree))
             .withColumn("_cell_lon", lon_cell(lon, cells_per_degree)))
    joined = cells.join(expanded, ["_cell_lat", "_cell_lon"])
    dist = haversine_km(F.col(lat), F.col(lon), F.col("_ref_lat"), F.col("_ref_lon"))
    return (joined.withColumn(distance_name, dist)
            .where(F.col(distance_name) <= radius_km)
            .withColumnRenamed("_ref_key", key)
            .drop("_cell_lat", "_cell_lon", "_ref_lat", "_ref_lon"))


def _covered_cells(boxes: DataFrame, key: str, cells_per_degree: float) -> DataFrame:
    """Each box (_box_key and its four edges) with every grid cell that it touches."""
    return (boxes.select(F.col(key).alias("_box_key"), "lat_min", "lat_max", "lon_min", "lon_max")
            .withColumn("_cell_lat", F.explode(_cell_range(F.col("lat_min"), F.col("lat_max"), cells_per_degree)))
            .withColumn("_cell_lon", F.explode(_cell_range(F.col("lon_min"), F.col("lon_max"), cells_per_degree))))


def with_boxes(df: DataFrame, boxes: DataFrame, out: str, key: str = "area_id", lat: str = "lat", lon: str = "lon",
               cells_per_degree: float = 1.0) -> DataFrame:
    """Append ``out``: the keys of all boxes that hold the row, edges inclusive.

    Every row stays, with an empty list where no box holds it or its place is
    unknown.  It meets the boxes listed for its own grid cell in one equi-join.
    """
    listed = (_covered_cells(boxes, key, cells_per_degree).groupBy("_cell_lat", "_cell_lon")
              .agg(F.collect_list(F.struct("_box_key", "lat_min", "lat_max", "lon_min", "lon_max")).alias("_boxes")))
    holds = lambda b: F.col(lat).between(b["lat_min"], b["lat_max"]) & F.col(lon).between(b["lon_min"], b["lon_max"])
    return (df.withColumn("_cell_lat", grid_cell(lat, cells_per_degree))
            .withColumn("_cell_lon", grid_cell(lon, cells_per_degree))
            .join(listed, ["_cell_lat", "_cell_lon"], "left")
            .withColumn(out, F.coalesce(F.filter("_boxes", holds)["_box_key"], F.array()))
            .drop("_cell_lat", "_cell_lon", "_boxes"))


def points_in_boxes(df: DataFrame, boxes: DataFrame, key: str = "area_id", lat: str = "lat",
                    lon: str = "lon", cells_per_degree: float = 1.0) -> DataFrame:
    """Pairs (row of ``df``, box) where the box holds the row, edges inclusive, with the box ``key``.

    Boxes need ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``.  Each box
    is expanded to the grid cells it covers and rows meet boxes through an
    equi-join on their cell, then the exact edge test is applied.
    """
    expanded = _covered_cells(boxes, key, cells_per_degree)
    cells = (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .withColumn("_cell_lat", grid_cell(lat, cells_per_degree))
             .withColumn("_cell_lon", grid_cell(lon, cells_per_degree)))
    joined = cells.join(expanded, ["_cell_lat", "_cell_lon"])
    inside = (F.col(lat).between(F.col("lat_min"), F.col("lat_max"))
              & F.col(lon).between(F.col("lon_min"), F.col("lon_max")))
    return (joined.where(inside).withColumnRenamed("_box_key", key)
            .drop("_cell_lat", "_cell_lon", "lat_min", "lat_max", "lon_min", "lon_max"))
