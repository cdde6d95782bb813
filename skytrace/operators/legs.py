"""Legs: what each airframe flew between two silences, from the reports of all receivers.

A leg ends where an airframe is unheard for more than 30 minutes.  As with
callsign tracks, each airframe's timeline is cut into buckets exactly as long
as that gap, so a leg can only start at a bucket's first report.  Leg numbers
and idle times come from the bucket table, whose size is bounded by the time an
airframe is watched; no task holds all reports of an airframe.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.airframe import airframe
from skytrace.functions.callsign import callsign
from skytrace.functions.geo import has_position, haversine_km
from skytrace.functions.timefn import utc_date
from skytrace.operators.spatial import with_nearest_within

LEG_GAP_S = 1800
AIRPORT_KM = 10.0

_BUCKET = "_bucket"


def _heard(reports: DataFrame, gap_s: int) -> DataFrame:
    """(airframe, _bucket, timestamp, callsign, fix) of the reports that name an airframe."""
    fix = F.when(has_position(), F.struct("timestamp", "lat", "lon"))
    return (reports.select(airframe().alias("airframe"), F.floor(F.unix_micros("timestamp") / (gap_s * 1_000_000)).alias(_BUCKET),
                           "timestamp", callsign("flight").alias("callsign"), fix.alias("fix"))
            .where(F.col("airframe").isNotNull() & F.col("timestamp").isNotNull()))


def leg_buckets(reports: DataFrame, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Per (airframe, bucket): its leg number, a summary, its distinct fixes, and the idle time before it if a leg starts there."""
    buckets = (_heard(reports, gap_s).groupBy("airframe", _BUCKET)
               .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                    F.count(F.lit(1)).alias("reports"), F.collect_set("callsign").alias("callsigns"),
                    F.array_sort(F.collect_set("fix")).alias("fixes")))
    own = Window.partitionBy("airframe").orderBy(_BUCKET)
    silence_us = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(own))
    return (buckets.withColumn("_silence", silence_us)
            .withColumn("_starts", F.coalesce(F.col("_silence") > gap_s * 1_000_000, F.lit(True)))
            .withColumn("leg_no", F.count_if("_starts").over(own).cast("int"))
            .withColumn("idle_s", F.when(F.col("_starts"), F.floor(F.col("_silence") / 1_000_000)))
            .drop("_silence", "_starts"))


def legs(buckets: DataFrame) -> DataFrame:
    """One row per leg: airframe, leg_no, leg_start, leg_end, callsigns, reports, idle_s, first_fix, last_fix."""
    return (buckets.groupBy("airframe", "leg_no")
            .agg(F.min("first_ts").alias("leg_start"), F.max("last_ts").alias("leg_end"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("callsigns")))).alias("callsigns"),
                 F.sum("reports").alias("reports"), F.max("idle_s").alias("idle_s"),
                 F.min(F.get("fixes", F.lit(0))).alias("first_fix"), F.max(F.try_element_at("fixes", F.lit(-1))).alias("last_fix")))


def with_airports(legs_: DataFrame, airports: DataFrame, within_km: float = AIRPORT_KM) -> DataFrame:
    """Append ``origin`` and ``destination``: the airports nearest a leg's first and last fix, NULL when farther away."""
    placed = with_nearest_within(legs_, airports, within_km, "first_fix", "origin")
    return with_nearest_within(placed, airports, within_km, "last_fix", "destination")


def airport_movements(placed_legs: DataFrame) -> DataFrame:
    """Departures, arrivals and turnarounds per airport and UTC day, from legs with airports.

    A turnaround is a departure from the airport where the airframe's previous
    leg ended; it lasts as long as the airframe was unheard.
    """
    before = Window.partitionBy("airframe").orderBy("leg_no")
    turned = F.lag("destination").over(before) == F.col("origin")
    placed_legs = placed_legs.withColumn("turned", turned)
    departure = F.struct(F.col("origin").alias("icao"), utc_date("leg_start").alias("day"), F.lit(1).alias("departs"),
                         F.when(F.col("turned"), F.col("idle_s")).alias("idle_s"))
    arrival = F.struct(F.col("destination").alias("icao"), utc_date("leg_end").alias("day"), F.lit(0).alias("departs"),
                       F.lit(None).cast("long").alias("idle_s"))
    return (placed_legs.select(F.inline(F.array(departure, arrival))).where(F.col("icao").isNotNull())
            .groupBy("icao", "day")
            .agg(F.sum("departs").alias("departures"), F.count_if(F.col("departs") == 0).alias("arrivals"),
                 F.count("idle_s").alias("turnarounds"), F.avg("idle_s").alias("avg_turnaround_s")))


def flown_km(buckets: DataFrame) -> DataFrame:
    """(airframe, leg_no, flown_km): the distances between consecutive fixes of each leg, summed.

    Distances are summed within each bucket; the first fix of a bucket follows
    the last one of the leg's earlier buckets.
    """
    km = lambda a, b: haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])
    steps = F.zip_with(F.slice("fixes", 1, F.greatest(F.size("fixes") - 1, F.lit(0))), F.slice("fixes", 2, F.size("fixes")), km)
    earlier = Window.partitionBy("airframe", "leg_no").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return (buckets.withColumn("_first", F.get("fixes", F.lit(0)))
            .withColumn("_before", F.last(F.try_element_at("fixes", F.lit(-1)), ignorenulls=True).over(earlier))
            .groupBy("airframe", "leg_no")
            .agg(F.sum(F.reduce(steps, F.lit(0.0), lambda total, step: total + step)
                       + F.coalesce(km(F.col("_before"), F.col("_first")), F.lit(0.0))).alias("flown_km")))


def route_efficiency(placed_legs: DataFrame, flown: DataFrame) -> DataFrame:
    """Per pair of different airports: legs, km flown, km of the direct way, and their ratio."""
    first, last = F.col("first_fix"), F.col("last_fix")
    direct = haversine_km(first["lat"], first["lon"], last["lat"], last["lon"])
    return (placed_legs.where(F.col("origin") != F.col("destination"))
            .select("airframe", "leg_no", "origin", "destination", direct.alias("direct_km"))
            .join(flown, ["airframe", "leg_no"])
            .groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum("flown_km").alias("flown_km"), F.sum("direct_km").alias("direct_km"))
            .withColumn("detour_ratio", F.col("flown_km") / F.col("direct_km")))


#: Kilometres per degree of latitude in the plane in which paths are simplified.
KM_PER_DEGREE = 111.195


def kept_fixes(lat: np.ndarray, lon: np.ndarray, within_km: float) -> np.ndarray:
    """Which fixes of a path to keep so that every other one lies within ``within_km`` of the line between its neighbours.

    Between two kept fixes the one farthest from the segment joining them is
    kept as well if it is too far away, the first of equally far ones, until
    none is (Douglas and Peucker, 1973).
    """
    y = KM_PER_DEGREE * lat
    x = KM_PER_DEGREE * lon * np.cos(np.radians(lat[0]))
    kept = np.zeros(len(lat), bool)
    kept[[0, -1]] = True
    open_ = [(0, len(lat) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        px, py = x[a + 1: b] - x[a], y[a + 1: b] - y[a]
        dx, dy = x[b] - x[a], y[b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        far = int(np.argmax(away))
        if away[far] > within_km:
            kept[a + 1 + far] = True
            open_ += [(a, a + 1 + far), (a + 1 + far, b)]
    return kept


def simplified_paths(buckets: DataFrame, within_km: float = 0.1) -> DataFrame:
    """One row per leg: airframe, leg_no, fixes (their number) and path, the fixes kept by :func:`kept_fixes`.

    A leg's distinct fixes are one group; they are bounded by the time it lasts,
    however often each was reported.
    """
    point = pa.struct([("timestamp", pa.timestamp("us", "UTC")), ("lat", pa.float64()), ("lon", pa.float64())])

    def simplify(leg: pa.Table) -> pa.Table:
        leg = leg.sort_by([(c, "ascending") for c in ("timestamp", "lat", "lon")])
        kept = leg.filter(pa.array(kept_fixes(leg["lat"].to_numpy(), leg["lon"].to_numpy(), within_km)))
        columns = [pa.array(kept[f.name].to_pylist(), f.type) for f in point]
        path = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(point)))
        return pa.table({"airframe": leg["airframe"].slice(0, 1), "leg_no": leg["leg_no"].slice(0, 1),
                         "fixes": pa.array([len(leg)], pa.int64()), "path": path})

    fixes = buckets.select("airframe", "leg_no", F.inline("fixes"))
    return fixes.groupBy("airframe", "leg_no").applyInArrow(
        simplify, "airframe string, leg_no int, fixes long, path array<struct<timestamp: timestamp, lat: double, lon: double>>")
