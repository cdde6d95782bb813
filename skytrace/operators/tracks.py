"""Per-callsign timelines: tracks, path lengths, speed outliers, region entries and dwell time.

Everything starts from a pre-aggregation to one row per (callsign,
timestamp) or per distinct fix (callsign, timestamp, lat, lon): repeated
snapshots collapse before any ordering.  Orderings then run per (callsign,
time bucket), with a small per-bucket table carrying state across bucket
edges (see :func:`track_buckets` and :mod:`skytrace.operators.sequence`), so
no task ever holds a whole callsign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.callsign import callsign
from skytrace.functions.geo import CATALONIA, Box, haversine_km, in_box
from skytrace.functions.timefn import utc_date
from skytrace.operators.sequence import with_previous

TRACK_GAP_S = 1800


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000)


def callsign_rows(positions: DataFrame) -> DataFrame:
    """Positions with a non-empty callsign and a timestamp, keyed by the normalized callsign."""
    return (positions.select(callsign("flight").alias("callsign"), "timestamp", "lat", "lon",
                             "alt_baro", "category")
            .where(F.col("callsign").isNotNull() & F.col("timestamp").isNotNull()))


def fixes(rows: DataFrame) -> DataFrame:
    """Distinct located fixes (callsign, timestamp, lat, lon)."""
    return (rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("callsign", "timestamp", "lat", "lon").distinct())


def _fixes_by_bucket(positions: DataFrame, bucket_us: int) -> DataFrame:
    """Distinct (callsign, timestamp, lat, lon) with copies and a time bucket; NULL coordinates mean no fix."""
    rows = callsign_rows(positions)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    distinct = (rows.select("callsign", "timestamp",
                            F.when(located, F.col("lat")).alias("lat"),
                            F.when(located, F.col("lon")).alias("lon"))
                .groupBy("callsign", "timestamp", "lat", "lon").agg(F.count(F.lit(1)).alias("copies")))
    us = F.unix_micros("timestamp")
    return (distinct.withColumn("_b", ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long"))
            .withColumn("fix", F.when(F.col("lat").isNotNull(), F.struct("timestamp", "lat", "lon"))))


def track_buckets(positions: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """Per (callsign, time bucket of ``gap_s``): its track number and summary.

    With buckets exactly ``gap_s`` long, two timestamps of one bucket are
    less than ``gap_s`` apart, so a track can only start at a bucket's first
    timestamp: when it lies more than ``gap_s`` after the previous bucket's
    last one.  Track numbers are therefore computed on this table, which has
    one row per callsign and bucket and is bounded by each callsign's time
    span, not by the number of observations.

    Columns: callsign, _b, track_no, first_ts, last_ts, observations,
    points (distinct timestamps), fixes (distinct located fixes), first_fix,
    last_fix, edge_fix (last located fix of the earlier buckets, with its
    track number as ``t``).
    """
    staged = _fixes_by_bucket(positions, gap_s * 1_000_000)
    buckets = staged.groupBy("callsign", "_b").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sum("copies").alias("observations"), F.count_distinct("timestamp").alias("points"),
        F.count("fix").alias("fixes"), F.min("fix").alias("first_fix"), F.max("fix").alias("last_fix"))
    w = Window.partitionBy("callsign").orderBy("_b")
    prev_last = F.lag("last_ts").over(w)
    starts = F.when(prev_last.isNull()
                    | ((F.unix_micros("first_ts") - F.unix_micros(prev_last)) > gap_s * 1_000_000), 1).otherwise(0)
    numbered = (buckets.withColumn("_start", starts)
                .withColumn("track_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)).cast("int")))
    last_known = F.when(F.col("last_fix").isNotNull(), F.struct(F.col("last_fix").alias("f"),
                                                                 F.col("track_no").alias("t")))
    return (numbered.withColumn("edge_fix", F.last(last_known, ignorenulls=True)
                                .over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .drop("_start"))


def track_steps(positions: DataFrame, buckets: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """Distance from each located fix to the previous located fix of its track (callsign, track_no, step_km).

    Fixes are ordered by (timestamp, lat, lon) within each (callsign, bucket);
    the first fix of a bucket takes the previous one from the bucket table.
    """
    fixes_ = _fixes_by_bucket(positions, gap_s * 1_000_000).where(F.col("fix").isNotNull())
    w = Window.partitionBy("callsign", "_b").orderBy("timestamp", "lat", "lon")
    local = fixes_.withColumn("_prev", F.lag("fix").over(w))
    joined = local.join(buckets.select("callsign", "_b", "track_no", "edge_fix"), ["callsign", "_b"])
    prev = F.coalesce(F.col("_prev"), F.when(F.col("edge_fix.t") == F.col("track_no"), F.col("edge_fix.f")))
    step = haversine_km(prev["lat"], prev["lon"], F.col("lat"), F.col("lon"))
    return joined.select("callsign", "track_no", step.alias("step_km"))


def tracks(positions: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """One row per track: callsign, track_no, track_start, track_end, observations, points, path_km."""
    buckets = track_buckets(positions, gap_s)
    summary = (buckets.groupBy("callsign", "track_no")
               .agg(F.min("first_ts").alias("track_start"), F.max("last_ts").alias("track_end"),
                    F.sum("observations").cast("long").alias("observations"),
                    F.sum("points").cast("long").alias("points")))
    paths = (track_steps(positions, buckets, gap_s).groupBy("callsign", "track_no")
             .agg(F.sum("step_km").alias("path_km")))
    return (summary.join(paths, ["callsign", "track_no"], "left")
            .select("callsign", "track_no", "track_start", "track_end", "observations", "points",
                    F.coalesce("path_km", F.lit(0.0)).alias("path_km")))


def track_endpoints(positions: DataFrame, gap_s: int = TRACK_GAP_S) -> DataFrame:
    """First and last fix (by timestamp, lat, lon) of every track with at least two fixes."""
    return (track_buckets(positions, gap_s).groupBy("callsign", "track_no")
            .agg(F.min("first_fix").alias("first"), F.max("last_fix").alias("last"),
                 F.sum("fixes").alias("n"))
            .where(F.col("n") >= 2).drop("n"))


def position_jumps(positions: DataFrame, max_kmh: float = 1500.0, max_gap_s: int = 1800) -> DataFrame:
    """Consecutive fixes of a callsign implying more than ``max_kmh``, at most ``max_gap_s`` apart."""
    rows = positions.select(callsign("flight").alias("callsign"), "timestamp", "lat", "lon")
    located = (rows.where(F.col("callsign").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .distinct())
    seg = with_previous(located, ["callsign"], ["timestamp", "lat", "lon"], out="prev")
    elapsed = _seconds_between("timestamp", "prev.timestamp")
    pairs = (seg.where(F.col("prev").isNotNull() & (elapsed > 0) & (elapsed <= max_gap_s))
             .select("callsign", F.col("prev.timestamp").alias("from_ts"),
                     F.col("timestamp").alias("to_ts"),
                     haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
                     .alias("distance_km"),
                     (elapsed / 3600.0).alias("_hours")))
    return (pairs.withColumn("speed_kmh", F.col("distance_km") / F.col("_hours"))
            .where(F.col("speed_kmh") > max_kmh).drop("_hours"))


def inside_timeline(positions: DataFrame, box: Box = CATALONIA) -> DataFrame:
    """(callsign, timestamp, inside): inside when any located row of that instant is in the box."""
    rows = callsign_rows(positions).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (rows.groupBy("callsign", "timestamp")
            .agg(F.max(in_box(box).cast("int")).alias("_in"))
            .select("callsign", "timestamp", (F.col("_in") == 1).alias("inside")))


def entry_exit_events(positions: DataFrame, box: Box = CATALONIA) -> DataFrame:
    """Rows where a callsign's inside/outside state changes: ``entry`` or ``exit`` at the later timestamp."""
    seq = with_previous(inside_timeline(positions, box), ["callsign"], ["timestamp"],
                        carry=["inside"], out="prev")
    changed = F.col("prev").isNotNull() & (F.col("prev.inside") != F.col("inside"))
    return (seq.where(changed)
            .select("callsign", "timestamp",
                    F.when(F.col("inside"), F.lit("entry")).otherwise(F.lit("exit")).alias("event")))


def dwell_time(positions: DataFrame, box: Box = CATALONIA, max_step_s: int = 300) -> DataFrame:
    """Seconds inside the box per (callsign, UTC day), from consecutive inside fixes at most ``max_step_s`` apart."""
    seq = with_previous(inside_timeline(positions, box), ["callsign"], ["timestamp"],
                        carry=["inside"], out="prev")
    step = _seconds_between("timestamp", "prev.timestamp")
    credited = (seq.where(F.col("prev").isNotNull() & F.col("inside") & F.col("prev.inside")
                          & (step <= max_step_s))
                .groupBy("callsign", utc_date("prev.timestamp").alias("day"))
                .agg(F.sum(step.cast("long")).alias("inside_seconds")))
    fixes_per_day = (seq.where(F.col("inside"))
                     .groupBy("callsign", utc_date("timestamp").alias("day"))
                     .agg(F.count(F.lit(1)).alias("inside_fixes")))
    return (fixes_per_day.join(credited, ["callsign", "day"], "left")
            .select("callsign", "day", F.coalesce("inside_seconds", F.lit(0)).cast("long")
                    .alias("inside_seconds"), "inside_fixes"))
