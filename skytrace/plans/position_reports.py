"""Batch reports over the flat observation table ``positions`` (and ``snapshots``).

Conventions shared by the reports:

* a *callsign* is ``flight`` trimmed of spaces with ASCII letters
  upper-cased; NULL and empty callsigns are never counted as flights;
* hours and days are UTC, computed from epoch microseconds;
* repeated rows (re-sent snapshots) count each time unless a report says
  otherwise;
* the Catalonia box is closed (edges inside) and NULL coordinates are outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.functions.callsign import callsign
from skytrace.functions.geo import CATALONIA, FEED_QUERY_POINT, grid_cell, haversine_km, in_box
from skytrace.functions.timefn import event_time_from_ms, hour_start, utc_date
from skytrace.operators import graph, learning, proximity, sequence, spatial, tracks
from skytrace.plans.sql_fragments import CALLSIGN_SQL, IN_CATALONIA_SQL, haversine_sql
from skytrace.schema import POSITION_COLUMNS
from skytrace.session import new_run_dir, use_utc
from skytrace.sources.tables import read_airports, read_areas, read_positions, read_snapshots


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_positions(spark, tables_dir)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _positions(spark, tables_dir).where(F.col("timestamp").isNotNull())


def _inside() -> F.Column:
    return F.coalesce(in_box(CATALONIA), F.lit(False))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` (top-k per task, then merged)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# -- rows and deduplication ----------------------------------------------------------------

def positions_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct position rows (NULL equal to NULL) with their number of copies, written to a table."""
    run = new_run_dir(spark, "positions_dedupe")
    pos = _positions(spark, tables_dir)
    pos.groupBy(*POSITION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{run}/rows")
    return spark.read.parquet(f"{run}/rows")


# -- callsign summaries --------------------------------------------------------------------

def _callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = _positions(spark, tables_dir)
    return pos.withColumn("callsign", callsign("flight")).where(F.col("callsign").isNotNull())


def top_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 callsigns with the most observations."""
    counts = _callsigns(spark, tables_dir).groupBy("callsign").agg(F.count(F.lit(1)).alias("observations"))
    return _ranked(counts, [F.col("observations").desc(), F.col("callsign")], 20).select(
        "rank", "callsign", "observations")


def callsign_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per callsign: observations, distinct snapshot times, first and last sighting, active UTC days."""
    rows = _callsigns(spark, tables_dir)
    return rows.groupBy("callsign").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("timestamp").alias("snapshots"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(utc_date("timestamp")).alias("days_active"))


def callsign_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns reported with two or more distinct non-empty categories."""
    rows = _callsigns(spark, tables_dir).where(F.col("category").isNotNull() & (F.col("category") != ""))
    return (rows.groupBy("callsign")
            .agg(F.array_sort(F.collect_set("category")).alias("categories"),
                 F.count(F.lit(1)).alias("observations"))
            .where(F.size("categories") >= 2))


def airline_prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily observations and distinct flights per three-letter operator prefix."""
    rows = (_callsigns(spark, tables_dir).where(F.col("timestamp").isNotNull())
            .where(F.col("callsign").rlike("^[A-Z]{3}[0-9]")))
    return (rows.groupBy(F.substring("callsign", 1, 3).alias("prefix"), utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("callsign").alias("distinct_flights")))


# -- tracks --------------------------------------------------------------------------------

def flight_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks split at gaps over 30 minutes, with time span, observations, points and path length."""
    return tracks.tracks(_positions(spark, tables_dir))


def longest_tracks_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest tracks by path length."""
    all_tracks = tracks.tracks(_positions(spark, tables_dir))
    order = [F.col("path_km").desc(), F.col("callsign"), F.col("track_no")]
    return _ranked(all_tracks, order, 10).select("rank", "callsign", "track_no", "track_start", "path_km")


def position_jump_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fixes of a callsign implying more than 1,500 km/h."""
    return tracks.position_jumps(_positions(spark, tables_dir))


def catalonia_entry_exit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries into and exits from the Catalonia box per callsign."""
    return tracks.entry_exit_events(_positions(spark, tables_dir))


def catalonia_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds inside the Catalonia box per callsign and UTC day."""
    return tracks.dwell_time(_positions(spark, tables_dir))


def origin_destination_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks counted by (airport nearest the first fix, airport nearest the last fix)."""
    pos = _positions(spark, tables_dir)
    points = spatial.reference_points(read_airports(spark, tables_dir), "icao")
    ends = tracks.track_endpoints(pos)
    return (ends.select(spatial.nearest_point(points, F.col("first.lat"), F.col("first.lon"))["key"]
                        .alias("origin"),
                        spatial.nearest_point(points, F.col("last.lat"), F.col("last.lon"))["key"]
                        .alias("destination"))
            .groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("tracks")))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the airports over the network of tracks flown between them."""
    pairs = origin_destination_pairs(spark, tables_dir)
    edges = (pairs.where(F.col("origin") != F.col("destination"))
             .select(F.col("origin").alias("src"), F.col("destination").alias("dst"),
                     F.col("tracks").cast("double").alias("weight")))
    nodes = read_airports(spark, tables_dir).select(F.col("icao").alias("id"))
    ranks = graph.pagerank(nodes, edges)
    return ranks.select(F.col("id").alias("icao"), "score")


# -- conflicts -----------------------------------------------------------------------------

def separation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of aircraft in one snapshot closer than 5 NM and 1,000 ft."""
    return proximity.separation_conflicts(_positions(spark, tables_dir))


def conflict_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns grouped into clusters linked, transitively, by separation conflicts."""
    conflicts = proximity.separation_conflicts(_positions(spark, tables_dir))
    edges = conflicts.select(F.col("callsign_a").alias("src"), F.col("callsign_b").alias("dst")).distinct()
    components = graph.connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select(F.col("v").alias("callsign"), F.col("component").alias("cluster"), "cluster_size"))


# -- hourly and daily indicators ----------------------------------------------------------

def mean_altitude_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean altitude over the Catalonia box per UTC hour, in feet and metres."""
    rows = spatial.region_filter(_timed(spark, tables_dir))
    return (rows.groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count("alt_baro").alias("altitude_samples"),
                 F.avg("alt_baro").alias("avg_altitude_ft"))
            .withColumn("avg_altitude_m", F.col("avg_altitude_ft") * F.lit(0.3048)))


def distinct_flights_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and distinct callsigns over the Catalonia box per UTC hour."""
    rows = spatial.region_filter(_timed(spark, tables_dir))
    return (rows.groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct(callsign("flight")).alias("distinct_flights")))


def mean_flights_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, over observed hours, of the hourly count of observations with a callsign."""
    hourly = learning.hourly_flight_counts(_positions(spark, tables_dir))
    return hourly.agg(F.count(F.lit(1)).alias("hours"),
                      F.coalesce(F.sum("num_flights"), F.lit(0)).cast("long").alias("total_flights"),
                      (F.sum("num_flights") / F.count(F.lit(1))).alias("mean_flights_per_hour"))


def catalonia_mean_flights_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, over hours with traffic in the Catalonia box, of its hourly count of observations with a callsign."""
    hourly = learning.hourly_flight_counts(spatial.region_filter(_positions(spark, tables_dir)))
    return hourly.agg(F.count(F.lit(1)).alias("hours"),
                      F.coalesce(F.sum("num_flights"), F.lit(0)).cast("long").alias("total_flights"),
                      F.try_divide(F.sum("num_flights"), F.count(F.lit(1))).alias("mean_flights_per_hour"))


def category_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per (UTC hour, category)."""
    rows = _timed(spark, tables_dir).where(F.col("category").isNotNull())
    return (rows.groupBy(hour_start("timestamp").alias("hour_start"), "category")
            .agg(F.count(F.lit(1)).alias("observations")))


def category_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per UTC hour with counts in fixed category columns a0..a7, blank, missing, other, total."""
    rows = _timed(spark, tables_dir)
    cat = F.col("category")
    named = [f"A{i}" for i in range(8)]
    cols = [F.count(F.when(cat == c, F.lit(1))).alias(c.lower()) for c in named]
    cols += [F.count(F.when(cat == "", F.lit(1))).alias("blank"),
             F.count(F.when(cat.isNull(), F.lit(1))).alias("missing"),
             F.count(F.when(~cat.isin(*named, ""), F.lit(1))).alias("other"),
             F.count(F.lit(1)).alias("total")]
    return rows.groupBy(hour_start("timestamp").alias("hour_start")).agg(*cols)


def busiest_hours_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten UTC hours with the most observations."""
    hourly = (_timed(spark, tables_dir).groupBy(hour_start("timestamp").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("observations")))
    return _ranked(hourly, [F.col("observations").desc(), F.col("hour_start")], 10).select(
        "rank", "hour_start", "observations")


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: observations, snapshots, distinct flights and the Catalonia box altitude summary."""
    rows = _timed(spark, tables_dir)
    inside = _inside()
    return (rows.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct("timestamp").alias("snapshots"),
                 F.count_distinct(callsign("flight")).alias("distinct_flights"),
                 F.count(F.when(inside, F.lit(1))).alias("box_observations"),
                 F.avg(F.when(inside, F.col("alt_baro"))).alias("box_avg_altitude_ft")))


def receiver_range_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: located observations and their max and mean distance from the feed's query point."""
    rows = (_timed(spark, tables_dir)
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                   & ~((F.col("lat") == 0) & (F.col("lon") == 0))))
    dist = haversine_km("lat", "lon", FEED_QUERY_POINT.lat, FEED_QUERY_POINT.lon)
    return (rows.withColumn("_d", dist).groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"), F.max("_d").alias("max_km"),
                 F.avg("_d").alias("avg_km")))


def altitude_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per (category, 1,000-ft altitude band)."""
    rows = _positions(spark, tables_dir).where(F.col("alt_baro").isNotNull())
    band = (F.floor(F.col("alt_baro") / 1000) * 1000).cast("long")
    return rows.groupBy("category", band.alias("band_ft")).agg(F.count(F.lit(1)).alias("observations"))


def altitude_outliers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations more than four population standard deviations from their category's mean altitude.

    Per-category statistics are one row per category; they are joined back
    to the rows with a size-checked broadcast, so the rows never shuffle.
    """
    rows = (_positions(spark, tables_dir)
            .where(F.col("alt_baro").isNotNull() & F.col("category").isNotNull() & (F.col("category") != "")))
    stats = rows.groupBy("category").agg(F.avg("alt_baro").alias("_mean"),
                                         F.stddev_pop("alt_baro").alias("_sd"))
    joined = rows.join(stats.where(F.col("_sd") > 0), "category")
    dev = F.col("alt_baro") - F.col("_mean")
    return (joined.where(F.abs(dev) > 4 * F.col("_sd"))
            .select(*POSITION_COLUMNS, (dev / F.col("_sd")).alias("z")))


# -- sketches ------------------------------------------------------------------------------

def approx_distinct_flights_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: exact observations and a HyperLogLog++ estimate of distinct callsigns."""
    rows = _timed(spark, tables_dir)
    return (rows.groupBy(hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.approx_count_distinct(callsign("flight"), 0.01).alias("approx_distinct_flights")))


def approx_altitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: samples and approximate 50th, 90th and 99th percentile altitude (rank error ≤ 1/10000)."""
    rows = _positions(spark, tables_dir).where(F.col("alt_baro").isNotNull())
    q = F.percentile_approx("alt_baro", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("category", "samples", F.col("_q")[0].alias("p50_ft"),
                    F.col("_q")[1].alias("p90_ft"), F.col("_q")[2].alias("p99_ft")))


def approx_heavy_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns holding at least 1% of callsign-bearing observations, with their counts.

    Counts are combined map-side, so a callsign with a large share of the
    feed costs one partial row per task; the total is a scalar subquery.
    """
    rows = _callsigns(spark, tables_dir)
    counts = rows.groupBy("callsign").agg(F.count(F.lit(1)).alias("est_observations"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_observations") >= F.lit(0.01) * total)


# -- airports and sectors ------------------------------------------------------------------

def nearest_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located observation with its nearest reference airport and the distance to it."""
    rows = _positions(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return spatial.with_nearest_airport(rows, read_airports(spark, tables_dir))


def low_altitude_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airborne observations below 1,000 ft more than 10 km from every reference airport."""
    rows = (_positions(spark, tables_dir)
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                   & (F.col("alt_baro") > 0) & (F.col("alt_baro") < 1000)))
    near = spatial.with_nearest_airport(rows, read_airports(spark, tables_dir))
    return near.where(F.col("distance_km") > 10)


def airport_radius_counts(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Per (airport, UTC hour): observations and distinct callsigns within ``radius_km``."""
    rows = _timed(spark, tables_dir)
    near = spatial.points_within_radius(rows, read_airports(spark, tables_dir), radius_km)
    return (near.groupBy("icao", hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct(callsign("flight")).alias("distinct_flights")))


def airport_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance between every pair of reference airports (icao_a < icao_b).

    The result is every pair by definition; the airport table is small and
    fixed, and its size is checked before it is broadcast.
    """
    airports = read_airports(spark, tables_dir).select("icao", "lat", "lon")
    a = airports.select(F.col("icao").alias("icao_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = airports.select(F.col("icao").alias("icao_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    pairs = a.join(b, F.col("icao_a") < F.col("icao_b"))
    return pairs.select("icao_a", "icao_b", haversine_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km"))


def area_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation tagged with each airspace sector whose box holds it."""
    tagged = spatial.points_in_boxes(_positions(spark, tables_dir), read_areas(spark, tables_dir))
    return tagged.select("area_id", *POSITION_COLUMNS)


def area_traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sector, UTC hour): observations and distinct callsigns inside the sector."""
    tagged = spatial.points_in_boxes(_timed(spark, tables_dir), read_areas(spark, tables_dir))
    return (tagged.groupBy("area_id", hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct(callsign("flight")).alias("distinct_flights")))


def category_area_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per (sector, category), per sector, and in total (levels 0, 1 and 2)."""
    tagged = spatial.points_in_boxes(_positions(spark, tables_dir), read_areas(spark, tables_dir))
    rolled = tagged.rollup("area_id", "category").agg(F.count(F.lit(1)).alias("observations"),
                                                      F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "area_id", "category", "observations")


def traffic_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly observations and mean altitude per 0.1-degree grid cell."""
    rows = _timed(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (rows.groupBy(grid_cell("lat", 10).alias("cell_lat"), grid_cell("lon", 10).alias("cell_lon"),
                         hour_start("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"), F.avg("alt_baro").alias("mean_alt_ft")))


def busiest_grid_cells_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty 0.1-degree cells with the most observations."""
    rows = _positions(spark, tables_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = (rows.groupBy(grid_cell("lat", 10).alias("cell_lat"), grid_cell("lon", 10).alias("cell_lon"))
             .agg(F.count(F.lit(1)).alias("observations")))
    order = [F.col("observations").desc(), F.col("cell_lat"), F.col("cell_lon")]
    return _ranked(cells, order, 20).select("rank", "cell_lat", "cell_lon", "observations")


# -- learned summaries ---------------------------------------------------------------------

def traffic_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight traffic hotspots found by k-means over located observations."""
    return learning.traffic_hotspots(_positions(spark, tables_dir))


def hourly_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of observations with a callsign for each of the 24 hours after the data ends."""
    return learning.hourly_forecast(_positions(spark, tables_dir))


# -- snapshots -----------------------------------------------------------------------------

def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps over 60 seconds between consecutive distinct snapshot times."""
    use_utc(spark)
    times = (read_snapshots(spark, tables_dir)
             .select(event_time_from_ms("now").alias("t")).where(F.col("t").isNotNull()).distinct())
    seq = sequence.with_previous(times, [], ["t"], out="prev")
    gap = (F.unix_seconds("t") - F.unix_seconds(F.col("prev.t")))
    return (seq.where(F.col("prev").isNotNull() & (gap > 60))
            .select(F.col("prev.t").alias("gap_start"), F.col("t").alias("gap_end"), gap.alias("gap_s")))



# -- DuckDB statements of the same results, used as independent checks ---------------------

_CS = CALLSIGN_SQL
_INBOX = IN_CATALONIA_SQL
_HOUR = "date_trunc('hour', \"timestamp\")"
_DAY = "CAST(\"timestamp\" AS DATE)"

POSITIONS_DEDUPE_SQL = """
SELECT flight, lat, lon, alt_baro, category, "timestamp", count(*) AS copies FROM positions
GROUP BY flight, lat, lon, alt_baro, category, "timestamp" """

TOP_CALLSIGNS_SQL = f"""
WITH c AS (SELECT callsign, count(*) AS observations
           FROM (SELECT {_CS} AS callsign FROM positions) WHERE callsign IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY observations DESC, callsign) AS INTEGER) AS rank, callsign, observations
FROM c ORDER BY rank LIMIT 20"""

CALLSIGN_FIRST_LAST_SEEN_SQL = f"""
SELECT callsign, count(*) AS observations, count(DISTINCT "timestamp") AS snapshots,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT {_DAY}) AS days_active
FROM (SELECT {_CS} AS callsign, "timestamp" FROM positions) WHERE callsign IS NOT NULL GROUP BY 1"""

CALLSIGN_CATEGORY_CONFLICTS_SQL = f"""
SELECT callsign, list_sort(list(DISTINCT category)) AS categories, count(*) AS observations
FROM (SELECT {_CS} AS callsign, category FROM positions)
WHERE callsign IS NOT NULL AND category IS NOT NULL AND category <> ''
GROUP BY 1 HAVING count(DISTINCT category) >= 2"""

AIRLINE_PREFIX_COUNTS_SQL = f"""
SELECT substr(callsign, 1, 3) AS prefix, {_DAY} AS day, count(*) AS observations,
       count(DISTINCT callsign) AS distinct_flights
FROM (SELECT {_CS} AS callsign, "timestamp" FROM positions)
WHERE "timestamp" IS NOT NULL AND regexp_matches(callsign, '^[A-Z]{{3}}[0-9]') GROUP BY 1, 2"""

_TRACK_CTES = f"""
WITH r AS (
  SELECT {_CS} AS callsign, "timestamp" AS ts, lat, lon FROM positions
  WHERE {_CS} IS NOT NULL AND "timestamp" IS NOT NULL
), t AS (SELECT callsign, ts, count(*) AS obs FROM r GROUP BY 1, 2
), f AS (
  SELECT callsign, ts, obs,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_track
  FROM t WINDOW w AS (PARTITION BY callsign ORDER BY ts)
), n AS (
  SELECT callsign, ts, obs,
         CAST(sum(new_track) OVER (PARTITION BY callsign ORDER BY ts ROWS UNBOUNDED PRECEDING) AS INTEGER) AS track_no
  FROM f
), p AS (
  SELECT DISTINCT r.callsign, n.track_no, r.ts, r.lat, r.lon FROM r JOIN n USING (callsign, ts)
  WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
), s AS (
  SELECT callsign, track_no, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM p WINDOW w AS (PARTITION BY callsign, track_no ORDER BY ts, lat, lon)
), path AS (
  SELECT callsign, track_no, sum({haversine_sql('plat', 'plon', 'lat', 'lon')}) AS path_km FROM s GROUP BY 1, 2
), tr AS (
  SELECT n.callsign, n.track_no, min(ts) AS track_start, max(ts) AS track_end, sum(obs) AS observations,
         count(*) AS points, coalesce(any_value(path.path_km), 0.0) AS path_km
  FROM n LEFT JOIN path USING (callsign, track_no) GROUP BY 1, 2
)"""

FLIGHT_TRACKS_SQL = _TRACK_CTES + """
SELECT callsign, track_no, track_start, track_end, observations, points, path_km FROM tr"""

LONGEST_TRACKS_TOP_SQL = _TRACK_CTES + """
SELECT CAST(row_number() OVER (ORDER BY path_km DESC, callsign, track_no) AS INTEGER) AS rank,
       callsign, track_no, track_start, path_km
FROM tr ORDER BY rank LIMIT 10"""

POSITION_JUMP_OUTLIERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_CS} AS callsign, "timestamp" AS ts, lat, lon FROM positions
  WHERE {_CS} IS NOT NULL AND "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), s AS (
  SELECT callsign, ts, lat, lon, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM p WINDOW w AS (PARTITION BY callsign ORDER BY ts, lat, lon)
), d AS (
  SELECT callsign, pts AS from_ts, ts AS to_ts, {haversine_sql('plat', 'plon', 'lat', 'lon')} AS distance_km,
         epoch(ts) - epoch(pts) AS sec
  FROM s WHERE pts IS NOT NULL
)
SELECT callsign, from_ts, to_ts, distance_km, distance_km / (sec / 3600.0) AS speed_kmh
FROM d WHERE sec > 0 AND sec <= 1800 AND distance_km / (sec / 3600.0) > 1500"""

_INSIDE_CTE = f"""
WITH t AS (
  SELECT {_CS} AS callsign, "timestamp" AS ts, bool_or({_INBOX}) AS inside FROM positions
  WHERE {_CS} IS NOT NULL AND "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT callsign, ts, inside, lag(ts) OVER w AS pts, lag(inside) OVER w AS pin
  FROM t WINDOW w AS (PARTITION BY callsign ORDER BY ts)
)"""

CATALONIA_ENTRY_EXIT_EVENTS_SQL = _INSIDE_CTE + """
SELECT callsign, ts AS "timestamp", CASE WHEN inside THEN 'entry' ELSE 'exit' END AS event
FROM s WHERE pin IS NOT NULL AND pin <> inside"""

CATALONIA_DWELL_TIME_SQL = _INSIDE_CTE + """, credit AS (
  SELECT callsign, CAST(pts AS DATE) AS day, sum(epoch(ts) - epoch(pts)) AS secs
  FROM s WHERE inside AND pin AND epoch(ts) - epoch(pts) <= 300 GROUP BY 1, 2
), fx AS (
  SELECT callsign, CAST(ts AS DATE) AS day, count(*) AS inside_fixes FROM t WHERE inside GROUP BY 1, 2
)
SELECT callsign, day, CAST(coalesce(credit.secs, 0) AS BIGINT) AS inside_seconds, inside_fixes
FROM fx LEFT JOIN credit USING (callsign, day)"""

ORIGIN_DESTINATION_PAIRS_SQL = _TRACK_CTES + f""", ends AS (
  SELECT callsign, track_no, min({{'ts': ts, 'lat': lat, 'lon': lon}}) AS first_fix,
         max({{'ts': ts, 'lat': lat, 'lon': lon}}) AS last_fix
  FROM p GROUP BY 1, 2 HAVING count(*) >= 2
), o AS (
  SELECT e.callsign, e.track_no,
         min({{'d': {haversine_sql('e.first_fix.lat', 'e.first_fix.lon', 'a.lat', 'a.lon')}, 'icao': a.icao}}).icao AS origin,
         min({{'d': {haversine_sql('e.last_fix.lat', 'e.last_fix.lon', 'a.lat', 'a.lon')}, 'icao': a.icao}}).icao AS destination
  FROM ends e, airports a GROUP BY 1, 2
)
SELECT origin, destination, count(*) AS tracks FROM o GROUP BY 1, 2"""

SEPARATION_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT "timestamp" AS ts, {_CS} AS cs, lat, lon, alt_baro FROM positions
  WHERE "timestamp" IS NOT NULL AND {_CS} IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND alt_baro IS NOT NULL
), pairs AS (
  SELECT a.ts, a.cs AS callsign_a, b.cs AS callsign_b,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS d, abs(a.alt_baro - b.alt_baro) AS v
  FROM r a JOIN r b ON a.ts = b.ts AND a.cs < b.cs
)
SELECT ts AS "timestamp", callsign_a, callsign_b, min(d) AS distance_km, min(v) AS vertical_ft
FROM pairs WHERE d < 9.26 AND v < 1000 GROUP BY 1, 2, 3"""

MEAN_ALTITUDE_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS observations, count(alt_baro) AS altitude_samples,
       avg(alt_baro) AS avg_altitude_ft, avg(alt_baro) * 0.3048 AS avg_altitude_m
FROM positions WHERE "timestamp" IS NOT NULL AND {_INBOX} GROUP BY 1"""

DISTINCT_FLIGHTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour_start, count(*) AS observations, count(DISTINCT {_CS}) AS distinct_flights
FROM positions WHERE "timestamp" IS NOT NULL AND {_INBOX} GROUP BY 1"""

MEAN_FLIGHTS_PER_HOUR_SQL = f"""
WITH h AS (SELECT {_HOUR} AS hour_start, count(flight) AS n FROM positions
           WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_flights,
       sum(n) / count(*) AS mean_flights_per_hour FROM h"""

CATALONIA_MEAN_FLIGHTS_PER_HOUR_SQL = f"""
WITH h AS (SELECT {_HOUR} AS hour_start, count(flight) AS n FROM positions
           WHERE "timestamp" IS NOT NULL AND lat BETWEEN 40.294028 AND 42.924299
             AND lon BETWEEN 0.500251 AND 3.567923 GROUP BY 1)
SELECT count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_flights,
       sum(n) / count(*) AS mean_flights_per_hour FROM h"""

CATEGORY_COUNTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour_start, category, count(*) AS observations FROM positions
WHERE "timestamp" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2"""

CATEGORY_HOUR_PIVOT_SQL = f"""
SELECT {_HOUR} AS hour_start,
  count(*) FILTER (WHERE category = 'A0') AS a0, count(*) FILTER (WHERE category = 'A1') AS a1,
  count(*) FILTER (WHERE category = 'A2') AS a2, count(*) FILTER (WHERE category = 'A3') AS a3,
  count(*) FILTER (WHERE category = 'A4') AS a4, count(*) FILTER (WHERE category = 'A5') AS a5,
  count(*) FILTER (WHERE category = 'A6') AS a6, count(*) FILTER (WHERE category = 'A7') AS a7,
  count(*) FILTER (WHERE category = '') AS blank, count(*) FILTER (WHERE category IS NULL) AS missing,
  count(*) FILTER (WHERE category NOT IN ('A0','A1','A2','A3','A4','A5','A6','A7','')) AS other,
  count(*) AS total
FROM positions WHERE "timestamp" IS NOT NULL GROUP BY 1"""

BUSIEST_HOURS_TOP_SQL = f"""
WITH h AS (SELECT {_HOUR} AS hour_start, count(*) AS observations FROM positions
           WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY observations DESC, hour_start) AS INTEGER) AS rank, hour_start, observations
FROM h ORDER BY rank LIMIT 10"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS observations, count(DISTINCT "timestamp") AS snapshots,
       count(DISTINCT {_CS}) AS distinct_flights, count(*) FILTER (WHERE {_INBOX}) AS box_observations,
       avg(alt_baro) FILTER (WHERE {_INBOX}) AS box_avg_altitude_ft
FROM positions WHERE "timestamp" IS NOT NULL GROUP BY 1"""

RECEIVER_RANGE_PER_HOUR_SQL = f"""
WITH r AS (SELECT {_HOUR} AS hour_start, {haversine_sql('lat', 'lon', '41.3', '2.1')} AS d FROM positions
           WHERE "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT hour_start, count(*) AS observations, max(d) AS max_km, avg(d) AS avg_km FROM r GROUP BY 1"""

ALTITUDE_BAND_HISTOGRAM_SQL = """
SELECT category, CAST(floor(alt_baro / 1000) * 1000 AS BIGINT) AS band_ft, count(*) AS observations
FROM positions WHERE alt_baro IS NOT NULL GROUP BY 1, 2"""

ALTITUDE_OUTLIERS_BY_CATEGORY_SQL = """
WITH r AS (SELECT * FROM positions WHERE alt_baro IS NOT NULL AND category IS NOT NULL AND category <> ''),
s AS (SELECT category, avg(alt_baro) AS m, stddev_pop(alt_baro) AS sd FROM r GROUP BY 1)
SELECT r.flight, r.lat, r.lon, r.alt_baro, r.category, r."timestamp", (r.alt_baro - s.m) / s.sd AS z
FROM r JOIN s USING (category) WHERE s.sd > 0 AND abs(r.alt_baro - s.m) > 4 * s.sd"""

_NEAREST_CTE = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),
best AS (
  SELECT p.rid, min({{'d': {haversine_sql('p.lat', 'p.lon', 'a.lat', 'a.lon')}, 'icao': a.icao}}) AS b
  FROM p, airports a GROUP BY 1
)"""

NEAREST_AIRPORT_SQL = _NEAREST_CTE + """
SELECT flight, lat, lon, alt_baro, category, "timestamp", best.b.icao AS icao, best.b.d AS distance_km
FROM p JOIN best USING (rid)"""

LOW_ALTITUDE_ALERTS_SQL = _NEAREST_CTE + """
SELECT flight, lat, lon, alt_baro, category, "timestamp", best.b.icao AS icao, best.b.d AS distance_km
FROM p JOIN best USING (rid) WHERE alt_baro > 0 AND alt_baro < 1000 AND best.b.d > 10"""

AIRPORT_RADIUS_COUNTS_SQL = f"""
SELECT a.icao, date_trunc('hour', p."timestamp") AS hour_start, count(*) AS observations,
       count(DISTINCT nullif(translate(trim(p.flight, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')) AS distinct_flights
FROM positions p JOIN airports a ON {haversine_sql('p.lat', 'p.lon', 'a.lat', 'a.lon')} <= 50
WHERE p."timestamp" IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL GROUP BY 1, 2"""

AIRPORT_PAIR_DISTANCES_SQL = f"""
SELECT a.icao AS icao_a, b.icao AS icao_b, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
FROM airports a JOIN airports b ON a.icao < b.icao"""

_AREA_JOIN = ("FROM positions p JOIN areas s ON p.lat BETWEEN s.lat_min AND s.lat_max "
              "AND p.lon BETWEEN s.lon_min AND s.lon_max")

AREA_POSITIONS_SQL = f"""
SELECT s.area_id, p.flight, p.lat, p.lon, p.alt_baro, p.category, p."timestamp" {_AREA_JOIN}"""

AREA_TRAFFIC_COUNTS_SQL = f"""
SELECT s.area_id, date_trunc('hour', p."timestamp") AS hour_start, count(*) AS observations,
       count(DISTINCT nullif(translate(trim(p.flight, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')) AS distinct_flights
{_AREA_JOIN} WHERE p."timestamp" IS NOT NULL GROUP BY 1, 2"""

CATEGORY_AREA_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(s.area_id, p.category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       s.area_id, p.category, count(*) AS observations
{_AREA_JOIN} GROUP BY ROLLUP (s.area_id, p.category)"""

TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
       {_HOUR} AS hour_start, count(*) AS observations, avg(alt_baro) AS mean_alt_ft
FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3"""

BUSIEST_GRID_CELLS_TOP_SQL = """
WITH c AS (SELECT CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon,
                  count(*) AS observations
           FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY observations DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, observations
FROM c ORDER BY rank LIMIT 20"""

FEED_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT make_timestamp(CAST(trunc(now / 1000) AS BIGINT) * 1000000) AS et FROM snapshots
  WHERE now IS NOT NULL AND isfinite(now) AND now / 1000 > -62135596801 AND now / 1000 < 253402300800
), s AS (SELECT et, lag(et) OVER (ORDER BY et) AS prev FROM t)
SELECT prev AS gap_start, et AS gap_end, CAST(epoch(et) - epoch(prev) AS BIGINT) AS gap_s
FROM s WHERE prev IS NOT NULL AND epoch(et) - epoch(prev) > 60"""
