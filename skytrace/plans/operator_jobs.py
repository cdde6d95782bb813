"""The feed operators one by one, each as a job over the feed tables.

These jobs expose the building blocks of the feed exercises individually:
the line source and the two sink modes, parsing and unnesting, the display
table, the region and category filters, the scalar functions (event time,
great-circle distance), the tumbling event-time window, running aggregates
carried across micro-batches, and one stream feeding two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.geo import FEED_QUERY_POINT, haversine_km
from skytrace.functions.timefn import event_time_from_ms
from skytrace.operators import feed, metrics, spatial
from skytrace.schema import FEED_LINE_SCHEMA, POSITION_SCHEMA
from skytrace.plans.feed_reports import AIRPORT_DISTANCES_SQL, FEED_OBSERVATIONS_SQL, FEED_SNAPSHOTS_SQL
from skytrace.plans.sql_fragments import IN_CATALONIA_SQL, haversine_sql
from skytrace.session import new_run_dir, table_path, use_utc
from skytrace.sources.lines import line_source as open_line_source
from skytrace.sources.tables import read_feed_lines, read_positions, stream_table
from skytrace.streaming import feed_jobs
from skytrace.streaming.runner import (append_to_files, complete_to_table, read_parquet_or_empty,
                                      small_state_partitions, wait_all)

_WINDOW = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])
_OBSERVATION = T.StructType([
    T.StructField("flight", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("alt_baro", T.DoubleType()),
    T.StructField("category", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])


def line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read through the streaming line source (landed Parquet lines) and appended to a table."""
    use_utc(spark)
    run = new_run_dir(spark, "line_source")
    lines = open_line_source(spark, fmt="parquet", path=table_path(tables_dir, "feed_lines"))
    wait_all(append_to_files(lines, f"{run}/rows", f"{run}/checkpoint"))
    return read_parquet_or_empty(spark, f"{run}/rows", FEED_LINE_SCHEMA)


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with event time written by an append-mode stream: each micro-batch adds its new rows."""
    use_utc(spark)
    run = new_run_dir(spark, "append_sink")
    wait_all(feed_jobs.start_append(spark, table_path(tables_dir, "feed_lines"), run,
                                    lambda lines: feed.observations(lines)))
    return read_parquet_or_empty(spark, f"{run}/rows", _OBSERVATION)


def complete_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running observations per category written by a complete-mode stream: each micro-batch rewrites the table."""
    use_utc(spark)
    run = new_run_dir(spark, "complete_sink")
    wait_all(feed_jobs.start_complete(spark, table_path(tables_dir, "feed_lines"), run,
                                      lambda lines: metrics.category_counts(feed.observations(lines))))
    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("count", T.LongType())])
    return read_parquet_or_empty(spark, f"{run}/table", schema)


def parse_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feed lines as typed snapshots (ac, ctime, msg, now, ptime, total)."""
    snaps = feed.snapshots(read_feed_lines(spark, tables_dir), keep=())
    return snaps.select("ac", "ctime", "msg", "now", "ptime", "total")


def explode_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft object of every usable line, with the line's arrival time and event time."""
    use_utc(spark)
    return feed.observations(read_feed_lines(spark, tables_dir), keep=("received_at",)).select(
        "received_at", "timestamp", "flight", "lat", "lon", "alt_baro", "category")


def aircraft_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat aircraft table under the feed's Spanish display names."""
    obs = feed.observations(read_feed_lines(spark, tables_dir), with_time=False)
    return obs.select(F.col("flight").alias("Vuelo"), F.col("lat").alias("Latitud"),
                      F.col("lon").alias("Longitud"), F.col("alt_baro").alias("Altitud"),
                      F.col("category").alias("Categoría"))


def timed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations under the feed's field names with the snapshot event time."""
    use_utc(spark)
    return feed.observations(read_feed_lines(spark, tables_dir))


def region_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the positions table inside the Catalonia box (edges inclusive)."""
    use_utc(spark)
    return spatial.region_filter(read_positions(spark, tables_dir))


def category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the positions table whose category is not NULL (``""`` kept)."""
    use_utc(spark)
    return read_positions(spark, tables_dir).where(F.col("category").isNotNull())


def average_altitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all non-NULL altitudes of the positions table (one row; NULL when none)."""
    return metrics.average_altitude(read_positions(spark, tables_dir))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable feed line's ``now`` and its event time, truncated to the second."""
    use_utc(spark)
    parsed = feed.parse_lines(read_feed_lines(spark, tables_dir)).where(F.col(feed.AC).isNotNull())
    return parsed.select(feed.now_ms().alias("now"), event_time_from_ms(feed.now_ms()).alias("event_time"))


def query_point_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km from each observation to the feed's query point; NULL where the position is unknown."""
    use_utc(spark)
    pos = read_positions(spark, tables_dir)
    return pos.select("flight", "lat", "lon", "timestamp",
                      haversine_km("lat", "lon", FEED_QUERY_POINT.lat, FEED_QUERY_POINT.lon).alias("distance_km"))


def stream_tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per epoch-aligned event hour over the positions stream (final running table)."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_tumbling_window")
    stream = stream_table(spark, table_path(tables_dir, "positions"), POSITION_SCHEMA)
    counts = stream.groupBy(F.window("timestamp", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("observations"))
    wait_all(complete_to_table(counts, f"{run}/table", f"{run}/checkpoint",
                               state_partitions=small_state_partitions(spark)))
    schema = T.StructType([T.StructField("window", _WINDOW), T.StructField("observations", T.LongType())])
    return read_parquet_or_empty(spark, f"{run}/table", schema)


def stream_running_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, running observations, observations with a callsign and mean altitude over the feed stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_running_aggregate")

    def build(lines: DataFrame) -> DataFrame:
        obs = feed.observations(lines).where(F.col("category").isNotNull())
        return obs.groupBy("category").agg(F.count(F.lit(1)).alias("observations"),
                                           F.count("flight").alias("num_flights"),
                                           F.avg("alt_baro").alias("avg_altitude"))

    wait_all(feed_jobs.start_complete(spark, table_path(tables_dir, "feed_lines"), run, build))
    schema = T.StructType([T.StructField("category", T.StringType()),
                           T.StructField("observations", T.LongType()),
                           T.StructField("num_flights", T.LongType()),
                           T.StructField("avg_altitude", T.DoubleType())])
    return read_parquet_or_empty(spark, f"{run}/table", schema)


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distance detail output of the two-output stream (the other output holds category counts)."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_fan_out")
    wait_all(*feed_jobs.start_distance_category_fanout(spark, table_path(tables_dir, "feed_lines"), run))
    schema = T.StructType([
        T.StructField("vuelo", T.StringType()), T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()), T.StructField("altitud", T.DoubleType()),
        T.StructField("categoria", T.StringType()), T.StructField("barcelona_distance", T.DoubleType()),
        T.StructField("tarragona_distance", T.DoubleType()), T.StructField("girona_distance", T.DoubleType())])
    return read_parquet_or_empty(spark, f"{run}/detail", schema)


# -- DuckDB statements of the same results, used as independent checks ---------------------

_INBOX = IN_CATALONIA_SQL

LINE_SOURCE_SQL = "SELECT value, received_at FROM feed_lines"

APPEND_SINK_SQL = FEED_OBSERVATIONS_SQL + """
SELECT flight, lat, lon, alt_baro, category, "timestamp" FROM obs"""

COMPLETE_SINK_SQL = FEED_OBSERVATIONS_SQL + """
SELECT category, count(*) AS "count" FROM obs WHERE category IS NOT NULL GROUP BY 1"""

EXPLODE_AIRCRAFT_SQL = FEED_OBSERVATIONS_SQL + """
SELECT received_at, "timestamp", flight, lat, lon, alt_baro, category FROM obs"""

AIRCRAFT_TABLE_SQL = FEED_OBSERVATIONS_SQL + """
SELECT flight AS "Vuelo", lat AS "Latitud", lon AS "Longitud", alt_baro AS "Altitud", category AS "Categoría"
FROM obs"""

TIMED_POSITIONS_SQL = APPEND_SINK_SQL

REGION_FILTER_SQL = f"SELECT * FROM positions WHERE {_INBOX}"

CATEGORY_FILTER_SQL = "SELECT * FROM positions WHERE category IS NOT NULL"

AVERAGE_ALTITUDE_SQL = "SELECT avg(alt_baro) AS avg_altitude FROM positions"

EVENT_TIME_SQL = FEED_SNAPSHOTS_SQL + """
SELECT now_ms AS now, event_time FROM timed"""

QUERY_POINT_DISTANCES_SQL = f"""
SELECT flight, lat, lon, "timestamp", {haversine_sql('lat', 'lon', '41.3', '2.1')} AS distance_km
FROM positions"""

STREAM_TUMBLING_WINDOW_SQL = """
SELECT {'start': date_trunc('hour', "timestamp"), 'end': date_trunc('hour', "timestamp") + INTERVAL 1 HOUR} AS "window",
       count(*) AS observations
FROM positions WHERE "timestamp" IS NOT NULL GROUP BY date_trunc('hour', "timestamp")"""

STREAM_RUNNING_AGGREGATE_SQL = FEED_OBSERVATIONS_SQL + """
SELECT category, count(*) AS observations, count(flight) AS num_flights, avg(alt_baro) AS avg_altitude
FROM obs WHERE category IS NOT NULL GROUP BY 1"""

STREAM_FAN_OUT_SQL = AIRPORT_DISTANCES_SQL
