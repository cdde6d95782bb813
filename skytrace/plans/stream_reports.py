"""Streaming jobs run over the archived tables until drained.

Each function starts the job's Structured Streaming query on the table's
files (``availableNow``), with a fresh checkpoint and sink under the
session's work folder, waits for it, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skytrace.plans.sql_fragments import CALLSIGN_SQL, IN_CATALONIA_SQL
from skytrace.session import new_run_dir, table_path, use_utc
from skytrace.streaming import position_jobs
from skytrace.streaming.runner import read_parquet_or_empty, small_state_partitions, wait_all

_WINDOW = T.StructType([T.StructField("start", T.TimestampType()),
                        T.StructField("end", T.TimestampType())])


def sliding_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running counts per one-hour window sliding every 15 minutes."""
    use_utc(spark)
    run = new_run_dir(spark, "sliding_hour_counts")
    wait_all(position_jobs.start_running(spark, table_path(tables_dir, "positions"), run,
                                         position_jobs.sliding_hour_counts,
                                         state_partitions=small_state_partitions(spark)))
    schema = T.StructType([T.StructField("window", _WINDOW), T.StructField("observations", T.LongType()),
                           T.StructField("num_flights", T.LongType())])
    return read_parquet_or_empty(spark, f"{run}/table", schema)


def stream_flight_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final activity sessions per callsign (closed by 30 minutes without a sighting)."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_flight_sessions")
    wait_all(position_jobs.start_running(spark, table_path(tables_dir, "positions"), run,
                                         position_jobs.flight_sessions))
    schema = T.StructType([T.StructField("callsign", T.StringType()),
                           T.StructField("session_start", T.TimestampType()),
                           T.StructField("session_end", T.TimestampType()),
                           T.StructField("observations", T.LongType())])
    return read_parquet_or_empty(spark, f"{run}/table", schema)


def upsert_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known position per callsign, merged in from the positions stream."""
    use_utc(spark)
    run = new_run_dir(spark, "upsert_latest_positions")
    query, table = position_jobs.start_latest_positions(spark, table_path(tables_dir, "positions"), run)
    wait_all(query)
    return table.read(spark)


def hourly_kpi_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly KPI table kept current by merging each batch of positions, late rows included."""
    use_utc(spark)
    run = new_run_dir(spark, "hourly_kpi_upsert")
    query, totals, pairs = position_jobs.start_hourly_kpis(spark, table_path(tables_dir, "positions"), run)
    wait_all(query)
    return position_jobs.read_hourly_kpis(spark, totals, pairs)


def watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly observations with a callsign, emitted once per hour after the watermark passes it."""
    use_utc(spark)
    run = new_run_dir(spark, "watermarked_hourly_counts")
    wait_all(position_jobs.start_watermarked_counts(spark, table_path(tables_dir, "feed_lines"), run))
    schema = T.StructType([T.StructField("window", _WINDOW), T.StructField("num_flights", T.LongType())])
    return read_parquet_or_empty(spark, f"{run}/rows", schema)


def stream_dedupe_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines of the stream with re-sent copies dropped within the event-time watermark."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_dedupe_within_watermark")
    wait_all(position_jobs.start_snapshot_dedupe(spark, table_path(tables_dir, "feed_lines"), run))
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField("received_at", T.TimestampType()),
                           T.StructField("event_time", T.TimestampType())])
    return read_parquet_or_empty(spark, f"{run}/rows", schema)


__all__ = ["sliding_hour_counts", "stream_flight_sessions", "upsert_latest_positions", "hourly_kpi_upsert",
           "watermarked_hourly_counts", "stream_dedupe_within_watermark"]


# -- DuckDB statements of the same final results, used as independent checks ---------------

_CS = CALLSIGN_SQL
_INBOX = IN_CATALONIA_SQL

SLIDING_HOUR_COUNTS_SQL = """
WITH r AS (SELECT epoch_us("timestamp") AS us, flight FROM positions WHERE "timestamp" IS NOT NULL),
w AS (SELECT flight, us - (us % 900000000) - k * 900000000 AS start_us
      FROM r, (SELECT unnest(generate_series(0, 3)) AS k))
SELECT {'start': make_timestamp(start_us), 'end': make_timestamp(start_us + 3600000000)} AS "window",
       count(*) AS observations, count(flight) AS num_flights
FROM w GROUP BY start_us"""

STREAM_FLIGHT_SESSIONS_SQL = f"""
WITH r AS (SELECT {_CS} AS callsign, "timestamp" AS ts FROM positions
           WHERE {_CS} IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT callsign, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) >= 1800 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY callsign ORDER BY ts)),
n AS (SELECT callsign, ts, sum(new) OVER (PARTITION BY callsign ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT callsign, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS observations
FROM n GROUP BY callsign, sid"""

HOURLY_KPI_UPSERT_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS observations, count(flight) AS num_flights,
       count(DISTINCT {_CS}) AS distinct_flights, count(*) FILTER (WHERE {_INBOX}) AS box_observations,
       avg(alt_baro) FILTER (WHERE {_INBOX}) AS box_avg_altitude_ft
FROM positions WHERE "timestamp" IS NOT NULL GROUP BY 1"""

LATEST_POSITION_KEYS_SQL = f"""
SELECT {_CS} AS callsign, max("timestamp") AS last_seen, count(*) AS observations FROM positions
WHERE {_CS} IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1"""
