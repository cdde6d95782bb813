"""Streaming jobs over flat observations (``positions`` rows arriving as files).

* running sliding-window counts and activity sessions use Spark's stateful
  streaming aggregation in complete mode, so late rows update their old
  windows and sessions (state is kept for the whole feed; use the RocksDB
  state store provider for large state);
* the latest-position table and the hourly KPI table are merged from each
  micro-batch into versioned keyed tables (see :mod:`skytrace.streaming.merge`);
* feed-level jobs with an event-time watermark (append-mode hourly counts,
  deduplication of re-sent snapshots) trade completeness for bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skytrace.functions.callsign import callsign
from skytrace.functions.timefn import event_time_from_ms, hour_start
from skytrace.operators import feed, metrics
from skytrace.schema import POSITION_SCHEMA
from skytrace.sources.tables import stream_table
from skytrace.streaming.feed_jobs import feed_stream
from skytrace.streaming.merge import VersionedTable, merge_batches
from skytrace.streaming.runner import append_to_files, complete_to_table, run_batches

SESSION_GAP = "30 minutes"
# Spark merges session windows that touch; a gap of exactly 30 minutes must
# start a new session, so windows are opened one microsecond shorter.
_SESSION_WINDOW_GAP = "29 minutes 59 seconds 999999 microseconds"


def positions_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, source, POSITION_SCHEMA, max_files_per_trigger)


# -- running aggregates --------------------------------------------------------------------

def sliding_hour_counts(positions: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Observations and observations with a callsign per sliding event-time window."""
    return metrics.flights_per_window(positions, size, slide, with_observations=True)


def flight_sessions(positions: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Activity sessions per callsign: a gap of 30 minutes or more without a sighting closes one.

    Without ``allowed_lateness`` every session stays open to late rows (run
    it in complete mode; state grows with the feed).  With it, the stream is
    watermarked: a session is final once the watermark passes its end, can
    be emitted once in append mode, and rows later than that are dropped.
    """
    rows = (positions.select(callsign("flight").alias("callsign"), "timestamp")
            .where(F.col("callsign").isNotNull() & F.col("timestamp").isNotNull()))
    if allowed_lateness:
        rows = rows.withWatermark("timestamp", allowed_lateness)
    return (rows.groupBy("callsign", F.session_window("timestamp", _SESSION_WINDOW_GAP).alias("session"))
            .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("_last"),
                 F.count(F.lit(1)).alias("observations"))
            .select("callsign", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {SESSION_GAP}")).alias("session_end"),
                    "observations"))


def start_closed_sessions(spark: SparkSession, source: str, out_dir: str, allowed_lateness: str = "1 hour",
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append each callsign session once it is closed by the watermark (bounded state)."""
    stream = flight_sessions(positions_stream(spark, source, max_files_per_trigger), allowed_lateness)
    return append_to_files(stream, f"{out_dir}/rows", f"{out_dir}/checkpoint",
                           available_now=available_now, processing_time=processing_time)


def start_running(spark: SparkSession, source: str, out_dir: str, build,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``build(positions)`` in complete mode; ``out_dir/table`` holds the latest full result.

    ``state_partitions`` defaults to the session's shuffle partitions; pass
    :func:`~skytrace.streaming.runner.small_state_partitions` for small key sets.
    """
    stream = build(positions_stream(spark, source, max_files_per_trigger))
    return complete_to_table(stream, f"{out_dir}/table", f"{out_dir}/checkpoint",
                             available_now=available_now, processing_time=processing_time,
                             state_partitions=state_partitions)


# -- merged keyed tables -------------------------------------------------------------------

LATEST_POSITION_SCHEMA = T.StructType([
    T.StructField("callsign", T.StringType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("alt_baro", T.DoubleType()), T.StructField("category", T.StringType()),
    T.StructField("observations", T.LongType()),
])


def _latest_per_callsign(rows: DataFrame, ts: str, count_col, first: str | None = None) -> DataFrame:
    """Per callsign: its latest timestamp, one fix at that time and the row count.

    The fix is the largest (timestamp, lat, lon, alt_baro, category), so among
    rows tied at the latest timestamp the same one is kept in every run.
    ``first`` names a column whose largest value wins such ties before that.
    """
    latest = F.max(F.struct(F.col(ts).alias("last_seen"), *([first] if first else []), "lat", "lon", "alt_baro", "category"))
    return (rows.groupBy("callsign")
            .agg(latest.alias("_fix"), count_col.alias("observations"))
            .select("callsign", "_fix.*", "observations").select(LATEST_POSITION_SCHEMA.names))


def merge_latest_positions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of positions into the latest-position table (only a later timestamp replaces a stored fix)."""
    rows = (batch.select(callsign("flight").alias("callsign"), "timestamp", "lat", "lon", "alt_baro", "category")
            .where(F.col("callsign").isNotNull() & F.col("timestamp").isNotNull()))
    fresh = _latest_per_callsign(rows, "timestamp", F.count(F.lit(1)))
    both = current.withColumn("_stored", F.lit(1)).unionByName(fresh.withColumn("_stored", F.lit(0)))
    return _latest_per_callsign(both, "last_seen", F.sum("observations").cast("long"), first="_stored")


HOURLY_TOTALS_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("observations", T.LongType()),
    T.StructField("num_flights", T.LongType()), T.StructField("box_observations", T.LongType()),
    T.StructField("box_alt_sum", T.DoubleType()), T.StructField("box_alt_samples", T.LongType()),
])
HOURLY_CALLSIGNS_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("callsign", T.StringType()),
])
HOURLY_KPI_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("observations", T.LongType()),
    T.StructField("num_flights", T.LongType()), T.StructField("distinct_flights", T.LongType()),
    T.StructField("box_observations", T.LongType()), T.StructField("box_avg_altitude_ft", T.DoubleType()),
])


def merge_hourly_totals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's per-hour sums and counts to the running ones."""
    fresh = metrics.hourly_box_kpis(batch)
    return (current.unionByName(fresh).groupBy("hour_start")
            .agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in HOURLY_TOTALS_SCHEMA.fields[1:]]))


def merge_hourly_callsigns(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's distinct (hour, callsign) pairs to the known ones."""
    fresh = (batch.where(F.col("timestamp").isNotNull())
             .select(hour_start("timestamp").alias("hour_start"), callsign("flight").alias("callsign"))
             .where(F.col("callsign").isNotNull()))
    return current.unionByName(fresh).distinct()


def hourly_kpis(totals: DataFrame, callsigns: DataFrame) -> DataFrame:
    """The KPI table from the merged totals and the merged (hour, callsign) pairs."""
    distinct = callsigns.groupBy("hour_start").agg(F.count(F.lit(1)).alias("distinct_flights"))
    return (totals.join(distinct, "hour_start", "left")
            .select("hour_start", "observations", "num_flights",
                    F.coalesce("distinct_flights", F.lit(0)).cast("long").alias("distinct_flights"),
                    "box_observations",
                    (F.col("box_alt_sum") / F.when(F.col("box_alt_samples") > 0, F.col("box_alt_samples")))
                    .alias("box_avg_altitude_ft")))


def read_hourly_kpis(spark: SparkSession, totals: VersionedTable, pairs: VersionedTable) -> DataFrame:
    """The KPI table at the latest micro-batch committed to both merged tables."""
    versions = [totals.latest_version(spark), pairs.latest_version(spark)]
    version = None if None in versions else min(versions)
    return hourly_kpis(totals.read(spark, version if version is not None else -1),
                       pairs.read(spark, version if version is not None else -1))


def start_latest_positions(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Merge each micro-batch of positions into the latest-position table under ``out_dir/table``."""
    table = VersionedTable(f"{out_dir}/table", LATEST_POSITION_SCHEMA)
    stream = positions_stream(spark, source, max_files_per_trigger)
    query = run_batches(stream, merge_batches(table, merge_latest_positions), f"{out_dir}/checkpoint",
                        available_now=available_now, processing_time=processing_time)
    return query, table


def start_hourly_kpis(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> tuple[StreamingQuery, VersionedTable, VersionedTable]:
    """Merge each micro-batch of positions into the hourly totals and hourly callsign tables."""
    totals = VersionedTable(f"{out_dir}/totals", HOURLY_TOTALS_SCHEMA)
    pairs = VersionedTable(f"{out_dir}/callsigns", HOURLY_CALLSIGNS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_batches(totals, merge_hourly_totals)(batch, batch_id)
            merge_batches(pairs, merge_hourly_callsigns)(batch, batch_id)
        finally:
            batch.unpersist()

    stream = positions_stream(spark, source, max_files_per_trigger)
    query = run_batches(stream, handle, f"{out_dir}/checkpoint",
                        available_now=available_now, processing_time=processing_time)
    return query, totals, pairs


# -- watermarked feed jobs -----------------------------------------------------------------

def watermarked_hourly_counts(lines: DataFrame, allowed_lateness: str = "1 hour") -> DataFrame:
    """Per event hour, observations with a callsign; each hour is emitted once its watermark passes.

    Rows later than ``allowed_lateness`` behind the newest event time seen
    are dropped, and state for closed hours is released.
    """
    obs = feed.observations(lines).where(F.col("timestamp").isNotNull())
    return (obs.withWatermark("timestamp", allowed_lateness)
            .groupBy(F.window("timestamp", "1 hour").alias("window"))
            .agg(F.count("flight").alias("num_flights")))


def deduplicated_snapshots(lines: DataFrame, allowed_lateness: str = "12 hours") -> DataFrame:
    """Snapshot lines with re-sent copies removed, keeping state only within the watermark.

    Copies are recognised by the SHA-256 digest of the line, so the state
    holds 32 bytes per recent snapshot rather than the line itself.  A
    snapshot without a time of its own counts as of its arrival.  Lines reach
    the feed up to 8 hours late; ``allowed_lateness`` has to be longer, or
    first copies are dropped as too late.
    """
    parsed = feed.parse_lines(lines).where(F.col(feed.AC).isNotNull())
    timed = (parsed.select("value", "received_at",
                           event_time_from_ms(feed.now_ms()).alias("event_time"),
                           F.sha2(F.col("value"), 256).alias("digest"))
             .withColumn("seen_at", F.coalesce("event_time", "received_at")))
    return (timed.withWatermark("seen_at", allowed_lateness)
            .dropDuplicatesWithinWatermark(["digest"])
            .select("value", "received_at", "event_time"))


def start_watermarked_counts(spark: SparkSession, source: str, out_dir: str,
                             allowed_lateness: str = "1 hour", max_files_per_trigger: int | None = None,
                             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    stream = watermarked_hourly_counts(feed_stream(spark, source, max_files_per_trigger), allowed_lateness)
    return append_to_files(stream, f"{out_dir}/rows", f"{out_dir}/checkpoint",
                           available_now=available_now, processing_time=processing_time)


def start_snapshot_dedupe(spark: SparkSession, source: str, out_dir: str,
                          allowed_lateness: str = "12 hours", max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    stream = deduplicated_snapshots(feed_stream(spark, source, max_files_per_trigger), allowed_lateness)
    return append_to_files(stream, f"{out_dir}/rows", f"{out_dir}/checkpoint",
                           available_now=available_now, processing_time=processing_time)
