"""Streaming jobs over feed lines.

Each ``start_*`` function declares the query on a stream of feed lines and
starts it with its own checkpoint under ``out_dir``; calling it again with
the same ``out_dir`` resumes from the checkpoint, so no line is lost or
processed twice.  ``source`` is any location the Parquet stream reader
accepts (a file, a folder new files land in, or a glob).

By default queries drain what is there and stop (``availableNow``); pass
``available_now=False`` and a ``processing_time`` to run them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skytrace.functions.timefn import utc_date
from skytrace.operators import feed, metrics, spatial
from skytrace.schema import FEED_LINE_SCHEMA
from skytrace.sources.tables import stream_table
from skytrace.streaming.runner import append_to_files, complete_to_table, run_batches, small_state_partitions


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines ``(value, received_at)`` as a stream with a declared schema."""
    return stream_table(spark, source, FEED_LINE_SCHEMA, max_files_per_trigger)


# -- detail rows (append mode) ------------------------------------------------------------

def raw_lines(lines: DataFrame) -> DataFrame:
    """Every line, unchanged and unparsed."""
    return lines.select("value")


def flattened(lines: DataFrame) -> DataFrame:
    """One row per aircraft under the display names vuelo, latitud, longitud, altitud, categoria."""
    return feed.display_columns(feed.observations(lines, with_time=False))


def catalonia_positions(lines: DataFrame) -> DataFrame:
    """Observations inside the Catalonia box with their snapshot event time."""
    return spatial.region_filter(feed.observations(lines))


def airport_distances(lines: DataFrame) -> DataFrame:
    """Categorized observations with their distance in km to the three reference airports."""
    rows = flattened(lines).where(F.col("categoria").isNotNull())
    return spatial.with_landmark_distances(rows, lat="latitud", lon="longitud")


def category_counts(lines: DataFrame) -> DataFrame:
    """Running count of observations per non-NULL category."""
    return metrics.category_counts(flattened(lines), category="categoria", out="categoria")


def catalonia_mean_altitude(lines: DataFrame) -> DataFrame:
    """Running mean altitude of the observations inside the Catalonia box."""
    return metrics.average_altitude(catalonia_positions(lines))


def flights_per_hour(lines: DataFrame) -> DataFrame:
    """Running count of observations with a callsign per one-hour event-time window."""
    return metrics.flights_per_window(feed.observations(lines), "1 hour")


LINE_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def start_raw_lines(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append every line, byte for byte, read as a stream with a one-column text schema."""
    lines = stream_table(spark, source, LINE_TEXT_SCHEMA, max_files_per_trigger)
    return append_to_files(lines, f"{out_dir}/rows", f"{out_dir}/checkpoint",
                           available_now=available_now, processing_time=processing_time)


def start_append(spark: SparkSession, source: str, out_dir: str, build, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), max_files_per_trigger: int | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start ``build(lines)`` in append mode, writing files to ``out_dir/rows``."""
    stream = build(feed_stream(spark, source, max_files_per_trigger))
    return append_to_files(stream, f"{out_dir}/rows", f"{out_dir}/checkpoint", fmt=fmt,
                           partition_by=partition_by, query_name=query_name,
                           available_now=available_now, processing_time=processing_time)


def start_complete(spark: SparkSession, source: str, out_dir: str, build,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str | None = None, query_name: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Start the running aggregate ``build(lines)`` in complete mode; ``out_dir/table`` holds the latest result.

    Running aggregates of the feed have small key sets (categories, hours),
    so by default they use :func:`small_state_partitions`.
    """
    stream = build(feed_stream(spark, source, max_files_per_trigger))
    return complete_to_table(stream, f"{out_dir}/table", f"{out_dir}/checkpoint",
                             query_name=query_name, available_now=available_now,
                             processing_time=processing_time,
                             state_partitions=state_partitions or small_state_partitions(spark))


def start_distance_category_fanout(spark: SparkSession, source: str, out_dir: str,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True,
                                   processing_time: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """One declared stream, two outputs: distance detail rows and running category counts.

    Both queries read the same replayable source with separate checkpoints,
    so each sees every line exactly once, also across restarts.
    """
    detail_rows = airport_distances(feed_stream(spark, source, max_files_per_trigger))
    counts = metrics.category_counts(detail_rows, category="categoria", out="categoria")
    detail = append_to_files(detail_rows, f"{out_dir}/detail", f"{out_dir}/checkpoint_detail",
                             available_now=available_now, processing_time=processing_time)
    totals = complete_to_table(counts, f"{out_dir}/counts", f"{out_dir}/checkpoint_counts",
                               available_now=available_now, processing_time=processing_time,
                               state_partitions=small_state_partitions(spark))
    return detail, totals


def observation_rows(lines: DataFrame) -> DataFrame:
    """Observations with event time, arrival time and the UTC event date."""
    obs = feed.observations(lines, keep=("received_at",))
    return obs.select("flight", "lat", "lon", "alt_baro", "category", "timestamp", "received_at",
                      utc_date("timestamp").alias("event_date"))


def start_build_observations(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Append observations to a table partitioned by event date (late lines land in their own date)."""
    return start_append(spark, source, out_dir, observation_rows, partition_by=("event_date",),
                        max_files_per_trigger=max_files_per_trigger, available_now=available_now,
                        processing_time=processing_time)


def start_land_snapshots(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Land lines as typed snapshots in ``out_dir/snapshots`` and rejects in ``out_dir/quarantine``.

    Each micro-batch is parsed once; both tables are written under the
    batch id, so a replayed batch replaces its own files and nothing is
    written twice.
    """
    snapshot_cols = ["received_at", "ac", "ctime", "msg", "now", "ptime", "total", "event_time"]

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(batch)
        typed = parsed.select(
            "value", "received_at", feed.reject_reason().alias("reason"),
            F.when(F.col(feed.AC).isNotNull(), feed.typed_aircraft_array()).alias("ac"),
            F.when(F.col(feed.AC).isNotNull(), F.struct(
                feed.json_number(feed.envelope_field("ctime")).alias("ctime"),
                feed.json_string(feed.envelope_field("msg")).alias("msg"),
                feed.now_ms().alias("now"),
                feed.json_number(feed.envelope_field("ptime")).alias("ptime"),
                feed.json_number(feed.envelope_field("total")).alias("total"))).alias("env"),
        ).persist()
        try:
            accepted = (typed.where(F.col("reason").isNull())
                        .select("received_at", "ac", "env.*")
                        .withColumn("event_time", feed.event_time_from_ms("now"))
                        .select(*snapshot_cols))
            accepted.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")
            rejected = typed.where(F.col("reason").isNotNull()).select("value", "received_at", "reason")
            rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            typed.unpersist()

    stream = feed_stream(spark, source, max_files_per_trigger)
    return run_batches(stream, land, f"{out_dir}/checkpoint", available_now=available_now,
                       processing_time=processing_time)


def start_line_dedupe(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Write each distinct feed line once, and count its copies, from one replayable source.

    * ``out_dir/lines``: each distinct line (by SHA-256 digest of its text)
      appended once, by a stateful deduplication whose state holds digests,
      not lines.
    * ``out_dir/copies``: per micro-batch, copies and first arrival of each
      digest, written under the batch id so a replayed batch replaces itself.

    :func:`deduplicated_lines` joins the two into (value, first_received_at,
    copies).  Both queries resume from their checkpoints.
    """
    def digested():
        lines = feed_stream(spark, source, max_files_per_trigger)
        return lines.withColumn("digest", F.sha2(F.col("value"), 256))

    firsts = digested().dropDuplicates(["digest"]).select("digest", "value")
    writer = append_to_files(firsts, f"{out_dir}/lines", f"{out_dir}/checkpoint_lines",
                             available_now=available_now, processing_time=processing_time)

    def count_copies(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("digest").agg(F.min("received_at").alias("first_received_at"),
                                     F.count(F.lit(1)).alias("copies"))
         .write.mode("overwrite").parquet(f"{out_dir}/copies/batch_id={batch_id}"))

    counter = run_batches(digested(), count_copies, f"{out_dir}/checkpoint_copies",
                          available_now=available_now, processing_time=processing_time)
    return writer, counter


def deduplicated_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(value, first_received_at, copies) from the tables written by :func:`start_line_dedupe`."""
    lines = spark.read.parquet(f"{out_dir}/lines")
    copies = (spark.read.parquet(f"{out_dir}/copies").groupBy("digest")
              .agg(F.min("first_received_at").alias("first_received_at"),
                   F.sum("copies").cast("long").alias("copies")))
    return lines.join(copies, "digest").select("value", "first_received_at", "copies")
