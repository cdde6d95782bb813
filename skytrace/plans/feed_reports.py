"""Jobs over the raw feed lines and the typed snapshots.

Functions take ``(spark, tables_dir)`` and return a DataFrame.  The stream
jobs (raw lines, flattening, region positions, distances, running counts,
landing) run a real Structured Streaming query over ``feed_lines`` until it
is drained and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.geo import LANDMARKS
from skytrace.functions.timefn import event_time_from_ms, hour_start
from skytrace.operators import feed, sequence, spatial
from skytrace.plans.sql_fragments import IN_CATALONIA_SQL, haversine_sql
from skytrace.schema import SNAPSHOT_SCHEMA
from skytrace.session import new_run_dir, table_path, use_utc
from skytrace.sources.tables import read_feed_lines, read_snapshots
from skytrace.streaming import feed_jobs
from skytrace.streaming.runner import read_parquet_or_empty, wait_all


def _feed_source(tables_dir: str) -> str:
    return table_path(tables_dir, "feed_lines")


def _run_append(spark: SparkSession, tables_dir: str, name: str, build, schema: T.StructType,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, name)
    query = feed_jobs.start_append(spark, _feed_source(tables_dir), run, build,
                                   partition_by=partition_by, query_name=None)
    wait_all(query)
    return read_parquet_or_empty(spark, f"{run}/rows", schema).select(*schema.fieldNames())


def _run_complete(spark: SparkSession, tables_dir: str, name: str, build, schema: T.StructType) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, name)
    wait_all(feed_jobs.start_complete(spark, _feed_source(tables_dir), run, build))
    return read_parquet_or_empty(spark, f"{run}/table", schema)


_FLAT = T.StructType([
    T.StructField("vuelo", T.StringType()), T.StructField("latitud", T.DoubleType()),
    T.StructField("longitud", T.DoubleType()), T.StructField("altitud", T.DoubleType()),
    T.StructField("categoria", T.StringType()),
])
_POSITIONS = T.StructType([
    T.StructField("flight", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("alt_baro", T.DoubleType()),
    T.StructField("category", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])
_DISTANCES = T.StructType(_FLAT.fields + [
    T.StructField(f"{m.name}_distance", T.DoubleType()) for m in LANDMARKS])
_COUNTS = T.StructType([T.StructField("categoria", T.StringType()),
                        T.StructField("count", T.LongType())])
_WINDOW = T.StructType([T.StructField("start", T.TimestampType()),
                        T.StructField("end", T.TimestampType())])


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line passed through a stream unchanged, junk included."""
    use_utc(spark)
    run = new_run_dir(spark, "raw_lines")
    wait_all(feed_jobs.start_raw_lines(spark, _feed_source(tables_dir), run))
    return read_parquet_or_empty(spark, f"{run}/rows", feed_jobs.LINE_TEXT_SCHEMA)


def flatten_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft of every usable line, streamed, under the display names."""
    return _run_append(spark, tables_dir, "flatten_aircraft", feed_jobs.flattened, _FLAT)


def catalonia_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations inside the Catalonia box with event time, streamed."""
    return _run_append(spark, tables_dir, "catalonia_positions", feed_jobs.catalonia_positions, _POSITIONS)


def airport_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized observations with km to Barcelona, Tarragona and Girona, streamed."""
    return _run_append(spark, tables_dir, "airport_distances", feed_jobs.airport_distances, _DISTANCES)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running table of observations per category."""
    return _run_complete(spark, tables_dir, "category_counts", feed_jobs.category_counts, _COUNTS)


def catalonia_mean_altitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running mean altitude over the Catalonia box (one row)."""
    schema = T.StructType([T.StructField("avg_altitude", T.DoubleType())])
    return _run_complete(spark, tables_dir, "catalonia_mean_altitude",
                         feed_jobs.catalonia_mean_altitude, schema)


def flights_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running count of observations with a callsign per event hour."""
    schema = T.StructType([T.StructField("window", _WINDOW), T.StructField("num_flights", T.LongType())])
    return _run_complete(spark, tables_dir, "flights_per_hour", feed_jobs.flights_per_hour, schema)


def distance_category_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance detail rows and category counts from one declared stream; returns the counts."""
    use_utc(spark)
    run = new_run_dir(spark, "distance_category_fanout")
    wait_all(*feed_jobs.start_distance_category_fanout(spark, _feed_source(tables_dir), run))
    return read_parquet_or_empty(spark, f"{run}/counts", _COUNTS)


def build_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table with event and arrival time, stored partitioned by event date."""
    schema = T.StructType(_POSITIONS.fields + [
        T.StructField("received_at", T.TimestampType()), T.StructField("event_date", T.DateType())])
    return _run_append(spark, tables_dir, "build_observations", feed_jobs.observation_rows,
                       schema, partition_by=("event_date",))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table for analysts: re-sent lines once, values repaired, placeholders NULL.

    Lines that are no snapshot go to a quarantine table beside it, with the reason.
    """
    use_utc(spark)
    run = new_run_dir(spark, "clean_observations")
    lines = read_feed_lines(spark, tables_dir)
    feed.quarantine(lines).write.parquet(f"{run}/quarantine")
    feed.clean_observations(lines).write.parquet(f"{run}/rows")
    return spark.read.parquet(f"{run}/rows")


_LANDED = T.StructType([T.StructField("received_at", T.TimestampType())]
                       + list(SNAPSHOT_SCHEMA.fields)
                       + [T.StructField("event_time", T.TimestampType())])
_QUARANTINE = T.StructType([T.StructField("value", T.StringType()),
                            T.StructField("received_at", T.TimestampType()),
                            T.StructField("reason", T.StringType())])


def land_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot table landed from the feed stream (rejects go to a quarantine table)."""
    use_utc(spark)
    run = new_run_dir(spark, "land_snapshots")
    wait_all(feed_jobs.start_land_snapshots(spark, _feed_source(tables_dir), run))
    return read_parquet_or_empty(spark, f"{run}/snapshots", _LANDED).select(*_LANDED.fieldNames())


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not usable snapshots, with the reason, written to a table."""
    use_utc(spark)
    run = new_run_dir(spark, "quarantine_lines")
    feed.quarantine(read_feed_lines(spark, tables_dir)).write.parquet(f"{run}/quarantine")
    return read_parquet_or_empty(spark, f"{run}/quarantine", _QUARANTINE)


def normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines rewritten with exactly five keys per aircraft, written as text files."""
    run = new_run_dir(spark, "normalize_feed")
    feed.normalize(read_feed_lines(spark, tables_dir)).write.text(f"{run}/lines")
    return spark.read.text(f"{run}/lines")


def encode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshots serialized back to JSON lines with explicit nulls, written as text files."""
    run = new_run_dir(spark, "encode_snapshots")
    feed.encode(read_snapshots(spark, tables_dir)).write.text(f"{run}/lines")
    return spark.read.text(f"{run}/lines")


def snapshot_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's ``now`` and its event timestamp, truncated to the second."""
    use_utc(spark)
    snaps = read_snapshots(spark, tables_dir)
    return snaps.select("now", event_time_from_ms("now").alias("event_time"))


def snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft per received snapshot, counted from its array (not its claimed total)."""
    use_utc(spark)
    parsed = feed.parse_lines(read_feed_lines(spark, tables_dir)).where(F.col(feed.AC).isNotNull())
    return parsed.select("received_at", feed.now_ms().alias("now"),
                         feed.object_count().cast("int").alias("n_aircraft"))


def snapshot_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances from every categorized aircraft of every archived snapshot to the reference airports."""
    snaps = read_snapshots(spark, tables_dir)
    rows = (snaps.select("now", F.posexplode_outer("ac").alias("_pos", "a"))
            .where(F.col("_pos").isNotNull() & F.col("a").isNotNull())
            .select("now", "a.flight", "a.lat", "a.lon", "a.alt_baro", "a.category")
            .where(F.col("category").isNotNull()))
    return spatial.with_landmark_distances(rows, suffix="_km")


def dedupe_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line with its first arrival and number of copies.

    Runs the streaming deduplication: each distinct line is written once to
    a table and a restart never writes it again; copies are counted per
    micro-batch and summed when read.
    """
    use_utc(spark)
    run = new_run_dir(spark, "dedupe_feed_lines")
    wait_all(*feed_jobs.start_line_dedupe(spark, _feed_source(tables_dir), run))
    return feed_jobs.deduplicated_lines(spark, run)


def _timed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = feed.parse_lines(read_feed_lines(spark, tables_dir)).where(F.col(feed.AC).isNotNull())
    return (parsed.select("received_at", event_time_from_ms(feed.now_ms()).alias("event_time"))
            .where(F.col("event_time").isNotNull()))


def feed_lateness_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: snapshots, those over 60 s late, and the max and mean lateness in seconds."""
    use_utc(spark)
    snaps = _timed_snapshots(spark, tables_dir)
    lateness = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    return (snaps.withColumn("lateness", lateness)
            .groupBy(hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count(F.when(F.col("lateness") > 60, F.lit(1))).alias("late_snapshots"),
                 F.max("lateness").alias("max_lateness_s"),
                 F.avg("lateness").alias("avg_lateness_s")))


def late_lines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: snapshots, and those that arrived after the feed had moved over 10 minutes past them."""
    use_utc(spark)
    snaps = _timed_snapshots(spark, tables_dir).select(
        F.unix_micros("received_at").alias("arrival_us"), "event_time",
        F.unix_micros("event_time").alias("event_us"))
    with_max = sequence.with_max_before(snaps, order_us="arrival_us", value="event_us",
                                        out="max_event_before_us")
    late = F.col("max_event_before_us") > F.col("event_us") + F.lit(600_000_000)
    return (with_max.groupBy(hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count(F.when(late, F.lit(1))).alias("late_snapshots")))


def aircraft_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (key, JSON type) over all aircraft elements, to watch for schema drift."""
    pairs = feed.element_key_types(read_feed_lines(spark, tables_dir))
    return pairs.groupBy("key", "value_type").agg(F.count(F.lit(1)).alias("elements"))


def feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of feed health: lines, distinct lines, accepted, rejected, empty, untimed, total mismatches.

    Distinct lines are counted over SHA-256 digests of the text, so the
    shuffle moves 32 bytes per line instead of the line itself.
    """
    parsed = feed.parse_lines(read_feed_lines(spark, tables_dir))
    accepted = F.col(feed.AC).isNotNull()
    n_obj = feed.object_count()
    total = feed.json_number(feed.envelope_field("total"))
    rows = parsed.select(
        F.sha2(F.col("value"), 256).alias("digest"),
        accepted.alias("accepted"),
        (accepted & (n_obj == 0)).alias("empty"),
        (accepted & feed.now_ms().isNull()).alias("untimed"),
        (accepted & total.isNotNull() & (total != n_obj.cast("double"))).alias("mismatch"),
    )
    summary = rows.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("digest").alias("distinct_lines"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("empty"), F.lit(1))).alias("empty_snapshots"),
        F.count(F.when(F.col("untimed"), F.lit(1))).alias("untimed_snapshots"),
        F.count(F.when(F.col("mismatch"), F.lit(1))).alias("total_mismatches"),
    )
    return summary



# -- DuckDB statements of the same results, used as independent checks ---------------------
# They read the tables registered as views under their own names and parse the
# JSON with DuckDB's functions, so the Spark parsing above is checked against
# another engine.

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"

FEED_SNAPSHOTS_SQL = f"""
WITH docs AS (
  SELECT value, received_at,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc
  FROM feed_lines
), snaps AS (
  SELECT value, received_at, doc,
         CASE WHEN json_type(doc, '$.now') IN {_NUM} THEN (doc->>'$.now')::DOUBLE END AS now_ms
  FROM docs WHERE json_type(doc, '$.ac') = 'ARRAY'
), timed AS (
  SELECT *, CASE WHEN now_ms / 1000 > -62135596801 AND now_ms / 1000 < 253402300800
                 THEN make_timestamp(CAST(trunc(now_ms / 1000) AS BIGINT) * 1000000) END AS event_time
  FROM snaps
)"""

FEED_OBSERVATIONS_SQL = FEED_SNAPSHOTS_SQL + f""", elems AS (
  SELECT received_at, event_time, unnest(json_extract(doc, '$.ac[*]')) AS e FROM timed
), obs AS (
  SELECT received_at, event_time AS "timestamp",
    CASE WHEN json_type(e, '$.flight') IS NULL THEN ''
         WHEN json_type(e, '$.flight') = 'VARCHAR' THEN e->>'$.flight' END AS flight,
    CASE WHEN json_type(e, '$.lat') IS NULL THEN 0.0
         WHEN json_type(e, '$.lat') IN {_NUM} THEN (e->>'$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(e, '$.lon') IS NULL THEN 0.0
         WHEN json_type(e, '$.lon') IN {_NUM} THEN (e->>'$.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(e, '$.alt_baro') IS NULL THEN 0.0
         WHEN json_type(e, '$.alt_baro') IN {_NUM} THEN (e->>'$.alt_baro')::DOUBLE END AS alt_baro,
    CASE WHEN json_type(e, '$.category') IS NULL THEN ''
         WHEN json_type(e, '$.category') = 'VARCHAR' THEN e->>'$.category' END AS category
  FROM elems WHERE json_type(e) = 'OBJECT'
)"""

_IN_CATALONIA = IN_CATALONIA_SQL

RAW_LINES_SQL = "SELECT value FROM feed_lines"

FLATTEN_AIRCRAFT_SQL = FEED_OBSERVATIONS_SQL + """
SELECT flight AS vuelo, lat AS latitud, lon AS longitud, alt_baro AS altitud, category AS categoria
FROM obs"""

CATALONIA_POSITIONS_SQL = FEED_OBSERVATIONS_SQL + f"""
SELECT flight, lat, lon, alt_baro, category, "timestamp" FROM obs WHERE {_IN_CATALONIA}"""

AIRPORT_DISTANCES_SQL = FEED_OBSERVATIONS_SQL + f"""
SELECT flight AS vuelo, lat AS latitud, lon AS longitud, alt_baro AS altitud, category AS categoria,
  {haversine_sql('lat', 'lon', '41.9774', '2.0800')} AS barcelona_distance,
  {haversine_sql('lat', 'lon', '41.1184', '1.2500')} AS tarragona_distance,
  {haversine_sql('lat', 'lon', '41.9028', '2.8214')} AS girona_distance
FROM obs WHERE category IS NOT NULL"""

CATEGORY_COUNTS_SQL = FEED_OBSERVATIONS_SQL + """
SELECT category AS categoria, count(*) AS "count" FROM obs WHERE category IS NOT NULL GROUP BY 1"""

CATALONIA_MEAN_ALTITUDE_SQL = FEED_OBSERVATIONS_SQL + f"""
SELECT avg(alt_baro) AS avg_altitude FROM obs WHERE {_IN_CATALONIA}"""

FLIGHTS_PER_HOUR_SQL = FEED_OBSERVATIONS_SQL + """
SELECT {'start': date_trunc('hour', "timestamp"), 'end': date_trunc('hour', "timestamp") + INTERVAL 1 HOUR} AS "window",
       count(flight) AS num_flights
FROM obs WHERE "timestamp" IS NOT NULL GROUP BY date_trunc('hour', "timestamp")"""

SNAPSHOT_SIZES_SQL = FEED_SNAPSHOTS_SQL + """
SELECT received_at, now_ms AS now,
       CAST((SELECT count(*) FROM unnest(json_extract(doc, '$.ac[*]')) AS t(e)
             WHERE json_type(e) = 'OBJECT') AS INTEGER) AS n_aircraft
FROM timed"""

BUILD_OBSERVATIONS_SQL = FEED_OBSERVATIONS_SQL + """
SELECT flight, lat, lon, alt_baro, category, "timestamp", received_at, CAST("timestamp" AS DATE) AS event_date
FROM obs"""

_JSON_NUMBER = "'-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?'"


def _number_sql(doc: str, path: str) -> str:
    """A JSON number, or a string that holds one, as DOUBLE."""
    return (f"(CASE WHEN json_type({doc}, '{path}') IN {_NUM} OR (json_type({doc}, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match({doc}->>'{path}', {_JSON_NUMBER})) THEN ({doc}->>'{path}')::DOUBLE END)")


def _text_sql(path: str) -> str:
    return f"(CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN e->>'{path}' END)"


CLEAN_OBSERVATIONS_SQL = f"""
WITH l AS MATERIALIZED (
  SELECT value::JSON AS doc, min(received_at) AS received_at FROM feed_lines
  WHERE json_valid(value) AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END, '$.ac'), '') = 'ARRAY'
  GROUP BY value
), a AS (
  SELECT {_number_sql('doc', '$.now')} AS n, received_at, unnest(json_extract(doc, '$.ac[*]')) AS e FROM l
), r AS (
  SELECT n, received_at, e, {_number_sql('e', '$.lat')} AS la, {_number_sql('e', '$.lon')} AS lo FROM a WHERE json_type(e) = 'OBJECT'
), p AS (
  SELECT *, coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AND NOT (la = 0 AND lo = 0), false) AS ok FROM r
)
SELECT nullif(lower(trim({_text_sql('$.hex')}, ' ')), '') AS hex, nullif(upper(trim({_text_sql('$.flight')}, ' ')), '') AS callsign,
       CASE WHEN ok THEN la END AS lat, CASE WHEN ok THEN lo END AS lon, {_number_sql('e', '$.alt_baro')} AS alt_ft,
       coalesce({_text_sql('$.alt_baro')} = 'ground', false) AS on_ground, nullif({_text_sql('$.category')}, '') AS category,
       make_timestamp(CAST(trunc(CASE WHEN n < 100000000000 THEN n ELSE n / 1000 END) AS BIGINT) * 1000000) AS "timestamp", received_at
FROM p"""

QUARANTINE_LINES_SQL = """
SELECT value, received_at,
  CASE WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_json_object'
       ELSE 'no_ac_array' END AS reason
FROM feed_lines
WHERE NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR coalesce(json_type(value, '$.ac'), '') <> 'ARRAY'"""

DEDUPE_FEED_LINES_SQL = """
SELECT value, min(received_at) AS first_received_at, count(*) AS copies FROM feed_lines GROUP BY value"""

FEED_LATENESS_PER_HOUR_SQL = FEED_SNAPSHOTS_SQL + """, lat AS (
  SELECT event_time, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lateness
  FROM timed WHERE event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS snapshots,
       count(*) FILTER (WHERE lateness > 60) AS late_snapshots,
       max(lateness) AS max_lateness_s, avg(lateness) AS avg_lateness_s
FROM lat GROUP BY 1"""

LATE_LINES_PER_HOUR_SQL = FEED_SNAPSHOTS_SQL + """, t AS (
  SELECT epoch_us(received_at) AS arrival_us, event_time FROM timed WHERE event_time IS NOT NULL
), m AS (
  SELECT event_time,
         max(epoch_us(event_time)) OVER (ORDER BY arrival_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us
  FROM t
)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS snapshots,
       count(*) FILTER (WHERE before_us > epoch_us(event_time) + 600000000) AS late_snapshots
FROM m GROUP BY 1"""

AIRCRAFT_KEY_PROFILE_SQL = FEED_SNAPSHOTS_SQL + """, elems AS (
  SELECT unnest(json_extract(doc, '$.ac[*]')) AS e FROM timed
), kv AS (
  SELECT unnest(json_keys(e)) AS key, e FROM elems WHERE json_type(e) = 'OBJECT'
)
SELECT key,
  CASE json_type(e, '$."' || key || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
       WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
  count(*) AS elements
FROM kv GROUP BY 1, 2"""

FEED_VALIDATION_SUMMARY_SQL = """
WITH docs AS (
  SELECT value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS doc
  FROM feed_lines
), acc AS (
  SELECT value, doc, json_type(doc, '$.ac') = 'ARRAY' AND doc IS NOT NULL AS accepted FROM docs
), detail AS (
  SELECT value, coalesce(accepted, false) AS accepted,
    CASE WHEN accepted THEN (SELECT count(*) FROM unnest(json_extract(doc, '$.ac[*]')) AS t(e)
                             WHERE json_type(e) = 'OBJECT') END AS n_obj,
    CASE WHEN accepted THEN json_type(doc, '$.now') IN ('BIGINT', 'UBIGINT', 'DOUBLE') END AS timed,
    CASE WHEN accepted AND json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (doc->>'$.total')::DOUBLE END AS total
  FROM acc
)
SELECT count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected,
       count(*) FILTER (WHERE accepted AND n_obj = 0) AS empty_snapshots,
       count(*) FILTER (WHERE accepted AND NOT coalesce(timed, false)) AS untimed_snapshots,
       count(*) FILTER (WHERE accepted AND total IS NOT NULL AND total <> n_obj) AS total_mismatches
FROM detail"""

SNAPSHOT_EVENT_TIMES_SQL = """
SELECT now, CASE WHEN now / 1000 > -62135596801 AND now / 1000 < 253402300800
                 THEN make_timestamp(CAST(trunc(now / 1000) AS BIGINT) * 1000000) END AS event_time
FROM snapshots"""

SNAPSHOT_DISTANCE_MATRIX_SQL = f"""
WITH el AS (SELECT now, unnest(ac) AS a FROM snapshots)
SELECT now, a.flight, a.lat, a.lon, a.alt_baro, a.category,
  {haversine_sql('a.lat', 'a.lon', '41.9774', '2.0800')} AS barcelona_km,
  {haversine_sql('a.lat', 'a.lon', '41.1184', '1.2500')} AS tarragona_km,
  {haversine_sql('a.lat', 'a.lon', '41.9028', '2.8214')} AS girona_km
FROM el WHERE a IS NOT NULL AND a.category IS NOT NULL"""


# -- emergency codes -----------------------------------------------------------------------

# Transponder codes reserved for emergencies, with the alert each one raises.
EMERGENCY_SQUAWKS: dict[str, str] = {"7500": "unlawful_interference", "7600": "radio_failure",
                                     "7700": "general_emergency"}


def emergency_squawk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft reporting an emergency: a reserved transponder code or an emergency status other than ``none``.

    One row per such aircraft element of every usable line (repeats count
    again), with the line's arrival time, the snapshot event time, the
    aircraft address and callsign, the code, the status, the position and
    an ``alert`` label (from the code when it is reserved, else the status).
    """
    use_utc(spark)
    parsed = feed.parse_lines(read_feed_lines(spark, tables_dir))
    elements = (parsed.select("received_at", event_time_from_ms(feed.now_ms()).alias("timestamp"),
                              F.posexplode_outer(F.col(feed.AC)).alias("_pos", "_e"))
                .where(F.col("_pos").isNotNull())
                .select("received_at", "timestamp", "_e", feed.element_struct("_e").alias("_s"))
                .where(F.col("_s").isNotNull()))

    def text(key: str):
        return feed.json_string(F.try_variant_get(F.col("_e"), f"$.{key}", "variant"))

    codes = F.create_map(*[x for code, label in EMERGENCY_SQUAWKS.items() for x in (F.lit(code), F.lit(label))])
    rows = elements.select("received_at", "timestamp", text("hex").alias("hex"),
                           *feed.typed_aircraft("_s"),
                           text("squawk").alias("squawk"), text("emergency").alias("emergency"))
    alert = F.coalesce(codes[F.col("squawk")],
                       F.when(F.col("emergency").isNotNull() & (F.col("emergency") != "none"), F.col("emergency")))
    return (rows.withColumn("alert", alert).where(F.col("alert").isNotNull())
            .select("received_at", "timestamp", "hex", "flight", "squawk", "emergency", "lat", "lon",
                    "alt_baro", "alert"))


EMERGENCY_SQUAWK_ALERTS_SQL = FEED_SNAPSHOTS_SQL + f""", elems AS (
  SELECT received_at, event_time, unnest(json_extract(doc, '$.ac[*]')) AS e FROM timed
), typed AS (
  SELECT received_at, event_time AS "timestamp",
    CASE WHEN json_type(e, '$.hex') = 'VARCHAR' THEN e->>'$.hex' END AS hex,
    CASE WHEN json_type(e, '$.flight') IS NULL THEN ''
         WHEN json_type(e, '$.flight') = 'VARCHAR' THEN e->>'$.flight' END AS flight,
    CASE WHEN json_type(e, '$.squawk') = 'VARCHAR' THEN e->>'$.squawk' END AS squawk,
    CASE WHEN json_type(e, '$.emergency') = 'VARCHAR' THEN e->>'$.emergency' END AS emergency,
    CASE WHEN json_type(e, '$.lat') IS NULL THEN 0.0
         WHEN json_type(e, '$.lat') IN {_NUM} THEN (e->>'$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(e, '$.lon') IS NULL THEN 0.0
         WHEN json_type(e, '$.lon') IN {_NUM} THEN (e->>'$.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(e, '$.alt_baro') IS NULL THEN 0.0
         WHEN json_type(e, '$.alt_baro') IN {_NUM} THEN (e->>'$.alt_baro')::DOUBLE END AS alt_baro
  FROM elems WHERE json_type(e) = 'OBJECT'
), labelled AS (
  SELECT *, coalesce(CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                                 WHEN '7700' THEN 'general_emergency' END,
                     CASE WHEN emergency IS NOT NULL AND emergency <> 'none' THEN emergency END) AS alert
  FROM typed
)
SELECT received_at, "timestamp", hex, flight, squawk, emergency, lat, lon, alt_baro, alert
FROM labelled WHERE alert IS NOT NULL"""
