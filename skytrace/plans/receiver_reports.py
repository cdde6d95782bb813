"""Reports over what many ground receivers heard (``receiver_reports``), by airframe and by receiver.

Conventions shared by the reports:

* an *airframe* is ``hex`` trimmed of spaces and lower-cased, six hexadecimal
  digits after an optional ``~``; other values name no airframe;
* a position needs both coordinates and is not (0, 0);
* days are UTC, and repeated reports count each time unless a report says
  otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import arrivals, legs, occupancy, receivers
from skytrace.plans.sql_fragments import CALLSIGN_SQL, haversine_sql
from skytrace.session import new_run_dir, table_path, use_utc
from skytrace.sources.tables import read_airports, read_areas, read_receiver_reports, read_receivers
from skytrace.streaming import contact_jobs
from skytrace.streaming.runner import wait_all


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_receiver_reports(spark, tables_dir)


def merge_receiver_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best position per airframe and ten seconds, from all receivers, written to a table.

    Reports that cannot be used go to a quarantine table beside it, with the reason.
    """
    run = new_run_dir(spark, "merge_receiver_reports")
    marked = receivers.with_fault(_reports(spark, tables_dir), read_receivers(spark, tables_dir))
    marked.where(F.col("reason").isNotNull()).drop("airframe").write.parquet(f"{run}/quarantine")
    receivers.merged_positions(marked.where(F.col("reason").isNull())).write.parquet(f"{run}/positions")
    return spark.read.parquet(f"{run}/positions")


def receiver_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver and day: reports, airframes, ten-second slots that only it heard, and range; silent days included."""
    return receivers.daily_coverage(_reports(spark, tables_dir), read_receivers(spark, tables_dir))


def receiver_range_by_bearing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each receiver heard in each 10-degree compass sector."""
    return receivers.range_by_bearing(_reports(spark, tables_dir), read_receivers(spark, tables_dir))


def _placed_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.with_airports(legs.legs(legs.leg_buckets(_reports(spark, tables_dir))), read_airports(spark, tables_dir))


def airframe_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each airframe flew: legs with callsigns, origin and destination airport, and the idle time before."""
    return _placed_legs(spark, tables_dir).select("airframe", "leg_no", "leg_start", "leg_end", "callsigns", "origin",
                                                  "destination", "reports", "idle_s")


def airport_movements_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals, turnarounds and their mean duration per airport and day."""
    return legs.airport_movements(_placed_legs(spark, tables_dir))


def route_flight_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much farther aircraft flew than the direct way, per pair of airports."""
    return legs.route_efficiency(_placed_legs(spark, tables_dir), legs.flown_km(legs.leg_buckets(_reports(spark, tables_dir))))


def simplified_leg_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One short path per leg that stays within 100 m of the full track, written to a table."""
    run = new_run_dir(spark, "simplified_leg_paths")
    legs.simplified_paths(legs.leg_buckets(_reports(spark, tables_dir))).write.parquet(f"{run}/paths")
    return spark.read.parquet(f"{run}/paths")


def sector_occupancy_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airspace sector and day: the most aircraft inside it at one moment, when that was, and all aircraft of the day."""
    return occupancy.occupancy_peaks(occupancy.stay_ends(_reports(spark, tables_dir), read_areas(spark, tables_dir)))


def receiver_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each receiver was silent for over an hour while others heard aircraft close to it, and how many it missed."""
    return receivers.outages(_reports(spark, tables_dir), read_receivers(spark, tables_dir))


def lost_contact_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft unheard for over ten minutes and last seen away from any airport, from the stream of reports."""
    use_utc(spark)
    run = new_run_dir(spark, "lost_contact_alerts")
    wait_all(contact_jobs.start_lost_contact_alerts(spark, table_path(tables_dir, "receiver_reports"),
                                                    read_airports(spark, tables_dir), run))
    return contact_jobs.read_alerts(spark, run)


def arrival_time_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the last week's arrivals still needed from 100 km away: actual and predicted seconds.

    The score beside that of always guessing the median is written next to the predictions.
    """
    run = new_run_dir(spark, "arrival_time_predictions")
    arrivals.arrivals(_placed_legs(spark, tables_dir), legs.leg_buckets(_reports(spark, tables_dir)),
                      read_airports(spark, tables_dir)).write.parquet(f"{run}/arrivals")
    arrivals.predict_arrivals(spark.read.parquet(f"{run}/arrivals")).write.parquet(f"{run}/predictions")
    predicted = spark.read.parquet(f"{run}/predictions")
    arrivals.prediction_score(predicted).write.parquet(f"{run}/score")
    return predicted.drop("typical_s")


# -- the same results in SQL ---------------------------------------------------------------

_AIRFRAME = ("(CASE WHEN regexp_full_match(lower(trim(hex, ' ')), '~?[0-9a-f]{6}') THEN lower(trim(hex, ' ')) END)")
_PLACED = "(r.lat IS NOT NULL AND r.lon IS NOT NULL AND NOT (r.lat = 0 AND r.lon = 0))"
_SLOT = 'time_bucket(INTERVAL 10 SECONDS, r."timestamp")'

MERGE_RECEIVER_REPORTS_SQL = f"""
WITH u AS (
  SELECT r.*, {_AIRFRAME} AS airframe, {_SLOT} AS slot_start FROM receiver_reports r
  WHERE receiver_id IN (SELECT receiver_id FROM receivers) AND {_PLACED} AND {_AIRFRAME} IS NOT NULL
), n AS (
  SELECT airframe, slot_start, count(DISTINCT receiver_id) AS receivers, count(*) AS reports FROM u GROUP BY 1, 2
), b AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY airframe, slot_start ORDER BY rssi DESC NULLS LAST, "timestamp" DESC,
    receiver_id, lat, lon, alt_baro NULLS LAST, category NULLS LAST, flight NULLS LAST) = 1
)
SELECT airframe, slot_start, "timestamp", receiver_id, flight, lat, lon, alt_baro, category, rssi, receivers, reports
FROM b JOIN n USING (airframe, slot_start)"""

RECEIVER_COVERAGE_DAILY_SQL = f"""
WITH h AS (
  SELECT r.receiver_id, CAST(r."timestamp" AS DATE) AS day, {_AIRFRAME} AS airframe, {_SLOT} AS slot,
         CASE WHEN {_PLACED} THEN {haversine_sql('p.lat', 'p.lon', 'r.lat', 'r.lon')} END AS km
  FROM receiver_reports r JOIN receivers p USING (receiver_id)
), alone AS (
  SELECT min(receiver_id) AS receiver_id, CAST(slot AS DATE) AS day, count(*) AS slots FROM (
    SELECT airframe, slot, min(receiver_id) AS receiver_id FROM h WHERE airframe IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT receiver_id) = 1) GROUP BY receiver_id, CAST(slot AS DATE)
), d AS (
  SELECT receiver_id, day, count(*) AS reports, count(DISTINCT airframe) AS airframes, max(km) AS km FROM h GROUP BY 1, 2
)
SELECT p.receiver_id, c.day, coalesce(d.reports, 0) AS reports, coalesce(d.airframes, 0) AS airframes,
       coalesce(alone.slots, 0) AS exclusive_slots, d.km AS max_range_km
FROM receivers p CROSS JOIN (SELECT DISTINCT day FROM h) c
LEFT JOIN d ON d.receiver_id = p.receiver_id AND d.day = c.day
LEFT JOIN alone ON alone.receiver_id = p.receiver_id AND alone.day = c.day"""

RECEIVER_RANGE_BY_BEARING_SQL = f"""
WITH b AS (
  SELECT r.receiver_id, {haversine_sql('p.lat', 'p.lon', 'r.lat', 'r.lon')} AS km,
         degrees(atan2(sin(radians(r.lon) - radians(p.lon)) * cos(radians(r.lat)), cos(radians(p.lat)) * sin(radians(r.lat))
           - sin(radians(p.lat)) * cos(radians(r.lat)) * cos(radians(r.lon) - radians(p.lon)))) AS deg
  FROM receiver_reports r JOIN receivers p USING (receiver_id) WHERE {_PLACED}
)
SELECT receiver_id, CAST(floor(((deg + 360) % 360) / 10) * 10 AS INTEGER) AS sector_deg, count(*) AS reports, max(km) AS max_km
FROM b GROUP BY 1, 2"""

_LEG_CTES = f"""
WITH r AS (
  SELECT {_AIRFRAME} AS airframe, "timestamp" AS ts, {CALLSIGN_SQL} AS callsign,
         CASE WHEN {_PLACED} THEN {{'ts': "timestamp", 'lat': lat, 'lon': lon}} END AS fix
  FROM receiver_reports r WHERE {_AIRFRAME} IS NOT NULL
), s AS (
  SELECT airframe, ts, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY airframe ORDER BY ts)) > 1800, true) AS starts
  FROM (SELECT DISTINCT airframe, ts FROM r)
), n AS (
  SELECT airframe, ts, CAST(count(*) FILTER (starts) OVER (PARTITION BY airframe ORDER BY ts) AS INTEGER) AS leg_no FROM s
), m AS (
  SELECT r.*, n.leg_no FROM r JOIN n USING (airframe, ts)
), l AS (
  SELECT airframe, leg_no, min(ts) AS leg_start, max(ts) AS leg_end, count(*) AS reports,
         coalesce(list_sort(list(DISTINCT callsign) FILTER (callsign IS NOT NULL)), []) AS callsigns,
         min(fix) FILTER (fix IS NOT NULL) AS a, max(fix) FILTER (fix IS NOT NULL) AS z
  FROM m GROUP BY 1, 2
), near AS (
  SELECT l.airframe, l.leg_no,
         min({{'km': {haversine_sql('l.a.lat', 'l.a.lon', 'p.lat', 'p.lon')}, 'icao': p.icao}}) AS o,
         min({{'km': {haversine_sql('l.z.lat', 'l.z.lon', 'p.lat', 'p.lon')}, 'icao': p.icao}}) AS d
  FROM l CROSS JOIN airports p WHERE l.a IS NOT NULL GROUP BY 1, 2
), legs AS (
  SELECT l.*, CASE WHEN o.km <= 10 THEN o.icao END AS origin, CASE WHEN d.km <= 10 THEN d.icao END AS destination,
         CAST(epoch(leg_start) - epoch(lag(leg_end) OVER w) AS BIGINT) AS idle_s
  FROM l LEFT JOIN near USING (airframe, leg_no) WINDOW w AS (PARTITION BY l.airframe ORDER BY l.leg_no)
)"""

AIRFRAME_LEGS_SQL = _LEG_CTES + """
SELECT airframe, leg_no, leg_start, leg_end, callsigns, origin, destination, reports, idle_s FROM legs"""

AIRPORT_MOVEMENTS_DAILY_SQL = _LEG_CTES + """, t AS (
  SELECT *, lag(destination) OVER (PARTITION BY airframe ORDER BY leg_no) = origin AS turned FROM legs
), e AS (
  SELECT origin AS icao, CAST(leg_start AS DATE) AS day, 1 AS dep, 0 AS arr, CASE WHEN turned THEN idle_s END AS idle FROM t
  UNION ALL SELECT destination, CAST(leg_end AS DATE), 0, 1, NULL FROM t
)
SELECT icao, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       count(idle) AS turnarounds, avg(idle) AS avg_turnaround_s
FROM e WHERE icao IS NOT NULL GROUP BY 1, 2"""

ROUTE_FLIGHT_EFFICIENCY_SQL = _LEG_CTES + f""", f AS (
  SELECT DISTINCT airframe, leg_no, fix FROM m WHERE fix IS NOT NULL
), g AS (
  SELECT airframe, leg_no, fix, lag(fix) OVER (PARTITION BY airframe, leg_no ORDER BY fix) AS p FROM f
), flown AS (
  SELECT airframe, leg_no, coalesce(sum({haversine_sql('p.lat', 'p.lon', 'fix.lat', 'fix.lon')}), 0) AS km FROM g GROUP BY 1, 2
)
SELECT origin, destination, count(*) AS legs, sum(km) AS flown_km,
       sum({haversine_sql('a.lat', 'a.lon', 'z.lat', 'z.lon')}) AS direct_km,
       sum(km) / sum({haversine_sql('a.lat', 'a.lon', 'z.lat', 'z.lon')}) AS detour_ratio
FROM legs JOIN flown USING (airframe, leg_no) WHERE origin <> destination GROUP BY 1, 2"""

SECTOR_OCCUPANCY_PEAKS_SQL = f"""
WITH f AS (
  SELECT DISTINCT {_AIRFRAME} AS airframe, "timestamp" AS ts, lat, lon FROM receiver_reports r WHERE {_AIRFRAME} IS NOT NULL AND {_PLACED}
), t AS (
  SELECT airframe, ts, lead(ts) OVER (PARTITION BY airframe ORDER BY ts) AS next_ts FROM (SELECT DISTINCT airframe, ts FROM f)
), i AS (
  SELECT DISTINCT area_id, airframe, ts FROM f JOIN areas a ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
), s AS (
  SELECT i.area_id, i.airframe, i.ts AS a,
         CASE WHEN n.ts IS NOT NULL AND epoch_us(t.next_ts) - epoch_us(i.ts) <= 300000000 THEN t.next_ts ELSE i.ts END AS z
  FROM i JOIN t USING (airframe, ts) LEFT JOIN i n ON n.area_id = i.area_id AND n.airframe = i.airframe AND n.ts = t.next_ts
), m AS (
  SELECT DISTINCT area_id, a AS moment FROM s UNION
  SELECT area_id, date_trunc('day', z) FROM s WHERE date_trunc('day', z) >= a
), c AS (
  SELECT m.area_id, m.moment, count(DISTINCT s.airframe) AS n FROM m JOIN s ON s.area_id = m.area_id AND m.moment BETWEEN s.a AND s.z GROUP BY 1, 2
), d AS (
  SELECT area_id, day, count(DISTINCT airframe) AS airframes
  FROM (SELECT area_id, airframe, CAST(a AS DATE) AS day FROM s UNION SELECT area_id, airframe, CAST(z AS DATE) FROM s) GROUP BY 1, 2
)
SELECT area_id, day, max(n) AS peak, arg_min(moment, {{'less': -n, 'moment': moment}}) AS peak_at, any_value(airframes) AS airframes
FROM (SELECT *, CAST(moment AS DATE) AS day FROM c) JOIN d USING (area_id, day) GROUP BY 1, 2"""

RECEIVER_OUTAGES_SQL = f"""
WITH h AS (
  SELECT r.*, {_AIRFRAME} AS airframe FROM receiver_reports r WHERE receiver_id IN (SELECT receiver_id FROM receivers)
), t AS (
  SELECT receiver_id, "timestamp" AS ts FROM h UNION
  SELECT receiver_id, unnest([(SELECT min("timestamp") FROM h), (SELECT max("timestamp") FROM h)]) FROM receivers
), s AS (
  SELECT p.*, ts AS a, lead(ts) OVER (PARTITION BY receiver_id ORDER BY ts) AS z FROM t JOIN receivers p USING (receiver_id)
)
SELECT s.receiver_id, s.a AS silent_from, s.z AS silent_until, count(*) AS missed_reports, count(DISTINCT airframe) AS missed_airframes
FROM s JOIN h r ON r.receiver_id <> s.receiver_id AND r."timestamp" > s.a AND r."timestamp" < s.z
WHERE epoch_us(s.z) - epoch_us(s.a) > 3600000000 AND {_PLACED} AND {haversine_sql('s.lat', 's.lon', 'r.lat', 'r.lon')} <= 50
GROUP BY 1, 2, 3"""

LOST_CONTACT_ALERTS_SQL = f"""
WITH h AS (
  SELECT {_AIRFRAME} AS airframe, "timestamp" AS ts, CASE WHEN {_PLACED} THEN {{'ts': "timestamp", 'lat': lat, 'lon': lon}} END AS fix
  FROM receiver_reports r WHERE {_AIRFRAME} IS NOT NULL
), t AS (
  SELECT airframe, ts, lead(ts) OVER (PARTITION BY airframe ORDER BY ts) AS heard_again FROM (SELECT DISTINCT airframe, ts FROM h)
), s AS (
  SELECT * FROM t WHERE epoch_us(coalesce(heard_again, (SELECT max("timestamp") FROM receiver_reports))) - epoch_us(ts) > 600000000
), l AS (
  SELECT s.airframe, s.ts, s.heard_again, max(h.fix) AS fix
  FROM s JOIN h ON h.airframe = s.airframe AND h.fix IS NOT NULL AND h.ts BETWEEN s.ts - INTERVAL 10 MINUTES AND s.ts GROUP BY 1, 2, 3
)
SELECT airframe, ts AS last_heard, fix.lat AS lat, fix.lon AS lon, heard_again FROM l
WHERE NOT EXISTS (SELECT 1 FROM airports p WHERE {haversine_sql('l.fix.lat', 'l.fix.lon', 'p.lat', 'p.lon')} <= 10)"""

#: The arrivals to predict, without the prediction.
RECENT_ARRIVALS_SQL = _LEG_CTES + f""", k AS (
  SELECT airframe, leg_no, leg_end, destination, m.fix AS fix, {haversine_sql('m.fix.lat', 'm.fix.lon', 'p.lat', 'p.lon')} AS km
  FROM legs JOIN m USING (airframe, leg_no) JOIN airports p ON p.icao = destination WHERE m.fix IS NOT NULL
), far AS (
  SELECT airframe, leg_no, max(fix) AS fix FROM k WHERE km > 100 GROUP BY 1, 2
), a AS (
  SELECT k.airframe, k.leg_no, k.destination, k.leg_end, min(k.fix).ts AS approach_at
  FROM k JOIN far USING (airframe, leg_no) WHERE k.fix > far.fix GROUP BY 1, 2, 3, 4
)
SELECT airframe, leg_no, destination, approach_at, CAST(epoch(leg_end) - epoch(approach_at) AS BIGINT) AS actual_s
FROM a WHERE leg_end > (SELECT max(leg_end) FROM a) - INTERVAL 7 DAYS"""
