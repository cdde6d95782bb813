"""Schemas and fixed constants of the feed.

The snapshot schema is the typed form of one receiver poll: an envelope and
an array with one element per aircraft heard.  Only five aircraft fields are
kept; the others (hex, gs, track, ...) are not used by any job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five aircraft fields kept from each element, with the value a poll
# fills in when the receiver omits the key.
AIRCRAFT_DEFAULTS: dict[str, object] = {
    "flight": "",
    "lat": 0.0,
    "lon": 0.0,
    "alt_baro": 0.0,
    "category": "",
}
AIRCRAFT_KEYS: tuple[str, ...] = tuple(AIRCRAFT_DEFAULTS)
STRING_KEYS = frozenset({"flight", "category"})

# Envelope keys kept from each snapshot, in output order.
ENVELOPE_KEYS: tuple[str, ...] = ("ac", "ctime", "msg", "now", "ptime", "total")

AIRCRAFT_TYPE = T.StructType([
    T.StructField("flight", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("alt_baro", T.DoubleType(), True),
    T.StructField("category", T.StringType(), True),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("ac", T.ArrayType(AIRCRAFT_TYPE, True), True),
    T.StructField("ctime", T.DoubleType(), True),
    T.StructField("msg", T.StringType(), True),
    T.StructField("now", T.DoubleType(), True),
    T.StructField("ptime", T.DoubleType(), True),
    T.StructField("total", T.DoubleType(), True),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

POSITION_SCHEMA = T.StructType([
    T.StructField("flight", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("alt_baro", T.DoubleType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])
POSITION_COLUMNS: tuple[str, ...] = tuple(f.name for f in POSITION_SCHEMA.fields)

AIRPORT_SCHEMA = T.StructType([
    T.StructField("icao", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("elevation_ft", T.IntegerType(), True),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat_min", T.DoubleType(), True),
    T.StructField("lat_max", T.DoubleType(), True),
    T.StructField("lon_min", T.DoubleType(), True),
    T.StructField("lon_max", T.DoubleType(), True),
])

RECEIVER_SCHEMA = T.StructType([
    T.StructField("receiver_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

# One aircraft transmission as one receiver heard it.
RECEIVER_REPORT_SCHEMA = T.StructType([
    T.StructField("receiver_id", T.LongType(), True),
    T.StructField("hex", T.StringType(), True),
    T.StructField("flight", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("alt_baro", T.DoubleType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("rssi", T.DoubleType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

# Spanish display names of the five aircraft fields (lower-case, without
# accents), in output order.
DISPLAY_NAMES: dict[str, str] = {
    "flight": "vuelo",
    "lat": "latitud",
    "lon": "longitud",
    "alt_baro": "altitud",
    "category": "categoria",
}
