"""Column expressions used by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation and works
on batch and streaming DataFrames alike.
"""

from skytrace.functions.callsign import callsign
from skytrace.functions.geo import (
    CATALONIA,
    EARTH_RADIUS_KM,
    FEED_QUERY_POINT,
    LANDMARKS,
    Box,
    Landmark,
    grid_cell,
    haversine_km,
    in_box,
)
from skytrace.functions.jsonfn import json_kind, json_number, json_string
from skytrace.functions.timefn import event_time_from_ms, hour_start, utc_date

__all__ = [
    "Box", "CATALONIA", "EARTH_RADIUS_KM", "FEED_QUERY_POINT", "LANDMARKS", "Landmark",
    "callsign", "event_time_from_ms", "grid_cell", "haversine_km", "hour_start", "in_box",
    "json_kind", "json_number", "json_string", "utc_date",
]
