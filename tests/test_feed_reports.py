"""Feed jobs compared with DuckDB statements of the same results.

DuckDB parses the JSON with its own functions, so these tests check the
Spark parsing (absent keys, explicit nulls, wrong types, junk lines) against
another engine on the regular tables and on the small table set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import check_against_sql
from skytrace.plans import feed_reports as fr
from skytrace.schema import FEED_LINE_SCHEMA

CASES = [
    ("raw_lines", fr.raw_lines, fr.RAW_LINES_SQL),
    ("flatten_aircraft", fr.flatten_aircraft, fr.FLATTEN_AIRCRAFT_SQL),
    ("catalonia_positions", fr.catalonia_positions, fr.CATALONIA_POSITIONS_SQL),
    ("airport_distances", fr.airport_distances, fr.AIRPORT_DISTANCES_SQL),
    ("category_counts", fr.category_counts, fr.CATEGORY_COUNTS_SQL),
    ("catalonia_mean_altitude", fr.catalonia_mean_altitude, fr.CATALONIA_MEAN_ALTITUDE_SQL),
    ("flights_per_hour", fr.flights_per_hour, fr.FLIGHTS_PER_HOUR_SQL),
    ("distance_category_fanout", fr.distance_category_fanout, fr.CATEGORY_COUNTS_SQL),
    ("snapshot_sizes", fr.snapshot_sizes, fr.SNAPSHOT_SIZES_SQL),
    ("build_observations", fr.build_observations, fr.BUILD_OBSERVATIONS_SQL),
    ("quarantine_lines", fr.quarantine_lines, fr.QUARANTINE_LINES_SQL),
    ("dedupe_feed_lines", fr.dedupe_feed_lines, fr.DEDUPE_FEED_LINES_SQL),
    ("feed_lateness_per_hour", fr.feed_lateness_per_hour, fr.FEED_LATENESS_PER_HOUR_SQL),
    ("late_lines_per_hour", fr.late_lines_per_hour, fr.LATE_LINES_PER_HOUR_SQL),
    ("aircraft_key_profile", fr.aircraft_key_profile, fr.AIRCRAFT_KEY_PROFILE_SQL),
    ("feed_validation_summary", fr.feed_validation_summary, fr.FEED_VALIDATION_SUMMARY_SQL),
    ("snapshot_event_times", fr.snapshot_event_times, fr.SNAPSHOT_EVENT_TIMES_SQL),
    ("snapshot_distance_matrix", fr.snapshot_distance_matrix, fr.SNAPSHOT_DISTANCE_MATRIX_SQL),
    ("emergency_squawk_alerts", fr.emergency_squawk_alerts, fr.EMERGENCY_SQUAWK_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_duckdb(spark, sf01, name, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_duckdb_on_odd_rows(spark, odd, name, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def test_emergency_alerts_on_built_lines(spark):
    # Invented polls: one hijack code, one status-only emergency, one ordinary aircraft, a null element.
    values = ['{"now":1704067200000,"ac":[{"hex":"a1","flight":"AAA1","squawk":"7500","emergency":"none",'
              '"lat":41,"lon":2,"alt_baro":3000},{"hex":"a2","squawk":"1200","emergency":"none"},null]}',
              '{"now":1704067210000,"ac":[{"hex":"a3","flight":"BBB2","squawk":"2000","emergency":"minfuel"}]}']
    folder = tempfile.mkdtemp(prefix="skytrace-alerts-")
    rows = [(v, dt.datetime(2024, 1, 1, 0, 0, i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "feed_lines.parquet"))
    got = sorted((r.hex, r.alert) for r in fr.emergency_squawk_alerts(spark, folder).collect())
    assert got == [("a1", "unlawful_interference"), ("a3", "minfuel")]
