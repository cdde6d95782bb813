"""The individual feed operators compared with DuckDB statements, on regular and dirty tables."""

from __future__ import annotations

import json
import os

import pytest

from conftest import check_against_sql
from skytrace.plans import operator_jobs as oj

CASES = [
    ("line_source", oj.line_source, oj.LINE_SOURCE_SQL),
    ("append_sink", oj.append_sink, oj.APPEND_SINK_SQL),
    ("complete_sink", oj.complete_sink, oj.COMPLETE_SINK_SQL),
    ("explode_aircraft", oj.explode_aircraft, oj.EXPLODE_AIRCRAFT_SQL),
    ("aircraft_table", oj.aircraft_table, oj.AIRCRAFT_TABLE_SQL),
    ("timed_positions", oj.timed_positions, oj.TIMED_POSITIONS_SQL),
    ("region_filter", oj.region_filter, oj.REGION_FILTER_SQL),
    ("category_filter", oj.category_filter, oj.CATEGORY_FILTER_SQL),
    ("average_altitude", oj.average_altitude, oj.AVERAGE_ALTITUDE_SQL),
    ("event_time", oj.event_time, oj.EVENT_TIME_SQL),
    ("query_point_distances", oj.query_point_distances, oj.QUERY_POINT_DISTANCES_SQL),
    ("stream_tumbling_window", oj.stream_tumbling_window, oj.STREAM_TUMBLING_WINDOW_SQL),
    ("stream_running_aggregate", oj.stream_running_aggregate, oj.STREAM_RUNNING_AGGREGATE_SQL),
    ("stream_fan_out", oj.stream_fan_out, oj.STREAM_FAN_OUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_job_matches_duckdb(spark, sf01, name, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_job_matches_duckdb_on_odd_rows(spark, odd, name, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def _python_snapshot(value: str):
    """Typed snapshot with the json module: defaults for absent keys, NULL for nulls and wrong types."""
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("ac"), list):
        return None

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    def text(x):
        return x if isinstance(x, str) else None

    ac = []
    for e in doc["ac"]:
        if not isinstance(e, dict):
            continue
        ac.append((text(e["flight"]) if "flight" in e else "", num(e["lat"]) if "lat" in e else 0.0,
                   num(e["lon"]) if "lon" in e else 0.0, num(e["alt_baro"]) if "alt_baro" in e else 0.0,
                   text(e["category"]) if "category" in e else ""))
    return (tuple(ac), num(doc.get("ctime")), text(doc.get("msg")), num(doc.get("now")),
            num(doc.get("ptime")), num(doc.get("total")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_snapshots_matches_python(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    tables = os.path.join(root, folder)
    lines = spark.read.parquet(os.path.join(tables, "feed_lines.parquet")).collect()
    expected = sorted(repr(s) for s in (_python_snapshot(r.value) for r in lines) if s is not None)
    got = oj.parse_snapshots(spark, tables).collect()
    got = sorted(repr((tuple(tuple(a) for a in r.ac), r.ctime, r.msg, r.now, r.ptime, r.total)) for r in got)
    assert got == expected
