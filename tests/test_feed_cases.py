"""Feed operators on small hand-built lines with known answers, plus round-trip and plan checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace.functions.geo import haversine_km
from skytrace.functions.timefn import event_time_from_ms, hour_start, utc_date
from skytrace.operators import feed, metrics, spatial
from skytrace.schema import FEED_LINE_SCHEMA, SNAPSHOT_SCHEMA
from skytrace.streaming import feed_jobs

# A single poll with one aircraft, as a receiver returns it (made up for the test).
SAMPLE = ('{"ac":[{"flight":"TST204  ","lat":48.25,"lon":11.5,"alt_baro":12500,"category":"A2"}],'
          '"ctime":1767323106500,"msg":"No error","now":1767323106250,"ptime":3,"total":9}')

# Nine lines covering the edge cases (made up for the test): box corners and a point
# just outside, absent keys, text altitude, explicit nulls, an empty snapshot, an hour
# with only null callsigns, a late snapshot, a line without event time, an error
# object and a line that is not JSON.
EDGE_LINES = [
    '{"now":1704067200999,"ac":[{"flight":"SW      ","lat":40.294028,"lon":0.500251,"alt_baro":1000,"category":"A1"},'
    '{"flight":"NE      ","lat":42.924299,"lon":3.567923,"alt_baro":3000,"category":"A3"},'
    '{"flight":"OUT     ","lat":40.294027,"lon":2,"alt_baro":9000,"category":"A3"}]}',
    '{"now":1704070799999,"ac":[{"hex":"abc123"},{"flight":"NOALT   ","lat":41.9774,"lon":2.08,"category":"A1"}]}',
    '{"now":1704070800000,"ac":[{"flight":"GND     ","lat":41.3,"lon":2.1,"alt_baro":"ground","category":"A3"},'
    '{"flight":null,"lat":41.5,"lon":2,"alt_baro":5000,"category":null},'
    '{"flight":"NOPOS   ","lat":null,"lon":null,"alt_baro":7000,"category":"A5"}]}',
    '{"now":1704074400000,"ac":[]}',
    '{"now":1704078000000,"ac":[{"flight":null,"lat":50,"lon":8,"alt_baro":100,"category":"A1"}]}',
    '{"now":1704067260000,"ac":[{"flight":"SW      ","lat":41,"lon":1,"alt_baro":2000,"category":"A1"}]}',
    '{"ac":[{"flight":"NOTIME  ","lat":41,"lon":2,"alt_baro":4000,"category":"A5"}]}',
    '{"message":"quota exceeded"}',
    'not json',
]


def _lines(spark, values):
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(v, base + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_sample_snapshot(spark):
    lines = _lines(spark, [SAMPLE])
    sizes = feed.parse_lines(lines).select(feed.object_count().alias("n")).collect()
    assert [r.n for r in sizes] == [1]
    obs = feed.observations(lines).collect()
    assert obs[0].timestamp == dt.datetime(2026, 1, 2, 3, 5, 6)
    assert feed_jobs.catalonia_positions(lines).count() == 0
    d = feed_jobs.airport_distances(lines).first()
    assert (round(d.barcelona_distance, 3), round(d.tarragona_distance, 3), round(d.girona_distance, 3)) == \
        (1014.923, 1131.951, 979.874)
    assert [tuple(r) for r in feed_jobs.category_counts(lines).collect()] == [("A2", 1)]
    assert feed_jobs.catalonia_mean_altitude(lines).first().avg_altitude is None
    hours = feed_jobs.flights_per_hour(lines).collect()
    assert [(r.window.start, r.num_flights) for r in hours] == [(dt.datetime(2026, 1, 2, 3), 1)]


def test_edge_lines(spark):
    lines = _lines(spark, EDGE_LINES)
    sizes = [r.n for r in feed.parse_lines(lines).where(F.col(feed.AC).isNotNull())
             .select(feed.object_count().alias("n")).collect()]
    assert sorted(sizes) == sorted([3, 2, 3, 0, 1, 1, 1])
    flat = feed_jobs.flattened(lines).collect()
    assert len(flat) == 11
    assert ("", 0.0, 0.0, 0.0, "") in [tuple(r) for r in flat]
    assert [r.altitud for r in flat if r.vuelo == "GND     "] == [None]
    region = feed_jobs.catalonia_positions(lines).collect()
    assert sorted((r.flight or "<null>").strip() for r in region) == sorted(
        ["SW", "SW", "NE", "NOALT", "GND", "<null>", "NOTIME"])
    dist = {r.vuelo.strip() if r.vuelo is not None else None: r
            for r in feed_jobs.airport_distances(lines).collect()}
    assert feed_jobs.airport_distances(lines).count() == 10
    noalt = dist["NOALT"]
    assert (round(noalt.barcelona_distance, 3), round(noalt.tarragona_distance, 3),
            round(noalt.girona_distance, 3)) == (0.0, 117.872, 61.881)
    blank = dist[""]
    assert (round(blank.barcelona_distance, 3), round(blank.tarragona_distance, 3),
            round(blank.girona_distance, 3)) == (4672.338, 4573.894, 4667.979)
    assert dist["NOPOS"].barcelona_distance is None
    counts = {r.categoria: r["count"] for r in feed_jobs.category_counts(lines).collect()}
    assert counts == {"": 1, "A1": 4, "A3": 3, "A5": 2}
    assert feed_jobs.catalonia_mean_altitude(lines).first().avg_altitude == 2500.0
    hours = {(r.window.start.hour): r.num_flights for r in feed_jobs.flights_per_hour(lines).collect()}
    assert hours == {0: 6, 1: 2, 3: 0}
    reasons = {r.value: r.reason for r in feed.quarantine(lines).collect()}
    assert reasons == {'{"message":"quota exceeded"}': "no_ac_array", "not json": "not_json_object"}


def test_junk_lines_are_rejected_with_reasons(spark):
    # Deliberately broken lines, made up for the test.
    junk = ["", "   ", "\t\n", "<html><body>502</body></html>", '{"ac":[{"flight":"AB', '{"ac":null}',
            '{"ac":"[]"}', "[1, 2]", '"text"', '{"a":1} trailing', ' \t{"ac":[]}\r\n']
    got = {r.value: r.reason for r in feed.quarantine(_lines(spark, junk)).collect()}
    expected = {"": "not_json_object", "   ": "not_json_object", "\t\n": "not_json_object",
                "<html><body>502</body></html>": "not_json_object", '{"ac":[{"flight":"AB': "not_json_object",
                '{"ac":null}': "no_ac_array", '{"ac":"[]"}': "no_ac_array", "[1, 2]": "not_json_object",
                '"text"': "not_json_object", '{"a":1} trailing': "not_json_object"}
    assert got == expected


def test_wrong_types_null_only_their_field(spark):
    line = ('{"now":"1704067200000","ac":[{"flight":12,"lat":"41.5","lon":2,"alt_baro":true,'
            '"category":{"x":1}}, null, 7, "x"]}')
    rows = feed.observations(_lines(spark, [line])).collect()
    assert [tuple(r) for r in rows] == [(None, None, 2.0, None, None, None)]


def _python_normalize(value: str):
    """Reference normalization with the json module: None when the line is not usable."""
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("ac"), list):
        return None
    defaults = {"flight": "", "lat": 0, "lon": 0, "alt_baro": 0, "category": ""}
    out = {k: doc[k] for k in ("ac", "ctime", "msg", "now", "ptime", "total") if k in doc}
    out["ac"] = [{k: e.get(k, d) for k, d in defaults.items()} for e in doc["ac"] if isinstance(e, dict)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    lines = spark.read.parquet(os.path.join(root, folder, "feed_lines.parquet"))
    expected = sorted(json.dumps(n, sort_keys=True) for n in
                      (_python_normalize(r.value) for r in lines.collect()) if n is not None)
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in feed.normalize(lines).collect())
    assert got == expected


def test_normalize_is_idempotent(spark):
    lines = _lines(spark, EDGE_LINES + [SAMPLE])
    once = feed.normalize(lines)
    twice = feed.normalize(once.withColumn("received_at", F.current_timestamp()))
    assert sorted(r.value for r in once.collect()) == sorted(r.value for r in twice.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_round_trips(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    snaps = spark.read.parquet(os.path.join(root, folder, "snapshots.parquet"))
    encoded = feed.encode(snaps)
    back = encoded.select(F.from_json("value", SNAPSHOT_SCHEMA).alias("s")).select("s.*")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, snaps.collect()))
    for r in encoded.collect():
        doc = json.loads(r.value)
        assert sorted(doc) == ["ac", "ctime", "msg", "now", "ptime", "total"]
        for e in doc["ac"] or []:
            assert e is None or sorted(e) == ["alt_baro", "category", "flight", "lat", "lon"]


def test_snapshot_sizes_sum_to_observations(spark, sf01):
    lines = spark.read.parquet(os.path.join(sf01, "feed_lines.parquet"))
    total = feed.parse_lines(lines).select(F.sum(feed.object_count())).first()[0]
    assert total == feed.observations(lines).count()


def test_scalar_distances(spark):
    df = spark.createDataFrame(
        [(41.9774, 2.08, 41.9774, 2.08), (0.0, 0.0, 0.0, 1.0), (41.9774, 2.08, 41.3, 2.1),
         (8.0, 0.0, -8.0, 180.0), (None, 2.0, 41.0, 2.0)], "a double, b double, c double, d double")
    got = [r.d for r in df.select(haversine_km("a", "b", "c", "d").alias("d")).collect()]
    assert got[0] == 0.0
    assert round(got[1], 3) == 111.195
    assert round(got[2], 3) == 75.342
    assert round(got[3], 3) == 20015.087 and not math.isnan(got[3])
    assert got[4] is None


def test_event_time_cases(spark):
    df = spark.createDataFrame([(1698543000000.0,), (-1500.0,), (None,), (float("nan"),), (1e18,),
                                (float("inf"),)], "now double")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        secs = [r.s for r in df.select(F.unix_seconds(event_time_from_ms("now")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == [1698543000, -1, None, None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)),
                min_size=1, max_size=200))
def test_distance_properties(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba"),
                     haversine_km("a", "b", "a", "b").alias("aa")).collect()
    for r in rows:
        assert 0 <= r.ab <= 6371 * math.pi + 1e-9
        assert math.isclose(r.ab, r.ba, rel_tol=1e-9, abs_tol=1e-9)
        assert r.aa == 0


def test_feed_plans_parse_once_and_stay_in_the_jvm(spark, sf01):
    lines = spark.read.parquet(os.path.join(sf01, "feed_lines.parquet"))
    for build in (feed_jobs.flattened, feed_jobs.catalonia_positions, feed_jobs.airport_distances,
                  feed_jobs.category_counts, feed_jobs.catalonia_mean_altitude, feed_jobs.flights_per_hour):
        plan = build(lines)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1, build.__name__
        assert "EvalPython" not in plan, build.__name__


def test_region_and_counts_compose_on_streams(spark):
    stream = spark.readStream.schema(FEED_LINE_SCHEMA).parquet(tempfile.mkdtemp(prefix="skytrace-empty-"))
    assert feed_jobs.catalonia_positions(stream).isStreaming
    assert metrics.category_counts(spatial.region_filter(feed.observations(stream))).isStreaming


def test_hours_and_dates_are_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(1704069000,), (1704151799,), (-1,)], "s long").select(
        F.timestamp_seconds("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = df.select(F.unix_seconds(hour_start("ts")).alias("h"),
                         F.date_format(utc_date("ts"), "yyyy-MM-dd").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.h for r in rows] == [1704067200, 1704150000, -3600]
    assert [r.d for r in rows] == ["2024-01-01", "2024-01-01", "1969-12-31"]
