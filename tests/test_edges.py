"""Edges of the globe, large reference tables and lines that hold more than one object."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from skytrace.operators import feed
from skytrace.operators.proximity import _probes, conflict_candidates, separation_conflicts
from skytrace.operators.spatial import points_within_radius, with_nearest_airport
from skytrace.streaming.position_jobs import LATEST_POSITION_SCHEMA, merge_latest_positions

NOW = dt.datetime(2024, 5, 1, 12)
POSITION = "flight string, timestamp timestamp, lat double, lon double, alt_baro double, category string"


def km(lat1, lon1, lat2, lon2):
    p, q = math.radians(lat1), math.radians(lat2)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_a_line_holds_exactly_one_object(spark):
    # Lines made up for the test.
    bad = ['{"ac":[]} {"ac":[]}', '{"ac":[]} junk}', '{"ac":[]}] {}', '{"ac":[]},{"ac":[]}', '{"ac":[]', "[{}]", ""]
    good = ['{"ac":[]}', ' {"ac":[{"lat":1}]} ', '{"now":1,"now":2,"ac":[]}']
    lines = spark.createDataFrame([(v, NOW) for v in bad + good + [None]], "value string, received_at timestamp")
    rejected = feed.quarantine(lines).collect()
    assert sorted((r.value or "", r.reason) for r in rejected) == sorted((v, "not_json_object") for v in [*bad, ""])
    assert [r.now for r in feed.snapshots(lines).where("now is not null").collect()] == [2.0]


@pytest.mark.parametrize("max_km", [9.26, 30.0])
def test_conflicts_match_all_pairs_at_the_edges(spark, max_km):
    rng = random.Random(7)
    spots = [(10.0, 180.0), (-60.0, -180.0), (89.95, 0.0), (-89.9, 90.0), (41.0, 2.0)]
    rows = []
    for k in range(150):
        lat, lon = spots[k % len(spots)]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.2, 0.2)))
        lon = rng.uniform(-180, 180) if abs(lat) > 89 else (lon + rng.uniform(-0.3, 0.3) + 180) % 360 - 180
        rows.append((f"F{k:03}", NOW, lat, lon, 1000.0, "A1"))
    got = separation_conflicts(spark.createDataFrame(rows, POSITION), max_km=max_km).collect()
    expected = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and km(*a[2:4], *b[2:4]) < max_km}
    assert {(r.callsign_a, r.callsign_b) for r in got} == expected and len(got) == len(expected)


def test_conflict_search_sends_each_row_to_few_cells(spark):
    rng = random.Random(8)
    rows = [(f"F{k:03}", NOW, rng.uniform(40, 43), rng.uniform(0, 3), 1000.0, "A1") for k in range(500)]
    rows = conflict_candidates(spark.createDataFrame(rows, POSITION))
    assert 500 <= _probes(rows, 9.26).count() < 1000


def test_conflict_search_sends_few_rows_beyond_their_own_cell(spark):
    rng = random.Random(8)
    rows = [(f"F{k:03}", NOW, rng.uniform(40, 43), rng.uniform(0, 3), 1000.0, "A1") for k in range(500)]
    assert _probes(conflict_candidates(spark.createDataFrame(rows, POSITION)), 9.26).where("away").count() < 500


def test_radius_reaches_across_the_date_line_and_the_pole(spark):
    points = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, -90.0), (4, 0.0, 0.0), (5, None, 1.0)],
                                   "id int, lat double, lon double")
    refs = spark.createDataFrame([("EAST", 0.0, -179.95), ("POLE", 89.9, 90.0)], "icao string, lat double, lon double")
    got = {(r.id, r.icao) for r in points_within_radius(points, refs, 50.0).collect()}
    assert got == {(1, "EAST"), (2, "EAST"), (3, "POLE")}


def test_nearest_of_many_airports(spark):
    rng = random.Random(3)
    airports = [(f"A{k:04}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(6000)]
    airports.append(("A", *airports[17][1:]))
    points = [(k, rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(150)] + [(150, *airports[17][1:])]
    got = with_nearest_airport(spark.createDataFrame([*points, (151, None, 1.0)], "id int, lat double, lon double"),
                               spark.createDataFrame(airports, "icao string, lat double, lon double")).collect()
    found = {r.id: (r.icao, r.distance_km) for r in got}
    assert found.pop(151) == (None, None) and found[150][0] == "A"
    for k, lat, lon in points[:150]:
        best = min((km(lat, lon, a[1], a[2]), a[0]) for a in airports)
        assert found[k][0] == best[1] and found[k][1] == pytest.approx(best[0], abs=1e-6)


def test_only_a_later_timestamp_replaces_a_stored_fix(spark):
    stored = spark.createDataFrame([("F1", NOW, 1.0, 1.0, 100.0, "A1", 1)], LATEST_POSITION_SCHEMA)
    same = spark.createDataFrame([("f1", NOW, 9.0, 9.0, 900.0, "A9")], POSITION)
    later = spark.createDataFrame([("f1", NOW + dt.timedelta(seconds=1), 0.5, 0.5, 50.0, "A0")], POSITION)
    assert [(r.lat, r.observations) for r in merge_latest_positions(stored, same).collect()] == [(1.0, 2)]
    assert [(r.lat, r.observations) for r in merge_latest_positions(stored, later).collect()] == [(0.5, 2)]
