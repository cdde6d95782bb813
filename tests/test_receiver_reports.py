"""Receiver reports compared with DuckDB statements, and legs and paths on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import math

import numpy as np
import pytest

from conftest import check_against_sql
from skytrace.functions.geo import bearing_deg
from skytrace.operators import arrivals, legs, occupancy, receivers
from skytrace.plans import feed_reports as fr
from skytrace.plans import receiver_reports as rr
from skytrace.schema import AIRPORT_SCHEMA, AREA_SCHEMA, FEED_LINE_SCHEMA, RECEIVER_REPORT_SCHEMA, RECEIVER_SCHEMA
from skytrace.streaming import contact_jobs
from skytrace.streaming.runner import wait_all

CASES = [
    ("merge_receiver_reports", rr.merge_receiver_reports, rr.MERGE_RECEIVER_REPORTS_SQL),
    ("receiver_coverage_daily", rr.receiver_coverage_daily, rr.RECEIVER_COVERAGE_DAILY_SQL),
    ("receiver_range_by_bearing", rr.receiver_range_by_bearing, rr.RECEIVER_RANGE_BY_BEARING_SQL),
    ("airframe_legs", rr.airframe_legs, rr.AIRFRAME_LEGS_SQL),
    ("airport_movements_daily", rr.airport_movements_daily, rr.AIRPORT_MOVEMENTS_DAILY_SQL),
    ("route_flight_efficiency", rr.route_flight_efficiency, rr.ROUTE_FLIGHT_EFFICIENCY_SQL),
    ("sector_occupancy_peaks", rr.sector_occupancy_peaks, rr.SECTOR_OCCUPANCY_PEAKS_SQL),
    ("receiver_outages", rr.receiver_outages, rr.RECEIVER_OUTAGES_SQL),
    ("lost_contact_alerts", rr.lost_contact_alerts, rr.LOST_CONTACT_ALERTS_SQL),
    ("recent_arrivals", lambda spark, d: rr.arrival_time_predictions(spark, d).drop("predicted_s"), rr.RECENT_ARRIVALS_SQL),
    ("clean_observations", fr.clean_observations, fr.CLEAN_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_receiver_report_matches_duckdb(spark, sf01, name, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_receiver_report_matches_duckdb_on_odd_rows(spark, odd, name, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


START = dt.datetime(2026, 3, 5, 12, 0, 0)


def report(at_s, receiver_id=1, hex="abcdef", flight="TST1", lat=41.0, lon=2.0, alt_baro=100.0, category="A3", rssi=-5.0):
    return receiver_id, hex, flight, lat, lon, alt_baro, category, rssi, START + dt.timedelta(seconds=at_s)


def test_merge_takes_the_strongest_report_and_every_row_is_merged_or_set_aside(spark):
    rows = [report(0, rssi=-9.0), report(3, 2, rssi=None), report(4, 2, " ABCDEF ", rssi=-2.0), report(5, 3, rssi=-2.0, lat=None),
            report(4, 1, rssi=-2.0, alt_baro=None), report(4, 1, rssi=-2.0, alt_baro=7.0), report(10, 1),
            report(1, 9), report(1, lat=0.0, lon=0.0), report(1, hex="abc"), report(1, hex=None), report(1, hex="~abcdef\n")]
    reports = spark.createDataFrame(rows, RECEIVER_REPORT_SCHEMA)
    marked = receivers.with_fault(reports, spark.createDataFrame([(k, "r", 41.0, 2.0) for k in (1, 2, 3)], RECEIVER_SCHEMA))
    merged = sorted(receivers.merged_positions(marked.where("reason is null")).collect())
    assert [(r.slot_start.second, r.receiver_id, r.alt_baro, r.rssi, r.receivers, r.reports) for r in merged] == [
        (0, 1, 7.0, -2.0, 2, 5), (10, 1, 100.0, -5.0, 1, 1)]
    faults = [r.reason for r in marked.where("reason is not null").collect()]
    assert sorted(faults) == ["no_airframe"] * 3 + ["no_position"] * 2 + ["unknown_receiver"]
    assert sum(r.reports for r in merged) + len(faults) == len(rows)


def test_merge_and_clean_observations_write_what_they_set_aside(spark, sf01, tmp_path):
    written = [fr.clean_observations(spark, sf01), rr.merge_receiver_reports(spark, sf01)]
    for table in written:
        folder = table.inputFiles()[0].removeprefix("file:").rsplit("/", 2)[0]
        aside = spark.read.parquet(*glob.glob(f"{folder}/quarantine"))
        assert aside.count() > 0 and aside.where("reason is null").count() == 0
    usable = written[1].agg({"reports": "sum"}).first()[0]
    assert usable + aside.count() == spark.read.parquet(f"{sf01}/receiver_reports.parquet").count()


def test_clean_observations_repair_values_and_count_resent_lines_once(spark):
    line = ('{"now":"1772323200.9","ac":[{"hex":" 4CA1B2 ","flight":"ibe12  ","lat":"41.5","lon":2,"alt_baro":"ground","category":""},'
            'null,7,{"lat":0,"lon":0,"alt_baro":"1e3"},{"lat":91,"lon":2},{"lat":"x","lon":2,"alt_baro":null,"flight":5}]}')
    lines = [(line, START + dt.timedelta(hours=h)) for h in (2, 1, 3)] + [('{"now":1,"ac":{}}', START), ("[]", START)]
    rows = fr.feed.clean_observations(spark.createDataFrame(lines, FEED_LINE_SCHEMA)).collect()
    at, first = dt.datetime(2026, 3, 1, 0, 0, 0), START + dt.timedelta(hours=1)
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("4ca1b2", "IBE12", 41.5, 2.0, None, True, None, at, first), (None, None, None, None, 1000.0, False, None, at, first),
        (None, None, None, None, None, False, None, at, first), (None, None, None, None, None, False, None, at, first)], key=str)


def test_legs_split_after_more_than_thirty_minutes_whoever_hears_them(spark):
    rows = [report(0), report(0, 2), report(1800, 3, flight=" tst2"), report(1800 * 2, flight=None, lat=None), report(5401, 2, flight=""),
            report(9000, lat=42.0), report(200, 2, hex="~00000a")]
    airports = spark.createDataFrame([("LEBB", "b", 41.05, 2.0, 1), ("LEAA", "a", 40.95, 2.0, 1), ("LECC", "c", 42.5, 2.0, 1)], AIRPORT_SCHEMA)
    found = legs.with_airports(legs.legs(legs.leg_buckets(spark.createDataFrame(rows[::-1], RECEIVER_REPORT_SCHEMA))), airports)
    got = sorted((r.airframe, r.leg_no, (r.leg_end - r.leg_start).seconds, r.callsigns, r.origin, r.destination, r.reports, r.idle_s)
                 for r in found.collect())
    assert got == [("abcdef", 1, 3600, ["TST1", "TST2"], "LEAA", "LEAA", 4, None), ("abcdef", 2, 0, [], "LEAA", "LEAA", 1, 1801),
                   ("abcdef", 3, 0, ["TST1"], None, None, 1, 3599), ("~00000a", 1, 0, ["TST1"], "LEAA", "LEAA", 1, None)]


def test_bearings_match_directions_of_vectors_in_space(spark):
    def plain(lat1, lon1, lat2, lon2):
        a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
        to = np.array([math.cos(c) * math.cos(d), math.cos(c) * math.sin(d), math.sin(c)])
        east = np.array([-math.sin(b), math.cos(b), 0])
        north = np.array([-math.sin(a) * math.cos(b), -math.sin(a) * math.sin(b), math.cos(a)])
        return math.degrees(math.atan2(to @ east, to @ north)) % 360

    points = np.random.default_rng(4).uniform((-89, -180, -89, -180), (89, 180, 89, 180), (200, 4)).tolist()
    known = [(0.0, 0.0, 1.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0, 90.0), (0.0, 0.0, -1.0, 0.0, 180.0), (0.0, 0.0, 0.0, -1.0, 270.0),
             (41.3, 2.1, 41.3, 2.1, 0.0), (0.0, 179.5, 0.0, -179.5, 90.0)]
    df = spark.createDataFrame(known + [(*p, plain(*p)) for p in points], "a double, b double, c double, d double, deg double")
    for r in df.withColumn("found", bearing_deg("a", "b", "c", "d")).collect():
        assert math.isclose(r.found, r.deg, abs_tol=1e-6) and 0 <= r.found < 360


def away_km(fixes, i, a, b):
    y = [legs.KM_PER_DEGREE * f[1] for f in fixes]
    x = [legs.KM_PER_DEGREE * f[2] * math.cos(math.radians(fixes[0][1])) for f in fixes]
    dx, dy = x[b] - x[a], y[b] - y[a]
    t = max(0.0, min(1.0, ((x[i] - x[a]) * dx + (y[i] - y[a]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(x[i] - x[a] - t * dx, y[i] - y[a] - t * dy)


def plain_path(fixes):
    kept = {0, len(fixes) - 1}
    while True:
        order, more = sorted(kept), set()
        for a, b in zip(order, order[1:]):
            best = max(range(a + 1, b), key=lambda i: (away_km(fixes, i, a, b), -i), default=None)
            if best is not None and away_km(fixes, best, a, b) > 0.1:
                more.add(best)
        if not more:
            return [fixes[k] for k in order]
        kept |= more


def test_simplified_paths_match_the_plain_rule_and_stay_as_they_are(spark, sf01):
    found = rr.simplified_leg_paths(spark, sf01).collect()
    fixes = {}
    tracks = legs.leg_buckets(spark.read.parquet(f"{sf01}/receiver_reports.parquet")).selectExpr("airframe", "leg_no", "inline(fixes)")
    for r in tracks.collect():
        fixes.setdefault((r.airframe, r.leg_no), []).append(tuple(r[2:]))
    assert len(found) == len(fixes) > 10 and sum(r.fixes for r in found) == sum(map(len, fixes.values()))
    for r in found[:60]:
        path = [tuple(p) for p in r.path]
        assert path == plain_path(sorted(fixes[r.airframe, r.leg_no]))
        lat, lon = (np.array([p[k] for p in path]) for k in (1, 2))
        assert legs.kept_fixes(lat, lon, 0.1).all()


def test_stays_last_over_midnight_and_end_after_their_last_moment(spark):
    midnight = 12 * 3600
    rows = ([report(midnight - 100), report(midnight + 200), report(midnight + 200, 2), report(midnight + 501)]
            + [report(midnight + 200, hex="00000b"), report(midnight + 300, hex="00000b"), report(midnight + 300, hex="00000c", lat=41.5)]
            + [report(midnight - 100, hex="00000d"), report(midnight, hex="00000d", lat=50.0), report(midnight + 100, hex="00000d")])
    areas = spark.createDataFrame([(7, "box", 40.5, 41.5, 1.5, 2.5), (8, "far", 10.0, 11.0, 1.5, 2.5)], AREA_SCHEMA)
    found = occupancy.occupancy_peaks(occupancy.stay_ends(spark.createDataFrame(rows, RECEIVER_REPORT_SCHEMA), areas)).collect()
    at = lambda s: START + dt.timedelta(seconds=midnight + s)
    assert sorted(map(tuple, found)) == [(7, dt.date(2026, 3, 5), 2, at(-100), 2), (7, dt.date(2026, 3, 6), 2, at(100), 4)]


def test_alerts_are_raised_corrected_and_withdrawn_as_reports_arrive_and_survive_a_stop(spark, tmp_path):
    source, out = str(tmp_path / "reports"), str(tmp_path / "out")
    airports = spark.createDataFrame([("LEAA", "a", 41.0, 2.0, 1)], AIRPORT_SCHEMA)

    def arrive(*rows):
        spark.createDataFrame(rows, RECEIVER_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        wait_all(contact_jobs.start_lost_contact_alerts(spark, source, airports, out))
        alerts = [((r.last_heard - START).seconds, r.lat, r.heard_again and (r.heard_again - START).seconds)
                  for r in contact_jobs.read_alerts(spark, out).collect()]
        return sorted(alerts), spark.read.parquet(f"{out}/changes").count()

    assert arrive(report(0, lat=43.0), report(0, hex="00000b")) == ([], 0)
    assert arrive(report(601, hex=None)) == ([(0, 43.0, None)], 1)
    assert arrive(report(1500, lat=44.0)) == ([(0, 43.0, 1500)], 2)
    assert arrive(report(1500, lat=44.0)) == ([(0, 43.0, 1500)], 2)
    assert arrive(report(600, lat=None)) == ([(600, 43.0, 1500)], 4)
    assert arrive(report(1000, lat=42.0)) == ([], 5)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, sf01, tmp_path):
    reports = spark.read.parquet(f"{sf01}/receiver_reports.parquet")
    reports.repartition(3, "lat", "timestamp").write.parquet(str(tmp_path / "reports"))
    airports = spark.read.parquet(f"{sf01}/airports.parquet")
    wait_all(contact_jobs.start_lost_contact_alerts(spark, str(tmp_path / "reports"), airports, str(tmp_path / "out"), 1))
    check_against_sql(contact_jobs.read_alerts(spark, str(tmp_path / "out")), sf01, rr.LOST_CONTACT_ALERTS_SQL)


def test_arrival_predictions_beat_guessing_the_median_and_are_null_only_without_earlier_arrivals(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(600):
        speed, end = rng.uniform(250, 700), START + dt.timedelta(hours=k)
        rows.append((f"{k:06x}", 1, "LEAA", end, end, 99.0, None if k % 50 == 0 else speed, int(99 / speed * 3600 * rng.uniform(1.1, 1.3))))
    schema = "airframe string, leg_no int, destination string, leg_end timestamp, approach_at timestamp, km double, closing_kmh double, actual_s long"
    predicted = arrivals.predict_arrivals(spark.createDataFrame(rows, schema))
    score = arrivals.prediction_score(predicted).first()
    assert score.arrivals == 168 and score.mean_error_s < 0.4 * score.median_guess_error_s
    assert predicted.where("predicted_s is null or predicted_s < 0").isEmpty()
    alone = arrivals.predict_arrivals(spark.createDataFrame(rows[:20], schema)).collect()
    assert len(alone) == 20 and all(r.predicted_s is None for r in alone)
    assert arrivals.predict_arrivals(spark.createDataFrame([], schema)).isEmpty()
