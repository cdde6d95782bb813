"""Position reports compared with DuckDB statements, plus brute-force checks where SQL cannot state the result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import check_against_sql, duck_rows
from skytrace.plans import position_reports as pr

CASES = [
    ("positions_dedupe", pr.positions_dedupe, pr.POSITIONS_DEDUPE_SQL),
    ("top_callsigns", pr.top_callsigns, pr.TOP_CALLSIGNS_SQL),
    ("callsign_first_last_seen", pr.callsign_first_last_seen, pr.CALLSIGN_FIRST_LAST_SEEN_SQL),
    ("callsign_category_conflicts", pr.callsign_category_conflicts, pr.CALLSIGN_CATEGORY_CONFLICTS_SQL),
    ("airline_prefix_counts", pr.airline_prefix_counts, pr.AIRLINE_PREFIX_COUNTS_SQL),
    ("flight_tracks", pr.flight_tracks, pr.FLIGHT_TRACKS_SQL),
    ("longest_tracks_top", pr.longest_tracks_top, pr.LONGEST_TRACKS_TOP_SQL),
    ("position_jump_outliers", pr.position_jump_outliers, pr.POSITION_JUMP_OUTLIERS_SQL),
    ("catalonia_entry_exit_events", pr.catalonia_entry_exit_events, pr.CATALONIA_ENTRY_EXIT_EVENTS_SQL),
    ("catalonia_dwell_time", pr.catalonia_dwell_time, pr.CATALONIA_DWELL_TIME_SQL),
    ("origin_destination_pairs", pr.origin_destination_pairs, pr.ORIGIN_DESTINATION_PAIRS_SQL),
    ("separation_conflicts", pr.separation_conflicts, pr.SEPARATION_CONFLICTS_SQL),
    ("mean_altitude_per_hour", pr.mean_altitude_per_hour, pr.MEAN_ALTITUDE_PER_HOUR_SQL),
    ("distinct_flights_per_hour", pr.distinct_flights_per_hour, pr.DISTINCT_FLIGHTS_PER_HOUR_SQL),
    ("catalonia_mean_flights_per_hour", pr.catalonia_mean_flights_per_hour, pr.CATALONIA_MEAN_FLIGHTS_PER_HOUR_SQL),
    ("mean_flights_per_hour", pr.mean_flights_per_hour, pr.MEAN_FLIGHTS_PER_HOUR_SQL),
    ("category_counts_per_hour", pr.category_counts_per_hour, pr.CATEGORY_COUNTS_PER_HOUR_SQL),
    ("category_hour_pivot", pr.category_hour_pivot, pr.CATEGORY_HOUR_PIVOT_SQL),
    ("busiest_hours_top", pr.busiest_hours_top, pr.BUSIEST_HOURS_TOP_SQL),
    ("daily_traffic_summary", pr.daily_traffic_summary, pr.DAILY_TRAFFIC_SUMMARY_SQL),
    ("receiver_range_per_hour", pr.receiver_range_per_hour, pr.RECEIVER_RANGE_PER_HOUR_SQL),
    ("altitude_band_histogram", pr.altitude_band_histogram, pr.ALTITUDE_BAND_HISTOGRAM_SQL),
    ("altitude_outliers_by_category", pr.altitude_outliers_by_category, pr.ALTITUDE_OUTLIERS_BY_CATEGORY_SQL),
    ("nearest_airport", pr.nearest_airport, pr.NEAREST_AIRPORT_SQL),
    ("low_altitude_alerts", pr.low_altitude_alerts, pr.LOW_ALTITUDE_ALERTS_SQL),
    ("airport_radius_counts", pr.airport_radius_counts, pr.AIRPORT_RADIUS_COUNTS_SQL),
    ("airport_pair_distances", pr.airport_pair_distances, pr.AIRPORT_PAIR_DISTANCES_SQL),
    ("area_positions", pr.area_positions, pr.AREA_POSITIONS_SQL),
    ("area_traffic_counts", pr.area_traffic_counts, pr.AREA_TRAFFIC_COUNTS_SQL),
    ("category_area_rollup", pr.category_area_rollup, pr.CATEGORY_AREA_ROLLUP_SQL),
    ("traffic_density_grid", pr.traffic_density_grid, pr.TRAFFIC_DENSITY_GRID_SQL),
    ("busiest_grid_cells_top", pr.busiest_grid_cells_top, pr.BUSIEST_GRID_CELLS_TOP_SQL),
    ("feed_gaps", pr.feed_gaps, pr.FEED_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_position_report_matches_duckdb(spark, sf01, name, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_position_report_matches_duckdb_on_odd_rows(spark, odd, name, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def test_conflict_clusters_match_union_find(spark, sf01):
    _, edges = duck_rows(sf01, "SELECT DISTINCT callsign_a, callsign_b FROM ("
                         + pr.SEPARATION_CONFLICTS_SQL + ")")
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.callsign: (r.cluster, r.cluster_size) for r in pr.conflict_clusters(spark, sf01).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf01):
    _, pairs = duck_rows(sf01, pr.ORIGIN_DESTINATION_PAIRS_SQL)
    _, airports = duck_rows(sf01, "SELECT icao FROM airports ORDER BY icao")
    ids = [a[0] for a in airports]
    idx = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for o, d, t in pairs:
        if o != d:
            w[idx[o], idx[d]] += t
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.icao: row.score for row in pr.airport_pagerank(spark, sf01).collect()}
    assert set(got) == set(ids)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for a in ids:
        assert math.isclose(got[a], r[idx[a]], abs_tol=1e-9)


def test_approx_distinct_within_bounds(spark, sf01):
    _, exact = duck_rows(sf01, pr.DISTINCT_FLIGHTS_PER_HOUR_SQL.replace(
        'AND (lat BETWEEN 40.294028 AND 42.924299 AND lon BETWEEN 0.500251 AND 3.567923)', ''))
    truth = {_naive(h): (obs, d) for h, obs, d in exact}
    got = pr.approx_distinct_flights_per_hour(spark, sf01).collect()
    assert len(got) == len(truth)
    for row in got:
        obs, d = truth[row.hour_start]
        assert row.observations == obs
        assert abs(row.approx_distinct_flights - d) <= max(0.15 * d, 2)


def test_approx_quantiles_rank_error(spark, sf01):
    _, rows = duck_rows(sf01, "SELECT category, alt_baro FROM positions WHERE alt_baro IS NOT NULL")
    groups = defaultdict(list)
    for c, a in rows:
        groups[c].append(a)
    for row in pr.approx_altitude_quantiles(spark, sf01).collect():
        values = sorted(groups[row.category])
        n = len(values)
        assert row.samples == n
        for q, v in ((0.5, row.p50_ft), (0.9, row.p90_ft), (0.99, row.p99_ft)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_heavy_callsigns_thresholds(spark, sf01):
    _, rows = duck_rows(sf01, "SELECT callsign, count(*) FROM (SELECT "
                        "nullif(translate(trim(flight, ' '), 'abcdefghijklmnopqrstuvwxyz', "
                        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS callsign FROM positions) "
                        "WHERE callsign IS NOT NULL GROUP BY 1")
    counts = dict(rows)
    n = sum(counts.values())
    got = {r.callsign: r.est_observations for r in pr.approx_heavy_callsigns(spark, sf01).collect()}
    for cs, c in counts.items():
        if c >= 0.01 * n:
            assert cs in got
        if c < 0.009 * n:
            assert cs not in got
    for cs, est in got.items():
        assert abs(est - counts[cs]) <= 0.001 * n


def test_hotspots_cover_all_located_rows(spark, sf01):
    _, rows = duck_rows(sf01, "SELECT count(*) FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL "
                        "AND NOT (lat = 0 AND lon = 0)")
    clusters = pr.traffic_hotspot_clusters(spark, sf01).collect()
    assert len(clusters) == 8
    assert sum(c.observations for c in clusters) == rows[0][0]
    for c in clusters:
        assert -90 <= c.center_lat <= 90 and -180 <= c.center_lon <= 180


def test_forecast_follows_last_hour(spark, sf01):
    _, rows = duck_rows(sf01, "SELECT max(date_trunc('hour', \"timestamp\")) FROM positions")
    last = _naive(rows[0][0])
    got = sorted(pr.hourly_traffic_forecast(spark, sf01).collect(), key=lambda r: r.hour_start)
    assert len(got) == 24
    assert (got[0].hour_start - last).total_seconds() == 3600
    assert all(r.forecast_flights >= 0 for r in got)
    assert Counter(r.model_hours for r in got).most_common(1)[0][0] > 0


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


PAIRS_BY_DEFINITION = {"airport_pair_distances"}
VECTORIZED_SEARCH = {"nearest_airport", "low_altitude_alerts", "origin_destination_pairs"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_plans_have_no_pair_enumeration(spark, sf01, name, job, sql):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    if name not in PAIRS_BY_DEFINITION:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in VECTORIZED_SEARCH:
        assert "EvalPython" not in plan
    else:
        assert "BatchEvalPython" not in plan
