"""Ordering jobs on a made-up feed where one callsign holds most rows and spans many time buckets.

The rows are invented for the test: one aircraft reported every 10 seconds for
hours, with gaps of exactly 30 minutes (no split) and 30 minutes plus one
second (split), repeated rows, several positions at one instant, missing
positions, lower-case and padded callsigns, and passes in and out of the
Catalonia box; a few other callsigns share the instants.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import check_against_sql
from skytrace.plans import position_reports as pr
from skytrace.plans import stream_reports as sr


def _made_up_positions() -> list[tuple]:
    rows = []
    t = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    segments = [(3 * 360, dt.timedelta(minutes=30)), (360, dt.timedelta(minutes=30, seconds=1)),
                (120, dt.timedelta(hours=2)), (200, None)]
    i = 0
    for count, gap_after in segments:
        for _ in range(count):
            lat = 40.2 + 0.2 * ((i % 40) / 40.0)
            lon = 0.45 + 0.1 * ((i % 25) / 25.0)
            alt = 1000.0 + (i % 17) * 100
            flight = "hot1    " if i % 9 == 0 else "HOT1"
            row = (flight, lat, lon, alt, "A3", t)
            if i % 13 == 0:
                row = (flight, None, None, alt, "A3", t)
            rows.append(row)
            if i % 7 == 0:
                rows.extend([row, row])
            if i % 11 == 0:
                rows.append((flight, lat + 0.5, lon + 0.5, alt, "A3", t))
            if i % 50 == 0:
                rows.append(("ABC12", lat + 0.01, lon, alt + 300, "A1", t))
                rows.append(("", lat, lon, alt, "A1", t))
                rows.append((None, lat, lon, alt, None, t))
            t += dt.timedelta(seconds=10)
            i += 1
        if gap_after is not None:
            t += gap_after - dt.timedelta(seconds=10)
    return rows


@pytest.fixture(scope="module")
def hot_tables() -> str:
    folder = tempfile.mkdtemp(prefix="skytrace-hot-")
    rows = _made_up_positions()
    cols = list(zip(*rows))
    table = pa.table({
        "flight": pa.array(cols[0], pa.string()), "lat": pa.array(cols[1], pa.float64()),
        "lon": pa.array(cols[2], pa.float64()), "alt_baro": pa.array(cols[3], pa.float64()),
        "category": pa.array(cols[4], pa.string()),
        "timestamp": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, "positions.parquet"))
    return folder


CASES = [
    ("flight_tracks", pr.flight_tracks, pr.FLIGHT_TRACKS_SQL),
    ("position_jump_outliers", pr.position_jump_outliers, pr.POSITION_JUMP_OUTLIERS_SQL),
    ("catalonia_entry_exit_events", pr.catalonia_entry_exit_events, pr.CATALONIA_ENTRY_EXIT_EVENTS_SQL),
    ("catalonia_dwell_time", pr.catalonia_dwell_time, pr.CATALONIA_DWELL_TIME_SQL),
    ("callsign_first_last_seen", pr.callsign_first_last_seen, pr.CALLSIGN_FIRST_LAST_SEEN_SQL),
    ("stream_flight_sessions", sr.stream_flight_sessions, sr.STREAM_FLIGHT_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_callsign_matches_duckdb(spark, hot_tables, name, job, sql):
    check_against_sql(job(spark, hot_tables), hot_tables, sql)


def test_exact_gap_does_not_split_but_one_second_more_does(spark, hot_tables):
    tracks = sorted((r.track_no, r.track_start, r.track_end) for r in pr.flight_tracks(spark, hot_tables).collect()
                    if r.callsign == "HOT1")
    assert len(tracks) == 3
    sessions = [r for r in sr.stream_flight_sessions(spark, hot_tables).collect() if r.callsign == "HOT1"]
    assert len(sessions) == 4
