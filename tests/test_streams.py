"""Streaming jobs: final results equal the batch answer, also across stops and restarts.

Input tables are copied into several files inside a temporary folder; the
stream first sees some of them, stops, and resumes from its checkpoint after
the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, check_against_sql, duck_rows
from skytrace.operators import feed
from skytrace.plans import feed_reports as fr
from skytrace.plans import stream_reports as sr
from skytrace.schema import FEED_LINE_SCHEMA, POSITION_SCHEMA
from skytrace.sources.lines import line_source
from skytrace.streaming import feed_jobs, position_jobs
from skytrace.streaming.merge import VersionedTable, merge_batches
from skytrace.streaming.runner import print_batches, wait_all

STREAM_CASES = [
    ("sliding_hour_counts", sr.sliding_hour_counts, sr.SLIDING_HOUR_COUNTS_SQL),
    ("stream_flight_sessions", sr.stream_flight_sessions, sr.STREAM_FLIGHT_SESSIONS_SQL),
    ("hourly_kpi_upsert", sr.hourly_kpi_upsert, sr.HOURLY_KPI_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_job_matches_duckdb(spark, sf01, name, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_job_matches_duckdb_on_odd_rows(spark, odd, name, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def _split(spark, tables_dir, table, parts):
    """Copy ``table`` into ``parts`` files of two folders: the first half and the rest."""
    base = tempfile.mkdtemp(prefix="skytrace-src-")
    df = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    ordered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{base}/stage/{i}")
    return base


def _land(base, i):
    """Move staged file set ``i`` into the stream's source folder."""
    src = f"{base}/stage/{i}"
    dst = f"{base}/source"
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(dst, f"{i}-{name}"))


def test_latest_positions_resume_equals_batch(spark, sf01):
    base = _split(spark, sf01, "positions", 4)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    for i in range(2):
        _land(base, i)
    q, table = position_jobs.start_latest_positions(spark, f"{base}/source", out, max_files_per_trigger=1)
    wait_all(q)
    for i in range(2, 4):
        _land(base, i)
    q, table = position_jobs.start_latest_positions(spark, f"{base}/source", out, max_files_per_trigger=1)
    wait_all(q)
    got = table.read(spark)
    _, expected = duck_rows(sf01, sr.LATEST_POSITION_KEYS_SQL)
    assert_same_rows(got.select("callsign", "last_seen", "observations").collect(), expected)
    # The reported fix is one of the callsign's rows at its last timestamp.
    _, fixes = duck_rows(sf01, """
        SELECT nullif(translate(trim(flight, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS cs,
               "timestamp", lat, lon, alt_baro, category FROM positions""")
    allowed = {(c, t.astimezone(dt.timezone.utc).replace(tzinfo=None), la, lo, al, ca)
               for c, t, la, lo, al, ca in fixes if c is not None and t is not None}
    for r in got.collect():
        assert (r.callsign, r.last_seen, r.lat, r.lon, r.alt_baro, r.category) in allowed


def test_latest_positions_replayed_batch_changes_nothing(spark, sf01):
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    table = VersionedTable(f"{out}/table", position_jobs.LATEST_POSITION_SCHEMA)
    batch = spark.read.parquet(os.path.join(sf01, "positions.parquet"))
    handler = merge_batches(table, position_jobs.merge_latest_positions)
    handler(batch, 0)
    first = sorted(table.read(spark).collect())
    handler(batch, 0)
    assert sorted(table.read(spark).collect()) == first


def test_hourly_kpis_resume_equals_batch(spark, sf01):
    base = _split(spark, sf01, "positions", 3)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    q, totals, pairs = position_jobs.start_hourly_kpis(spark, f"{base}/source", out)
    wait_all(q)
    _land(base, 1)
    _land(base, 2)
    q, totals, pairs = position_jobs.start_hourly_kpis(spark, f"{base}/source", out, max_files_per_trigger=1)
    wait_all(q)
    check_against_sql(position_jobs.read_hourly_kpis(spark, totals, pairs), sf01, sr.HOURLY_KPI_UPSERT_SQL)


def test_category_counts_resume_equals_batch(spark, sf01):
    base = _split(spark, sf01, "feed_lines", 4)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    wait_all(feed_jobs.start_complete(spark, f"{base}/source", out, feed_jobs.category_counts))
    for i in range(1, 4):
        _land(base, i)
    wait_all(feed_jobs.start_complete(spark, f"{base}/source", out, feed_jobs.category_counts,
                                      max_files_per_trigger=1))
    check_against_sql(spark.read.parquet(f"{out}/table"), sf01, fr.CATEGORY_COUNTS_SQL)


def test_fanout_outputs_agree_after_restart(spark, sf01):
    base = _split(spark, sf01, "feed_lines", 3)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    wait_all(*feed_jobs.start_distance_category_fanout(spark, f"{base}/source", out))
    _land(base, 1)
    _land(base, 2)
    wait_all(*feed_jobs.start_distance_category_fanout(spark, f"{base}/source", out, max_files_per_trigger=1))
    counts = spark.read.parquet(f"{out}/counts")
    detail = spark.read.parquet(f"{out}/detail")
    check_against_sql(counts, sf01, fr.CATEGORY_COUNTS_SQL)
    check_against_sql(detail, sf01, fr.AIRPORT_DISTANCES_SQL)
    assert detail.count() == counts.agg(F.sum("count")).first()[0]


def test_build_observations_resume_writes_each_line_once(spark, sf01):
    base = _split(spark, sf01, "feed_lines", 3)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    wait_all(feed_jobs.start_build_observations(spark, f"{base}/source", out))
    _land(base, 1)
    _land(base, 2)
    wait_all(feed_jobs.start_build_observations(spark, f"{base}/source", out))
    check_against_sql(spark.read.parquet(f"{out}/rows").select(
        "flight", "lat", "lon", "alt_baro", "category", "timestamp", "received_at", "event_date"),
        sf01, fr.BUILD_OBSERVATIONS_SQL)


def test_land_snapshots_and_quarantine_cover_every_line(spark, odd):
    base = _split(spark, odd, "feed_lines", 3)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    wait_all(feed_jobs.start_land_snapshots(spark, f"{base}/source", out))
    _land(base, 1)
    _land(base, 2)
    wait_all(feed_jobs.start_land_snapshots(spark, f"{base}/source", out, max_files_per_trigger=1))
    landed = spark.read.parquet(f"{out}/snapshots")
    rejected = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(os.path.join(odd, "feed_lines.parquet"))
    assert landed.count() + rejected.count() == lines.count()
    check_against_sql(rejected.select("value", "received_at", "reason"), odd, fr.QUARANTINE_LINES_SQL)
    sizes = landed.select("received_at", "now", F.size("ac").cast("int").alias("n_aircraft"))
    check_against_sql(sizes, odd, fr.SNAPSHOT_SIZES_SQL)


def test_dedupe_within_watermark_keeps_one_copy_per_snapshot(spark, sf01):
    got = sr.stream_dedupe_within_watermark(spark, sf01)
    lines = spark.read.parquet(os.path.join(sf01, "feed_lines.parquet"))
    usable = feed.parse_lines(lines).where(F.col(feed.AC).isNotNull())
    assert got.count() == usable.select("value").distinct().count()
    assert got.select("value").distinct().count() == got.count()


def test_watermarked_counts_emit_closed_hours_exactly(spark, sf01):
    got = sr.watermarked_hourly_counts(spark, sf01).collect()
    _, expected = duck_rows(sf01, fr.FLIGHTS_PER_HOUR_SQL)
    exact = {tuple(x.astimezone(dt.timezone.utc).replace(tzinfo=None) for x in w.values()): n
             for w, n in expected}
    assert got, "no hour was closed"
    for row in got:
        assert exact[(row.window.start, row.window.end)] == row.num_flights


def test_line_dedupe_resume_writes_each_line_once(spark, odd):
    base = _split(spark, odd, "feed_lines", 3)
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    _land(base, 0)
    wait_all(*feed_jobs.start_line_dedupe(spark, f"{base}/source", out))
    _land(base, 1)
    _land(base, 2)
    wait_all(*feed_jobs.start_line_dedupe(spark, f"{base}/source", out, max_files_per_trigger=1))
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == lines.select("digest").distinct().count()
    check_against_sql(feed_jobs.deduplicated_lines(spark, out), odd, fr.DEDUPE_FEED_LINES_SQL)


def test_hourly_kpis_read_a_version_committed_to_both_tables(spark, sf01):
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    totals = VersionedTable(f"{out}/totals", position_jobs.HOURLY_TOTALS_SCHEMA)
    pairs = VersionedTable(f"{out}/callsigns", position_jobs.HOURLY_CALLSIGNS_SCHEMA)
    positions = spark.read.parquet(os.path.join(sf01, "positions.parquet"))
    first, second = positions.randomSplit([0.5, 0.5], seed=3)
    for batch_id, batch in enumerate([first, second]):
        merge_batches(totals, position_jobs.merge_hourly_totals)(batch, batch_id)
        if batch_id == 0:
            merge_batches(pairs, position_jobs.merge_hourly_callsigns)(batch, batch_id)
    # The second batch reached only the totals table, as after a failure between the two commits.
    partial = position_jobs.read_hourly_kpis(spark, totals, pairs)
    expected = position_jobs.hourly_kpis(totals.read(spark, 0), pairs.read(spark, 0))
    assert sorted(partial.collect()) == sorted(expected.collect())


def test_watermark_drops_too_late_lines(spark):
    base = tempfile.mkdtemp(prefix="skytrace-src-")
    out = tempfile.mkdtemp(prefix="skytrace-out-")

    def land(name, now_ms, flights):
        # Invented polls: each aircraft element carries only a callsign.
        ac = ",".join(f'{{"flight":"{f}"}}' for f in flights)
        rows = [(f'{{"now":{now_ms},"ac":[{ac}]}}', dt.datetime(2024, 1, 2))]
        spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{base}/stage/{name}")
        os.makedirs(f"{base}/source", exist_ok=True)
        for f in os.listdir(f"{base}/stage/{name}"):
            if f.endswith(".parquet"):
                os.replace(f"{base}/stage/{name}/{f}", f"{base}/source/{name}-{f}")

    hour = 3_600_000
    t0 = 1704067200000  # 2024-01-01 00:00 UTC
    land("a", t0 + 10 * 60_000, ["A1", "A2"])
    land("b", t0 + 5 * hour, ["B1"])
    wait_all(position_jobs.start_watermarked_counts(spark, f"{base}/source", out, max_files_per_trigger=1))
    land("c", t0 + 20 * 60_000, ["LATE"])
    land("d", t0 + 9 * hour, ["D1"])
    wait_all(position_jobs.start_watermarked_counts(spark, f"{base}/source", out, max_files_per_trigger=1))
    got = {r.window.start: r.num_flights for r in spark.read.parquet(f"{out}/rows").collect()}
    assert got[dt.datetime(2024, 1, 1, 0, 0)] == 2
    assert got[dt.datetime(2024, 1, 1, 5, 0)] == 1
    assert dt.datetime(2024, 1, 1, 9, 0) not in got


def test_closed_sessions_are_appended_once_the_watermark_passes(spark):
    base = tempfile.mkdtemp(prefix="skytrace-src-")
    out = tempfile.mkdtemp(prefix="skytrace-out-")
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

    def land(name, rows):
        # Invented sightings of two callsigns.
        df = spark.createDataFrame([(f, 41.0, 2.0, 1000.0, "A1", t0 + dt.timedelta(minutes=m)) for f, m in rows],
                                   POSITION_SCHEMA)
        df.coalesce(1).write.parquet(f"{base}/stage/{name}")
        os.makedirs(f"{base}/source", exist_ok=True)
        for f in os.listdir(f"{base}/stage/{name}"):
            if f.endswith(".parquet"):
                os.replace(f"{base}/stage/{name}/{f}", f"{base}/source/{name}-{f}")

    land("a", [("AAA1", 0), ("AAA1", 10), ("BBB2", 5)])
    land("b", [("AAA1", 300), ("BBB2", 310)])
    wait_all(position_jobs.start_closed_sessions(spark, f"{base}/source", out, max_files_per_trigger=1))
    got = sorted((r.callsign, r.session_start.replace(tzinfo=None), r.observations)
                 for r in spark.read.parquet(f"{out}/rows").collect())
    assert got == [("AAA1", dt.datetime(2026, 3, 1, 0, 0), 2), ("BBB2", dt.datetime(2026, 3, 1, 0, 5), 1)]


def test_text_lines_are_read_and_printed_in_both_modes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("first line\nsecond line\nsecond line\n")  # made up for the test
    lines = line_source(spark, path=str(tmp_path / "in"))
    queries = [print_batches(lines), print_batches(lines.groupBy("value").count(), "complete")]
    wait_all(*queries)
    assert [max(p["sink"]["numOutputRows"] for p in q.recentProgress) for q in queries] == [3, 2]
