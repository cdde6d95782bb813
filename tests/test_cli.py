"""The command-line runner finds every job by name."""

from __future__ import annotations

from skytrace.__main__ import find_job, job_names
from skytrace.plans import feed_reports, position_reports


def test_jobs_are_found_by_name():
    assert find_job("category_counts") is feed_reports.category_counts
    assert find_job("separation_conflicts") is position_reports.separation_conflicts
    assert find_job("no_such_job") is None
    assert find_job("_feed_source") is None
    names = job_names()
    assert "flight_tracks" in names and "emergency_squawk_alerts" in names and len(names) >= 80
