"""Readers for the feed tables, as batch DataFrames or as streams."""

from skytrace.sources.tables import (
    read_airports,
    read_areas,
    read_feed_lines,
    read_positions,
    read_snapshots,
    read_table,
    stream_table,
)
from skytrace.sources.lines import line_source

__all__ = [
    "line_source", "read_airports", "read_areas", "read_feed_lines", "read_positions",
    "read_snapshots", "read_table", "stream_table",
]
