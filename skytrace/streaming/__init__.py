"""Structured Streaming jobs over the feed: running aggregates, fan-out, landing, merges."""
