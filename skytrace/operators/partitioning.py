"""Partitioning guards for CPU-heavy per-row steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Inputs read by at least this many tasks are never reshuffled for parallelism.
MAX_SPREAD_PARTITIONS = 200


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields fewer.

    A table stored as a single Parquet row group is read by one task; a
    CPU-heavy step on it (JSON parsing, many distance evaluations) would then
    use one core.  The target is the session's parallelism, capped at
    ``MAX_SPREAD_PARTITIONS``: an input already read by that many tasks is
    returned unchanged, so a large table is never reshuffled just to match
    the cluster's core count.  Streaming DataFrames are returned unchanged.

    Meant for inputs that are scans (possibly filtered and projected):
    reading the partition count of a plan with shuffles would run those
    shuffles once just to count.
    """
    if df.isStreaming:
        return df
    target = min_partitions or min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
