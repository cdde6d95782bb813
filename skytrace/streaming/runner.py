"""Running Structured Streaming queries with durable state.

Every query writes a checkpoint, so a restarted query resumes where it
stopped: file sinks keep a commit log and never write a micro-batch twice;
``foreachBatch`` sinks here are written per batch id, so replaying a batch
after a failure overwrites its own output instead of adding to it.

Sinks:

* :func:`append_to_files` - append-mode detail rows to Parquet or text files.
* :func:`complete_to_table` - complete-mode running aggregates; each
  micro-batch replaces the table with the full running result.
* :func:`print_batches` - each micro-batch's rows on the console, in either mode.
* :func:`run_batches` - arbitrary per-batch logic (merges, several outputs).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = (), query_name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start an append-mode query writing new rows as files under ``path``."""
    writer = (stream.writeStream.outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def small_state_partitions(spark: SparkSession) -> int:
    """State partitions for running aggregates over a small key set (categories, hours).

    The session's shuffle partition count sized for large joins (often 200)
    would commit that many state stores per micro-batch for a handful of
    keys; the session's parallelism is enough.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(configured, spark.sparkContext.defaultParallelism))


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` state partitions; the query keeps its own copy of the setting."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def complete_to_table(stream: DataFrame, path: str, checkpoint: str,
                      query_name: str | None = None, available_now: bool = True,
                      processing_time: str | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start a complete-mode query whose every micro-batch replaces the Parquet table at ``path``.

    The running aggregate lives in the state store under ``checkpoint``;
    the table always holds the latest full result.  ``state_partitions``
    fixes the number of state partitions when the query first starts (a
    restarted query keeps the number recorded in its checkpoint).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (stream.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    with _shuffle_partitions(stream.sparkSession, state_partitions):
        return _trigger(writer, available_now, processing_time).start()


def print_batches(stream: DataFrame, output_mode: str = "append", rows: int = 20, query_name: str | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that prints the first ``rows`` rows of each micro-batch, to watch a feed.

    ``output_mode`` is ``append`` for detail rows and ``complete`` for running aggregates.
    """
    writer = (stream.writeStream.outputMode(output_mode).format("console")
              .option("numRows", str(rows)).option("truncate", "false"))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", query_name: str | None = None,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``handler``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def wait_all(*queries: StreamingQuery) -> None:
    """Block until every query ends, or raise as soon as any of them fails, whichever it is."""
    running = list(queries)
    while running:
        for q in list(running):
            ended = q.awaitTermination(1 if len(running) > 1 else None)
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
            if ended or not q.isActive:
                running.remove(q)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink table; an empty input leaves no files, which reads as an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
