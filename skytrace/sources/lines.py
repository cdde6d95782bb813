"""Line sources: the live socket feed and replayable text or Parquet lines.

A socket source is neither replayable nor shareable: two queries opening the
same socket each get their own connection, and a restart loses whatever was
in flight.  For production, land the lines in files (text or Parquet) and
stream those; every job in this library reads a DataFrame with a ``value``
column and does not care which source produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.schema import FEED_LINE_SCHEMA
from skytrace.sources.tables import as_glob, bounded


def line_source(spark: SparkSession, fmt: str = "text", path: str | None = None,
                host: str | None = None, port: int | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed lines with a ``value`` STRING column.

    * ``fmt="socket"`` reads ``host:port`` (one line per row; for parity with
      a single-machine relay only).
    * ``fmt="text"`` reads new text files under ``path``, one line per row.
    * ``fmt="parquet"`` reads landed ``(value, received_at)`` Parquet files.
    """
    if fmt == "socket":
        if host is None or port is None:
            raise ValueError("a socket source needs host and port")
        return (spark.readStream.format("socket")
                .option("host", host).option("port", str(port)).load())
    if path is None:
        raise ValueError(f"a {fmt} source needs a path")
    reader = spark.readStream.format(fmt)
    if fmt == "parquet":
        reader = reader.schema(FEED_LINE_SCHEMA)
    return bounded(reader, max_files_per_trigger).load(as_glob(path))
