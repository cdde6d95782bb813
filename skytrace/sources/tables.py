"""Parquet tables of the feed.

Batch readers let Spark take the schema from the files (so projections and
filters reach the Parquet scan); stream readers declare it, as Structured
Streaming requires.  A table location may be one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skytrace.schema import (
    AIRPORT_SCHEMA,
    AREA_SCHEMA,
    FEED_LINE_SCHEMA,
    POSITION_SCHEMA,
    RECEIVER_REPORT_SCHEMA,
    RECEIVER_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from skytrace.session import table_path

SCHEMAS: dict[str, StructType] = {
    "feed_lines": FEED_LINE_SCHEMA,
    "snapshots": SNAPSHOT_SCHEMA,
    "positions": POSITION_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "areas": AREA_SCHEMA,
    "receivers": RECEIVER_SCHEMA,
    "receiver_reports": RECEIVER_REPORT_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Input that one micro-batch takes unless a number of files is given: bounds what a failure repeats.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def bounded(reader: DataStreamReader, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A file stream reader whose micro-batches have a size limit."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file, folder or glob) with a declared schema.

    New files landing in a folder are picked up by later micro-batches;
    ``max_files_per_trigger`` bounds how many one micro-batch takes; without
    it, a micro-batch takes up to ``MAX_BYTES_PER_TRIGGER``.
    """
    return bounded(spark.readStream.schema(schema).format("parquet"), max_files_per_trigger).load(as_glob(path))


def as_glob(path: str) -> str:
    """Write ``path`` as a one-alternative glob (``.../{name}``).

    The file stream source takes a plain path as the base of partition
    discovery, which must be a folder; as a glob, a single Parquet file and a
    folder of files are both accepted.
    """
    if any(ch in path for ch in "{}[]*?"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots")


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "positions")


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "areas")


def read_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receivers")


def read_receiver_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receiver_reports")
