"""Binary files in the cluster's shared storage, opened from Spark tasks.

Paths are those Spark uses: plain paths and ``file:``, ``hdfs:``, ``s3:`` or
``gs:`` addresses.  A task writes under a name of its own and returns it; only
names that reach a job's manifest count, so a repeated task leaves no trace in
the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _at(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file with a unique name in ``folder``: its path and an output stream."""
    system, inside = _at(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inside}/{name}")


def open_at(path: str) -> pa.NativeFile:
    """A stored file, for reads at any position."""
    system, inside = _at(path)
    return system.open_input_file(inside)


def spread(manifest: DataFrame) -> DataFrame:
    """The manifest with one task per file, however few bytes its rows have."""
    return manifest.repartition(max(1, manifest.count()))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark drops a query's shuffle files when the query ends.

    For jobs that store each step and read it back: no later step needs the
    files, which otherwise stay until the driver collects its garbage.  Other
    queries of the session that run meanwhile only lose files they could reuse.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
