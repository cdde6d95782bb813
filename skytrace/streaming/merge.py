"""Keyed tables merged from micro-batches, idempotently.

Without a table format that offers MERGE, a keyed table is kept as a series
of versions: version N is derived from version N-1 and micro-batch N and
written to its own folder, then recorded in a small commit log.  Replaying
batch N after a failure derives the same version N again from the same
inputs and overwrites it, so a batch is never counted twice; readers take
the highest committed version.

On a lakehouse table format, ``merge_fn`` maps onto one ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


class VersionedTable:
    """A table at ``path`` with one folder per committed version."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def _version_path(self, version: int) -> str:
        return f"{self.path}/version={version:012d}"

    def latest_version(self, spark: SparkSession) -> int | None:
        try:
            row = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/{_COMMITS}").agg(
                F.max("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise
        return None if row is None else row[0]

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: latest committed); empty when nothing is committed."""
        if version is None:
            version = self.latest_version(spark)
        if version is None or version < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._version_path(version))

    def commit(self, spark: SparkSession, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as ``version`` (replacing any earlier attempt) and record it."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._version_path(version))
        spark.createDataFrame([(version,)], _COMMIT_SCHEMA).write.mode("append").parquet(
            f"{self.path}/{_COMMITS}")


def merge_batches(table: VersionedTable, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` handler: version N = merge_fn(version N-1, batch N)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = table.read(spark, batch_id - 1)
        table.commit(spark, batch_id, merge_fn(previous, batch))
    return handle
