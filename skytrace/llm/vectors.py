"""Vector columns as numpy matrices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, length) of the rows that have a direction: no NULL, NaN or infinite component, not all zero.

    Only vectors of one ``length`` can be compared with each other.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
                      & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    return rows.withColumn("length", F.size("vector"))


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches' rows, apart by their column ``length``."""
    for batch in batches:
        lengths = batch.column("length")
        for length in pc.unique(lengths).to_pylist():
            yield length, batch.filter(pc.equal(lengths, length))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as a double matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
