"""Order-dependent operators over event time, built to survive hot keys.

A plain ``Window.partitionBy(callsign).orderBy(timestamp)`` sends every row
of a callsign to one task; a callsign holding a large share of the feed would
then run in a single task.  The helpers here split each key's timeline into
time buckets (an hour by default):

1. the window runs inside each (key, bucket), whose size is bounded by the
   bucket length (timestamps are whole seconds and inputs are distinct per
   key and time);
2. a summary table with one row per (key, bucket) carries what crosses a
   bucket edge (the last row of the previous non-empty bucket, or the
   running total so far), computed with a window over buckets, whose size is
   bounded by the key's time span, not by the data volume;
3. the summary is joined back on (key, bucket).

:func:`with_max_before` does the same for a global prefix maximum with no
key, using minute and day buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def _bucket(ts: str, bucket_us: int) -> Column:
    us = F.unix_micros(F.col(ts))
    return ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] = (), ts: str | None = None,
                  bucket_us: int = HOUR_US, out: str = "prev") -> DataFrame:
    """Add ``out``: a struct of the ``order`` and ``carry`` columns of the preceding row of the same key.

    Rows are ordered by ``order`` (its first column is the timestamp unless
    ``ts`` names another); ``df`` must hold each (keys, order) once.  The
    first row of a key gets NULL.
    """
    ts = ts or order[0]
    fields = [*order, *carry]
    row = F.struct(*[F.col(c) for c in fields])
    b = "_bucket"
    staged = df.withColumn(b, _bucket(ts, bucket_us))
    local_w = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    local = staged.withColumn("_local_prev", F.lag(row).over(local_w))
    last = staged.groupBy(*keys, b).agg(F.max(row).alias("_last"))
    bucket_w = Window.partitionBy(*keys).orderBy(F.col(b))
    edges = last.select(*keys, b, F.lag("_last").over(bucket_w).alias("_edge_prev"))
    joined = local.join(edges, [*keys, b], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_edge_prev")))
            .drop("_local_prev", "_edge_prev", b))


def with_max_before(df: DataFrame, order_us: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows with a strictly smaller ``order_us``.

    ``order_us`` is a BIGINT (e.g. arrival time in epoch microseconds).  The
    prefix is assembled from three levels (within a minute, minutes within a
    day, days), so no level holds more than one minute of rows, one day of
    minutes, or the list of days.
    """
    minute = F.floor(F.col(order_us) / F.lit(MINUTE_US)).cast("long")
    day = F.floor(F.col(order_us) / F.lit(DAY_US)).cast("long")
    staged = df.withColumn("_minute", minute).withColumn("_day", day)
    in_minute_w = (Window.partitionBy("_minute").orderBy(F.col(order_us))
                   .rangeBetween(Window.unboundedPreceding, -1))
    local = staged.withColumn("_in_minute", F.max(value).over(in_minute_w))
    minutes = staged.groupBy("_day", "_minute").agg(F.max(value).alias("_m"))
    in_day_w = (Window.partitionBy("_day").orderBy("_minute")
                .rowsBetween(Window.unboundedPreceding, -1))
    minutes = minutes.select("_minute", F.max("_m").over(in_day_w).alias("_in_day"))
    days = staged.groupBy("_day").agg(F.max(value).alias("_d"))
    before_day_w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_d").over(before_day_w).alias("_before_day"))
    joined = local.join(minutes, "_minute", "left").join(days, "_day", "left")
    return (joined.withColumn(out, F.greatest("_in_minute", "_in_day", "_before_day"))
            .drop("_minute", "_day", "_in_minute", "_in_day", "_before_day"))
