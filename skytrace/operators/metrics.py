"""Traffic aggregates over observations.

"Flights" here are observations, as in the feed's own indicators: an
aircraft counts once per snapshot it appears in.  All aggregates are
algebraic (count, sum, min, max, mean), so Spark combines them map-side
before the shuffle and a hot key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import CATALONIA, Box, in_box
from skytrace.functions.timefn import hour_start


def category_counts(df: DataFrame, category: str = "category", out: str = "category") -> DataFrame:
    """Observations per non-NULL category (``""`` is a category)."""
    return (df.where(F.col(category).isNotNull())
            .groupBy(F.col(category).alias(out)).agg(F.count(F.lit(1)).alias("count")))


def average_altitude(df: DataFrame, altitude: str = "alt_baro") -> DataFrame:
    """One row: mean of the non-NULL altitudes (NULL when there are none)."""
    return df.agg(F.avg(F.col(altitude)).alias("avg_altitude"))


def flights_per_window(df: DataFrame, duration: str = "1 hour", slide: str | None = None,
                       ts: str = "timestamp", flight: str = "flight",
                       with_observations: bool = False) -> DataFrame:
    """Observations with a non-NULL callsign per epoch-aligned event-time window.

    Rows with a NULL time fall out; windows without rows have no row; a
    window whose callsigns are all NULL reports 0.
    """
    win = F.window(F.col(ts), duration, slide) if slide else F.window(F.col(ts), duration)
    aggs = [F.count(F.col(flight)).alias("num_flights")]
    if with_observations:
        aggs.insert(0, F.count(F.lit(1)).alias("observations"))
    return df.groupBy(win.alias("window")).agg(*aggs)


def hourly_box_kpis(df: DataFrame, box: Box = CATALONIA, key=None) -> DataFrame:
    """Additive per-hour indicators (sums and counts), mergeable across batches.

    Columns: hour_start, observations, num_flights, box_observations,
    box_alt_sum, box_alt_samples.
    """
    inside = F.coalesce(in_box(box), F.lit(False))
    alt_inside = F.when(inside, F.col("alt_baro"))
    grouped = df.where(F.col("timestamp").isNotNull()).groupBy(
        hour_start("timestamp").alias("hour_start"), *([key] if key is not None else []))
    return grouped.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("flight").alias("num_flights"),
        F.count(F.when(inside, F.lit(1))).alias("box_observations"),
        F.sum(alt_inside).alias("box_alt_sum"),
        F.count(alt_inside).alias("box_alt_samples"),
    )
