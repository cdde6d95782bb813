"""How many aircraft are inside an airspace sector at the same moment.

An airframe occupies a sector at each time it has a position inside, and in
between if it was inside at two consecutive times not far apart.  Such a
chain of times is a *stay*; only its first and last moment are needed to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.airframe import airframe
from skytrace.functions.geo import has_position
from skytrace.functions.timefn import floor_to, utc_date
from skytrace.operators.spatial import with_boxes

STAY_GAP_S = 300

_PART_US = 3_600_000_000
_DAY_US = 86_400_000_000


def stay_ends(reports: DataFrame, areas: DataFrame, gap_s: int = STAY_GAP_S) -> DataFrame:
    """(area_id, day, airframe, enters, leaves): the times at which a stay begins or ends, NULL where it does neither.

    A stay that lasts beyond midnight enters the new day at midnight and does not
    leave the old one.  To find neighbours in time, an airframe's timeline is cut
    into hours, and times close to an hour's edge are copied into the hour beside
    it; so no task holds all times of an airframe.
    """
    gap_us = gap_s * 1_000_000
    part = lambda shift_us: F.floor((F.unix_micros("timestamp") + shift_us) / _PART_US)
    fixes = (reports.where(has_position()).select(airframe().alias("airframe"), "timestamp", "lat", "lon")
             .where(F.col("airframe").isNotNull() & F.col("timestamp").isNotNull()))
    times = (with_boxes(fixes, areas, "inside").groupBy("airframe", "timestamp")
             .agg(F.array_distinct(F.flatten(F.collect_set("inside"))).alias("inside"))
             .withColumn("_part", F.explode(F.array_distinct(F.array(part(-gap_us), part(0), part(gap_us))))))
    order = Window.partitionBy("airframe", "_part").orderBy("timestamp")
    earlier, later = F.lag("timestamp").over(order), F.lead("timestamp").over(order)
    near = lambda a, b: F.unix_micros(b) - F.unix_micros(a) <= gap_us
    linked = (times.withColumn("_earlier", earlier)
              .withColumn("_before", F.when(near(earlier, F.col("timestamp")), F.lag("inside").over(order)))
              .withColumn("_after", F.when(near(F.col("timestamp"), later), F.lead("inside").over(order)))
              .where(F.col("_part") == part(0))
              .withColumn("area_id", F.explode("inside")))
    stays_on = lambda side: F.coalesce(F.array_contains(side, F.col("area_id")), F.lit(False))
    day = utc_date("timestamp")
    enters = (F.when(~stays_on("_before"), F.col("timestamp"))
              .when(utc_date("_earlier") < day, floor_to("timestamp", _DAY_US)))
    return linked.select("area_id", day.alias("day"), "airframe", enters.alias("enters"),
                         F.when(~stays_on("_after"), F.col("timestamp")).alias("leaves"))


def occupancy_peaks(stays: DataFrame) -> DataFrame:
    """Per sector and UTC day: the most airframes at one moment, the earliest such moment, and all airframes of the day.

    Entries and exits are first summed per moment, so the running count sees at
    most one row per moment of a day, however many aircraft there are.  Someone
    who leaves at a moment is still inside at it.
    """
    moment = lambda at, entered, left: F.struct(F.col(at).alias("at"), F.lit(entered).alias("entered"), F.lit(left).alias("left"))
    moments = (stays.select("area_id", "day", F.inline(F.array(moment("enters", 1, 0), moment("leaves", 0, 1))))
               .where(F.col("at").isNotNull())
               .groupBy("area_id", "day", "at").agg(F.sum("entered").alias("entered"), F.sum("left").alias("left")))
    so_far = Window.partitionBy("area_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("area_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.sum("entered").over(so_far) - F.coalesce(F.sum("left").over(earlier), F.lit(0))
    peaks = (moments.withColumn("inside", inside).groupBy("area_id", "day")
             .agg(F.min(F.struct((-F.col("inside")).alias("less"), "at")).alias("peak")))
    visitors = stays.where(F.col("enters").isNotNull()).groupBy("area_id", "day").agg(F.count_distinct("airframe").alias("airframes"))
    return (peaks.join(visitors, ["area_id", "day"])
            .select("area_id", "day", (-F.col("peak.less")).alias("peak"), F.col("peak.at").alias("peak_at"), "airframes"))
