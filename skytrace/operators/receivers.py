"""What several ground receivers heard: merging their reports, and how well each one hears.

The receiver table is small and does not grow with the reports; Spark picks
the kind of join by its size.  A report is usable for positions when its
receiver is registered, it has a position and it names an airframe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.airframe import airframe
from skytrace.functions.geo import bearing_deg, has_position, haversine_km
from skytrace.functions.timefn import floor_to, utc_date
from skytrace.operators.spatial import points_within_radius

SLOT_S = 10


def slot_start(seconds: int = SLOT_S) -> Column:
    """The time slot of ``seconds`` that holds the report."""
    return floor_to("timestamp", seconds * 1_000_000)


def with_receiver(reports: DataFrame, receivers: DataFrame) -> DataFrame:
    """Every report with its receiver's place as ``receiver``, a struct that is NULL for an unregistered one."""
    places = receivers.select("receiver_id", F.struct("lat", "lon").alias("receiver"))
    return reports.join(places, "receiver_id", "left")


def with_fault(reports: DataFrame, receivers: DataFrame) -> DataFrame:
    """Every report with its ``airframe`` and, when it is not usable, the ``reason``.

    Reasons: ``unknown_receiver``, ``no_position``, ``no_airframe``, the first
    that applies.  A usable report has a NULL reason, so both kinds together
    are all rows.
    """
    reason = (F.when(F.col("receiver").isNull(), "unknown_receiver")
              .when(~has_position(), "no_position")
              .when(F.col("airframe").isNull(), "no_airframe"))
    return (with_receiver(reports, receivers).withColumn("airframe", airframe())
            .withColumn("reason", reason).drop("receiver"))


def merged_positions(usable: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """The best report per airframe and time slot, with the number of receivers and reports behind it.

    Best is the highest signal strength, an unknown one being lowest; ties go
    to the latest timestamp, then to the smallest receiver, position, altitude,
    category and callsign, unknown values last.  The order is written into one
    struct whose minimum is taken, so a busy slot is reduced before the shuffle.
    """
    last = lambda name: [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    order = F.struct(F.col("rssi").isNull().alias("no_rssi"), (-F.col("rssi")).alias("weakness"),
                     (-F.unix_micros("timestamp")).alias("age"), "receiver_id", "lat", "lon",
                     *last("alt_baro"), *last("category"), *last("flight"))
    return (usable.groupBy("airframe", slot_start(slot_s).alias("slot_start"))
            .agg(F.min(order).alias("best"), F.size(F.collect_set("receiver_id")).cast("long").alias("receivers"),
                 F.count(F.lit(1)).alias("reports"))
            .select("airframe", "slot_start", F.timestamp_micros(-F.col("best.age")).alias("timestamp"),
                    "best.receiver_id", "best.flight", "best.lat", "best.lon", "best.alt_baro", "best.category",
                    (-F.col("best.weakness")).alias("rssi"), "receivers", "reports"))


def daily_coverage(reports: DataFrame, receivers: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Per registered receiver and day: reports, airframes, time slots that only it heard, and range.

    Days are those on which any registered receiver reported; each receiver has
    a row for all of them.  Reports are first reduced to one row per receiver,
    airframe and slot, so who else heard a slot is read from at most as many
    rows as there are receivers.
    """
    place = F.col("receiver")
    range_km = F.when(has_position(), haversine_km(place["lat"], place["lon"], "lat", "lon"))
    heard = (with_receiver(reports, receivers).where(place.isNotNull())
             .groupBy("receiver_id", airframe().alias("airframe"), slot_start(slot_s).alias("slot"))
             .agg(F.count(F.lit(1)).alias("reports"), F.max(range_km).alias("km")))
    alone = F.count(F.lit(1)).over(Window.partitionBy("airframe", "slot")) == 1
    days = (heard.withColumn("alone", alone & F.col("airframe").isNotNull())
            .groupBy("receiver_id", utc_date("slot").alias("day"), "airframe")
            .agg(F.sum("reports").alias("reports"), F.count_if("alone").alias("alone"), F.max("km").alias("km"))
            .groupBy("receiver_id", "day")
            .agg(F.sum("reports").alias("reports"), F.count("airframe").alias("airframes"),
                 F.sum("alone").alias("exclusive_slots"), F.max("km").alias("max_range_km")))
    calendar = (reports.join(receivers, "receiver_id", "left_semi").select(utc_date("timestamp").alias("day"))
                .agg(F.collect_set("day").alias("days")))
    frame = receivers.select("receiver_id", F.explode(calendar.scalar()).alias("day"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (frame.join(days, ["receiver_id", "day"], "left")
            .select("receiver_id", "day", count("reports"), count("airframes"), count("exclusive_slots"), "max_range_km"))


def range_by_bearing(reports: DataFrame, receivers: DataFrame, sector_deg: int = 10) -> DataFrame:
    """Per registered receiver and compass sector: reports with a position, and the farthest of them."""
    place = F.col("receiver")
    bearing = bearing_deg(place["lat"], place["lon"], "lat", "lon")
    return (with_receiver(reports, receivers).where(place.isNotNull() & has_position())
            .groupBy("receiver_id", (F.floor(bearing / sector_deg) * sector_deg).cast("int").alias("sector_deg"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.max(haversine_km(place["lat"], place["lon"], "lat", "lon")).alias("max_km")))


def silences(heard: DataFrame, receivers: DataFrame, longer_than_s: int) -> DataFrame:
    """(receiver_id, silent_from, silent_until): where a receiver reported nothing for more than ``longer_than_s``.

    The whole period of ``heard`` is looked at, so a receiver without reports is
    silent throughout.  Reports are first reduced to the first and last of each
    receiver and time slot of that length, within which no silence can lie.
    """
    active = (heard.groupBy("receiver_id", floor_to("timestamp", longer_than_s * 1_000_000))
              .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
              .select("receiver_id", "first_ts", "last_ts"))
    period = heard.agg(F.array(F.min("timestamp"), F.max("timestamp")))
    edges = receivers.select("receiver_id", F.explode(period.scalar()).alias("first_ts")).withColumn("last_ts", F.col("first_ts"))
    before = Window.partitionBy("receiver_id").orderBy("first_ts", "last_ts")
    return (active.unionByName(edges)
            .select("receiver_id", F.lag("last_ts").over(before).alias("silent_from"), F.col("first_ts").alias("silent_until"))
            .where(F.unix_micros("silent_until") - F.unix_micros("silent_from") > longer_than_s * 1_000_000))


def outages(reports: DataFrame, receivers: DataFrame, longer_than_s: int = 3600, within_km: float = 50.0) -> DataFrame:
    """Silences of registered receivers during which others heard aircraft within ``within_km`` of them.

    Adds the number of those missed reports and of their airframes.  A silence is
    listed for each time slot that it touches, so a report meets only the few
    silences of its own slot.
    """
    step_us = longer_than_s * 1_000_000
    slot = lambda ts: F.floor(F.unix_micros(ts) / step_us)
    heard = reports.join(receivers, "receiver_id", "left_semi")
    quiet = silences(heard, receivers, longer_than_s).withColumn("_slot", F.explode(F.sequence(slot("silent_from"), slot("silent_until"))))
    located = (heard.where(has_position())
               .select(F.col("receiver_id").alias("_heard_by"), "timestamp", "lat", "lon", airframe().alias("airframe"),
                       slot("timestamp").alias("_slot")))
    missed = (points_within_radius(located, receivers, within_km, key="receiver_id")
              .where(F.col("receiver_id") != F.col("_heard_by")).join(quiet, ["receiver_id", "_slot"])
              .where((F.col("timestamp") > F.col("silent_from")) & (F.col("timestamp") < F.col("silent_until"))))
    return (missed.groupBy("receiver_id", "silent_from", "silent_until", "airframe").agg(F.count(F.lit(1)).alias("reports"))
            .groupBy("receiver_id", "silent_from", "silent_until")
            .agg(F.sum("reports").alias("missed_reports"), F.count("airframe").alias("missed_airframes")))
