"""Aircraft that fall silent in flight.

Reports are summed up per airframe and time slot as long as the silence looked
for, so a silence can only follow a slot's last report.  Summaries of different
reports can be added in any order; all results come from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.airframe import airframe
from skytrace.functions.geo import has_position
from skytrace.operators.spatial import with_nearest_within

SILENCE_S = 600
AIRPORT_KM = 10.0

SUMMARY_SCHEMA = ("airframe string, slot long, first_ts timestamp, last_ts timestamp, "
                  "last_fix struct<timestamp: timestamp, lat: double, lon: double>")


def contact_summary(reports: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """Per airframe and slot: first and last time heard, and the last position; other reports count for a NULL airframe."""
    slot = F.floor(F.unix_micros("timestamp") / (silence_s * 1_000_000))
    return (reports.where(F.col("timestamp").isNotNull()).groupBy(airframe().alias("airframe"), slot.alias("slot"))
            .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.max(F.when(has_position(), F.struct("timestamp", "lat", "lon"))).alias("last_fix")))


def lost_contacts(summaries: DataFrame, airports: DataFrame, silence_s: int = SILENCE_S,
                  airport_km: float = AIRPORT_KM) -> DataFrame:
    """One row per silence of more than ``silence_s`` that began over ``airport_km`` from every airport.

    The place is the last one known from the ``silence_s`` before the silence;
    without one there is no row.  ``heard_again`` is NULL while it lasts, which is
    judged by the latest report of any aircraft.
    """
    latest = summaries.agg(F.max("last_ts")).scalar()
    own = Window.partitionBy("airframe").orderBy("slot")
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1_000_000
    quiet = (summaries.where(F.col("airframe").isNotNull()).groupBy("airframe", "slot")
             .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_heard"), F.max("last_fix").alias("last_fix"))
             .withColumn("heard_again", F.lead("first_ts").over(own))
             .withColumn("fix", F.coalesce("last_fix", F.lag("last_fix").over(own)))
             .where(seconds("last_heard", F.coalesce("heard_again", latest)) > silence_s)
             .where(seconds(F.col("fix")["timestamp"], "last_heard") <= silence_s))
    return (with_nearest_within(quiet, airports, airport_km, "fix", "_airport").where(F.col("_airport").isNull())
            .select("airframe", "last_heard", "fix.lat", "fix.lon", "heard_again"))
