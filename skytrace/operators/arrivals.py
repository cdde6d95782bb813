"""How long approaching aircraft still need, learned from earlier arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import haversine_km

APPROACH_KM = 100.0

#: Seconds before the approach fix from which the aircraft's speed is taken.
SPEED_OVER_S = 900

#: Aircraft that close in more slowly than this, as in a holding pattern, will speed up.
MIN_CLOSING_KMH = 200.0

#: A destination's own median counts half once it has this many arrivals.
HALF_TRUST = 20


def arrivals(placed_legs: DataFrame, buckets: DataFrame, airports: DataFrame, approach_km: float = APPROACH_KM) -> DataFrame:
    """Legs that came from over ``approach_km`` away from their destination, as they were at that distance.

    One row per arrival: airframe, leg_no, destination, approach_at (the first fix
    after the last one farther away), leg_end, actual_s from there to the end of the
    leg, and what was known then: km still to go and closing_kmh, the speed towards
    the destination over the last quarter of an hour.
    """
    place = airports.select(F.col("icao").alias("destination"), F.struct("lat", "lon").alias("_to"))
    bound = placed_legs.where(F.col("destination").isNotNull()).select("airframe", "leg_no", "leg_end", "destination").join(place, "destination")
    fixes = (buckets.select("airframe", "leg_no", F.inline("fixes")).join(bound, ["airframe", "leg_no"])
             .withColumn("km", haversine_km("lat", "lon", F.col("_to")["lat"], F.col("_to")["lon"]))
             .withColumn("_at", F.unix_micros("timestamp")))
    leg = Window.partitionBy("airframe", "leg_no")
    recent = leg.orderBy("_at").rangeBetween(-SPEED_OVER_S * 1_000_000, 0)
    start = F.min(F.struct("_at", "km")).over(recent)
    entered = (F.lag("km").over(leg.orderBy("timestamp", "lat", "lon")) > approach_km) & (F.col("km") <= approach_km)
    hours = (F.col("_at") - start["_at"]) / 3_600_000_000
    return (fixes.withColumn("entered", entered).withColumn("closing_kmh", (start["km"] - F.col("km")) / F.when(hours > 0, hours))
            .where("entered").groupBy("airframe", "leg_no", "destination", "leg_end")
            .agg(F.max(F.struct("timestamp", "lat", "lon", "km", "closing_kmh")).alias("a"))
            .select("airframe", "leg_no", "destination", "leg_end", F.col("a.timestamp").alias("approach_at"), "a.km", "a.closing_kmh",
                    F.floor((F.unix_micros("leg_end") - F.unix_micros("a.timestamp")) / 1_000_000).alias("actual_s")))


def predict_arrivals(found: DataFrame, predict_days: int = 7) -> DataFrame:
    """The arrivals of the last ``predict_days`` with predicted_s, learned from those before, and typical_s, their median.

    An aircraft that kept its speed would need km / closing_kmh.  Earlier arrivals
    show by what factor they took longer or shorter: the median over all, drawn
    towards the destination's own median the more arrivals it has.  Without a known
    speed the median time is predicted; with nothing to learn from, NULL.
    """
    cut = F.unix_micros("leg_end") > F.unix_micros(found.agg(F.max("leg_end")).scalar()) - predict_days * 86_400_000_000
    straight_s = F.col("km") / F.greatest("closing_kmh", F.lit(MIN_CLOSING_KMH)) * 3600
    timed = found.withColumn("straight_s", F.when(F.col("closing_kmh").isNotNull(), straight_s)).withColumn("recent", cut)
    earlier = timed.where(~F.col("recent")).withColumn("factor", F.col("actual_s") / F.col("straight_s"))
    median = lambda name: F.percentile_approx(name, 0.5, 10_000)
    overall = earlier.agg(median("factor").alias("factor"), median("actual_s").alias("typical_s"))
    own = earlier.groupBy("destination").agg(median("factor").alias("own_factor"), F.count("factor").alias("n"))
    n = F.coalesce("n", F.lit(0))
    factor = (F.coalesce("own_factor", F.lit(0.0)) * n + F.col("factor") * HALF_TRUST) / (n + HALF_TRUST)
    return (timed.where("recent").join(own, "destination", "left").join(overall, how="left")
            .withColumn("predicted_s", F.coalesce(F.col("straight_s") * factor, F.col("typical_s").cast("double")))
            .select("airframe", "leg_no", "destination", "approach_at", "actual_s", "predicted_s", "typical_s"))


def prediction_score(predicted: DataFrame) -> DataFrame:
    """One row: arrivals, the mean error in seconds, and that of always guessing the median."""
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual_s")))
    return predicted.agg(F.count(F.lit(1)).alias("arrivals"), error("predicted_s").alias("mean_error_s"),
                         error("typical_s").alias("median_guess_error_s"))
