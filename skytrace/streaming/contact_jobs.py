"""Live alerts on aircraft that fall silent in flight.

Each micro-batch adds its summary of the reports and then writes what changed
about the alerts: new ones, corrected ones, and withdrawn ones after a late
report filled the silence.  An alert is raised as soon as the feed has moved on
far enough, without another report of that aircraft.

Both outputs have one folder per micro-batch, made from the folders before it.
A repeated micro-batch writes the same again, so a restart neither loses nor
repeats an alert.  Every micro-batch reads the summaries so far, which hold one row
per airframe and ten minutes heard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.operators.contact import SUMMARY_SCHEMA, contact_summary, lost_contacts
from skytrace.schema import RECEIVER_REPORT_SCHEMA
from skytrace.sources.tables import stream_table
from skytrace.streaming.runner import read_parquet_or_empty, run_batches

_ALERT = ("lat", "lon", "heard_again")
CHANGE_SCHEMA = "airframe string, last_heard timestamp, lat double, lon double, heard_again timestamp, withdrawn boolean"


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all ``changes``: the latest state of each, without withdrawn ones."""
    return (changes.groupBy("airframe", "last_heard")
            .agg(F.max_by(F.struct(*_ALERT, "withdrawn"), "batch").alias("now"))
            .where(~F.col("now.withdrawn")).select("airframe", "last_heard", *(f"now.{c}" for c in _ALERT)))


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What turns the alerts ``before`` into those ``now``: new and changed ones, and withdrawn ones marked so."""
    key = ["airframe", "last_heard"]
    old = before.select(*key, F.struct(*_ALERT).alias("old"))
    new = now.select(*key, F.struct(*_ALERT).alias("new"))
    state = F.coalesce("new", "old")
    return (old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, *(state[c].alias(c) for c in _ALERT), F.col("new").isNull().alias("withdrawn")))


def read_alerts(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that stand now, or stood before a micro-batch."""
    changes = read_parquet_or_empty(spark, f"{out_dir}/changes", f"{CHANGE_SCHEMA}, batch long")
    return standing_alerts(changes if before_batch is None else changes.where(F.col("batch") < before_batch))


def start_lost_contact_alerts(spark: SparkSession, source: str, airports: DataFrame, out_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Keep the alerts under ``out_dir`` current with the receiver reports that arrive at ``source``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        contact_summary(batch).write.mode("overwrite").parquet(f"{out_dir}/heard/batch={batch_id}")
        heard = session.read.schema(f"{SUMMARY_SCHEMA}, batch long").parquet(f"{out_dir}/heard").where(F.col("batch") <= batch_id)
        changes = alert_changes(read_alerts(session, out_dir, batch_id), lost_contacts(heard, airports))
        changes.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    stream = stream_table(spark, source, RECEIVER_REPORT_SCHEMA, max_files_per_trigger)
    return run_batches(stream, handle, f"{out_dir}/checkpoint", available_now=available_now, processing_time=processing_time)
