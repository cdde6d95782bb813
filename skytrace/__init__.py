"""skytrace: ADS-B aircraft-position analytics on Spark.

The library turns raw receiver snapshots (one JSON document per line) into
typed snapshots and flat observations, and computes traffic indicators over
them: region filters, great-circle distances to airports, per-category and
per-hour counts, tracks, sessions, separation conflicts and more.

Every operator is a pure ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so the same code runs on a batch
table and on a Structured Streaming DataFrame.

Sub-packages:

* ``functions`` - column expressions (JSON typing, event time, geodesy, callsigns)
* ``sources``   - table and stream readers with declared schemas
* ``operators`` - DataFrame transformations (feed parsing, geo joins, sequences, graphs)
* ``plans``     - ready-to-run jobs taking ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
