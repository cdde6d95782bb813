"""Ready-to-run jobs.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the feed tables as ``<name>.parquet``, and returns the job's result as a
DataFrame.  Jobs that are streams by nature run as a Structured Streaming
query over the table until it is drained (``availableNow``), with their
checkpoint and sink in a fresh folder of the session's work folder, and
return the sink's contents.
"""
