"""tidewatch: AIS vessel analytics on Apache Spark.

The package turns landed transponder frames or raw report tables into hourly
rollups, tanker-hour tracks, per-ship summaries and anomaly flags, and serves
the analyst's fleet table, tracks and annotations, all as DataFrame jobs.
"""

HOUR_COLS = ("year", "month", "day", "hour")
