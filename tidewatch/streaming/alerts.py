"""Live alerts on tankers that fall silent while the feed goes on.

Each micro-batch adds its contacts, one row per ship and hour, as a part of the
contact table, and then the table of silences is made anew from all contacts and
published when complete.  So an alert appears while the ship is still silent, ends
when it is heard again, and late frames split, shorten or withdraw it.  A batch
delivered again after a stop replaces what it had added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators import ingest, silence
from tidewatch.plans.refresh import utc_now
from tidewatch.sources import catalog, parts
from tidewatch.sources.tables import read_parquet
from tidewatch.streaming.feed import triggered

SILENCES = "ship_id long, silent_from timestamp, heard_again timestamp, latitude double, longitude double"


def start_silence_watch(frames: DataFrame, state_dir: str, checkpoint_dir: str, min_hours: int = 6,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the silences of at least ``min_hours`` under ``state_dir`` current; read them with :func:`read_silences`."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, str(batch_id)
        found = silence.contacts(ingest.decode(batch))
        parts.write_part(found, f"{state_dir}/contacts", key)
        parts.write_part(batch.agg(F.max("received_at").alias("latest")), f"{state_dir}/landed", key)
        landed = read_parquet(spark, f"{state_dir}/landed", parts.schema_of("latest timestamp")).agg(F.max("latest").alias("latest"))
        contacts = read_parquet(spark, f"{state_dir}/contacts", parts.schema_of(silence.CONTACTS))
        path = catalog.new_version_path(state_dir, "silences")
        silence.silences(contacts, landed, min_hours).write.parquet(path)
        catalog.publish(spark, state_dir, "silences", path, utc_now())

    writer = frames.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{checkpoint_dir}/silences")
    return triggered(writer, available_now, "1 minute")


def read_silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """The silences as of the latest micro-batch; empty before the first."""
    schema = parts.schema_of(SILENCES)
    found = catalog.read_current(spark, state_dir, "silences", schema)
    return spark.createDataFrame([], schema) if found is None else found
