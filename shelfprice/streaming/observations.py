"""The daily web cycle kept current by a stream of landed captures.

Each micro-batch of newly landed captures runs one web cycle
(:func:`plans.web.run_daily_cycle`): URLs registered, observations extracted
and appended under the micro-batch id, the name index updated from its last
version. A replayed micro-batch overwrites its own log and extraction
partitions, and the streaming checkpoint makes a restart resume with the
next unseen files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def stream_observations(spark: SparkSession, landing: str, hosts: DataFrame, base_registry: DataFrame,
                        base_log: DataFrame, state: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the web cycle over captures landing under ``landing``; state goes under ``state``."""
    from ..plans.web import run_daily_cycle

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_daily_cycle(spark, batch, hosts, base_registry, base_log, state, f"stream-{batch_id}").collect()

    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
