"""Incremental feed loading with Structured Streaming.

New feed-line files landing in a folder are picked up by a file stream. Each
micro-batch first stores its lines in the lake's raw line table (one
sub-partition per batch, so a replayed batch overwrites itself), then reloads
every dump of the dates that the batch touched from all of their stored lines.
A dump seen again with new datasets therefore replaces its snapshot date.

The lines of a feed file may land in any order and in several landed files. A landed file
whose lines a newer one contradicts is an earlier revision and gives way as a whole. The
streaming checkpoint makes a restart resume without skipping or repeating a dump.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.fields import first_date_in
from ..functions.joins import bounded_broadcast
from ..plans.feed_load import feed_load
from ..session import staged

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("dump", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])
RAW_LINES = "_lines"


def current_lines(raw: DataFrame) -> DataFrame:
    """The newest revision of every feed file among stored lines that carry their ``batch`` and ``landed`` file.

    Landed files with other text for the same line than a newer one are left out. Only feed files
    whose lines landed in several parts are compared line by line; the others pass as they are.
    """
    file = ["dump", "dataset", "file"]
    lines = raw.withColumn("part", F.struct("batch", "landed"))
    parted = bounded_broadcast(staged(lines.groupBy(*file).agg(F.min("part").alias("_a"), F.max("part").alias("_b"))
                                      .filter("_a != _b").select(*file)))
    several = lines.join(parted, file, "left_semi")
    newest = several.groupBy(*file, "line_no").agg(F.max(F.struct("part", "text")).alias("newest"))
    replaced = staged(several.join(newest, [*file, "line_no"]).filter("part != newest.part AND text != newest.text")
                      .select(*file, "part").distinct())
    kept = several.join(bounded_broadcast(replaced), [*file, "part"], "left_anti").dropDuplicates([*file, "line_no"])
    return lines.join(parted, file, "left_anti").unionByName(kept).select(*file, "line_no", "text")


def _load_batch(spark: SparkSession, rules: DataFrame, lake_root: str):
    raw_path = os.path.join(lake_root, RAW_LINES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dump", "batch").parquet(raw_path))
        # A micro-batch touches a few days. A load replaces whole dates, so every dump
        # of those dates is read back; the filters prune to their partitions.
        dumps = [r["dump"] for r in batch.select("dump").distinct().collect()]
        if not dumps:
            return
        raw = spark.read.parquet(raw_path)
        date = first_date_in("dump")
        dates = [r["date"] for r in batch.select(date.alias("date")).distinct().collect() if r["date"]]
        lines = current_lines(raw.filter(F.col("dump").isin(dumps) | F.coalesce(date.isin(dates), F.lit(False))))
        feed_load(spark, lines, rules, lake_root,
                  stage=os.path.join(lake_root, "_stage", f"batch-{batch_id}"))

    return handle


def stream_feed_ingest(spark: SparkSession, landing: str, rules: DataFrame, lake_root: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental load of feed-line files landing under ``landing``."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Later landed files sort after earlier ones.
    landed = F.concat_ws(" ", F.date_format("_metadata.file_modification_time", "yyyyMMddHHmmssSSS"), "_metadata.file_path")
    stream = reader.parquet(landing).select("*", landed.alias("landed"))
    writer = (stream.writeStream.foreachBatch(_load_batch(spark, rules, lake_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """The dataset manifest of everything the stream has loaded so far."""
    return spark.read.parquet(os.path.join(lake_root, "datasets"))
