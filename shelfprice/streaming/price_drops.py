"""Alerts for falling web prices, kept right while observations arrive in any order.

The stream stores each priced observation once, and the changes that it makes to alerts.
A new observation can only change two of them: its own, and that of the next one in time
of the same product at the same retailer. Later changes replace earlier ones, so a late
row may add an alert, correct its earlier price or withdraw it. Both tables are written by
micro-batch, and a repeated micro-batch replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.observations import OBSERVATION_SCHEMA, with_retailer
from ..session import staged

SERIES = ["ean", "retailer"]
ROW = "id long, ean string, retailer string, fetched_at timestamp, precio_centavos long"
CHANGE = ROW + ", prev_centavos long"


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def changed_rows(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """New rows and the rows right after them, each with the price before it (null for the first).

    Of the ``known`` rows of a series only those from just before its earliest new row on are
    put in order: one row where nothing is late, however long the series is.
    """
    at = F.struct("fetched_at", "id")
    start = fresh.groupBy(*SERIES).agg(F.min(at).alias("_start"))
    touched = known.join(start, SERIES)
    before = touched.filter(at < F.col("_start")).groupBy(*SERIES).agg(F.max(at).alias("_before"))
    near = (touched.join(before, SERIES, "left")
            .filter(at >= F.coalesce("_before", "_start")).select(*fresh.columns, F.lit(False).alias("_new")))
    order = Window.partitionBy(*SERIES).orderBy("fetched_at", "id")
    rows = (near.unionByName(fresh.withColumn("_new", F.lit(True)))
            .withColumn("prev_centavos", F.lag("precio_centavos").over(order))
            .withColumn("_after_new", F.coalesce(F.lag("_new").over(order), F.lit(False))))
    return rows.filter(F.col("_new") | F.col("_after_new")).select(*fresh.columns, "prev_centavos")


def stream_price_drops(spark: SparkSession, source: str, hosts: DataFrame, state: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start watching observations that land under ``source``; :func:`price_drops` reads the alerts from ``state``.

    Rows without a price or of no retailer are left out, and an observation that lands again is ignored.
    """
    rows_path, changes_path = os.path.join(state, "rows"), os.path.join(state, "changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The first batch creates the table that it then reads.
        _write(spark.createDataFrame([], ROW), rows_path, batch_id)
        known = spark.read.schema(ROW + ", batch long").parquet(rows_path).filter(F.col("batch") < batch_id).drop("batch")
        fresh = staged(with_retailer(batch.filter("precio_centavos IS NOT NULL"), hosts)
                       .select("id", *SERIES, "fetched_at", "precio_centavos").dropDuplicates(["id"])
                       .join(known.select("id"), "id", "left_anti"))
        _write(changed_rows(fresh, known), changes_path, batch_id)
        _write(fresh, rows_path, batch_id)

    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def price_drops(spark: SparkSession, state: str) -> DataFrame:
    """The alerts as they stand: each observation whose price is below the one before it."""
    changes = spark.read.schema(CHANGE + ", batch long").parquet(os.path.join(state, "changes"))
    newest = F.max_by(F.struct(*SERIES, "fetched_at", "precio_centavos", "prev_centavos"), "batch").alias("_c")
    return changes.groupBy("id").agg(newest).select("id", "_c.*").filter("precio_centavos < prev_centavos")


# DuckDB statement of the alerts over the whole log, used to test the stream.
PRICES_BELOW_THE_ONE_BEFORE_SQL = """
WITH r AS (SELECT o.id, ean, retailer, fetched_at, precio_centavos,
                  lag(precio_centavos) OVER (PARTITION BY ean, retailer ORDER BY fetched_at, o.id) AS prev
           FROM observations o JOIN retailer_hosts h
             ON lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^@/?#]*@)?([^/:?#]*)', 2)) = lower(host)
           WHERE precio_centavos IS NOT NULL)
SELECT * FROM r WHERE precio_centavos < prev
"""
