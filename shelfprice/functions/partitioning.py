"""Scan parallelism for tables whose rows are costly to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer partitions than that.

    A table stored as one large row group is read by a single task, and every
    regex and field split on its rows then runs on one core. Such a scan is
    redistributed round-robin (no key, so one hot merchant or dataset cannot
    skew it). A scan of a large table already yields many partitions and is
    left as it is, so this adds no shuffle at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
