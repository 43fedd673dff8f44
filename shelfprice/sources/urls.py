"""Plain-text URL lists: one URL per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def url_list_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every non-blank line of the given text files, trimmed; repeats are kept.

    Text files split across tasks, so a long list is read in parallel. The
    source file of each URL is kept for tracing.
    """
    lines = spark.read.text(paths)
    url = F.regexp_replace("value", r"^\s+|\s+$", "")
    return (lines.select(url.alias("url"), F.col("_metadata.file_path").alias("source"))
            .filter(F.col("url") != ""))
