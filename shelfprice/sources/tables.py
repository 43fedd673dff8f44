"""Readers for the input tables, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.partitioning import spread as _spread

# Tables whose rows are parsed with regexes and field splits (feed lines,
# stored HTTP bodies); their scans are spread over all cores when small.
PARSED_TABLES = frozenset({"feed_lines", "captures"})


def _as_instants(schema: T.StructType) -> T.StructType:
    """The same schema with wall-clock timestamps read as instants.

    The input files store UTC times without a zone mark, which Spark would
    read as ``timestamp_ntz``; every time here is an instant in UTC, so the
    columns are read as ``timestamp``. Reading with this schema (instead of
    casting afterwards) keeps filters on those columns pushed to the scan.
    """
    return T.StructType([
        T.StructField(f.name, T.TimestampType(), f.nullable, f.metadata)
        if isinstance(f.dataType, T.TimestampNTZType) else f
        for f in schema.fields
    ])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    path = os.path.join(root, f"{name}.parquet")
    found = spark.read.parquet(path).schema
    wanted = _as_instants(found)
    df = spark.read.parquet(path) if wanted == found else spark.read.schema(wanted).parquet(path)
    return _spread(df) if name in PARSED_TABLES else df
