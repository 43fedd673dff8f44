"""The dated Parquet lake: writers and readers.

Snapshot tables (prices, wide prices, stores, banners, the dataset manifest)
are partitioned by ``snapshot_date`` and written with dynamic partition
overwrite, so loading a date replaces exactly that date. Tables without a date
(the product catalog, indexes, registries) are written as numbered versions and
never overwrite the version they were computed from.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DIR = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def write_dated(df: DataFrame, path: str, sort_cols: list[str] | None = None,
                range_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by snapshot_date, replacing only the dates present.

    With ``range_cols`` the rows are range-partitioned first (for example by
    date and product) and sorted inside each file, so Parquet min/max statistics
    let later product filters skip most row groups.
    """
    out = df
    if range_cols:
        out = out.repartitionByRange(*[F.col(c) for c in range_cols])
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy("snapshot_date")
     .parquet(path))


def newest_date(spark: SparkSession, path: str, column: str = "snapshot_date"):
    """The greatest date partition of a dated table, from its folder names.

    Only the table's top-level folders are listed (one per date), so this
    costs the same however many files each date holds. None when empty.
    """
    import datetime as dt

    prefix = f"{column}="
    found = []
    for name in list_dirs(spark, path):
        if name.startswith(prefix):
            try:
                found.append(dt.date.fromisoformat(name[len(prefix):]))
            except ValueError:
                continue
    return max(found) if found else None


def read_dated(spark: SparkSession, path: str, dates=None) -> DataFrame:
    """Read a dated table; ``dates`` (a list) becomes a partition filter."""
    df = spark.read.parquet(path)
    if dates is not None:
        df = df.filter(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates]))
    return df


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The newest version whose write was completed."""
    found = sorted((d for d in list_dirs(spark, path) if VERSION_DIR.match(d)), reverse=True)
    done = (d for d in found if path_exists(spark, os.path.join(path, d, "_SUCCESS")))
    return next((int(VERSION_DIR.match(d).group(1)) for d in done), None)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    v = latest_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(os.path.join(path, f"v={v:06d}"))


def write_versioned(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version; the version it was read from stays."""
    taken = [int(m.group(1)) for m in map(VERSION_DIR.match, list_dirs(spark, path)) if m]
    v = max(taken, default=0) + 1
    target = os.path.join(path, f"v={v:06d}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return target
