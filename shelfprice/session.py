"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "shelfprice",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and lakes below it so that a lost executor
    never loses them. Only a local session without the setting gets a fresh
    folder of its own (as tests do); a cluster session must name one.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="shelfprice-ckpt-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def staged(df):
    """``df`` computed once and checkpointed below the shared checkpoint folder.

    Used where a result is both size-checked and joined (or read twice), so
    it is not computed twice, and so that a lost executor never changes it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per application).

    Spark copies the zipped package from the driver to every executor, so this
    works whatever kind of folder the session's checkpoints go to. Jobs that run
    Python functions call this before they build their plan.
    """
    import shutil

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="shelfprice-code-"), f"shelfprice-{uuid.uuid4().hex[:8]}")
    spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir)))
    _SHIPPED.add(app)
