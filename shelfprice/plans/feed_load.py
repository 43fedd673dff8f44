"""Load every feed dataset of every dump into the dated lake in one plan.

Steps: discover datasets, read each one's CUIT, skip blocked merchants, apply
text repairs, de-duplicate listed merchants, type the three files, stage the
typed rows once, gate each dataset, then write prices, wide prices, stores,
banners (each replacing its dates), merge new products into the catalog as a
new version, and write the dataset manifest last. Running it again over the
same input writes the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import lake
from .. import schemas as S
from ..functions import fields as FX
from ..functions.joins import bounded_broadcast
from ..operators import ingest as I
from ..session import checkpoint_root, scratch_dir

DATASET = ["dump", "dataset"]
MANIFEST_COLUMNS = ["dump", "dataset", "id_comercio", "dataset_date", "snapshot_date",
                    "status", "reason", "n_prices", "n_stores", "n_banners"]


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_typed(spark: SparkSession, lines: DataFrame, rules: DataFrame, stage: str) -> dict:
    """Repair, de-duplicate and type the lines of kept datasets, staging each table once.

    Written stages (under ``stage``, a folder below the checkpoint root) cut the
    lineage: every directory's facts, CUIT and files are found first. Price lines,
    nearly all of a feed, are typed as they are repaired and de-duplicated; the few
    other lines are set aside for their two tables.
    """
    facts = _stage(spark, I.dataset_facts(lines), os.path.join(stage, "facts"))
    datasets = facts.filter("has_prices").select(
        "dump", "dataset", "id_comercio", "dataset_date", "snapshot_date")
    cuits = facts.select(*DATASET, "cuit")
    exclusion = I.provider_exclude(datasets.select(*DATASET), cuits, rules)
    out = {"datasets": _stage(spark, datasets, os.path.join(stage, "datasets")),
           "exclusion": _stage(spark, exclusion, os.path.join(stage, "exclusion"))}
    kept = out["exclusion"].filter(~F.col("skipped")).select(*DATASET)
    kept_lines = lines.join(bounded_broadcast(kept), DATASET, "left_semi")
    is_price = F.col("file") == S.PRODUCT_FILE
    repaired = I.feed_repair(kept_lines.filter(is_price), cuits, rules).drop("repaired")
    out["prices"] = _stage(spark, I.prices_scan(I.feed_dedup_first(repaired, cuits, rules)), os.path.join(stage, "prices"))
    others = _stage(spark, kept_lines.filter(~is_price), os.path.join(stage, "lines"))
    out["stores"] = _stage(spark, I.stores_scan(others), os.path.join(stage, "stores"))
    out["banners"] = _stage(spark, I.banners_scan(others), os.path.join(stage, "banners"))
    # Repairs and de-duplication never remove a whole file, so the kept
    # datasets' files come from the directory facts, not another pass.
    out["files"] = _stage(spark, facts.join(kept, DATASET, "left_semi")
                          .select(*DATASET, F.explode("files").alias("file")), os.path.join(stage, "files"))
    return out


def gate_and_manifest(staged: dict) -> tuple[DataFrame, DataFrame]:
    """The load gate for kept datasets and the manifest row of every dataset."""
    datasets = staged["datasets"]
    exclusion = staged["exclusion"]
    kept = exclusion.filter(~F.col("skipped")).select(*DATASET)
    gate = I.load_gate(kept, staged["files"], staged["prices"], staged["stores"], staged["banners"])
    reason = (F.when(F.col("skipped"), F.col("reason"))
              .when(~F.col("files_ok"), F.lit("missing file"))
              .when(F.col("bad_rows") > 0, F.lit("bad rows"))
              .when(F.col("dup_keys") > 0, F.lit("duplicate key"))
              .when(F.col("overlap"), F.lit("key overlap")))
    status = (F.when(F.col("skipped"), F.lit("skipped"))
              .when(F.col("accepted"), F.lit("loaded"))
              .otherwise(F.lit("rejected")))
    loaded = F.coalesce(F.col("accepted"), F.lit(False))
    manifest = (
        datasets.join(exclusion.select(*DATASET, "skipped", "reason"), DATASET, "left")
        .join(gate.withColumnsRenamed({f"n_{n}": f"_n_{n}" for n in ("prices", "stores", "banners")}),
              DATASET, "left")
        .select(
            "dump", "dataset", "id_comercio", "dataset_date", "snapshot_date",
            status.alias("status"),
            F.when(~loaded, reason).alias("reason"),
            *[F.when(loaded, F.coalesce(F.col(f"_n_{n}"), F.lit(0))).otherwise(F.lit(0))
              .cast("long").alias(f"n_{n}") for n in ("prices", "stores", "banners")],
        )
    )
    return gate, manifest


def _with_dates(df: DataFrame, accepted: DataFrame) -> DataFrame:
    return df.filter(~F.col("rejected")).join(accepted, DATASET)


def _damaged_rows(damaged: DataFrame) -> DataFrame:
    """Manifest rows of datasets that could not be read whole."""
    return damaged.select(
        *DATASET, FX.merchant_id_in("dataset").alias("id_comercio"), FX.first_date_in("dataset").alias("dataset_date"),
        FX.first_date_in("dump").alias("snapshot_date"), F.lit("rejected").alias("status"),
        F.lit("damaged archive").alias("reason"),
        *[F.lit(0).cast("long").alias(f"n_{n}") for n in ("prices", "stores", "banners")])


def feed_load(spark: SparkSession, lines: DataFrame, rules: DataFrame, lake_root: str,
              stage: str | None = None, damaged: DataFrame | None = None) -> DataFrame:
    """Run the whole load and return the manifest as written.

    ``lines`` is the staged line table of any number of dumps; ``lake_root`` the
    lake folder. Every snapshot date present in the input is replaced: a date of
    which nothing could be loaded has no loaded dataset in its new manifest, and
    readers skip it. ``damaged`` names datasets (``dump``, ``dataset``) that could not
    be read whole: none of their lines is loaded, and the manifest says why.
    """
    if damaged is not None:
        lines = lines.join(damaged, DATASET, "left_anti")
    stage = stage or scratch_dir(spark, "feed-stage")
    staged = stage_typed(spark, lines, rules, stage)
    gate, manifest = gate_and_manifest(staged)
    if damaged is not None:
        manifest = manifest.unionByName(_damaged_rows(damaged))
    manifest_path = os.path.join(stage, "manifest")
    manifest.write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    accepted = manifest.filter(F.col("status") == "loaded").select(*DATASET, "snapshot_date")

    wide = _with_dates(staged["prices"], accepted)
    price_cols = [c for c, _ in S.PRICE_COLUMNS]
    lake.write_dated(
        wide.select("snapshot_date", *S.LAKE_PRICE_COLUMNS),
        os.path.join(lake_root, S.PRICES),
        sort_cols=["snapshot_date", "id_producto", "id_sucursal", "id_bandera", "id_comercio"],
        range_cols=["snapshot_date", "id_producto"],
    )
    lake.write_dated(
        wide.select("snapshot_date", "dump", "dataset", "line_no", *price_cols),
        os.path.join(lake_root, "prices_wide"),
        sort_cols=["snapshot_date", "dataset", "line_no"],
    )
    lake.write_dated(
        _with_dates(staged["stores"], accepted)
        .select("snapshot_date", "dataset", *[c for c, _ in S.STORE_COLUMNS]),
        os.path.join(lake_root, S.STORES),
        sort_cols=["snapshot_date", "id_comercio", "id_bandera", "id_sucursal"],
    )
    lake.write_dated(
        _with_dates(staged["banners"], accepted)
        .select("snapshot_date", "dataset", *[c for c, _ in S.BANNER_COLUMNS]),
        os.path.join(lake_root, S.BANNERS),
        sort_cols=["snapshot_date", "id_comercio", "id_bandera"],
    )
    # Product catalog: insert-if-absent into the newest version, in dump order.
    dates = manifest.filter(F.col("status") == "loaded").select(*DATASET, "dataset_date")
    new_products = I.product_catalog(
        staged["prices"].join(accepted.select(*DATASET), DATASET, "left_semi"), dates,
        order_by_dump=True)
    products_path = os.path.join(lake_root, S.PRODUCTS)
    old = lake.read_versioned(spark, products_path)
    merged = I.product_catalog_merge(old, new_products)
    lake.write_versioned(spark, merged, products_path)
    # The manifest goes last: a date is complete once its manifest exists.
    lake.write_dated(manifest.select(*MANIFEST_COLUMNS), os.path.join(lake_root, S.MANIFEST))
    return manifest.select(*MANIFEST_COLUMNS)


def feed_backfill(spark: SparkSession, location: str, rules: DataFrame, lake_root: str,
                  stage: str | None = None) -> DataFrame:
    """Load every dump stored under ``location`` (archives or unpacked folders).

    The archives are expanded once into staged lines (checkpointed, so the
    load's several passes do not read the archives again), then loaded like
    the line table. A dataset of which any part is damaged is rejected whole.
    Returns the manifest.
    """
    from ..session import staged
    from ..sources.archives import archive_expand, archive_lines, damaged_datasets

    expanded = staged(archive_expand(spark, location))
    return feed_load(spark, archive_lines(expanded), rules, lake_root, stage, damaged_datasets(expanded))


# ------------------------------------------------------------ lake access

_LOADED: dict[tuple[str, str], str] = {}
STAGE_DIR = "_stage"


def lake_for(spark: SparkSession, lines_root: str) -> str:
    """The lake built from the feed tables under ``lines_root``, loading it once.

    The lake lives under the session's checkpoint root, in a folder named by a
    hash of the input location, and is loaded at most once per application.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(lines_root))
    if key not in _LOADED:
        tag = hashlib.sha1(key[1].encode()).hexdigest()[:12]
        root = os.path.join(checkpoint_root(spark), f"shelfprice-lake-{tag}-{key[0]}")
        from ..sources.tables import read_table
        feed_load(spark, read_table(spark, lines_root, "feed_lines"),
                  read_table(spark, lines_root, "merchant_rules"), root,
                  stage=os.path.join(root, STAGE_DIR))
        _LOADED[key] = root
    return _LOADED[key]


def loaded_dates(spark: SparkSession, lake_root: str) -> list[dt.date]:
    """Snapshot dates whose latest load accepted a dataset, in order: one per feed day."""
    manifest = spark.read.parquet(os.path.join(lake_root, S.MANIFEST))
    rows = manifest.filter("status = 'loaded' AND snapshot_date IS NOT NULL").select("snapshot_date").distinct()
    return sorted(r["snapshot_date"] for r in rows.collect())


def lake_table(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """A table of the lake; of dated tables, the dates that hold loaded datasets."""
    if name == S.PRODUCTS:
        return lake.read_versioned(spark, os.path.join(lake_root, S.PRODUCTS))
    table = spark.read.parquet(os.path.join(lake_root, name))
    if name == S.MANIFEST:
        return table
    return table.filter(F.col("snapshot_date").isin(loaded_dates(spark, lake_root)))


def staged_tables(spark: SparkSession, lake_root: str) -> dict:
    """The typed rows and dataset facts staged by the load that built ``lake_root``."""
    stage = os.path.join(lake_root, STAGE_DIR)
    names = ["prices", "stores", "banners", "files", "datasets", "exclusion", "manifest"]
    return {n: spark.read.parquet(os.path.join(stage, n)) for n in names}
