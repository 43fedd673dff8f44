"""Web, catalog and search jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``observations``, ``captures``, ``retailer_hosts``, ``catalog_polls``, ...)
and returns a DataFrame. Jobs with a side effect (saving lists, writing a
registry or index version) write below the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import lake
from ..operators import bestsellers as B
from ..operators import catalog as C
from ..operators import matching as M
from ..operators import observations as O
from ..operators import pages as W
from ..operators import prices as P
from ..operators import search as SR
from ..session import scratch_dir
from ..sources.tables import read_table
from .feed import product_catalog as feed_product_catalog
from .feed import store_prices_newest
from .feed_load import lake_for, lake_table

# Reference times of the health check, the URL registry and the fetch frontier.
HEALTH_AS_OF = dt.datetime(2024, 9, 15, 12, 0, 0)
REGISTRY_AS_OF = dt.datetime(2024, 9, 16, 0, 0, 0)


def _t(spark, root, name):
    return read_table(spark, root, name)


# ------------------------------------------------------------ observations

def latest_price_by_retailer(spark: SparkSession, root: str) -> DataFrame:
    return O.latest_price_by_retailer(_t(spark, root, "observations"), _t(spark, root, "retailer_hosts"))


def product_history(spark: SparkSession, root: str, eans: list[str] | None = None) -> DataFrame:
    """The numbered history of the given EANs, or of every EAN."""
    obs = _t(spark, root, "observations")
    return O.product_history(obs if eans is None else obs.filter(F.col("ean").isin(list(eans))))


def product_display_meta(spark: SparkSession, root: str) -> DataFrame:
    return O.product_display_meta(_t(spark, root, "observations"))


def retailer_price_series(spark: SparkSession, root: str) -> DataFrame:
    return O.retailer_price_series(_t(spark, root, "observations"))


# The barcodes that the price page shows when none are asked for.
SHOWN_EANS = ("2099000000071", "02099000000071", "2099000000002", "0")


def ean_page(spark: SparkSession, root: str, eans: tuple[str, ...] = SHOWN_EANS) -> DataFrame:
    return O.ean_page(_t(spark, root, "observations"), _t(spark, root, "retailer_hosts"), list(eans))


def ean_repair(spark: SparkSession, root: str) -> DataFrame:
    return M.ean_repair(_t(spark, root, "observations"))


def latest_metadata(spark: SparkSession, root: str) -> DataFrame:
    return O.latest_metadata(_t(spark, root, "observations"))


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return O.distinct_products(_t(spark, root, "observations"))


def url_frontier(spark: SparkSession, root: str) -> DataFrame:
    return O.url_frontier(_t(spark, root, "url_registry"), _t(spark, root, "retailer_hosts"),
                          REGISTRY_AS_OF, 60)


def discovered_urls(spark: SparkSession, root: str) -> DataFrame:
    captures = _t(spark, root, "captures")
    return W.sitemap_urls(captures).unionByName(W.listing_urls(captures)).distinct()


def url_registry_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly discovered URLs into the registry and save it as a new version."""
    merged = O.url_registry_upsert(_t(spark, root, "url_registry"), discovered_urls(spark, root),
                                   REGISTRY_AS_OF)
    path = lake.write_versioned(spark, merged, scratch_dir(spark, "url-registry"))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ pages

def page_route(spark: SparkSession, root: str) -> DataFrame:
    return W.page_route(_t(spark, root, "captures"), _t(spark, root, "retailer_hosts")).select(
        "capture_id", "page_url", "retailer", "error")


def page_meta_offers(spark: SparkSession, root: str) -> DataFrame:
    return W.page_meta_offers(_t(spark, root, "captures")).select(
        "capture_id", "ean", "cents", "in_stock", "error")


def page_json_ld_products(spark: SparkSession, root: str) -> DataFrame:
    return W.page_json_ld_products(_t(spark, root, "captures"))


def page_state_eans(spark: SparkSession, root: str) -> DataFrame:
    return W.page_state_eans(_t(spark, root, "captures"))


def page_markup_offers(spark: SparkSession, root: str) -> DataFrame:
    routed = W.page_route(W.ok_pages(_t(spark, root, "captures")), _t(spark, root, "retailer_hosts"))
    return W.page_markup_offers(routed.filter(F.col("recipe") == "markup"))


def sku_ean_resolve(spark: SparkSession, root: str) -> DataFrame:
    captures = _t(spark, root, "captures")
    skus = W.page_json_ld_products(captures).filter(F.col("sku").isNotNull()).select("capture_id", "sku")
    return W.sku_ean_resolve(skus, W.sku_answers(captures))


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    return W.sitemap_urls(_t(spark, root, "captures"))


def listing_urls(spark: SparkSession, root: str) -> DataFrame:
    return W.listing_urls(_t(spark, root, "captures"))


def observations_extract(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Extract observations from stored pages; append accepted rows to the log."""
    out = W.observations_extract(_t(spark, root, "captures"), _t(spark, root, "retailer_hosts"))
    path = scratch_dir(spark, "extract")
    out.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    accepted = (out.filter(F.col("error").isNull())
                .withColumn("id", F.xxhash64("url", "fetched_at"))
                .drop("capture_id", "retailer", "error"))
    O.observations_append(accepted, log_path or scratch_dir(spark, "observation-log"), "extract")
    return out


def extraction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    captures = _t(spark, root, "captures")
    hosts = _t(spark, root, "retailer_hosts")
    return W.extraction_outcomes(captures, hosts, W.observations_extract(captures, hosts))


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    saved = bestseller_snapshot(spark, root)
    return O.freshness_check(_t(spark, root, "observations"), _t(spark, root, "retailer_hosts"),
                             saved, HEALTH_AS_OF)


# ------------------------------------------------------------ best-sellers

def _answers(spark, root):
    return B.bestseller_answers(_t(spark, root, "captures"), _t(spark, root, "bestseller_categories"),
                                _t(spark, root, "retailer_hosts"))


def bestseller_lists(spark: SparkSession, root: str) -> DataFrame:
    return B.bestseller_lists(_answers(spark, root))


def bestseller_resolve(spark: SparkSession, root: str) -> DataFrame:
    return B.bestseller_resolve(B.bestseller_lists(_answers(spark, root)), _t(spark, root, "observations"))


def bestseller_fuse(spark: SparkSession, root: str) -> DataFrame:
    return B.bestseller_fuse(bestseller_resolve(spark, root))


def bestseller_snapshot(spark: SparkSession, root: str) -> DataFrame:
    answers = _answers(spark, root)
    fused = B.bestseller_fuse(B.bestseller_resolve(B.bestseller_lists(answers),
                                                   _t(spark, root, "observations")))
    return B.bestseller_snapshot(fused, answers, _t(spark, root, "bestseller_categories"))


def bestseller_refresh(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Rank each run's lists, append the complete runs to the history, return them."""
    snaps = bestseller_snapshot(spark, root)
    path = history_path or scratch_dir(spark, "bestseller-history")
    B.append_history(snaps, path)
    return snaps.withColumn("n_eans", F.size("eans").cast("int"))


def bestseller_current(spark: SparkSession, root: str) -> DataFrame:
    return B.bestseller_current(bestseller_snapshot(spark, root), _t(spark, root, "observations"))


# --------------------------------------------------------------- catalog

def catalog_resources(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_resources(_t(spark, root, "catalog_polls"))


def resource_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return C.resource_first_seen(catalog_resources(spark, root))


def resource_business_date(spark: SparkSession, root: str) -> DataFrame:
    return C.resource_business_date(resource_first_seen(spark, root)).select(
        "id", "revision_id", "date", "error")


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return C.calendar_gaps(C.resource_business_date(resource_first_seen(spark, root)))


def weekday_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return C.weekday_mismatch(C.resource_business_date(resource_first_seen(spark, root)))


def archive_match(spark: SparkSession, root: str) -> DataFrame:
    return C.archive_match(resource_first_seen(spark, root), _t(spark, root, "archive_objects"))


def _index(spark, root):
    first = resource_first_seen(spark, root)
    dated = C.resource_business_date(first)
    with_date = dated.filter(F.col("date").isNotNull())
    matched = C.archive_match(with_date.select("id", "revision_id"), _t(spark, root, "archive_objects"))
    return C.archive_index(first, dated, matched, C.weekday_mismatch(dated))


def catalog_archive_index(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per-day index of published revisions; written as JSON and as report lines."""
    path = out_path or scratch_dir(spark, "archive-index")
    index = _index(spark, root)
    index.write.mode("overwrite").parquet(os.path.join(path, "parquet"))
    index = spark.read.parquet(os.path.join(path, "parquet"))
    # One row per calendar day, so the JSON index and the report are single
    # small files however many polls and archives there are.
    index.coalesce(1).write.mode("overwrite").json(os.path.join(path, "json"))
    C.archive_report_lines(index).select("value").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "report"))
    return index


def revision_select(spark: SparkSession, root: str) -> DataFrame:
    return C.revision_select(_index(spark, root))


def archive_pending(spark: SparkSession, root: str) -> DataFrame:
    return C.archive_pending(catalog_resources(spark, root), _t(spark, root, "archive_objects"))


def archive_size_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.archive_size_audit(_t(spark, root, "archive_transfers"), resource_first_seen(spark, root))


# ---------------------------------------------------------------- search

DOC_KEY = ["id_comercio", "id_producto"]


_CATALOGS: dict[tuple[str, str], str] = {}


def _catalog(spark, root):
    """The product catalog, gathered from the loaded prices once and stored next to the search index."""
    key = (spark.sparkContext.applicationId, os.path.abspath(root))
    if key not in _CATALOGS:
        _CATALOGS[key] = lake.write_versioned(spark, feed_product_catalog(spark, root),
                                              os.path.join(lake_for(spark, root), "search_index", "catalog"))
    return spark.read.parquet(_CATALOGS[key])


def search_index_build(spark: SparkSession, root: str) -> DataFrame:
    postings, _ = SR.search_index_build(_catalog(spark, root), DOC_KEY,
                                        {"description": "productos_descripcion", "brand": "productos_marca"})
    return postings


_INDEXED: dict[tuple[str, str], tuple[str, str]] = {}


def stored_search_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The catalog's description and brand index, built once and stored with the lake.

    Postings are range-partitioned and sorted by term, so a term's postings
    sit together; the per-field statistics are a table of two rows. Both are
    written as new versions below the lake folder; searches read them instead
    of tokenizing the catalog again.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(root))
    if key not in _INDEXED:
        postings, stats = SR.search_index_build(_catalog(spark, root), DOC_KEY,
                                                {"description": "productos_descripcion",
                                                 "brand": "productos_marca"})
        base = os.path.join(lake_for(spark, root), "search_index")
        p = lake.write_versioned(spark, postings.repartitionByRange("term").sortWithinPartitions("term"),
                                 os.path.join(base, "postings"))
        s = lake.write_versioned(spark, stats, os.path.join(base, "stats"))
        _INDEXED[key] = (p, s)
    p, s = _INDEXED[key]
    return spark.read.parquet(p), spark.read.parquet(s)


def search_bm25(spark: SparkSession, root: str) -> DataFrame:
    postings, stats = stored_search_index(spark, root)
    return SR.search_bm25(postings, stats, _t(spark, root, "search_queries"), DOC_KEY)


def product_search(spark: SparkSession, root: str) -> DataFrame:
    postings, stats = stored_search_index(spark, root)
    scores = SR.search_bm25(postings, stats, _t(spark, root, "search_queries"), DOC_KEY)
    return SR.product_search(_catalog(spark, root), scores)


def brand_rollup(spark: SparkSession, root: str) -> DataFrame:
    return SR.brand_rollup(_catalog(spark, root))


def search_all_terms(spark: SparkSession, root: str) -> DataFrame:
    return SR.search_all_terms(_t(spark, root, "observations"), _t(spark, root, "search_queries"), 100)


# ------------------------------------------------------- lake and web together

def feed_vs_web_prices(spark: SparkSession, root: str) -> DataFrame:
    web = O.latest_price_by_retailer(_t(spark, root, "observations"), _t(spark, root, "retailer_hosts"))
    return P.feed_vs_web_prices(store_prices_newest(spark, root), web)


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct product ids in the lake and EANs in the log (about 1% error)."""
    prices = lake_table(spark, lake_for(spark, root), "prices")
    lake_est = prices.agg(F.approx_count_distinct("id_producto", 0.005).alias("estimate")).select(
        F.lit("lake").alias("source"), F.col("estimate").cast("long"))
    web_est = _t(spark, root, "observations").agg(
        F.approx_count_distinct("ean", 0.005).alias("estimate")).select(
        F.lit("web").alias("source"), F.col("estimate").cast("long"))
    return lake_est.unionByName(web_est)


# ------------------------------------------------------------ daily cycle

def run_daily_cycle(spark: SparkSession, captures: DataFrame, hosts: DataFrame, base_registry: DataFrame,
                    base_log: DataFrame, state: str, batch_id: str, as_of=REGISTRY_AS_OF) -> DataFrame:
    """One web cycle over a set of stored captures, keeping its state under ``state``.

    Registers the URLs the captures' sitemaps and listings name into a new
    registry version (starting from ``base_registry`` the first time), keeps the
    SKU answers of every batch, extracts observations from the product pages
    (kept per batch) with the newest answers so far, appends
    the accepted ones to the day-partitioned log under ``batch_id`` (so a
    repeated batch replaces itself) and brings the observation-name index up
    to date from its previous version with only this batch's rows (the first
    time it is built from ``base_log`` and those rows). Returns one row per
    step with the number of rows it holds afterwards.
    """
    reg_root = os.path.join(state, "url_registry")
    registry = lake.read_versioned(spark, reg_root)
    found = W.sitemap_urls(captures).unionByName(W.listing_urls(captures)).distinct()
    merged = O.url_registry_upsert(registry if registry is not None else base_registry, found, as_of)
    reg_path = lake.write_versioned(spark, merged, reg_root)
    answers_path = os.path.join(state, "sku_answers")
    answers = W.sku_answers(captures)
    (answers.withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(answers_path))
    so_far = spark.read.schema(answers.schema).parquet(answers_path)
    extracted = W.observations_extract(captures, hosts, W.newest_sku_answers(so_far))
    ex_path = os.path.join(state, "extracted")
    (extracted.withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(ex_path))
    # Named columns, since a first batch without product pages writes no file to infer them from.
    extracted = (spark.read.schema(extracted.withColumn("batch", F.lit(batch_id)).schema).parquet(ex_path)
                 .filter(F.col("batch") == batch_id))
    accepted = (extracted.filter(F.col("error").isNull())
                .withColumn("id", F.xxhash64("url", "fetched_at"))
                .drop("capture_id", "retailer", "error", "batch"))
    log_path = os.path.join(state, "observations")
    O.observations_append(accepted, log_path, batch_id)
    log = O.read_log(spark, log_path)
    idx_root = os.path.join(state, "name_index")
    previous = lake.read_versioned(spark, idx_root)
    fresh = log.filter(F.col("batch") == batch_id).select(*[f.name for f in O.OBSERVATION_SCHEMA.fields])
    if previous is None:
        index = SR.name_index(base_log.unionByName(fresh))
    else:
        index = SR.search_index_update(previous, fresh, fresh.limit(0).select("id"))
    idx_path = lake.write_versioned(spark, index, idx_root)
    counts = [("url_registry", spark.read.parquet(reg_path)),
              ("observations_extracted", extracted),
              ("observations_appended", log),
              ("name_index", spark.read.parquet(idx_path))]
    out = None
    for step, df in counts:
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(step).alias("step"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def observations_daily_cycle(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """One daily web cycle over the stored captures (see :func:`run_daily_cycle`)."""
    state = state_root or scratch_dir(spark, "daily-cycle")
    return run_daily_cycle(spark, _t(spark, root, "captures"), _t(spark, root, "retailer_hosts"),
                           _t(spark, root, "url_registry"), _t(spark, root, "observations"),
                           state, "captures")
