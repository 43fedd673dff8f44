"""Feed jobs over a folder of input tables: ingestion steps, checks and lake queries.

Each function takes a session and the folder that holds the input tables
(``feed_lines``, ``feed_files``, ``merchant_rules``, ...) and returns a
DataFrame. Jobs that answer questions about loaded prices first make sure the
lake for that folder exists (loading it once), then read the lake.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import comparisons as CP
from ..operators import ingest as I
from ..operators import matching as M
from ..operators import prices as P
from ..operators import validate as V
from ..session import scratch_dir, staged
from ..sources.tables import read_table
from .feed_load import gate_and_manifest, lake_for, lake_table, loaded_dates, staged_tables

# Reference time of the "newest datasets" and "stale prices" reports.
AS_OF = dt.date(2024, 9, 16)


def _lines(spark, root):
    return read_table(spark, root, "feed_lines")


def _rules(spark, root):
    return read_table(spark, root, "merchant_rules")


# --------------------------------------------------------------- ingestion

def dataset_discover(spark: SparkSession, root: str) -> DataFrame:
    return I.dataset_discover(_lines(spark, root))


def dataset_completeness(spark: SparkSession, root: str) -> DataFrame:
    return I.dataset_completeness(read_table(spark, root, "feed_files"))


def feed_strip_footer(spark: SparkSession, root: str) -> DataFrame:
    return I.strip_footer(_lines(spark, root)).select("dump", "dataset", "file", "line_no", "text")


def feed_repair(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    out = I.feed_repair(lines.filter(F.col("file") == S.PRODUCT_FILE), staged(I.dataset_cuit(lines)),
                        _rules(spark, root))
    return out.select("dataset", "line_no", "text", "repaired")


def provider_exclude(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    datasets = I.dataset_discover(lines).select("dump", "dataset")
    return I.provider_exclude(datasets, I.dataset_cuit(lines), _rules(spark, root)).select(
        "dataset", "cuit", "skipped", F.when(F.col("skipped"), F.col("reason")).alias("reason"))


def feed_dedup_first(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    price_lines = I.strip_footer(lines.filter(F.col("file") == S.PRODUCT_FILE))
    return (I.feed_dedup_first(price_lines, staged(I.dataset_cuit(lines)), _rules(spark, root))
            .select("dataset", "line_no", "text"))


def prices_scan(spark: SparkSession, root: str) -> DataFrame:
    return I.prices_scan(_lines(spark, root)).select(
        "dataset", "line_no", "id_comercio", "id_bandera", "id_sucursal", "id_producto",
        "productos_ean", "productos_descripcion", "productos_marca", "productos_precio_lista",
        "productos_precio_referencia", "productos_cantidad_presentacion",
        "productos_precio_unitario_promo1", "productos_leyenda_promo1", "rejected")


def stores_scan(spark: SparkSession, root: str) -> DataFrame:
    return I.stores_scan(_lines(spark, root)).select(
        "dataset", "line_no", "id_comercio", "id_bandera", "id_sucursal", "sucursales_latitud",
        "sucursales_longitud", "sucursales_provincia", "sucursales_localidad", "rejected")


def banners_scan(spark: SparkSession, root: str) -> DataFrame:
    return I.banners_scan(_lines(spark, root)).select(
        "dataset", "line_no", "id_comercio", "id_bandera", "comercio_cuit",
        "comercio_bandera_nombre", "comercio_version_sepa", "rejected")


def load_gate(spark: SparkSession, root: str) -> DataFrame:
    gate, _ = gate_and_manifest(staged_tables(spark, lake_for(spark, root)))
    return gate.select("dataset", "bad_rows", "dup_keys", "overlap", "accepted")


def feed_load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole feed into the lake (once) and return the dataset manifest."""
    return lake_table(spark, lake_for(spark, root), S.MANIFEST).select(
        "dump", "dataset", "id_comercio", "dataset_date", "snapshot_date", "status", "reason",
        "n_prices", "n_stores", "n_banners")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    lake_root = lake_for(spark, root)
    tables = staged_tables(spark, lake_root)
    manifest = tables["manifest"].filter(F.col("status") == "loaded")
    wide = tables["prices"].join(manifest.select("dump", "dataset"), ["dump", "dataset"], "left_semi")
    return I.product_catalog(wide, manifest.select("dump", "dataset", "dataset_date")).select(
        *S.PRODUCT_COLUMNS)


def product_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """The catalog version the load wrote by merging dumps in name order."""
    return lake_table(spark, lake_for(spark, root), S.PRODUCTS).select(
        "id_comercio", "id_producto", "productos_descripcion", "productos_marca", "first_dump")


def snapshot_scan(spark: SparkSession, root: str, dates=None) -> DataFrame:
    df = lake_table(spark, lake_for(spark, root), S.PRICES)
    if dates is not None:
        df = df.filter(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates]))
    return df.select("snapshot_date", "dataset", "id_comercio", "id_bandera", "id_sucursal",
                     "id_producto", "productos_ean", "productos_precio_lista",
                     "productos_precio_referencia")


# -------------------------------------------------------------- validation

def check_encoding(spark: SparkSession, root: str) -> DataFrame:
    return V.check_encoding(read_table(spark, root, "feed_files"))


def check_tabs(spark: SparkSession, root: str) -> DataFrame:
    return V.check_tabs(_lines(spark, root)).select("dataset", "n_violations", "ok")


def check_footer(spark: SparkSession, root: str) -> DataFrame:
    return V.check_footer(_lines(spark, root)).select("dataset", "file", "ok", "last_line")


def check_csv_shape(spark: SparkSession, root: str) -> DataFrame:
    return V.check_csv_shape(_lines(spark, root)).select("dataset", "file", "n_violations", "ok")


def check_merchant_schema(spark: SparkSession, root: str) -> DataFrame:
    return V.check_merchant_schema(_lines(spark, root)).select("dataset", "missing", "n_violations", "ok")


def check_product_schema(spark: SparkSession, root: str) -> DataFrame:
    return V.check_product_schema(_lines(spark, root)).select("dataset", "missing", "n_violations", "ok")


def check_product_id_numeric(spark: SparkSession, root: str) -> DataFrame:
    return V.check_product_id_numeric(_lines(spark, root)).select("dataset", "n_violations", "ok")


def check_orphan_stores(spark: SparkSession, root: str) -> DataFrame:
    return V.check_orphan_stores(_lines(spark, root)).select("dataset", "id_sucursal", "n_rows")


def check_duplicate_ean(spark: SparkSession, root: str) -> DataFrame:
    return V.check_duplicate_ean(_lines(spark, root)).select(
        "dataset", "id_bandera", "id_sucursal", "id_producto", "n_rows")


def check_province(spark: SparkSession, root: str) -> DataFrame:
    return V.check_province(_lines(spark, root)).select("dataset", "line_no", "province")


def feed_validation_report(spark: SparkSession, root: str, by_dump: bool = False) -> DataFrame:
    report = V.validation_report(_lines(spark, root), read_table(spark, root, "feed_files"))
    return report.select(*["dump"] * by_dump, "dataset", "rule", "n_violations", "ok", "sample")


NO_LIST_PRICE = V.LineRule("no_list_price", S.PRODUCT_FILE, lambda f: V.is_blank(f, 10))
NO_COORDINATES = V.LineRule("no_coordinates", S.STORE_FILE, lambda f: V.is_blank(f, 8) | V.is_blank(f, 9))


def _out_of_order(fields):
    raise NotImplementedError("this rule can't judge any line")


# Shows in every report what a rule that fails looks like.
FAULTY = V.LineRule("faulty", S.PRODUCT_FILE, _out_of_order)


def feed_validation_custom(spark: SparkSession, root: str,
                           rules: tuple[V.LineRule, ...] = (NO_LIST_PRICE, NO_COORDINATES, FAULTY)) -> DataFrame:
    """The validation report with further rules: missing prices and places, and one that fails."""
    return V.validation_with_rules(feed_validation_report(spark, root, by_dump=True), _lines(spark, root), list(rules)).select(
        "dataset", "rule", "n_violations", "ok", "error")


# ------------------------------------------------------------ lake queries

def _lake(spark, root):
    lr = lake_for(spark, root)
    return (lake_table(spark, lr, S.PRICES), lake_table(spark, lr, S.STORES),
            lake_table(spark, lr, S.BANNERS), lr)


def store_prices_newest(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Prices of the newest snapshot date (found from the lake's date folders), of all products or of ``ids``."""
    prices, stores, banners, lr = _lake(spark, root)
    date = max(loaded_dates(spark, lr), default=None)
    return P.product_store_prices(prices, stores, banners, date=date, ids=ids)


def product_store_prices(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    return store_prices_newest(spark, root, ids).select(
        "id_producto", "id_comercio", "id_bandera", "id_sucursal", "productos_precio_lista",
        "sucursales_nombre", "sucursales_provincia", "sucursales_latitud", "sucursales_longitud",
        "comercio_bandera_nombre", "comercio_cuit", "snapshot_date")


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    prices, _, _, _ = _lake(spark, root)
    return P.corpus_stats(prices)


def store_price_history(spark: SparkSession, root: str) -> DataFrame:
    prices, stores, _, _ = _lake(spark, root)
    return P.store_price_history(prices, stores).select(
        "id_comercio", "id_bandera", "id_sucursal", "id_producto", "snapshot_date",
        "productos_precio_lista", "current_price", "n_points")


def basket_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Export the 40 most widely sold products' prices, one CSV per product."""
    prices, stores, _, _ = _lake(spark, root)
    rows = P.basket_prices(prices, stores, P.basket_by_merchant_count(prices, 40))
    P.basket_export(rows, out_path or scratch_dir(spark, "basket-export"))
    return rows


def latest_datasets(spark: SparkSession, root: str) -> DataFrame:
    manifest = lake_table(spark, lake_for(spark, root), S.MANIFEST)
    return P.latest_datasets(manifest, AS_OF, 5)


def description_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    lr = lake_for(spark, root)
    latest = P.latest_datasets(lake_table(spark, lr, S.MANIFEST), AS_OF, 5)
    return P.description_index_refresh(None, lake_table(spark, lr, "prices_wide"), latest).select(
        "productos_descripcion", "id_producto", "productos_marca")


def store_price_labels(spark: SparkSession, root: str) -> DataFrame:
    return P.store_price_labels(store_prices_newest(spark, root), _rules(spark, root))


def price_geo_features(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Map features of the newest prices; also written as GeoJSON, one per line."""
    lr = lake_for(spark, root)
    feats = P.price_geo_features(store_prices_newest(spark, root), lake_table(spark, lr, S.PRODUCTS))
    P.geojson_lines(feats).write.mode("overwrite").text(out_path or scratch_dir(spark, "geojson"))
    return feats.select("feature_id", "id_producto", "lon", "lat", "price", "banner", "description")


def price_range_position(spark: SparkSession, root: str) -> DataFrame:
    return P.price_range_position(store_prices_newest(spark, root))


def price_stale_fallback(spark: SparkSession, root: str) -> DataFrame:
    prices, stores, banners, _ = _lake(spark, root)
    s = stores.select(*P.STORE_JOIN)
    b = banners.select(*P.BANNER_JOIN)
    rows = prices.join(s, P.STORE_JOIN).join(b, P.BANNER_JOIN)
    return P.price_stale_fallback(rows, AS_OF, 5)


def price_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    return P.price_outlier_filter(store_prices_newest(spark, root))


def price_geo_clusters(spark: SparkSession, root: str) -> DataFrame:
    return P.price_geo_clusters(store_prices_newest(spark, root), 0.5)


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    prices, _, _, _ = _lake(spark, root)
    return P.price_change_events(prices)


def merchant_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    prices, _, _, _ = _lake(spark, root)
    return P.merchant_daily_coverage(prices)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_price_quantiles(store_prices_newest(spark, root))


# The products that the product page shows when none are asked for.
SHOWN_PRODUCTS = (2099000000071, 2099000000033, 1)


def product_page(spark: SparkSession, root: str, ids: tuple[int, ...] = SHOWN_PRODUCTS) -> DataFrame:
    """Current prices of chosen products in every store, with labels, place and price range."""
    catalog = product_catalog(spark, root).filter(F.col("id_producto").isin(list(ids)))
    return P.product_page(store_prices_newest(spark, root, list(ids)), catalog, _rules(spark, root))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    prices, stores, _, lr = _lake(spark, root)
    return CP.price_index(prices, stores, loaded_dates(spark, lr))


def promo_vs_history(spark: SparkSession, root: str) -> DataFrame:
    lr = lake_for(spark, root)
    return CP.promo_vs_history(lake_table(spark, lr, "prices_wide"), max(loaded_dates(spark, lr), default=None))


def store_versions(spark: SparkSession, root: str) -> DataFrame:
    return CP.store_versions(lake_table(spark, lake_for(spark, root), S.STORES))


def cheapest_basket(spark: SparkSession, root: str) -> DataFrame:
    """Where the 40 most widely sold products cost least today."""
    prices, _, _, _ = _lake(spark, root)
    return CP.cheapest_basket(store_prices_newest(spark, root), P.basket_by_merchant_count(prices, 40)).select(
        *S.STORE_KEY, "sucursales_provincia", "n_items", "cost", "rank")


def nearby_store_prices(spark: SparkSession, root: str) -> DataFrame:
    prices, stores, _, lr = _lake(spark, root)
    newest = F.col("snapshot_date") == F.lit(max(loaded_dates(spark, lr), default=None))
    return CP.nearby_store_prices(prices.filter(newest), stores.filter(newest))


def internal_product_match(spark: SparkSession, root: str) -> DataFrame:
    return M.internal_product_match(product_catalog(spark, root), _lake(spark, root)[0])
