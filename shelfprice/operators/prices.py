"""Price queries over the dated lake: prices by store, history, exports, map data.

``prices``, ``stores`` and ``banners`` are lake tables that carry
``snapshot_date``. Per-product statistics are computed with aggregations that
combine map-side and are joined back, never with one window over a whole
product, so a product sold in every store does not land in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.joins import bounded_broadcast
from ..session import staged

STORE_JOIN = ["snapshot_date", "id_comercio", "id_bandera", "id_sucursal"]
BANNER_JOIN = ["snapshot_date", "id_comercio", "id_bandera"]
SERIES_KEY = S.PRICE_KEY

# Spanish weekday names, Sunday first (matching dayofweek() = 1 for Sunday).
SPANISH_WEEKDAYS = ["domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado"]


def newest_date(prices: DataFrame):
    """The greatest snapshot date (one value)."""
    return prices.agg(F.max("snapshot_date")).first()[0]


def product_store_prices(prices: DataFrame, stores: DataFrame, banners: DataFrame,
                         date=None, ids: list[int] | None = None) -> DataFrame:
    """Each product's price in every store on one date, with store and banner rows.

    ``date`` defaults to the newest snapshot. The date (and ``ids``, if given)
    are literal filters, so they prune lake partitions and reach the Parquet
    scan. Inner joins on the full keys drop prices without a store or banner.
    """
    if date is None:
        date = newest_date(prices)
    p = prices.filter(F.col("snapshot_date") == F.lit(date))
    if ids is not None:
        p = p.filter(F.col("id_producto").isin(list(ids)))
    s = stores.filter(F.col("snapshot_date") == F.lit(date)).drop("dataset")
    b = banners.filter(F.col("snapshot_date") == F.lit(date)).drop("dataset")
    b = b.select(*BANNER_JOIN, *[c for c in b.columns if c not in BANNER_JOIN and c not in s.columns])
    return p.join(s, STORE_JOIN, "inner").join(b, BANNER_JOIN, "inner")


def corpus_stats(prices: DataFrame) -> DataFrame:
    """Row count and exact number of distinct product ids over all dates."""
    return prices.agg(F.count(F.lit(1)).alias("total"),
                      F.count_distinct("id_producto").alias("unique_products"))


def store_price_history(prices: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store's price series per product with its current (newest) price."""
    s = stores.select(*STORE_JOIN)
    rows = (prices.filter(F.col("snapshot_date").isNotNull())
            .join(s, STORE_JOIN, "inner")
            .select(*SERIES_KEY, "snapshot_date", "productos_precio_lista"))
    current = rows.groupBy(*SERIES_KEY).agg(
        F.max_by("productos_precio_lista", "snapshot_date").alias("current_price"),
        F.count_distinct("snapshot_date").alias("n_points"))
    return rows.join(current, SERIES_KEY)


def basket_by_merchant_count(prices: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` products sold by the most merchants, ties by smallest id."""
    counts = (prices.select("id_producto", "id_comercio").distinct()
              .groupBy("id_producto").agg(F.count(F.lit(1)).alias("_m")))
    return counts.orderBy(F.desc("_m"), F.asc("id_producto")).limit(n).select("id_producto")


def basket_prices(prices: DataFrame, stores: DataFrame, basket: DataFrame) -> DataFrame:
    """All dated prices of the basket products, with store province and location."""
    s = stores.select(*STORE_JOIN, "sucursales_provincia", "sucursales_latitud",
                      "sucursales_longitud")
    return (prices.join(F.broadcast(basket), "id_producto", "left_semi")
            .join(s, STORE_JOIN, "inner")
            .select("id_producto", "snapshot_date", "id_comercio", "id_bandera", "id_sucursal",
                    "productos_precio_lista", "sucursales_provincia", "sucursales_latitud",
                    "sucursales_longitud"))


def basket_export(rows: DataFrame, path: str) -> None:
    """Write one CSV file with a header per product (``id_producto=<id>/`` folders)."""
    (rows.repartition("id_producto")
     .sortWithinPartitions("id_producto", "snapshot_date", "id_comercio", "id_bandera", "id_sucursal")
     .write.mode("overwrite").option("header", True)
     .partitionBy("id_producto").csv(path))


def latest_datasets(manifest: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Each merchant's newest loaded datasets dated after ``as_of - days``; ties kept."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    recent = manifest.filter((F.col("status") == "loaded") & (F.col("dataset_date") > cutoff))
    w = Window.partitionBy("id_comercio").orderBy(F.desc("dataset_date"))
    return (recent.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
            .select("dataset", "id_comercio", "dataset_date"))


def description_index_refresh(old: DataFrame | None, wide_prices: DataFrame,
                              latest: DataFrame) -> DataFrame:
    """Add the newest datasets' descriptions to an index keyed by description alone.

    The winner of a description is the smallest (id_producto, brand), a null
    brand first; an existing entry is never replaced.
    """
    rows = (wide_prices.join(latest.select("dataset"), "dataset", "left_semi")
            .select("id_producto",
                    F.trim(F.translate("productos_descripcion", "\t", " ")).alias("productos_descripcion"),
                    "productos_marca")
            .filter(F.col("productos_descripcion").isNotNull()))
    picked = (rows.groupBy("productos_descripcion")
              .agg(F.min(F.struct(F.col("id_producto"),
                                  F.col("productos_marca").isNotNull().alias("_has"),
                                  F.col("productos_marca"))).alias("_w"))
              .select("productos_descripcion", F.col("_w.id_producto").alias("id_producto"),
                      F.col("_w.productos_marca").alias("productos_marca")))
    if old is None:
        return picked
    return old.unionByName(picked.join(old.select("productos_descripcion"),
                                       "productos_descripcion", "left_anti"))


def spanish_date_label(date_col) -> F.Column:
    names = F.array(*[F.lit(n) for n in SPANISH_WEEKDAYS])
    return F.concat(F.element_at(names, F.dayofweek(date_col)), F.lit(", "),
                    F.date_format(date_col, "dd/MM/yyyy"))


def peso_label(price_col) -> F.Column:
    """'$ 1.234,56': dot for thousands, comma for decimals, two places."""
    return F.concat(F.lit("$ "), F.translate(F.format_number(price_col, 2), ",.", ".,"))


def store_price_labels(store_prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Export-ready labels: prefixed banner name, address, map link, peso price, date."""
    prefixes = bounded_broadcast(
        rules.filter(F.col("rule") == "prefix")
        .groupBy(F.col("cuit").alias("comercio_cuit"))
        .agg(F.min(F.struct("find", "only_if_absent")).alias("_p"))
    )
    rows = store_prices.join(prefixes, "comercio_cuit", "left")
    name = F.col("comercio_bandera_nombre")
    prefix = F.col("_p.find")
    use = prefix.isNotNull() & (~F.coalesce(F.col("_p.only_if_absent"), F.lit(False))
                                | ~F.coalesce(name.contains(prefix), F.lit(False)))
    address = F.concat(F.coalesce("sucursales_calle", F.lit("")), F.lit(" "),
                       F.coalesce("sucursales_numero", F.lit("")))
    return rows.select(
        "id_producto", "id_comercio", "id_bandera", "id_sucursal",
        F.when(use, F.concat(prefix, F.lit(" "), F.coalesce(name, F.lit("")))).otherwise(name)
        .alias("banner_label"),
        address.alias("address"),
        F.concat(F.lit("https://www.google.com/maps/search/?api=1&query="), F.url_encode(address))
        .alias("map_url"),
        peso_label(F.col("productos_precio_lista")).alias("price_label"),
        spanish_date_label(F.col("snapshot_date")).alias("date_label"),
    )


def price_geo_features(store_prices: DataFrame, products: DataFrame) -> DataFrame:
    """One map point per store price, longitude first, with labels."""
    cat = products.select("id_comercio", "id_producto", "productos_descripcion")
    rows = (store_prices.filter(F.col("sucursales_latitud").isNotNull()
                                & F.col("sucursales_longitud").isNotNull())
            .join(cat, ["id_comercio", "id_producto"], "left"))
    return rows.select(
        F.concat_ws("-", "id_producto", "id_comercio", "id_bandera", "id_sucursal").alias("feature_id"),
        "id_producto",
        F.col("sucursales_longitud").cast("double").alias("lon"),
        F.col("sucursales_latitud").cast("double").alias("lat"),
        F.col("productos_precio_lista").cast("double").alias("price"),
        F.col("comercio_bandera_nombre").alias("banner"),
        F.col("productos_descripcion").alias("description"),
        "id_comercio", "id_sucursal", "sucursales_nombre",
    )


def geojson_lines(features: DataFrame) -> DataFrame:
    """Each feature as one GeoJSON ``Feature`` object in a ``value`` text column."""
    return features.select(F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array("lon", "lat").alias("coordinates")).alias("geometry"),
        F.struct(F.col("feature_id").alias("id"), "id_producto", "id_comercio", "id_sucursal",
                 F.col("price").alias("precio"), F.col("sucursales_nombre").alias("nombre"),
                 F.col("description").alias("descripcion"),
                 F.col("banner").alias("comercio")).alias("properties"),
    )).alias("value"))


def price_range_position(store_prices: DataFrame) -> DataFrame:
    """Per product count, min and max price; each store's position in that range."""
    stats = store_prices.groupBy("id_producto").agg(
        F.count("productos_precio_lista").alias("n"),
        F.min("productos_precio_lista").alias("lo"),
        F.max("productos_precio_lista").alias("hi"))
    p = F.col("productos_precio_lista")
    span = (F.col("hi") - F.col("lo")).cast("double")
    return store_prices.join(stats, "id_producto").select(
        "id_producto", "id_comercio", "id_bandera", "id_sucursal", "n", "lo", "hi",
        F.when(p.isNull(), F.lit(None).cast("double"))
        .when(F.col("hi") == F.col("lo"), F.lit(0.0))
        .otherwise((p - F.col("lo")).cast("double") / span).alias("position"))


def product_page(store_prices: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Store prices of a few products with description, labels, place and position in the price range."""
    rows = staged(store_prices)
    labels = store_price_labels(rows, rules).select(*SERIES_KEY, "banner_label", "address")
    return (rows.select(*SERIES_KEY, "productos_precio_lista", "sucursales_latitud", "sucursales_longitud")
            .join(labels, SERIES_KEY).join(price_range_position(rows), SERIES_KEY)
            .join(catalog.select("id_comercio", "id_producto", "productos_descripcion"), ["id_comercio", "id_producto"], "left")
            .select("id_producto", "id_comercio", "id_bandera", "id_sucursal", "productos_descripcion",
                    "productos_precio_lista", "banner_label", "address", "sucursales_latitud", "sucursales_longitud",
                    "n", "lo", "hi", "position"))


def price_stale_fallback(store_prices: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Recent prices of a product when it has any, else all of them flagged old."""
    as_of_d = F.lit(as_of).cast("date")
    cutoff = F.date_sub(as_of_d, days)
    newest = store_prices.groupBy("id_producto").agg(F.max("snapshot_date").alias("_newest"))
    rows = store_prices.join(newest, "id_producto")
    recent = F.col("_newest") > cutoff
    return (rows.filter(~recent | (F.col("snapshot_date") > cutoff))
            .select("id_producto", "id_comercio", "id_bandera", "id_sucursal", "snapshot_date",
                    "productos_precio_lista", (~recent).alias("old"),
                    F.datediff(as_of_d, F.col("_newest")).alias("age_days")))


def price_outlier_filter(store_prices: DataFrame) -> DataFrame:
    """Drop prices beyond 1.5 ranges of the fixed-position deciles of each product.

    ``lo`` and ``hi`` are the sorted prices at zero-based positions floor(0.1 n)
    and floor(0.9 n). They are found from per-(product, price) counts with a
    running sum, so the window only sees distinct prices, not every row.
    """
    priced = store_prices.filter(F.col("productos_precio_lista").isNotNull())
    per_value = priced.groupBy("id_producto", "productos_precio_lista").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("id_producto").orderBy("productos_precio_lista")
    cum = (per_value.withColumn("_hi_pos", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("id_producto")))
           .withColumn("_lo_pos", F.col("_hi_pos") - F.col("_c")))
    # A value covers zero-based positions [_lo_pos, _hi_pos).
    def at(frac):
        target = F.floor(F.col("_n") * F.lit(frac))
        return F.min(F.when((F.col("_lo_pos") <= target) & (target < F.col("_hi_pos")),
                            F.col("productos_precio_lista")))
    bounds = cum.groupBy("id_producto").agg(at(0.1).alias("_lo"), at(0.9).alias("_hi"))
    p = F.col("productos_precio_lista")
    spread = F.lit(Decimal("1.5")) * (F.col("_hi") - F.col("_lo"))
    return (priced.join(bounds, "id_producto")
            .filter((p >= F.col("_lo") - spread) & (p <= F.col("_hi") + spread))
            .select("id_producto", "id_comercio", "id_bandera", "id_sucursal", "productos_precio_lista"))


def price_geo_clusters(store_prices: DataFrame, cell: float = 0.5) -> DataFrame:
    """Count, sum and mean price of a product's stores per coordinate grid cell."""
    rows = store_prices.filter(F.col("sucursales_latitud").isNotNull()
                               & F.col("sucursales_longitud").isNotNull()
                               & F.col("productos_precio_lista").isNotNull())
    lat = F.floor(F.col("sucursales_latitud").cast("double") / F.lit(cell)).cast("bigint")
    lon = F.floor(F.col("sucursales_longitud").cast("double") / F.lit(cell)).cast("bigint")
    return (rows.groupBy("id_producto", lat.alias("cell_lat"), lon.alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("productos_precio_lista").cast("decimal(20,2)").alias("sum_price"),
                 F.avg(F.col("productos_precio_lista").cast("double")).alias("mean_price")))


def price_change_events(prices: DataFrame) -> DataFrame:
    """Every change of a store's list price for a product between snapshot dates.

    The window runs per (merchant, banner, store, product): one short series per
    key, so no partition grows with a popular product.
    """
    rows = prices.filter(F.col("productos_precio_lista").isNotNull()).select(
        *SERIES_KEY, "snapshot_date", "productos_precio_lista")
    w = Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")
    prev = (rows.withColumn("prev_price", F.lag("productos_precio_lista").over(w))
            .withColumn("prev_date", F.lag("snapshot_date").over(w)))
    p = F.col("productos_precio_lista")
    return (prev.filter(F.col("prev_price").isNotNull() & (p != F.col("prev_price")))
            .select(*SERIES_KEY, "snapshot_date", "prev_date", "prev_price",
                    p.alias("price"),
                    ((p - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double"))
                    .alias("pct")))


def merchant_daily_coverage(prices: DataFrame) -> DataFrame:
    """Per merchant and date: stores and products priced, rows, mean list price."""
    return prices.groupBy("id_comercio", "snapshot_date").agg(
        F.count_distinct("id_bandera", "id_sucursal").alias("n_stores"),
        F.count_distinct("id_producto").alias("n_products"),
        F.count(F.lit(1)).alias("n_prices"),
        F.avg(F.col("productos_precio_lista").cast("double")).alias("avg_price"))


def approx_price_quantiles(store_prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per product with rank error about n / accuracy."""
    rows = store_prices.filter(F.col("productos_precio_lista").isNotNull())
    q = F.percentile_approx("productos_precio_lista", [0.5, 0.9], accuracy)
    return (rows.groupBy("id_producto")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("id_producto", "n",
                    F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90")))


def feed_vs_web_prices(store_prices: DataFrame, web_latest: DataFrame) -> DataFrame:
    """Cheapest barcode price on the feed against each retailer's latest web price."""
    feed = (store_prices.filter((F.col("productos_ean") == 1) & F.col("id_producto").isNotNull()
                                & (F.col("id_producto") >= 0))
            .withColumn("_id", F.col("id_producto").cast("string"))
            .groupBy(F.when(F.length("_id") >= 13, F.col("_id"))
                     .otherwise(F.lpad("_id", 13, "0")).alias("ean"))
            .agg(F.min("productos_precio_lista").alias("feed_min")))
    web = (web_latest.filter(F.col("precio_centavos").isNotNull())
           .select("ean", "retailer",
                   (F.col("precio_centavos").cast("decimal(20,0)") / F.lit(100))
                   .cast("decimal(20,2)").alias("web")))
    return (feed.join(web, "ean")
            .select("ean", "retailer", "feed_min", "web",
                    (F.col("web").cast("double") / F.col("feed_min").cast("double")).alias("ratio")))


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# DuckDB statements of the same queries over the lake tables (``prices``,
# ``stores``, ``banners`` and the dataset manifest ``datasets``, registered as
# views), used to test them.
_NEWEST_STORE_PRICES = """
WITH d AS (SELECT max(snapshot_date) AS dt FROM prices),
sp AS (
  SELECT p.*, s.sucursales_nombre, s.sucursales_provincia, s.sucursales_latitud, s.sucursales_longitud,
         b.comercio_bandera_nombre, b.comercio_cuit
  FROM prices p, d
  JOIN stores s ON s.snapshot_date = p.snapshot_date AND s.id_comercio = p.id_comercio
              AND s.id_bandera = p.id_bandera AND s.id_sucursal = p.id_sucursal
  JOIN banners b ON b.snapshot_date = p.snapshot_date AND b.id_comercio = p.id_comercio
              AND b.id_bandera = p.id_bandera
  WHERE p.snapshot_date = d.dt)
"""

NEWEST_PRICES_WITH_STORE_AND_BANNER_SQL = _NEWEST_STORE_PRICES + """
SELECT id_producto, id_comercio, id_bandera, id_sucursal, productos_precio_lista, sucursales_nombre,
       sucursales_provincia, sucursales_latitud, sucursales_longitud, comercio_bandera_nombre,
       comercio_cuit, snapshot_date
FROM sp
"""

ROW_AND_PRODUCT_COUNTS_SQL = """
SELECT count(*) AS total, count(DISTINCT id_producto) AS unique_products FROM prices
"""

STORE_SERIES_WITH_CURRENT_PRICE_SQL = """
WITH r AS (
  SELECT p.id_comercio, p.id_bandera, p.id_sucursal, p.id_producto, p.snapshot_date, p.productos_precio_lista
  FROM prices p JOIN stores s USING (snapshot_date, id_comercio, id_bandera, id_sucursal)
  WHERE p.snapshot_date IS NOT NULL)
SELECT *,
       last(productos_precio_lista) OVER w AS current_price,
       count(DISTINCT snapshot_date) OVER (PARTITION BY id_comercio, id_bandera, id_sucursal, id_producto) AS n_points
FROM r
WINDOW w AS (PARTITION BY id_comercio, id_bandera, id_sucursal, id_producto ORDER BY snapshot_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

POSITION_IN_PRODUCT_RANGE_SQL = _NEWEST_STORE_PRICES + """
SELECT id_producto, id_comercio, id_bandera, id_sucursal,
       count(productos_precio_lista) OVER w AS n, min(productos_precio_lista) OVER w AS lo,
       max(productos_precio_lista) OVER w AS hi,
       CASE WHEN productos_precio_lista IS NULL THEN NULL
            WHEN max(productos_precio_lista) OVER w = min(productos_precio_lista) OVER w THEN 0.0
            ELSE (productos_precio_lista - min(productos_precio_lista) OVER w)::DOUBLE
                 / (max(productos_precio_lista) OVER w - min(productos_precio_lista) OVER w)::DOUBLE
       END AS position
FROM sp WINDOW w AS (PARTITION BY id_producto)
"""

PRICES_WITHIN_DECILE_FENCES_SQL = _NEWEST_STORE_PRICES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY id_producto ORDER BY productos_precio_lista) - 1 AS pos,
             count(*) OVER (PARTITION BY id_producto) AS n
      FROM sp WHERE productos_precio_lista IS NOT NULL),
b AS (SELECT id_producto,
             max(CASE WHEN pos = floor(0.1 * n) THEN productos_precio_lista END) AS lo,
             max(CASE WHEN pos = floor(0.9 * n) THEN productos_precio_lista END) AS hi
      FROM r GROUP BY id_producto)
SELECT r.id_producto, id_comercio, id_bandera, id_sucursal, productos_precio_lista
FROM r JOIN b USING (id_producto)
WHERE productos_precio_lista >= lo - 1.5 * (hi - lo) AND productos_precio_lista <= hi + 1.5 * (hi - lo)
"""

PRICE_GRID_CELLS_SQL = _NEWEST_STORE_PRICES + """
SELECT id_producto, floor(sucursales_latitud::DOUBLE / 0.5)::BIGINT AS cell_lat,
       floor(sucursales_longitud::DOUBLE / 0.5)::BIGINT AS cell_lon, count(*) AS n,
       sum(productos_precio_lista)::DECIMAL(20,2) AS sum_price,
       avg(productos_precio_lista::DOUBLE) AS mean_price
FROM sp
WHERE sucursales_latitud IS NOT NULL AND sucursales_longitud IS NOT NULL
  AND productos_precio_lista IS NOT NULL
GROUP BY ALL
"""

PRICE_CHANGES_BETWEEN_DATES_SQL = """
WITH r AS (
  SELECT id_comercio, id_bandera, id_sucursal, id_producto, snapshot_date, productos_precio_lista AS price,
         lag(productos_precio_lista) OVER w AS prev_price, lag(snapshot_date) OVER w AS prev_date
  FROM prices WHERE productos_precio_lista IS NOT NULL
  WINDOW w AS (PARTITION BY id_comercio, id_bandera, id_sucursal, id_producto ORDER BY snapshot_date))
SELECT id_comercio, id_bandera, id_sucursal, id_producto, snapshot_date, prev_date, prev_price, price,
       (price - prev_price)::DOUBLE / prev_price::DOUBLE AS pct
FROM r WHERE prev_price IS NOT NULL AND price <> prev_price
"""

MERCHANT_DAY_COUNTS_SQL = """
SELECT id_comercio, snapshot_date, count(DISTINCT (id_bandera, id_sucursal)) AS n_stores,
       count(DISTINCT id_producto) AS n_products, count(*) AS n_prices,
       avg(productos_precio_lista::DOUBLE) AS avg_price
FROM prices GROUP BY ALL
"""

RECENT_OR_FLAGGED_OLD_PRICES_SQL = """
WITH r AS (SELECT p.* FROM prices p
           JOIN stores s USING (snapshot_date, id_comercio, id_bandera, id_sucursal)
           JOIN banners b USING (snapshot_date, id_comercio, id_bandera)),
f AS (SELECT *, max(snapshot_date) OVER (PARTITION BY id_producto) > DATE '2024-09-16' - 5 AS recent FROM r),
k AS (SELECT * FROM f WHERE NOT recent OR snapshot_date > DATE '2024-09-16' - 5)
SELECT id_producto, id_comercio, id_bandera, id_sucursal, snapshot_date, productos_precio_lista,
       NOT recent AS old,
       (DATE '2024-09-16' - max(snapshot_date) OVER (PARTITION BY id_producto))::INT AS age_days
FROM k
"""

NEWEST_RECENT_DATASETS_SQL = """
WITH r AS (SELECT * FROM datasets WHERE status = 'loaded' AND dataset_date > DATE '2024-09-16' - 5)
SELECT dataset, id_comercio, dataset_date FROM r
WHERE dataset_date = (SELECT max(dataset_date) FROM r r2
                      WHERE r2.id_comercio IS NOT DISTINCT FROM r.id_comercio)
"""

CHEAPEST_FEED_VS_LATEST_WEB_SQL = _NEWEST_STORE_PRICES + """,
f AS (SELECT printf('%013d', id_producto) AS ean, min(productos_precio_lista) AS feed_min
      FROM sp WHERE productos_ean = 1 GROUP BY 1),
o AS (SELECT o.*, h.retailer FROM observations o JOIN retailer_hosts h
        ON lower(h.host) = NULLIF(lower(regexp_extract(
             o.url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^/:?#]*)', 1)), '')),
w AS (SELECT ean, retailer, arg_max({'c': precio_centavos}, (fetched_at, id)).c AS cents
      FROM o GROUP BY ALL)
SELECT f.ean, w.retailer, f.feed_min, (w.cents::DECIMAL(20,0) / 100)::DECIMAL(20,2) AS web,
       (w.cents::DECIMAL(20,0) / 100)::DECIMAL(20,2)::DOUBLE / f.feed_min::DOUBLE AS ratio
FROM f JOIN w USING (ean) WHERE w.cents IS NOT NULL
"""

EXPORT_LABELS_SQL = """
WITH d AS (SELECT max(snapshot_date) AS dt FROM prices),
sp AS (SELECT p.id_producto, p.id_comercio, p.id_bandera, p.id_sucursal, p.productos_precio_lista,
              p.snapshot_date, s.sucursales_calle, s.sucursales_numero, b.comercio_bandera_nombre, b.comercio_cuit
       FROM prices p, d
       JOIN stores s ON s.snapshot_date = p.snapshot_date AND s.id_comercio = p.id_comercio
                   AND s.id_bandera = p.id_bandera AND s.id_sucursal = p.id_sucursal
       JOIN banners b ON b.snapshot_date = p.snapshot_date AND b.id_comercio = p.id_comercio
                   AND b.id_bandera = p.id_bandera
       WHERE p.snapshot_date = d.dt),
pr AS (SELECT cuit, min({'find': find, 'only_if_absent': only_if_absent}) AS p
       FROM merchant_rules WHERE rule = 'prefix' GROUP BY cuit),
a AS (SELECT sp.*, pr.p.find AS pfx, pr.p.only_if_absent AS oia,
             coalesce(sucursales_calle, '') || ' ' || coalesce(sucursales_numero, '') AS address
      FROM sp LEFT JOIN pr ON pr.cuit = sp.comercio_cuit)
SELECT id_producto, id_comercio, id_bandera, id_sucursal,
       CASE WHEN pfx IS NOT NULL AND (NOT coalesce(oia, false)
                                      OR NOT coalesce(contains(comercio_bandera_nombre, pfx), false))
            THEN pfx || ' ' || coalesce(comercio_bandera_nombre, '') ELSE comercio_bandera_nombre END AS banner_label,
       address,
       'https://www.google.com/maps/search/?api=1&query='
         || replace(replace(replace(url_encode(address), '%20', '+'), '%2A', '*'), '~', '%7E') AS map_url,
       '$ ' || translate(format('{:,.2f}', productos_precio_lista), ',.', '.,') AS price_label,
       ['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado'][dayofweek(snapshot_date) + 1]
         || ', ' || strftime(snapshot_date, '%d/%m/%Y') AS date_label
FROM a
"""

DESCRIPTION_WINNERS_OF_NEWEST_DATASETS_SQL = """
WITH l AS (""" + NEWEST_RECENT_DATASETS_SQL + """),
r AS (SELECT id_producto, trim(replace(productos_descripcion, chr(9), ' ')) AS d, productos_marca AS b
      FROM prices_wide WHERE dataset IN (SELECT dataset FROM l) AND productos_descripcion IS NOT NULL)
SELECT d AS productos_descripcion, w.id AS id_producto, w.b AS productos_marca
FROM (SELECT d, arg_min({'id': id_producto, 'b': b}, (id_producto, b IS NOT NULL, b)) AS w FROM r GROUP BY d)
"""

BASKET_PRICES_SQL = """
WITH b AS (SELECT id_producto FROM prices GROUP BY id_producto
           ORDER BY count(DISTINCT id_comercio) DESC, id_producto LIMIT 40)
SELECT p.id_producto, p.snapshot_date, p.id_comercio, p.id_bandera, p.id_sucursal, p.productos_precio_lista,
       s.sucursales_provincia, s.sucursales_latitud, s.sucursales_longitud
FROM prices p JOIN b USING (id_producto)
JOIN stores s USING (snapshot_date, id_comercio, id_bandera, id_sucursal)
"""

MAP_FEATURES_SQL = _NEWEST_STORE_PRICES + """
SELECT concat_ws('-', sp.id_producto, sp.id_comercio, sp.id_bandera, sp.id_sucursal) AS feature_id,
       sp.id_producto, sucursales_longitud::DOUBLE AS lon, sucursales_latitud::DOUBLE AS lat,
       productos_precio_lista::DOUBLE AS price, comercio_bandera_nombre AS banner,
       c.productos_descripcion AS description
FROM sp LEFT JOIN products c ON c.id_comercio = sp.id_comercio AND c.id_producto = sp.id_producto
WHERE sucursales_latitud IS NOT NULL AND sucursales_longitud IS NOT NULL
"""
