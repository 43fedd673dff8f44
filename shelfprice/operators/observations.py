"""The web price log: latest prices, histories, metadata, URL registry, health.

``observations(id, ean, fetched_at, precio_centavos, in_stock, url,
warc_record_id, parser_version, name, image_url)`` is append-only. "Latest"
means different things to different readers, and each function keeps its own
rule. Per-EAN picks use aggregations (``max_by``) that combine map-side, so
one very popular EAN does not overload a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast

# Full schema of the log; older rows lack the last four columns and in_stock.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ean", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("precio_centavos", T.LongType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("warc_record_id", T.StringType()),
    T.StructField("parser_version", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("image_url", T.StringType()),
])

HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/:?#]*)"


def url_host(url) -> Column:
    """Lower-cased host of a URL (null when the URL has no scheme and host)."""
    u = F.col(url) if isinstance(url, str) else url
    h = F.lower(F.regexp_extract(u, HOST_PATTERN, 1))
    return F.when(h != "", h)


def with_retailer(obs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Attach the retailer whose host equals the URL's host; drop other rows."""
    h = bounded_broadcast(hosts.select("retailer", F.lower("host").alias("_host")))
    return obs.withColumn("_host", url_host("url")).join(h, "_host").drop("_host")


def retailers_containing(url: Column, hosts: list[tuple[str, str]], case_insensitive: bool = False) -> Column:
    """Array of retailers whose host occurs in ``url`` (a literal expression per host)."""
    target = F.lower(url) if case_insensitive else url
    hits = [F.when(target.contains(h.lower() if case_insensitive else h), F.lit(r)) for r, h in hosts]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def host_list(hosts: DataFrame) -> list[tuple[str, str]]:
    """The retailer host table as a Python list: one row per retailer site that is followed."""
    return [(r["retailer"], r["host"]) for r in hosts.select("retailer", "host").collect()]


def latest_price_by_retailer(obs: DataFrame, hosts: DataFrame) -> DataFrame:
    """The newest observation of each EAN at each retailer, null prices included."""
    rows = with_retailer(obs, hosts)
    pick = F.max_by(F.struct("id", "fetched_at", "precio_centavos", "in_stock"),
                    F.struct("fetched_at", "id"))
    return (rows.groupBy("ean", "retailer").agg(pick.alias("_l"))
            .select("ean", "retailer", "_l.id", "_l.fetched_at", "_l.precio_centavos", "_l.in_stock"))


def ean_page(obs: DataFrame, hosts: DataFrame, eans: list[str]) -> DataFrame:
    """Name, image, latest offer and price history of the given EANs at each retailer that sells them."""
    chosen = obs.filter(F.col("ean").isin(list(eans)))
    newest = F.max_by(F.struct("url", "fetched_at", "precio_centavos", "in_stock"), F.struct("fetched_at", "id"))
    offers = (with_retailer(chosen, hosts).groupBy("ean", "retailer")
              .agg(newest.alias("_l"), F.count(F.lit(1)).alias("n_observations")))
    sites = bounded_broadcast(hosts.select("retailer", F.lower("host").alias("host")))
    series = retailer_price_series(chosen).join(sites, "host").drop("host")
    shown = product_display_meta(chosen).select("ean", "name", "image_url")
    return (offers.join(shown, "ean", "left").join(series, ["ean", "retailer"], "left")
            .select("ean", "retailer", "name", "image_url", "_l.*", "n_observations", "points"))


def product_history(obs: DataFrame) -> DataFrame:
    """All observations of each EAN, oldest first, numbered from 1.

    The number is the count of the EAN's rows in earlier hours plus the row's
    position within its hour, so the window only ever spans one EAN-hour and a
    very popular EAN is spread over many tasks.
    """
    rows = obs.withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    per_hour = rows.groupBy("ean", "_hour").agg(F.count(F.lit(1)).alias("_c"))
    before = per_hour.withColumn(
        "_before", F.coalesce(F.sum("_c").over(
            Window.partitionBy("ean").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).drop("_c")
    w = Window.partitionBy("ean", "_hour").orderBy("fetched_at", "id")
    return (rows.join(before, ["ean", "_hour"])
            .withColumn("seq", (F.col("_before") + F.row_number().over(w)).cast("long"))
            .select("ean", "seq", "id", "fetched_at", "precio_centavos", "in_stock", "url",
                    "parser_version"))


def product_display_meta(obs: DataFrame) -> DataFrame:
    """Per EAN the newest observation with a non-empty name and image."""
    ok = obs.filter(F.col("name").isNotNull() & (F.col("name") != "")
                    & F.col("image_url").isNotNull() & (F.col("image_url") != ""))
    pick = F.max_by(F.struct("id", "fetched_at", "name", "image_url"), F.struct("fetched_at", "id"))
    return ok.groupBy("ean").agg(pick.alias("_l")).select(
        "ean", "_l.id", "_l.fetched_at", "_l.name", "_l.image_url")


def retailer_price_series(obs: DataFrame) -> DataFrame:
    """Per EAN and URL host, the time-ordered prices in currency units."""
    point = F.when(F.col("precio_centavos").isNotNull(), F.struct(
        F.col("fetched_at"), F.col("id"),
        (F.col("precio_centavos").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)").alias("price")))
    grouped = (obs.withColumn("host", url_host("url"))
               .groupBy("ean", "host").agg(F.collect_list(point).alias("_p")))
    return grouped.select("ean", "host", F.transform(
        F.array_sort("_p"), lambda p: F.struct(p["fetched_at"].alias("fetched_at"),
                                               p["price"].alias("price"))).alias("points"))


def ean_as_integer(ean: Column) -> Column:
    return F.when(ean.rlike(r"^[0-9]{1,19}$"), ean.try_cast("bigint"))


def latest_metadata(obs: DataFrame) -> DataFrame:
    """Rows at each EAN's newest time (ties kept), then unnamed rows dropped."""
    newest = obs.groupBy("ean").agg(F.max("fetched_at").alias("fetched_at"))
    return (obs.join(newest, ["ean", "fetched_at"], "left_semi")
            .filter(F.col("name").isNotNull())
            .select("id", "ean", ean_as_integer(F.col("ean")).alias("ean_int"), "fetched_at",
                    "name", "image_url", "precio_centavos"))


def distinct_products(obs: DataFrame) -> DataFrame:
    """Exact number of distinct EAN strings."""
    return obs.agg(F.count_distinct("ean").alias("n"))


def freshness_check(obs: DataFrame, hosts: DataFrame, saved_lists: DataFrame | None,
                    as_of, window_hours: int = 25, min_lists: int = 3) -> DataFrame:
    """Rows per retailer in the last ``window_hours`` against its minimum; lists too.

    ``saved_lists`` holds saved best-seller lists with ``run_at``. Every row of
    the answer carries ``healthy``: true only when every check passes.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {window_hours} HOURS")
    hl = host_list(hosts)
    recent = obs.filter((F.col("fetched_at") > start) & (F.col("fetched_at") <= end))
    counts = (recent.select(F.explode(retailers_containing(F.col("url"), hl)).alias("retailer"))
              .groupBy("retailer").agg(F.count(F.lit(1)).alias("n_rows")))
    per_retailer = (hosts.select("retailer", "min_rows").join(counts, "retailer", "left")
                    .select("retailer", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                            F.col("min_rows").cast("long")))
    if saved_lists is not None:
        n_lists = saved_lists.filter((F.col("run_at") > start) & (F.col("run_at") <= end)).agg(
            F.count(F.lit(1)).alias("n_rows"))
        per_retailer = per_retailer.unionByName(n_lists.select(
            F.lit("bestsellers").alias("retailer"), F.col("n_rows").cast("long"),
            F.lit(min_lists).cast("long").alias("min_rows")))
    checked = per_retailer.withColumn("ok", F.col("n_rows") >= F.col("min_rows"))
    # One row per retailer plus the lists row, so one window spans the answer.
    everything = Window.partitionBy(F.lit(0))
    return checked.select("retailer", "n_rows", "min_rows", "ok",
                          F.bool_and("ok").over(everything).alias("healthy"))


def url_registry_upsert(old: DataFrame, new_urls: DataFrame, as_of) -> DataFrame:
    """New URLs get both stamps; known ones keep first_seen and move last_seen."""
    ts = F.lit(as_of).cast("timestamp")
    seen = new_urls.select("url").distinct().withColumn("_seen", F.lit(True))
    j = old.join(seen, "url", "full")
    return j.select(
        "url",
        F.when(F.col("first_seen").isNull(), ts).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(F.col("_seen"), ts).otherwise(F.col("last_seen")).alias("last_seen"))


def url_frontier(registry: DataFrame, hosts: DataFrame, as_of, days: int = 60,
                 seed: int = 0) -> DataFrame:
    """URLs to fetch per retailer: containing its host and seen within ``days``.

    ``fetch_order`` is a seeded hash of the URL, a shuffled order that needs no
    window over a retailer's whole list.
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    hl = host_list(hosts)
    return (registry.filter(F.col("last_seen") > cutoff)
            .select(F.explode(retailers_containing(F.col("url"), hl)).alias("retailer"),
                    "url", "last_seen")
            .withColumn("fetch_order", F.xxhash64(F.col("url"), F.lit(seed))))


def read_log(spark, path: str) -> DataFrame:
    """Read the day-partitioned log with the full schema; old rows get nulls."""
    schema = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("day", T.DateType()),
                                                       T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def observations_append(batch: DataFrame, path: str, batch_id: str) -> None:
    """Append one batch to the log, partitioned by UTC day.

    The batch lands in its own ``batch=<id>`` sub-partitions with dynamic
    overwrite, so writing the same batch again replaces it instead of adding
    its rows twice.
    """
    cols = [F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in OBSERVATION_SCHEMA.fields]
    (batch.select(*cols)
     .withColumn("day", F.to_date("fetched_at"))
     .withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def as_timestamp(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


# DuckDB statements of the log queries, used to test them.
DISTINCT_EAN_COUNT_SQL = "SELECT count(DISTINCT ean) AS n FROM observations"

_HOST_SQL = "lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^@/?#]*@)?([^/:?#]*)', 2))"

NEWEST_PRICE_PER_EAN_AND_RETAILER_SQL = f"""
SELECT ean, retailer, id, fetched_at, precio_centavos, in_stock
FROM (SELECT o.*, h.retailer,
             row_number() OVER (PARTITION BY o.ean, h.retailer ORDER BY o.fetched_at DESC, o.id DESC) AS rn
      FROM observations o JOIN retailer_hosts h ON {_HOST_SQL} = lower(h.host)) t
WHERE rn = 1
"""

NEWEST_NAMED_WITH_IMAGE_SQL = """
SELECT ean, id, fetched_at, name, image_url
FROM (SELECT *, row_number() OVER (PARTITION BY ean ORDER BY fetched_at DESC, id DESC) AS rn
      FROM observations
      WHERE name IS NOT NULL AND name <> '' AND image_url IS NOT NULL AND image_url <> '') t
WHERE rn = 1
"""

NEWEST_ROWS_THEN_NAMED_SQL = """
SELECT id, ean,
       CASE WHEN regexp_full_match(ean, '[0-9]{1,19}') THEN TRY_CAST(ean AS BIGINT) END AS ean_int,
       fetched_at, name, image_url, precio_centavos
FROM observations o
WHERE fetched_at = (SELECT max(fetched_at) FROM observations o2 WHERE o2.ean = o.ean)
  AND name IS NOT NULL
"""

HISTORY_IN_ORDER_SQL = """
SELECT ean, row_number() OVER (PARTITION BY ean ORDER BY fetched_at, id) AS seq,
       id, fetched_at, precio_centavos, in_stock, url, parser_version
FROM observations
"""

PRICE_POINTS_PER_EAN_AND_HOST_SQL = """
WITH o AS (SELECT *, NULLIF(lower(regexp_extract(
                   url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^/:?#]*)', 1)), '') AS host
           FROM observations)
SELECT ean, host,
       coalesce(list({'fetched_at': fetched_at,
                      'price': (precio_centavos::DECIMAL(20,0) / 100)::DECIMAL(20,2)}
                     ORDER BY fetched_at, id) FILTER (WHERE precio_centavos IS NOT NULL), []) AS points
FROM o GROUP BY ean, host
"""

# The frontier's URLs (its fetch order is free, so it is left out).
FRONTIER_URLS_SQL = """
SELECT h.retailer, r.url, r.last_seen
FROM url_registry r JOIN retailer_hosts h ON contains(r.url, h.host)
WHERE r.last_seen > TIMESTAMP '2024-09-16 00:00:00' - INTERVAL 60 DAY
"""
