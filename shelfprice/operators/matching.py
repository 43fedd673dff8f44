"""Linking records that mean the same product: by text, and by repaired barcodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import staged
from .search import tokens

PRODUCT = ["id_comercio", "id_producto"]
SIZE = ["productos_cantidad_presentacion", "productos_unidad_medida_presentacion"]


def internal_product_match(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """The barcode product that each product under a merchant's internal id resembles most.

    A product is a barcode one if any of its prices says so. Two match if they come in the same
    size and share at least 0.8 of their words. Texts with that many words in common also share one
    of the rarest words of each, all but 0.8 of them and one more: only texts that do
    are compared, and each different text once.
    """
    coded = (prices.groupBy(*PRODUCT).agg(F.max(F.coalesce(F.col("productos_ean") == 1, F.lit(False))).alias("_coded")))
    words = F.array_sort(F.array_distinct(tokens(F.concat_ws(" ", "productos_descripcion", "productos_marca"))))
    rows = staged(catalog.select(*PRODUCT, *SIZE, words.alias("words")).join(coded, PRODUCT, "left")
                  .withColumn("_coded", F.coalesce("_coded", F.lit(False))))
    # Of equal texts the product with the smallest id is the match.
    texts = staged(rows.filter((F.size("words") > 0) & F.col(SIZE[0]).isNotNull() & F.col(SIZE[1]).isNotNull())
                   .groupBy(*SIZE, "words", "_coded").agg(F.min(F.struct("id_producto", "id_comercio")).alias("first")))
    single = texts.withColumn("word", F.explode("words"))
    counts = single.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "word"))), 1,
                     F.size("words") - F.ceil(F.size("words") * F.lit(4) / 5).cast("int") + 1)
    keyed = (single.join(counts, "word").groupBy(*SIZE, "words", "_coded", "first").agg(rarest.alias("_rare"))
             .select(*SIZE, "words", "_coded", "first", F.explode("_rare.word").alias("word")))
    ours = keyed.filter("NOT _coded").select(*SIZE, "word", F.col("words").alias("ours"))
    theirs = keyed.filter("_coded").select(*SIZE, "word", "words", "first")
    both, either = F.size(F.array_intersect("ours", "words")), F.size(F.array_union("ours", "words"))
    best = F.min(F.struct((-both / either).alias("s"), "first")).alias("best")
    matches = (ours.join(theirs, [*SIZE, "word"]).filter(both * 5 >= either * 4)
               .groupBy(*SIZE, "ours").agg(best).withColumnRenamed("ours", "words"))
    return (rows.filter("NOT _coded").join(matches, [*SIZE, "words"], "left")
            .select(*PRODUCT, F.col("best.first.id_producto").alias("match_producto"),
                    F.col("best.first.id_comercio").alias("match_comercio"), (-F.col("best.s")).alias("similarity")))


def gtin13(ean: Column) -> Column:
    """A barcode in 13 digits; null unless it has only digits and ends in the right check digit."""
    digits = F.regexp_extract(ean, r"\A0*([1-9][0-9]{0,12})\z", 1)
    padded = F.lpad(digits, 13, "0")
    weighed = sum(F.substring(padded, k + 1, 1).try_cast("int") * (3 if k % 2 else 1) for k in range(13))
    return F.when((digits != "") & (weighed % 10 == 0), padded)


def ean_repair(obs: DataFrame) -> DataFrame:
    """The repaired barcode of each page and barcode in the web price log.

    A valid barcode is brought to 13 digits (``ok`` if it was, else ``padded``). An invalid one gets
    the page's most observed valid barcode (``by_page``), or none (``unknown``).
    """
    seen = obs.groupBy("url", "ean").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_form", gtin13(F.col("ean")))
    usual = (seen.filter("_form IS NOT NULL").groupBy("url", "_form").agg(F.sum("n_rows").alias("_n"))
             .groupBy("url").agg(F.min(F.struct(-F.col("_n"), F.col("_form").alias("form"))).alias("_usual")))
    status = (F.when(F.col("_form") == F.col("ean"), "ok").when(F.col("_form").isNotNull(), "padded")
              .when(F.col("_usual").isNotNull(), "by_page").otherwise("unknown"))
    return seen.join(usual, "url", "left").select(
        "url", "ean", F.coalesce("_form", "_usual.form").alias("gtin"), status.alias("status"), "n_rows")


# DuckDB statement of the barcode repair over the web price log, used to test it.
REPAIRED_BARCODES_PER_PAGE_SQL = """
WITH s AS (SELECT url, ean, count(*) AS n, lpad(ltrim(ean, '0'), 13, '0') AS p FROM observations GROUP BY url, ean),
f AS (SELECT url, ean, n, CASE WHEN regexp_full_match(ean, '0*[1-9][0-9]{0,12}')
        AND list_sum([p[k]::INT * (CASE WHEN k % 2 = 0 THEN 3 ELSE 1 END) FOR k IN range(1, 14)
                      IF regexp_full_match(p, '[0-9]{13}')]) % 10 = 0 THEN p END AS form FROM s),
u AS (SELECT url, arg_min(form, (-t, form)) AS usual
      FROM (SELECT url, form, sum(n) AS t FROM f WHERE form IS NOT NULL GROUP BY url, form) GROUP BY url)
SELECT url, ean, coalesce(form, usual), CASE WHEN form = ean THEN 'ok' WHEN form IS NOT NULL THEN 'padded'
       WHEN usual IS NOT NULL THEN 'by_page' ELSE 'unknown' END, n FROM f LEFT JOIN u USING (url)
"""
