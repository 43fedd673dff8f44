"""Damaged archives, whole-file encodings, replaced dates and page-reader edge cases.

The feed lines, archives and pages here are made up for the tests.
"""

import io
import os
import zipfile
from decimal import Decimal

from shelfprice.operators import pages, prices, search


def test_json_ld_block_with_other_offers_still_counts(spark):
    block = '<script type="application/ld+json">{}</script>'
    first = '{"@type":"Product","name":"A","image":"i","sku":"1","offers":[{"price":1}]}'
    second = '{"@type":"Product","name":"B","image":"i","sku":"2","offers":{"offers":[]}}'
    body = block.format("{broken") + block.format(first) + block.format(second)
    table = spark.createDataFrame([(1, 200, body)], "capture_id long, status int, body string")
    row = pages.page_json_ld_products(table).first()
    assert (row.name, row.sku, row.error) == ("A", "1", "missing offers")


def test_sitemap_urls_lose_all_white_space(spark):
    body = "<urlset><loc>\n\t http://a/x?b=1&amp;c=2 \r\n</loc><loc> </loc></urlset>"
    table = spark.createDataFrame([(1, 200, body)], "capture_id long, status int, body string")
    assert [r.url for r in pages.sitemap_urls(table).collect()] == ["http://a/x?b=1&c=2"]


def test_empty_page_is_an_error_and_not_a_success(spark):
    hosts = spark.createDataFrame([("shop", "shop.example", "meta")], "retailer string, host string, recipe string")
    rows = [(1, "https://shop.example/p", 200, ""), (2, "https://shop.example/q", 200, None)]
    table = spark.sql("select current_timestamp() fetched_at").crossJoin(
        spark.createDataFrame(rows, "capture_id long, url string, status int, body string"))
    got = pages.observations_extract(table, hosts)
    assert [r.error is None for r in got.collect()] == [False, False]
    assert tuple(pages.extraction_outcomes(table, hosts, got).first()) == ("shop", 0, 0, 2)


def test_prices_on_the_bound_stay(spark):
    rows = [(1, 1, 1, i, Decimal(p)) for i, p in enumerate(["10.00"] * 10 + ["10.02"] * 9 + ["10.05", "10.06"])]
    table = spark.createDataFrame(rows, "id_producto long, id_comercio int, id_bandera int, id_sucursal int, "
                                        "productos_precio_lista decimal(10,2)")
    kept = {r.productos_precio_lista for r in prices.price_outlier_filter(table).collect()}
    assert Decimal("10.05") in kept and Decimal("10.06") not in kept


def test_a_date_with_nothing_left_is_empty(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from shelfprice.plans.feed_load import feed_load, lake_table, loaded_dates
    from shelfprice.sources.tables import read_table

    rules = read_table(spark, small, "merchant_rules")
    lines = read_table(spark, small, "feed_lines")
    dump = lines.agg(F.min("dump")).first()[0]
    lines = lines.filter(F.col("dump") == dump)
    root = os.path.join(str(tmp_path), "lake")
    feed_load(spark, lines, rules, root)
    assert loaded_dates(spark, root) and lake_table(spark, root, "prices").count() > 0
    feed_load(spark, lines.filter("file = 'productos.csv'"), rules, root)
    assert loaded_dates(spark, root) == [] and lake_table(spark, root, "prices").count() == 0


def test_prices_are_whole_cents_and_an_empty_one_is_none(spark):
    amounts = ["19.99", "19.990", "19.999", "20", "x", ""]
    pages_with = [(i, 200, f'<meta property="product:price:amount" content="{a}"/><meta property="product:availability" content="oos"/>')
                  for i, a in enumerate(amounts)]
    table = spark.createDataFrame(pages_with, "capture_id long, status int, body string")
    got = sorted(pages.page_meta_offers(table).select("capture_id", "cents", "error").collect())
    assert [tuple(r)[1:] for r in got] == [(1999, None), (1999, None), (None, "bad price"), (2000, None)] + [(None, "bad price")] * 2
    texts = [(" ", None), ("$1.234,56", None), (None, None), ("soon", "bad price")]
    fields = spark.createDataFrame([("779", t, False, "n", "i") for t, _ in texts], pages.MARKUP_TYPE)
    typed = pages.markup_offer_fields({c: fields[c] for c in fields.columns})
    assert [tuple(r) for r in fields.select(typed["cents"], typed["error"]).collect()] == [
        (123456 if t == "$1.234,56" else None, error) for t, error in texts]


def test_a_product_without_brand_has_none_in_its_answer(spark):
    products = spark.createDataFrame([(1, 7, "a", None), (2, 7, "b", "X")], "id_comercio int, id_producto long, "
                                     "productos_descripcion string, productos_marca string")
    scores = spark.createDataFrame([(1, 1, 7, 2.0)], "query_id long, id_comercio int, id_producto long, score double")
    answer = search.product_search(products, scores).first()
    assert (answer.descriptions, answer.brands, answer.n_merchants) == (["a", "b"], ["X"], 2)
