"""Streams and jobs that build on what earlier batches stored.

The pages, answers and feed lines here are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfprice.operators import observations as O
from shelfprice.operators import pages
from shelfprice.plans import feed, web
from shelfprice.streaming.feed_ingest import current_lines

from conftest import rows

CAPTURES = "capture_id long, url string, fetched_at timestamp, status int, body string"


def test_an_earlier_batch_answers_a_later_page(spark, tmp_path):
    hosts = spark.createDataFrame([("shop", "shop.example", "sku", 1)],
                                  "retailer string, host string, recipe string, min_rows long")
    answer = (1, "https://shop.example/api/products/search?fq=skuId:77", dt.datetime(2024, 9, 2, 8), 200,
              '[{"items":[{"ean":"7790001"}]}]')
    body = ('<meta property="product:price:amount" content="10.50"/>'
            '<meta property="product:availability" content="instock"/>'
            '<script type="application/ld+json">{"@type":"Product","name":"A","image":"i","sku":"77",'
            '"offers":{"offers":[{"availability":"http://schema.org/InStock"}]}}</script>')
    page = (2, "https://shop.example/a/p", dt.datetime(2024, 9, 3, 8), 200, body)
    table = lambda *captures: spark.createDataFrame(list(captures), CAPTURES)
    registry = spark.createDataFrame([], "url string, first_seen timestamp, last_seen timestamp")
    log = spark.createDataFrame([], O.OBSERVATION_SCHEMA)
    whole = pages.observations_extract(table(answer, page), hosts)
    state = str(tmp_path)
    for n, part in enumerate([answer, page]):
        web.run_daily_cycle(spark, table(part), hosts, registry, log, state, f"part-{n}").collect()
    kept = spark.read.parquet(os.path.join(state, "extracted"))
    assert [r.ean for r in whole.collect()] == ["7790001"]
    assert rows(kept, whole.columns) == rows(whole)


def test_a_new_revision_replaces_the_whole_file(spark):
    old = [("d", "s", "f", n, f"old {n}", 0) for n in (1, 2, 3, 4)]
    new = [("d", "s", "f", 1, "new 1", 1), ("d", "s", "f", 2, "new 2", 1), ("d", "s", "f", 2, "new 2", 1),
           ("d", "s", "f", 3, "new 3", 2)]
    other = [("d", "s", "g", 1, "kept", 0), ("d", "s", "headless", 2, "kept", 0)]
    raw = spark.createDataFrame(old + new + other,
                                "dump string, dataset string, file string, line_no long, text string, batch int"
                                ).withColumn("landed", F.lit("one"))
    assert rows(current_lines(raw), ["file", "line_no", "text"]) == [
        ("f", 1, "new 1"), ("f", 2, "new 2"), ("f", 3, "new 3"), ("g", 1, "kept"), ("headless", 2, "kept")]


def test_chosen_products_and_eans(spark, small):
    prices = feed.product_store_prices(spark, small)
    some = prices.first().id_producto
    assert rows(feed.product_store_prices(spark, small, [some])) == rows(prices.filter(prices.id_producto == some))
    history = web.product_history(spark, small)
    ean = history.first().ean
    assert rows(web.product_history(spark, small, [ean])) == rows(history.filter(history.ean == ean))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_brands_read_the_stored_catalog(spark, small):
    assert all("search_index/catalog" in f for f in web.brand_rollup(spark, small).inputFiles())
    assert rows(web._catalog(spark, small)) == rows(feed.product_catalog(spark, small))


def test_lines_are_not_shuffled_to_find_their_dataset(spark, small):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plans = [_plan(job(spark, small)) for job in (feed.feed_repair, feed.feed_dedup_first)]
    finally:
        spark.conf.set(limit, before)
    assert all("SortMergeJoin" not in p and "BroadcastHashJoin" in p for p in plans)
