"""Approximate answers checked against exact ones within their stated error."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import feed, web


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.id_producto: r for r in feed.approx_price_quantiles(spark, root).collect()}
    prices = (feed.product_store_prices(spark, root)
              .filter(F.col("productos_precio_lista").isNotNull())
              .groupBy("id_producto").agg(F.sort_array(F.collect_list("productos_precio_lista")).alias("p"))
              .collect())
    assert set(got) == {r.id_producto for r in prices}
    for r in prices:
        n = len(r.p)
        allowed = max(1, math.floor(0.01 * n))
        row = got[r.id_producto]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)  # 1-based rank of the exact value
            ranks = [i + 1 for i, v in enumerate(r.p) if v == value]
            assert ranks, (r.id_producto, q, value)
            assert min(abs(k - target) for k in ranks) <= allowed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_two_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    est = {r.source: r.estimate for r in web.approx_distinct_products(spark, root).collect()}
    lake_exact = feed.corpus_stats(spark, root).first().unique_products
    web_exact = web.distinct_products(spark, root).first().n
    assert abs(est["lake"] - lake_exact) <= 0.02 * lake_exact
    assert abs(est["web"] - web_exact) <= 0.02 * web_exact
