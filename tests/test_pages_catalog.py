"""Page extraction and catalog rules on small documents built here (made up for the tests)."""

import datetime as dt
from shelfprice.operators import pages as W

T = dt.datetime
CAP = "capture_id bigint, url string, fetched_at timestamp, status int, body string"

LD_GOOD = ('<script type="application/ld+json">{"@type": "Product", "name": "Yerba", '
           '"image": "i.jpg", "sku": "55", "offers": {"offers": [{"availability": '
           '"http://schema.org/OutOfStock"}]}}</script>')
LD_BROKEN = '<script type="application/ld+json">{"@type": "Product", "name": </script>'
LD_LIST_IMAGE = ('<script type="application/ld+json">{"@type": "Product", "name": "A", "image": ["x", "y"], '
                 '"offers": {"offers": []}}</script>')


def caps(spark, bodies, url="https://www.shop.example/p"):
    return spark.createDataFrame([(i, url, T(2024, 9, 2), 200, b) for i, b in enumerate(bodies)], CAP)


def test_meta_offers(spark):
    bodies = [
        '<meta property="product:price:amount" content="19.99"/><meta content="instock" property="product:availability">'
        '<meta property="product:retailer_item_id" content="779"><meta property="product:price:amount" content="1">',
        "<meta property='product:availability' content='oos'>",
        '<meta property="product:price:amount" content="1,5"><meta property="product:availability" content="instock">',
        '<meta property="product:price:amount" content="2.00"><meta property="product:availability" content="maybe">',
    ]
    got = {r.capture_id: (r.ean, r.cents, r.in_stock, r.error) for r in W.page_meta_offers(caps(spark, bodies)).collect()}
    assert got[0] == ("779", 1999, True, None)
    assert got[1] == (None, None, False, None)
    assert got[2][3] is not None and got[3][3] is not None


def test_json_ld_skips_broken_blocks_and_rejects_list_images(spark):
    got = {r.capture_id: r for r in W.page_json_ld_products(
        caps(spark, [LD_BROKEN + LD_GOOD, LD_LIST_IMAGE, "<p>nothing</p>"])).collect()}
    assert (got[0].name, got[0].image, got[0].sku, got[0].in_stock, got[0].error) == ("Yerba", "i.jpg", "55", False, None)
    assert got[1].error == "image is a list"
    assert got[2].error == "no json-ld"


def test_state_ean_takes_first_product_and_its_sku(spark):
    state = ('<template data-type="json" data-varname="__STATE__"><script>{'
             '"Product:b": {"__typename": "Product", "cacheId": "b"}, '
             '"Product:a": {"__typename": "Product", "cacheId": "a"}, '
             '"Product:a.items.1": {"__typename": "SKU", "ean": "2"}, '
             '"Product:a.items.0": {"__typename": "SKU", "ean": "1"}, '
             '"Product:b.items.0": {"__typename": "SKU", "ean": "9"}}</script></template>')
    bad = '<template data-varname="__STATE__"><script>{not json</script></template>'
    got = {r.capture_id: (r.ean, r.error) for r in W.page_state_eans(caps(spark, [state, bad])).collect()}
    assert got[0] == ("1", None)
    assert got[1][0] is None and got[1][1] is not None


def test_markup_page(spark):
    body = ('<div id="brandText"><span class="span_codigoplu">100</span> | EAN: '
            '<span class="span_codigoplu">779123</span></div><span class="atg_store_newPrice"> $1.234,56 </span>'
            '<div class="product_not_available">x</div><h1 class="product_page"> Caf&eacute; &amp; T&#233; </h1>'
            '<img class="zoomImage1" src="z.jpg"/>')
    r = W.page_markup_offers(caps(spark, [body, "<p>no code</p>"])).orderBy("capture_id").collect()
    assert (r[0].ean, r[0].cents, r[0].in_stock, r[0].name, r[0].image, r[0].error) == (
        "779123", 123456, False, "Café & Té", "z.jpg", None)
    assert r[1].error == "no ean"


def test_sitemap_unclosed_with_entities(spark):
    body = ('<?xml version="1.0"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
            '<url><loc> https://a.example/x&#x200B;y?a=1&amp;b=2 </loc></url><url><loc>https://a.example/z</loc>')
    got = sorted(r.url for r in W.sitemap_urls(caps(spark, [body, body])).collect())
    assert got == ["https://a.example/x​y?a=1&b=2", "https://a.example/z"]


def test_listing_first_direct_link(spark):
    body = ('<ul><li><div class="product_info_container"><span><a href="/deep">no</a></span>'
            '<a href="/p/1">one</a><a href="/other">x</a></div></li>'
            '<li><div class="x product_info_container"><a href="https://shop.example/p/2">two</a></div></li></ul>')
    got = sorted(r.url for r in W.listing_urls(caps(spark, [body], url="https://shop.example/list?page=1")).collect())
    assert got == ["https://shop.example/p/1", "https://shop.example/p/2"]


def test_sku_resolution(spark):
    answers = spark.createDataFrame(
        [("1", '[{"items": [{"ean": "a"}, {"ean": "a"}]}]'), ("2", '[{"items": [{"ean": "a"}, {"ean": "b"}]}]'),
         ("3", "[]")], "sku string, answer string")
    skus = spark.createDataFrame([(10, "1"), (11, "2"), (12, "3"), (13, "4")], "capture_id bigint, sku string")
    got = {r.capture_id: (r.ean, r.error is None) for r in W.sku_ean_resolve(skus, answers).collect()}
    assert got == {10: ("a", True), 11: (None, False), 12: (None, False), 13: (None, False)}


def test_route_by_host_and_canonical(spark):
    hosts = spark.createDataFrame([("dia", "diaonline.example", "meta", 1)],
                                  "retailer string, host string, recipe string, min_rows bigint")
    df = spark.createDataFrame(
        [(1, "https://DiaOnline.example/p/1", T(2024, 9, 2), 200, ""),
         (2, None, T(2024, 9, 2), 200, '<link href="https://diaonline.example/q" rel="canonical">'),
         (3, "https://other.example/x", T(2024, 9, 2), 200, ""),
         (4, None, T(2024, 9, 2), 200, "<p></p>")], CAP)
    got = {r.capture_id: (r.retailer, r.error) for r in W.page_route(df, hosts).collect()}
    assert got == {1: ("dia", None), 2: ("dia", None), 3: (None, "unknown host"), 4: (None, "no url")}
