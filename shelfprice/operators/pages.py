"""Extraction of prices from stored web pages.

Input is a table of stored responses ``captures(capture_id, url, fetched_at,
status, body)``. Flat structures (meta tags, JSON-LD and state scripts,
sitemap ``<loc>`` entries, JSON answers) are read with column expressions;
only pages whose fields depend on element nesting (listings and the markup
recipe) go through an Arrow-batched pandas UDF with the standard HTML parser.
Failures are values in an ``error`` column, never exceptions.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions import html as H
from ..functions.joins import bounded_broadcast
from ..session import ship_package
from .observations import url_host

IN_STOCK = "http://schema.org/InStock"
OUT_OF_STOCK = "http://schema.org/OutOfStock"
PARSER_VERSION = 5


def ok_pages(captures: DataFrame) -> DataFrame:
    """Successful captures with a body."""
    return captures.filter((F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != ""))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


# ------------------------------------------------------------------- routing

def canonical_link(body: Column) -> Column:
    links = F.filter(H.tags(body, "link"), lambda t: H.has_attr_value(t, "rel", "canonical"))
    return H.attr(_first(links), "href")


def page_route(captures: DataFrame, hosts: DataFrame) -> DataFrame:
    """Retailer of each capture by exact host; the canonical link stands in for a missing URL."""
    h = bounded_broadcast(hosts.select("retailer", F.lower("host").alias("_host"), "recipe"))
    rows = captures.withColumn("page_url", F.coalesce(F.col("url"), canonical_link(F.col("body"))))
    rows = rows.withColumn("_host", url_host("page_url")).join(h, "_host", "left").drop("_host")
    return rows.withColumn("error", F.when(F.col("page_url").isNull(), F.lit("no url"))
                           .when(F.col("retailer").isNull(), F.lit("unknown host")))


# -------------------------------------------------------------- meta offers

def meta_content(body: Column, prop: str) -> Column:
    """Content of the first ``<meta>`` whose property is ``prop``."""
    metas = F.filter(H.tags(body, "meta"), lambda t: H.attr(t, "property") == prop)
    first = _first(metas)
    return F.when(first.isNotNull(), F.coalesce(H.attr(first, "content"), F.lit("")))


def exact_cents(amount: Column) -> Column:
    """A decimal amount as exact integer cents (19.99 -> 1999); null if it is not a whole number of them."""
    a = F.trim(amount)
    return F.when(a.rlike(r"^[0-9]+(\.[0-9]{1,2}0*)?$"),
                  (a.try_cast("decimal(20,2)") * F.lit(100)).cast("bigint"))


def meta_offer_fields(body: Column) -> dict[str, Column]:
    """Price, availability and EAN read from a page's product meta tags."""
    amount = meta_content(body, "product:price:amount")
    avail = meta_content(body, "product:availability")
    cents = exact_cents(amount)
    stock = F.when(avail == "instock", F.lit(True)).when(avail == "oos", F.lit(False))
    price_error = F.when(amount.isNotNull() & cents.isNull(), F.lit("bad price"))
    stock_error = F.when(stock.isNull(), F.lit("bad availability"))
    return {"ean": meta_content(body, "product:retailer_item_id"), "cents": cents, "in_stock": stock,
            "error": F.coalesce(price_error, stock_error), "price_error": price_error,
            "stock_error": stock_error}


def page_meta_offers(captures: DataFrame) -> DataFrame:
    """Price, availability and EAN from the product meta tags of each page."""
    rows = ok_pages(captures).filter(F.col("body").contains("<meta"))
    f = meta_offer_fields(F.col("body"))
    return rows.select("capture_id", *[c.alias(n) for n, c in f.items()])


# ------------------------------------------------------------------ JSON-LD

# Values of any shape can be read as text, so only a block that is not JSON is corrupt.
LD_SCHEMA = "struct<`@type`:string,name:string,image:string,sku:string,_corrupt:string>"
LD_OFFERS = "struct<offers:struct<offers:array<struct<availability:string>>>>"
LD_IMAGE_LIST = "struct<image:array<string>>"


def json_ld_fields(body: Column) -> dict[str, Column]:
    """Name, image, SKU and stock from the first parseable Product JSON-LD block."""
    blocks = F.regexp_extract_all(
        body, F.lit(r"(?is)<script[^>]*type\s*=\s*[\"']application/ld\+json[\"'][^>]*>(.*?)</script>"), 1)
    parsed = F.transform(blocks, lambda s: F.struct(
        F.from_json(s, LD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}).alias("j"),
        F.from_json(s, LD_IMAGE_LIST).alias("img"),
        F.from_json(s, LD_OFFERS)["offers"].alias("offers"),
        s.alias("raw")))
    good = F.filter(parsed, lambda p: p["j"].isNotNull() & p["j"]["_corrupt"].isNull()
                    & (p["j"]["@type"] == "Product"))
    prod = _first(good)
    j = prod["j"]
    offers = prod["offers"]["offers"]
    first_avail = _first(offers)["availability"]
    stock = F.when(first_avail == IN_STOCK, F.lit(True)).when(first_avail == OUT_OF_STOCK, F.lit(False))
    image_is_list = prod["img"]["image"].isNotNull()
    error = (F.when(prod.isNull(), F.lit("no json-ld"))
             .when(j["name"].isNull(), F.lit("missing name"))
             .when(image_is_list, F.lit("image is a list"))
             .when(j["image"].isNull(), F.lit("missing image"))
             .when(offers.isNull(), F.lit("missing offers"))
             .when(F.size(offers) == 0, F.lit("empty offers"))
             .when(stock.isNull(), F.lit("bad availability")))
    return {"name": j["name"], "image": F.when(~image_is_list, j["image"]), "sku": j["sku"],
            "in_stock": stock, "error": error}


def page_json_ld_products(captures: DataFrame) -> DataFrame:
    """Name, image, SKU and stock from the first parseable Product JSON-LD block."""
    f = json_ld_fields(F.col("body"))
    return ok_pages(captures).select("capture_id", *[c.alias(n) for n, c in f.items()])


# ---------------------------------------------------------------- page state

STATE_SCHEMA = "map<string,struct<__typename:string,cacheId:string,ean:string>>"


STATE_TEMPLATE = r"(?is)<template[^>]*data-varname\s*=\s*[\"']__STATE__"


def state_ean_fields(body: Column) -> dict[str, Column]:
    """EAN from the embedded ``__STATE__`` object: the product's first SKU entry."""
    raw = F.regexp_extract(
        body,
        r"(?is)<template[^>]*data-varname\s*=\s*[\"']__STATE__[\"'][^>]*>\s*(?:<script[^>]*>)?(.*?)(?:</script>\s*)?</template>", 1)
    state = F.from_json(raw, STATE_SCHEMA)
    entries = F.array_sort(F.map_entries(state))
    product = _first(F.filter(entries, lambda e: e["key"].startswith("Product:")
                              & (e["value"]["__typename"] == "Product")))
    cache = product["value"]["cacheId"]
    sku = _first(F.filter(entries, lambda e: (e["value"]["__typename"] == "SKU")
                          & e["key"].startswith(F.concat(F.lit("Product:"), cache))))
    ean = sku["value"]["ean"]
    error = (F.when(~body.rlike(STATE_TEMPLATE), F.lit("no state"))
             .when(state.isNull(), F.lit("bad state"))
             .when(product.isNull(), F.lit("no product"))
             .when(cache.isNull() | sku.isNull(), F.lit("no sku"))
             .when(ean.isNull(), F.lit("no ean")))
    return {"ean": F.when(error.isNull(), ean), "error": error}


def page_state_eans(captures: DataFrame) -> DataFrame:
    """EAN from the embedded ``__STATE__`` object of pages that hold one."""
    rows = ok_pages(captures).filter(F.col("body").rlike(STATE_TEMPLATE))
    f = state_ean_fields(F.col("body"))
    return rows.select("capture_id", *[c.alias(n) for n, c in f.items()])


# -------------------------------------------------------------- SKU answers

SKU_ANSWER_SCHEMA = "array<struct<items:array<struct<ean:string>>>>"


def sku_answers(captures: DataFrame) -> DataFrame:
    """The newest stored SKU search answer per SKU."""
    sku = F.regexp_extract("url", r"fq=skuId:([^&]+)", 1)
    rows = (ok_pages(captures).filter(F.col("url").contains("fq=skuId:"))
            .withColumn("sku", sku).filter(F.col("sku") != ""))
    return newest_sku_answers(rows.select("sku", F.struct("fetched_at", "capture_id").alias("stored"),
                                          F.col("body").alias("answer")))


def newest_sku_answers(answers: DataFrame) -> DataFrame:
    """One answer per SKU: the one fetched last; ``stored`` tells when and by which capture."""
    return answers.groupBy("sku").agg(F.max("stored").alias("stored"), F.max_by("answer", "stored").alias("answer"))


def parsed_sku_answers(answers: DataFrame) -> DataFrame:
    """(sku, _a): each SKU's newest answer parsed into its result list."""
    return answers.select("sku", F.from_json("answer", SKU_ANSWER_SCHEMA).alias("_a"))


def sku_answer_fields(answer: Column) -> dict[str, Column]:
    """EAN of the first item of the first result, when all its items agree."""
    items = _first(answer)["items"]
    ean = _first(items)["ean"]
    agree = F.forall(items, lambda i: i["ean"] == ean)
    error = (F.when(answer.isNull(), F.lit("no sku answer"))
             .when(F.size(answer) == 0, F.lit("no result"))
             .when(items.isNull() | (F.size(items) == 0), F.lit("no item"))
             .when(ean.isNull() | ~F.coalesce(agree, F.lit(False)), F.lit("items disagree")))
    return {"ean": F.when(error.isNull(), ean), "error": error}


def sku_ean_resolve(skus: DataFrame, answers: DataFrame) -> DataFrame:
    """EAN of the first item of the first result for each page's SKU.

    ``skus`` has (capture_id, sku). No answer, no result, no item, or items of
    the first result that disagree are errors.
    """
    j = skus.join(parsed_sku_answers(answers), "sku", "left")
    f = sku_answer_fields(F.col("_a"))
    return j.select("capture_id", "sku", *[c.alias(n) for n, c in f.items()])


# -------------------------------------------------------------- sitemaps

def sitemap_urls(captures: DataFrame) -> DataFrame:
    """Every ``<loc>`` of every stored sitemap, entities decoded, distinct.

    Each ``<loc>`` is cut out on its own, so an unclosed document still yields
    all its entries.
    """
    ship_package()
    rows = ok_pages(captures).filter(F.col("body").contains("<urlset"))
    locs = rows.select(F.explode(F.regexp_extract_all(
        "body", F.lit(r"(?is)<loc>(.*?)</loc>"), 1)).alias("loc"))
    return (locs.select(F.regexp_replace(H.html_unescape("loc"), r"(?U)^\s+|\s+$", "").alias("url"))
            .filter(F.col("url") != "").distinct())


# -------------------------------------------------------- nested markup (UDF)

def _listing_links(body: str, base: str) -> list[str]:
    root = H.parse_tree(body)
    out = []
    for node in root.walk():
        if "product_info_container" in node.classes():
            for child in node.children:
                if child.tag == "a":
                    href = child.attrs.get("href")
                    if href is not None:
                        out.append(urljoin(base, href))
                    break
    return out


@pandas_udf(T.ArrayType(T.StringType()))
def listing_links(body: pd.Series, url: pd.Series) -> pd.Series:
    """Hrefs of the first direct ``<a>`` child of each product container, absolute."""
    res = []
    for b, u in zip(body, url):
        host = ""
        if u:
            rest = u.split("://", 1)[-1]
            host = rest.split("/", 1)[0]
        res.append(_listing_links(b or "", f"https://{host}/"))
    return pd.Series(res)


def listing_urls(captures: DataFrame) -> DataFrame:
    """Product links of stored listing pages, made absolute, distinct."""
    ship_package()
    rows = ok_pages(captures).filter(F.col("body").contains("product_info_container"))
    return (rows.select(F.explode(listing_links("body", "url")).alias("url")).distinct())


def _markup_fields(body: str) -> tuple:
    root = H.parse_tree(body)
    ean = None
    price_text = None
    not_available = False
    name = None
    image = None
    for node in root.walk():
        cls = node.classes()
        if node.attrs.get("id") == "brandText" and ean is None and "| EAN: " in node.text():
            spans = [n for n in node.walk() if "span_codigoplu" in n.classes()]
            if len(spans) >= 2:
                ean = spans[1].text().strip()
        if "atg_store_newPrice" in cls and price_text is None:
            price_text = node.text()
        if "product_not_available" in cls:
            not_available = True
        if node.tag == "h1" and "product_page" in cls and name is None:
            name = node.text().strip()
        if "zoomImage1" in cls and image is None:
            image = node.attrs.get("src")
    return ean, price_text, not_available, name, image


MARKUP_TYPE = T.StructType([
    T.StructField("ean", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("not_available", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("image", T.StringType()),
])


@pandas_udf(MARKUP_TYPE)
def markup_fields(body: pd.Series) -> pd.DataFrame:
    """Selector fields of a markup product page (text only; typing is done in Spark)."""
    rows = [_markup_fields(b or "") for b in body]
    return pd.DataFrame(rows, columns=[f.name for f in MARKUP_TYPE.fields])


def peso_text_cents(text: Column) -> Column:
    """'$1.234,56' -> 123456 cents; null when absent or not a price."""
    t = F.regexp_replace(F.trim(text), r"[$\s ]", "")
    num = F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(num.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"),
                  (num.try_cast("decimal(20,2)") * F.lit(100)).cast("bigint"))


def markup_offer_fields(m: Column) -> dict[str, Column]:
    """Typed EAN, price, stock, name and image from the selector texts of a markup page."""
    cents = peso_text_cents(m["price_text"])
    missing_ean = m["ean"].isNull() | (m["ean"] == "")
    # An element without text is as good as none.
    priced = F.coalesce(~m["price_text"].rlike(r"^\s*$"), F.lit(False))
    return {"ean": F.when(~missing_ean, m["ean"]), "cents": cents, "in_stock": ~m["not_available"],
            "name": m["name"], "image": m["image"],
            "error": F.when(missing_ean, F.lit("no ean"))
            .when(priced & cents.isNull(), F.lit("bad price"))}


def page_markup_offers(pages: DataFrame) -> DataFrame:
    """EAN, price, stock, name and image from markup pages (already routed)."""
    ship_package()
    rows = ok_pages(pages).withColumn("_m", markup_fields("body"))
    f = markup_offer_fields(F.col("_m"))
    return rows.select("capture_id", *[c.alias(n) for n, c in f.items()])


# ------------------------------------------------------------ observations

def is_product_page(url: Column, body: Column) -> Column:
    """False for sitemaps, listings and JSON answers (SKU and search APIs)."""
    b = F.coalesce(body, F.lit(""))
    u = F.coalesce(url, F.lit(""))
    return (~b.contains("<urlset") & ~b.contains("product_info_container")
            & ~F.ltrim(b).startswith("{") & ~F.ltrim(b).startswith("[")
            & ~u.contains("fq=skuId:") & ~u.contains("operationName=")
            & ~u.rlike(r"(?i)sitemap[^/]*\.xml"))


def product_pages(captures: DataFrame, hosts: DataFrame) -> DataFrame:
    """Routed 200 captures that are product pages (not sitemaps, listings or JSON).

    A page with an empty body is one too: its readers find nothing and reject it.
    """
    routed = page_route(captures.filter(F.col("status") == 200), hosts).filter(F.col("retailer").isNotNull())
    return routed.filter(is_product_page(F.col("page_url"), F.col("body")))


def observations_extract(captures: DataFrame, hosts: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """One observation or one reject per product page, by the retailer's recipe.

    Recipes: ``state`` (EAN from the page state, price and stock from meta
    tags, name and image from JSON-LD; no Product block is an error only when
    out of stock is not stated), ``meta`` (EAN and price from meta, the rest
    from JSON-LD), ``sku`` (EAN through the SKU answer, price and stock from
    meta, name and image from JSON-LD) and ``markup`` (all from the markup).

    Every reader is a column expression over the page body, so one projection
    over the product pages computes them all; only markup pages send their
    body through the Python parser. The projected rows no longer carry the
    body when they are joined to the newest SKU answers (by SKU). These are
    ``answers`` where given, else those among the captures.
    """
    ship_package()
    pages = product_pages(captures, hosts)
    body = F.coalesce(F.col("body"), F.lit(""))
    r = F.col("recipe")
    struct = lambda fields: F.struct(*[c.alias(n) for n, c in fields.items()])
    wide = pages.select(
        "capture_id", "retailer", "recipe", "fetched_at", F.col("page_url").alias("url"),
        struct(meta_offer_fields(body)).alias("m"),
        struct(json_ld_fields(body)).alias("j"),
        struct(state_ean_fields(body)).alias("s"),
        markup_fields(F.when(r == "markup", body)).alias("_x"),
    )
    answers = parsed_sku_answers(sku_answers(captures) if answers is None else answers).withColumnRenamed("sku", "_sku")
    wide = (wide.withColumn("_sku", F.when(r == "sku", F.col("j.sku")))
            .join(answers, "_sku", "left"))
    k = sku_answer_fields(F.col("_a"))
    x = markup_offer_fields(F.col("_x"))
    m_err = F.col("m.error")
    j_err = F.col("j.error")
    no_ld = j_err == "no json-ld"
    state_no_ld_ok = (r == "state") & no_ld & (F.col("m.in_stock") == F.lit(False))
    ld_err = F.when(state_no_ld_ok, F.lit(None)).otherwise(j_err)
    m_ean = F.col("m.ean")
    error = (F.when(r == "markup", x["error"])
             .when(r == "state", F.coalesce(F.col("m.price_error"), F.col("m.stock_error"),
                                            F.col("s.error"), ld_err))
             .when(r == "meta", F.coalesce(F.when(m_ean.isNull() | (m_ean == ""), F.lit("no ean")),
                                           F.col("m.price_error"), j_err))
             .when(r == "sku", F.coalesce(m_err, j_err,
                                          F.when(F.col("j.sku").isNull(), F.lit("no sku")),
                                          k["error"]))
             .otherwise(F.lit("unknown recipe")))
    ean = (F.when(r == "markup", x["ean"]).when(r == "state", F.col("s.ean"))
           .when(r == "meta", m_ean).when(r == "sku", k["ean"]))
    cents = F.when(r == "markup", x["cents"]).otherwise(F.col("m.cents"))
    stock = (F.when(r == "markup", x["in_stock"]).when(r == "meta", F.col("j.in_stock"))
             .otherwise(F.col("m.in_stock")))
    name = F.when(r == "markup", x["name"]).otherwise(F.col("j.name"))
    image = F.when(r == "markup", x["image"]).otherwise(F.col("j.image"))
    return wide.select("capture_id", "retailer", ean.alias("ean"), "fetched_at",
                       cents.alias("precio_centavos"), stock.alias("in_stock"), "url",
                       F.lit(PARSER_VERSION).alias("parser_version"), name.alias("name"),
                       image.alias("image_url"), error.alias("error"))


def extraction_outcomes(captures: DataFrame, hosts: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per retailer: successes, skips (HTTP 404) and errors over routed product pages."""
    routed = (page_route(captures, hosts).filter(F.col("retailer").isNotNull())
              .filter(is_product_page(F.col("page_url"), F.col("body"))))
    errs = extracted.select("capture_id", F.col("error").alias("_err"))
    j = routed.join(errs, "capture_id", "left")
    st = F.col("status")
    counts = j.groupBy("retailer").agg(
        F.count_if((st == 200) & F.col("_err").isNull()).alias("success"),
        F.count_if(st == 404).alias("skipped"),
        F.count_if(((st != 200) & (st != 404)) | ((st == 200) & F.col("_err").isNotNull())).alias("errored"))
    return (hosts.select("retailer").join(counts, "retailer", "left")
            .select("retailer", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("success", "skipped", "errored")]))
