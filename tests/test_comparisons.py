"""Comparisons of prices, stores and products, with answers worked out by hand or by full comparison.

Rows are made up for the tests unless they come from the input tables.
"""

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import rows
from shelfprice import schemas as S
from shelfprice.operators import matching as M
from shelfprice.plans import feed, web
from shelfprice.plans.feed_load import lake_for, lake_table

DAY = dt.date(2024, 9, 1)
KEY = "id_comercio int, id_bandera int, id_sucursal int"
PRICES = f"snapshot_date date, {KEY}, id_producto long, productos_ean int, productos_precio_lista decimal(10,2)"


def day(n):
    return DAY + dt.timedelta(n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_versions_follow_each_change(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    columns = [c for c, _ in S.STORE_COLUMNS]
    series = defaultdict(list)
    for r in lake_table(spark, lake_for(spark, root), S.STORES).collect():
        series[tuple(r[c] for c in columns[:3])].append((r.snapshot_date, tuple(r[c] for c in columns[3:])))
    want = set()
    for key, found in series.items():
        found.sort(key=lambda x: x[0])
        versions = []
        for date, said in found:
            if versions and versions[-1][1] == said:
                versions[-1][0].append(date)
            else:
                versions.append(([date], said))
        named = [dict(zip(columns[3:], said)) for _, said in versions]
        want |= {(*key, n, d[0], d[-1], len(d), n == len(versions), v["sucursales_provincia"], v["sucursales_latitud"],
                  v["sucursales_longitud"]) for n, ((d, _), v) in enumerate(zip(versions, named), 1)}
    assert {tuple(r) for r in feed.store_versions(spark, root).collect()} == want


def words(*texts):
    folded = " ".join(t or "" for t in texts).lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))
    return frozenset(re.findall("[a-z0-9]+", folded))


def all_matches(catalog, barcoded):
    found = []
    for m, p, text, brand, amount, unit in catalog:
        if (m, p) in barcoded:
            continue
        ours, best = words(text, brand), (0, None, None)
        for m2, p2, *other, amount2, unit2 in catalog:
            theirs = words(*other)
            if (m2, p2) in barcoded and amount is not None and unit is not None and (amount, unit) == (amount2, unit2) \
                    and ours and 5 * len(ours & theirs) >= 4 * len(ours | theirs):
                best = min(best, (-len(ours & theirs) / len(ours | theirs), p2, m2), key=lambda b: (b[0], b[1] or 0, b[2] or 0))
        found.append((m, p, best[1], best[2], -best[0] if best[1] is not None else None))
    return sorted(found, key=repr)


def test_matches_by_text(spark, small):
    columns = ["id_comercio", "id_producto", "productos_descripcion", "productos_marca",
               "productos_cantidad_presentacion", "productos_unidad_medida_presentacion"]
    made = [(m, m * 100 + k, " ".join(f"w{(k * 7 + i * (1 + k % 3)) % 23}" for i in range(3 + k % 9)), brand, Decimal(1 + k % 2), "kg")
            for m, brand in ((1, "Ñandú"), (2, "nandu"), (3, None)) for k in range(60)]
    made += [(4, 1, None, "", Decimal(1), "kg"), (1, 2, "", None, Decimal(1), "kg"), (4, 3, "w1", "w2", None, "kg"),
             (4, 5, "w7 W0 w14", "NANDÚ", Decimal(1), "kg"), (4, 6, "w7 W0 w14", "NANDÚ", Decimal(1), "Kg")]
    catalog = spark.createDataFrame(made, "id_comercio int, id_producto long, productos_descripcion string, productos_marca "
                                          "string, productos_cantidad_presentacion decimal(10,2), productos_unidad_medida_presentacion string")
    prices = spark.createDataFrame([(m, p, int(m == 1)) for m, p, *_ in made if p % 5] + [(2, 205, 1), (2, 205, None)],
                                   "id_comercio int, id_producto long, productos_ean int")
    barcoded = {(m, p) for m, p, *_ in made if m == 1 and p % 5} | {(2, 205)}
    want = all_matches(made, barcoded)
    assert rows(M.internal_product_match(catalog, prices)) == want and sum(r[2] is not None for r in want) > 5
    barcoded = {(r.id_comercio, r.id_producto) for r in feed.snapshot_scan(spark, small).collect() if r.productos_ean == 1}
    stored = [tuple(r) for r in feed.product_catalog(spark, small).select(*columns).collect()]
    assert rows(feed.internal_product_match(spark, small)) == all_matches(stored, barcoded)


def test_pages_show_what_the_single_queries_say(spark, small):
    page = [r.asDict() for r in feed.product_page(spark, small).collect()]
    alone = [r.asDict() for i in feed.SHOWN_PRODUCTS for r in feed.product_page(spark, small, (i, i)).collect()]
    order = {repr(sorted(r.items())) for r in page}
    assert page and order == {repr(sorted(r.items())) for r in alone} and len(page) == len(alone)
    for job in (feed.product_store_prices, feed.store_price_labels, feed.price_range_position):
        single = {tuple(r[c] for c in S.PRICE_KEY): r.asDict() for r in job(spark, small).collect()}
        assert sum(k[3] in feed.SHOWN_PRODUCTS for k in single) == len(page)
        for r in page:
            other = single[tuple(r[c] for c in S.PRICE_KEY)]
            assert all(other[c] == r[c] for c in other.keys() & r.keys())
    seen = {(r.ean, r.retailer): r for r in web.ean_page(spark, small, ("2099000000071", "0", "0")).collect()}
    latest = {(r.ean, r.retailer): r for r in web.latest_price_by_retailer(spark, small).collect() if r.ean == "2099000000071"}
    meta = {r.ean: r for r in web.product_display_meta(spark, small).collect()}
    assert seen.keys() == latest.keys() and seen
    for key, r in seen.items():
        assert (r.fetched_at, r.precio_centavos, r.in_stock) == latest[key][3:]
        assert (r.name, r.image_url) == (meta[r.ean].name, meta[r.ean].image_url)
        assert r.points == sorted(r.points) and len(r.points) <= r.n_observations
