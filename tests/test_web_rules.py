"""Rules of the observation log, best-sellers, search and price statistics,
checked on small rows built here (values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shelfprice.operators import observations as O
from shelfprice.operators import prices as P
from shelfprice.operators import search as SR

from conftest import rows

T = dt.datetime


def log(spark):
    data = [
        (1, "779", T(2024, 9, 2, 10), 1000, True, "https://a.example/p1", None, 5, "Leche", "a.jpg"),
        (2, "779", T(2024, 9, 2, 11), 1100, True, "https://B.example/p1", None, 5, "Leche 1 L", None),
        (3, "779", T(2024, 9, 2, 12), None, None, "https://a.example/p1", None, 5, None, None),
        (4, "0779", T(2024, 9, 2, 12), 50, True, "https://a.example/p2", None, 5, "", "x.jpg"),
        (5, "0779", T(2024, 9, 2, 12), 60, True, "https://a.example/p2", None, 5, "Otra", "y.jpg"),
    ]
    return spark.createDataFrame(data, O.OBSERVATION_SCHEMA)


def hosts(spark):
    return spark.createDataFrame([("A", "a.example", "meta", 1), ("B", "b.example", "meta", 1)],
                                 "retailer string, host string, recipe string, min_rows bigint")


def test_five_meanings_of_latest(spark):
    obs = log(spark)
    assert [r.id for r in O.product_display_meta(obs).filter("ean = '779'").collect()] == [1]
    latest = {r.retailer: r.id for r in O.latest_price_by_retailer(obs, hosts(spark)).filter("ean='779'").collect()}
    assert latest == {"A": 3, "B": 2}
    assert O.latest_metadata(obs).filter("ean = '779'").count() == 0
    tied = sorted(r.id for r in O.latest_metadata(obs).filter("ean = '0779'").collect())
    assert tied == [4, 5]
    q = spark.createDataFrame([(1, "LECHE")], "query_id bigint, text string")
    shown = [r.id for r in SR.search_all_terms(obs, q).collect()]
    assert shown == [2]


def test_history_numbers_match_a_global_sort(spark):
    obs = log(spark)
    got = rows(O.product_history(obs), ["ean", "seq", "id"])
    pdf = obs.toPandas().sort_values(["ean", "fetched_at", "id"])
    pdf["seq"] = pdf.groupby("ean").cumcount() + 1
    want = sorted(((r.ean, r.seq, r.id) for r in pdf.itertuples()), key=repr)
    assert got == want


def test_brand_rollup_example(spark):
    cat = spark.createDataFrame(
        [(1, 7, " D'Oro "), (2, 7, "DOro"), (3, 7, "VARIOS"), (4, 7, ""), (5, 7, "Varios"), (1, 8, "sin marca")],
        "id_comercio int, id_producto bigint, productos_marca string")
    got = {r.id_producto: r.label for r in SR.brand_rollup(cat).collect()}
    assert got == {7: "DOro/Varios", 8: "n/a"}


def test_product_search_prefers_more_merchants(spark):
    cat = spark.createDataFrame(
        [(1, 10, "yerba mate suave", "A"), (2, 10, "yerba", "A"), (3, 10, "yerba", "B"),
         (1, 20, "yerba yerba yerba mate", "C"), (1, 30, "nada", "yerba")],
        "id_comercio int, id_producto bigint, productos_descripcion string, productos_marca string")
    postings, stats = SR.search_index_build(cat, ["id_comercio", "id_producto"],
                                            {"description": "productos_descripcion"})
    q = spark.createDataFrame([(1, "Yérba")], "query_id bigint, text string")
    scores = SR.search_bm25(postings, stats, q, ["id_comercio", "id_producto"])
    out = SR.product_search(cat, scores).orderBy("rank").collect()
    assert [r.id_producto for r in out] == [10, 20]
    assert out[0].n_merchants == 3


def test_bm25_matches_formula(spark):
    import math

    cat = spark.createDataFrame([(1, 1, "a b b"), (1, 2, "b c"), (1, 3, None)],
                                "id_comercio int, id_producto bigint, productos_descripcion string")
    postings, stats = SR.search_index_build(cat, ["id_comercio", "id_producto"],
                                            {"description": "productos_descripcion"})
    q = spark.createDataFrame([(1, "b")], "query_id bigint, text string")
    got = {r.id_producto: r.score for r in SR.search_bm25(postings, stats, q, ["id_comercio", "id_producto"]).collect()}
    n, df, avg = 3, 2, (3 + 2 + 0) / 3
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    def s(tf, dl):
        return round(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avg)), 6)
    assert got == {1: s(2, 3), 2: s(1, 2)}


def test_outlier_filter_example(spark):
    prices = [(i, 1, 1, i, Decimal(100 + i)) for i in range(19)] + [(99, 1, 1, 99, Decimal(900))]
    df = spark.createDataFrame(prices, "id_comercio int, id_bandera int, id_sucursal int, x int, productos_precio_lista decimal(10,2)")
    df = df.withColumn("id_producto", F.lit(7).cast("bigint"))
    kept = [float(r.productos_precio_lista) for r in P.price_outlier_filter(df).collect()]
    assert len(kept) == 19 and 900.0 not in kept


def test_range_position_and_labels(spark):
    df = spark.createDataFrame(
        [(7, 1, 1, 1, Decimal("10.00")), (7, 1, 1, 2, Decimal("20.00")), (7, 1, 1, 3, None), (8, 1, 1, 1, Decimal("5.00"))],
        "id_producto bigint, id_comercio int, id_bandera int, id_sucursal int, productos_precio_lista decimal(10,2)")
    got = {(r.id_producto, r.id_sucursal): (r.n, r.position) for r in P.price_range_position(df).collect()}
    assert got == {(7, 1): (2, 0.0), (7, 2): (2, 1.0), (7, 3): (2, None), (8, 1): (1, 0.0)}
    lab = spark.createDataFrame([(Decimal("1234.5"), dt.date(2024, 9, 2))], "p decimal(10,2), d date")
    r = lab.select(P.peso_label(F.col("p")).alias("a"), P.spanish_date_label(F.col("d")).alias("b")).first()
    assert r.a == "$ 1.234,50" and r.b == "lunes, 02/09/2024"


def test_name_index_update_equals_rebuild(spark):
    obs = log(spark)
    old = obs.filter("id <= 3")
    changed = obs.filter("id = 2").withColumn("name", F.upper("name"))
    new = obs.filter("id > 3")
    deleted = spark.createDataFrame([(1,)], "id bigint")
    updated = SR.search_index_update(SR.name_index(old), changed.unionByName(new), deleted)
    table = obs.filter("id not in (1, 2)").unionByName(changed)
    assert rows(updated) == rows(SR.name_index(table))


def test_daily_cycle_rerun_keeps_index_equal_to_rebuild(spark, small):
    import os
    import tempfile

    from shelfprice import lake
    from shelfprice.plans import web

    state = tempfile.mkdtemp(prefix="daily-cycle-")
    first = {r.step: r.n_rows for r in web.observations_daily_cycle(spark, small, state).collect()}
    second = {r.step: r.n_rows for r in web.observations_daily_cycle(spark, small, state).collect()}
    assert first == second
    idx = os.path.join(state, "name_index")
    assert lake.latest_version(spark, idx) == 2
    v1 = sorted(map(tuple, spark.read.parquet(os.path.join(idx, "v=000001")).select("id", "term", "tf").collect()))
    v2 = sorted(map(tuple, spark.read.parquet(os.path.join(idx, "v=000002")).select("id", "term", "tf").collect()))
    assert v1 == v2


def test_bm25_same_with_and_without_pushed_terms(spark, small, monkeypatch):
    from shelfprice.operators import search as SR
    from shelfprice.plans import web

    pushed = sorted(map(tuple, web.search_bm25(spark, small).collect()))
    monkeypatch.setattr(SR, "MAX_PUSHED_TERMS", 0)
    unpushed = sorted(map(tuple, web.search_bm25(spark, small).collect()))
    assert pushed == unpushed and pushed


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_all_terms_search_does_not_shuffle_matches_by_query(spark):
    obs = spark.createDataFrame(
        [(i, f"{i:02d}", dt.datetime(2024, 9, 1), name, None, 1) for i, name in
         enumerate(["red tea", "Tea, red", "red wine", "tea", "tea red tea"])],
        "id long, ean string, fetched_at timestamp, name string, image_url string, precio_centavos long")
    queries = spark.createDataFrame([(1, "red tea"), (2, "TEA red"), (3, "red"), (4, "beer tea"), (5, "?")],
                                    "query_id long, text string")
    found = SR.search_all_terms(obs, queries, 2)
    assert "hashpartitioning(query_id" not in _plan(found)
    assert sorted((r.query_id, r.ean) for r in found.collect()) == [
        (1, "00"), (1, "01"), (2, "00"), (2, "01"), (3, "00"), (3, "01")]


def test_scores_are_summed_where_matches_are_found(spark):
    key = ["id_comercio", "id_producto"]
    catalog = spark.createDataFrame([(1, 1, "red tea"), (1, 2, "tea"), (2, 2, "wine")],
                                    "id_comercio int, id_producto long, text string")
    postings, stats = SR.search_index_build(catalog, key, {"description": "text"})
    queries = spark.createDataFrame([(1, "tea red"), (2, "Red tea"), (3, "beer")], "query_id long, text string")
    scores = SR.search_bm25(postings, stats, queries, key)
    assert "hashpartitioning(query_id" not in _plan(scores)
    got = {(r.query_id, r.id_comercio, r.id_producto): r.score for r in scores.collect()}
    assert set(got) == {(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 1, 2)}
    assert got[1, 1, 1] == got[2, 1, 1] > got[1, 1, 2] > 0
