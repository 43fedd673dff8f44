"""Queries that DuckDB can state are compared with their reference SQL,
on the small tables and on the copy with nulls, repeated rows and keys."""

import datetime
import os

import pytest

from shelfprice.operators import  observations, search
from shelfprice.plans import feed, web

from conftest import duck, rows


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frontier_urls_match_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = web.url_frontier(spark, root)
    assert got.select("retailer", "url").distinct().count() == got.count()
    got_rows = sorted(tuple(r) for r in got.select("retailer", "url", "last_seen").collect())
    want = sorted(duck(root, observations.FRONTIER_URLS_SQL, ["url_registry", "retailer_hosts"]))
    assert got_rows == want
