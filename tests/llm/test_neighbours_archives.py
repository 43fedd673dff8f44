"""Nearest neighbours against a full search, and archives against a round trip."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import neighbours
from shelfprice.llm.neighbours import Blocks, fit_forest, nearest_neighbours, unit_rows
from shelfprice.llm.warc import parse_record, read_archives, resolve_revisits, write_archives


def full_search(vectors, k):
    """Every fiftieth id against all others."""
    found = {}
    for q in (i for i in vectors if i % 50 == 0):
        a = np.array(vectors[q], float)
        scored = []
        for i, v in vectors.items():
            b = np.array(v, float)
            if i != q:
                scored.append((-float(a @ b / np.sqrt((a @ a) * (b @ b))), i))
        found[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return found


def test_recall_and_scores(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    want, got = full_search(vectors, 5), defaultdict(dict)
    for r in nearest_neighbours(rows, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q, near in want.items():
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        scores = [got[q][k][1] for k in range(1, 6)]
        assert scores == sorted(scores, reverse=True)
        hits += len({i for i, _ in near} & {i for i, _ in got[q].values()})
        for i, score in got[q].values():
            a, b = np.array(vectors[q], float), np.array(vectors[i], float)
            assert score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)
    assert hits >= 0.9 * 5 * len(want)


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]),
            (None, [1.0, 0.0]), (50, [0.0, 2.0]), (50, [0.0, 2.0])] + [(i, [3.0, 3.0]) for i in range(60, 90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()))
    assert [(q, k, i) for q, k, i, _ in got] == [(q, k, 59 + k) for q in (0, 50) for k in range(1, 6)]
    few = nearest_neighbours(table.filter("vec_id <= 50"), F.col("vec_id") % 50 == 0).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in few) == [(0, 50, 0.0), (50, 0, 0.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_copies_do_not_keep_a_tree_from_splitting():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8))
    vectors[:1800] = vectors[0] * rng.integers(1, 9, (1800, 1))
    unit = unit_rows(vectors)
    leaves = fit_forest(unit, 12, 60).leaves(unit[1800:])
    assert max(np.bincount(tree).max() for tree in leaves.T) < 150


def test_blocks_bound_what_a_task_holds_and_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BUCKET", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 7)
    n_rows, n_queries = np.array([1000, 0, 30, 5]), np.array([50, 9, 3, 0])
    blocks = Blocks.of(n_rows, n_queries, 2)
    cells = []
    for n, queries in ((n_rows, False), (n_queries, True)):
        leaf = np.repeat(np.arange(4), n)
        at, cell = blocks.cells(leaf, np.arange(len(leaf)), queries)
        cells.append([set(cell[at == i].tolist()) for i in range(len(leaf))])
        assert np.bincount(blocks.buckets[cell]).max() <= (25 if queries else 120)
    assert all(len(r & q) == 1 for r in cells[0][:1000] for q in cells[1][:50])
    vectors = np.random.default_rng(2).normal(size=(400, 6)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0, probes=10_000).collect()
    want = full_search(dict(enumerate(vectors)), 5)
    assert {(r.query_id, r["rank"]): r.vec_id for r in got} == {
        (q, k): i for q, near in want.items() for k, (i, _) in enumerate(near, 1)}


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test: empty, equal, repeated and longer than a segment."""
    long = "<p>Ünïcode\r\n\r\n0\r\n</p>" * 9000
    rows = [(1, "http://a/", ""), (2, None, None), (3, "http://a/ b\nc", "<html>x</html>"), (9, "u", long), (5, "u", long),
            (7, "v", long + "!"), (8, "w", "0\r\n\r\n"), (8, "w", "0\r\n\r\n"), (6, "w", "0\r\n\r\n"), (None, "n", "alone")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def expected(pages):
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    kept = {}
    for i, body in rows:
        kept[body] = max(kept.get(body, -1), -1 if i is None else i)
    return Counter((i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
                    "response" if (-1 if i is None else i) == kept[b] else "revisit",
                    None if (-1 if i is None else i) == kept[b] else kept[b]) for i, b in rows)


@pytest.mark.parametrize("segment_bytes", [1000, 32 << 10])
def test_archives_give_back_every_page(pages, tmp_path, segment_bytes):
    archives = write_archives(pages, str(tmp_path), segment_bytes)
    records = read_archives(archives)
    assert Counter(map(tuple, resolve_revisits(records).collect())) == expected(pages)
    stored = {bytes(r.payload) for r in records.collect() if r.record_type == "response"}
    assert stored == {(r.html or "").encode() for r in pages.collect()}


def test_archives_of_all_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet")
    assert Counter(map(tuple, resolve_revisits(read_archives(write_archives(pages))).collect())) == expected(pages)
    assert resolve_revisits(read_archives(write_archives(pages.limit(0)))).count() == 0


def test_a_lost_segment_is_noticed(spark, tmp_path):
    page = spark.createDataFrame([(1, "u", "abc" * 2000)], "page_id long, url string, html string")
    (path,) = [r.path for r in write_archives(page, str(tmp_path / "whole"), 1000).collect()]
    data = open(path, "rb").read()
    members = [b"\x1f\x8b" + m for m in data.split(b"\x1f\x8b\x08")[1:]]
    members = [b"\x1f\x8b\x08" + m[2:] for m in members]
    assert parse_record(gzip.decompress(members[2]))["warc-segment-number"] == "3"
    short = tmp_path / "short.warc.gz"
    short.write_bytes(b"".join(members[:2] + members[3:]))
    got = read_archives(spark.createDataFrame([(str(short),)], "path string")).collect()
    assert [(r.page_id, r.payload) for r in got] == [(1, None)]
