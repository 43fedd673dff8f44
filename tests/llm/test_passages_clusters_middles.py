"""Shared passages, clusters and rearranged texts against plain Python versions."""

import hashlib
import re
from collections import Counter, defaultdict
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm.centroid_clusters import cluster_vectors, nearest, squared
from shelfprice.llm.fill_in_middle import BoundaryIndex, boundaries, fill_in_middle
from shelfprice.llm.queries import clustered_vectors, documents_without_shared_passages, rearranged_documents
from shelfprice.llm.shared_passages import SuffixAutomaton, remove_shared_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_shared(rows):
    """Windows of 13 words that start in a document with a smaller id, looked up one by one."""
    words = [(i, WORD.findall(text or "")) for i, text in rows]
    last = float("inf")
    first = defaultdict(lambda: last)
    for i, w in words:
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(first[tuple(w[k:k + 13])], last if i is None else i)
    found = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (last if i is None else i):
                gone.update(range(k, k + 13))
        found.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return Counter(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shared_passages_of_all_documents(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = documents_without_shared_passages(spark, f"{data_dir}/{folder}").collect()
    want = without_shared(rows)
    assert sum(n for (_, _, n, _), _ in want.items()) > 0
    assert Counter(map(tuple, got)) == Counter(
        {(i, n, gone, sha(text)): k for (i, n, gone, text), k in want.items()})


def test_shared_passages_of_odd_texts(spark):
    """Texts made up for the test from few words, so that passages overlap in many ways."""
    rng = np.random.default_rng(3)
    passage = [" ".join(rng.choice(list("abc"), 30)) for _ in range(4)]
    texts = [" ".join(rng.choice([*passage, "x\ty", "\x85  é", "a", "\n"], 6)) for _ in range(60)]
    rows = [(int(i), t) for i, t in zip(rng.integers(-5, 40, 60), texts)]
    rows += [(None, texts[0]), (None, texts[0]), (3, None), (4, ""), (5, " \n"), (100, "a " * 4000), (101, "a " * 5000),
             (7, passage[0]), (7, passage[0])]
    docs = spark.createDataFrame([(*row, 1, "k") for row in rows], "doc_id long, text string, block int, key string")
    assert Counter(map(tuple, remove_shared_passages(docs.repartition(3)).collect())) == without_shared(rows)
    assert remove_shared_passages(docs.limit(0)).count() == 0


def test_automaton_finds_the_longest_match():
    rng = np.random.default_rng(5)
    texts = [rng.choice(list("ab"), 25).tolist() for _ in range(8)]
    automaton = SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    has = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    for text in (rng.choice(list("abc"), 40, p=[.45, .45, .1]).tolist() for _ in range(20)):
        want = [max((n for n in range(1, e + 1) if tuple(text[e - n:e]) in has), default=0) for e in range(1, 41)]
        assert automaton.matches(text) == want


def clusters(rows, k=16, rounds=3):
    """The same clusters from Python integers."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha(f"1:{r[0]}"), r[1]))[:k]]

    def apart(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    for turn in range(rounds + 1):
        placed = [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
        if turn < rounds:
            groups = defaultdict(list)
            for (_, v), (_, n) in zip(kept, placed):
                groups[n].append(v)
            centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if groups[n] else c
                         for n, c in enumerate(centroids)]
    inertia = Counter()
    for d, n in placed:
        inertia[n] += d
    return Counter((i, n, d, inertia[n], sum(inertia.values()), sha(",".join(map(str, centroids[n]))))
                   for (i, _), (d, n) in zip(kept, placed))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clusters_of_all_vectors(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = clustered_vectors(spark, f"{data_dir}/{folder}")
    assert Counter(map(tuple, got.collect())) == clusters(rows)


def test_clusters_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    some = [rng.integers(-3, 4, 64).astype(float).tolist() for _ in range(12)]
    rows = [(i, some[i % 12]) for i in range(40)] + [(3, some[0]), (3, some[0]), (90, None), (91, some[1][:63]), (92, []),
                                                    (93, some[1][:63] + [None]), (94, some[1][:63] + [float("nan")]),
                                                    (95, some[1][:63] + [float("-inf")])]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, cluster int")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    assert Counter(map(tuple, cluster_vectors(table).withColumn("centroid", digest).collect())) == clusters(rows)
    few = cluster_vectors(table.filter("vec_id in (1, 2)")).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(1, 0), (2, 0)]
    assert cluster_vectors(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(i, [1e30 * (-1) ** i] * 64) for i in range(400)], "vec_id long, embedding array<double>")
    assert cluster_vectors(huge, clusters=1).filter("distance >= 0").count() == 400


def test_pivots_leave_out_no_nearest_centroid():
    rng = np.random.default_rng(8)
    points, centroids, pivots = (rng.integers(-20, 20, (n, 5)) for n in (2000, 9, 4))
    centroids[7] = centroids[2]
    to_pivots = np.stack([squared(points, p) for p in pivots], 1)
    all_distances = np.stack([squared(points, c) for c in centroids], 1)
    cluster, distance = nearest(points, to_pivots, centroids, pivots)
    assert (cluster == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def middle(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    hashed = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hashed[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(tokens)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, n, form, len(p), len(m), sha(out), sha(text)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rearranged_documents(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = rearranged_documents(spark, f"{data_dir}/{folder}").collect()
    assert Counter(map(tuple, got)) == Counter(middle(*r) for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rearranged_odd_texts(spark, tmp_path):
    texts = [None, "", " ", "\n\n a", "a ", "<", "<P", "P> <", "a <S> b", "é𝄞 x \t", "w" * 5000 + " a b " + " " * 3000, "<<M"]
    rows = [(i, texts[i % len(texts)]) for i in range(240)] + [(None, "a b c"), (None, "a b c"), (5, "x y"), (5, "x y")]
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = rearranged_documents(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, got)) == Counter(middle(*r) for r in rows)
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundary_index_is_exact():
    rng = np.random.default_rng(4)
    for lengths in ([], [1], rng.integers(1, 12, 30_000), rng.integers(1, 2, 5000), rng.integers(1, 4000, 300),
                    np.concatenate([rng.integers(1, 9, 3000), [900_000], rng.integers(1, 40, 3000)])):
        offsets = np.cumsum([0, *lengths]).astype(np.int64)
        index = BoundaryIndex(offsets)
        assert [index.offset(k) for k in range(len(offsets))] == offsets.tolist()
    assert len(BoundaryIndex(np.arange(10_000) * 7).first) == 1
    assert boundaries(" a\tbc  ").tolist() == [0, 2, 5, 7]
