"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are fitted on a bounded sample and given to every task; every row is
indexed. A query walks all trees through one priority queue, so the most promising
branch of any tree is opened next. The rows of the leaves it reaches are ranked by
their exact cosine. A leaf's rows and queries are dealt into blocks of bounded size,
and every block of rows meets every block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, staged

# Rows the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
# Indexed rows (one per tree) that one task ranks at a time, about, and queries it ranks them for.
ROWS_PER_BUCKET = 200_000
QUERIES_PER_BLOCK = 50_000
# Cosines held at once.
HELD_SCORES = 1 << 23


@dataclass
class Forest:
    """Inner nodes of all trees; a child below zero is leaf ``-child - 1``."""

    roots: list[int]
    normals: np.ndarray
    limits: np.ndarray
    children: np.ndarray

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        out = np.empty((len(unit), len(self.roots)), np.int32)
        for t, root in enumerate(self.roots):
            at = np.full(len(unit), root, np.int64)
            moving = np.flatnonzero(at >= 0)
            while len(moving):
                node = at[moving]
                side = np.einsum("ij,ij->i", unit[moving], self.normals[node]) >= self.limits[node]
                at[moving] = self.children[node, side.astype(int)]
                moving = moving[at[moving] >= 0]
            out[:, t] = -at - 1
        return out

    def probe(self, unit: np.ndarray, n_leaves: int) -> list[int]:
        """The first leaves one query reaches when all trees share a queue."""
        margins = (self.normals @ unit - self.limits).tolist() if len(self.limits) else []
        queue = [(-np.inf, root) for root in self.roots]
        found = []
        while queue and len(found) < n_leaves:
            cost, node = heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = (1, 0) if margin >= 0 else (0, 1)
                heappush(queue, (max(cost, abs(margin)), self.children_list[node][far]))
                node = self.children_list[node][near]
            found.append(-node - 1)
        return found

    def __post_init__(self):
        self.children_list = self.children.tolist()


def fit_forest(unit: np.ndarray, trees: int, leaf_rows: float, seed: int = 3) -> Forest:
    """Trees that halve the sample at the median of random projections."""
    rng = np.random.default_rng(seed)
    normals, limits, children, roots, leaf = [], [], [], [], 0
    for _ in range(trees):
        roots.append(0)
        todo = [(np.arange(len(unit)), None)]
        while todo:
            rows, parent = todo.pop()
            if len(rows) > leaf_rows:
                a = unit[rng.choice(rows)]
                # Vectors of different lengths can have one direction, which gives no plane to split by.
                others = rows[(unit[rows] != a).any(axis=1)]
                normal = a - unit[rng.choice(others)] if len(others) else np.zeros_like(a)
                normal = normal / (np.linalg.norm(normal) or 1)
                along = unit[rows] @ normal
                limit = np.median(along)
                if limit == along.min() < along.max():
                    limit = along[along > limit].min()
                right = along >= limit
            if len(rows) <= leaf_rows or right.all():
                leaf += 1
                node = -leaf
            else:
                node = len(limits)
                normals.append(normal)
                limits.append(limit)
                children.append([0, 0])
                todo += [(rows[~right], (node, 0)), (rows[right], (node, 1))]
            if parent is None:
                roots[-1] = node
            else:
                children[parent[0]][parent[1]] = node
    dims = unit.shape[1]
    return Forest(roots, np.array(normals, np.float32).reshape(len(normals), dims), np.array(limits, np.float32),
                  np.array(children, np.int64).reshape(-1, 2))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _leaf_task(batches, forest: Forest, probes: int | None):
    """The leaves that hold each vector, or that each query reaches."""
    for batch in batches:
        if batch.num_rows:
            unit = unit_rows(_matrix(batch.column(1)))
            found = forest.leaves(unit).tolist() if probes is None else [forest.probe(u, probes) for u in unit]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             ["ids", "vector", "leaves"])


@dataclass
class Blocks:
    """How each leaf's rows and queries are dealt: a cell is one block of rows with one of queries."""

    row_blocks: np.ndarray
    query_blocks: np.ndarray
    first_cell: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, n_rows: np.ndarray, n_queries: np.ndarray, least_buckets: int) -> Blocks:
        """From the rows and queries by leaf; a bucket is a run of cells that one task ranks."""
        row_blocks, query_blocks = -(-n_rows // ROWS_PER_BUCKET), -(-n_queries // QUERIES_PER_BLOCK)
        cells = row_blocks * query_blocks
        each = np.repeat(n_rows / np.maximum(row_blocks, 1), cells)
        asked = np.repeat(n_queries / np.maximum(query_blocks, 1), cells)
        # A cell's share of what a task may hold, by rows or queries.
        share = np.maximum(each / max(1, min(ROWS_PER_BUCKET, each.sum() / least_buckets)), asked / QUERIES_PER_BLOCK)
        return cls(row_blocks, query_blocks, np.cumsum(cells) - cells, (np.cumsum(share) - share).astype(np.int32))

    def cells(self, leaf: np.ndarray, ids: np.ndarray, queries: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given rows or queries goes to which cell: one block of its own kind, all of the other."""
        own, other = (self.query_blocks, self.row_blocks) if queries else (self.row_blocks, self.query_blocks)
        times = np.where(own[leaf] > 0, other[leaf], 0)
        at = np.repeat(np.arange(len(leaf)), times)
        across = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        block = (mixed[at] % own[leaf[at]].astype(np.uint64)).astype(np.int64)
        row, query = (across, block) if queries else (block, across)
        return at, self.first_cell[leaf[at]] + row * self.query_blocks[leaf[at]] + query


def _place_task(batches, blocks: Blocks, queries: bool):
    """A copy of each row or query for every cell it belongs to."""
    for batch in batches:
        # A few rows at a time: each is copied for all its leaves.
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            leaves = part.column(2)
            owner = np.repeat(np.arange(len(part)), leaves.value_lengths().to_numpy())
            ids = np.array([i[0] for i in part.column(0).to_pylist()], np.int64)
            at, cell = blocks.cells(leaves.flatten().to_numpy(), ids[owner], queries)
            rows = part.take(pa.array(owner[at]))
            yield pa.RecordBatch.from_arrays([pa.array(blocks.buckets[cell], pa.int32()), pa.array(cell, pa.int64()),
                                              rows.column(0), rows.column(1)], ["bucket", "cell", "ids", "vector"])


def _rank_bucket(points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Exact cosines within each cell; every query keeps its nearest ``k`` ids there."""
    out: list[tuple[int, int, float]] = []
    if points.num_rows and queries.num_rows:
        at, asked = np.array(points["cell"]), np.array(queries["cell"])
        order = np.argsort(at, kind="stable")
        vectors, wanted = _matrix(points["vector"]), _matrix(queries["vector"])
        lengths, wanted_lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), \
            np.sqrt(np.einsum("ij,ij->i", wanted, wanted))
        ids, query_ids = points["ids"].to_pylist(), queries["ids"].to_pylist()
        for cell in np.unique(asked):
            here = order[np.searchsorted(at[order], cell):np.searchsorted(at[order], cell, "right")]
            if not len(here):
                continue
            who, there = np.flatnonzero(asked == cell), vectors[here]
            some = max(1, HELD_SCORES // len(here))
            rough = (scores for i in range(0, len(who), some) for scores in
                     (wanted[who[i:i + some]] @ there.T) / (wanted_lengths[who[i:i + some]][:, None] * lengths[here]))
            for q, scores in zip(who, rough):
                # One more than k: the query's own row takes no part.
                least = np.partition(scores, -(k + 1))[-(k + 1)] - 1e-9 if len(here) > k + 1 else -2
                near = here[scores >= least]
                exact = np.einsum("ij,j->i", vectors[near], wanted[q]) / (lengths[near] * wanted_lengths[q])
                own = query_ids[q][0]
                found = sorted((-s, i) for s, p in zip(exact.tolist(), near) for i in ids[p] if i != own)
                out += [(own, i, -s) for s, i in found[:k]]
    query, vec, score = zip(*out) if out else ((), (), ())
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def usable(vector: Column) -> Column:
    """True for vectors with a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, trees: int = 12, leaves: int = 64,
                       probes: int = 52, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row, by cosine in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. Vectors that are null, zero or not finite take no part, nor do rows
    without an id; repeated rows count once. ``leaves`` per tree and ``probes``
    leaves per query set how much of the table is ranked: more probes find more, in
    more time. Equal vectors are indexed once with their smallest ids, which is all
    that can reach an answer, so many copies of one vector do not fill a leaf.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vector = F.col(vector_col).cast("array<double>")
    clean = staged(rows.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
                   .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
                   .dropDuplicates(["id", "vector"]))
    first = Window.partitionBy("vector").orderBy("id")
    points = staged(clean.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "vector"))
    asking = clean.filter("asks").select(F.array("id").alias("ids"), "vector")
    sample = points.orderBy(F.xxhash64("vector"), "ids").limit(SAMPLE_ROWS).select("vector").toArrow()
    unit = unit_rows(_matrix(sample["vector"])) if len(sample) else np.empty((0, 0), np.float32)
    forest = fit_forest(unit, trees, max(32.0, 1.2 * len(unit) / leaves))
    found_in = "ids array<long>, vector array<double>, leaves array<int>"
    held = points.mapInArrow(lambda b: _leaf_task(b, forest, None), found_in)
    asked = staged(asking.mapInArrow(lambda b: _leaf_task(b, forest, probes), found_in))
    sizes = []
    for side in (held, asked):
        counted = side.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
        sizes.append(np.bincount(counted["leaf"].to_numpy(), counted["count"].to_numpy(),
                                 len(forest.limits) + trees).astype(np.int64))
    blocks = Blocks.of(*sizes, 2 * spark.sparkContext.defaultParallelism)
    placed = "bucket int, cell long, ids array<long>, vector array<double>"
    indexed = held.mapInArrow(lambda b: _place_task(b, blocks, False), placed)
    reached = asked.mapInArrow(lambda b: _place_task(b, blocks, True), placed)
    found = (indexed.groupBy("bucket").cogroup(reached.groupBy("bucket"))
             .applyInArrow(lambda p, q: _rank_bucket(p, q, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
