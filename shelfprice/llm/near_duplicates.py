"""Near-duplicate texts by order MinHash.

Every run of five words is labelled with how often it occurred before. For each of
several hash functions a text keeps its few smallest labelled runs in text order, so
texts collide when they share runs in the same order: a measure of edit similarity.
Colliding texts are aligned word by word in a band, and linked where at least 0.8 of
their words agree in place.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package, staged
from .word_hashes import ODD, chunks, mixed, word_hashes

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
MINIMA = 4
# Texts copied from Arrow at once, and bytes of text sketched at once: the arrays of a text's
# hashes take many times its size, and a worker keeps the memory of its largest step.
SKETCHED_ROWS = 1000
SKETCHED_BYTES = 1 << 18
# Hash values held at once for a very long text, and text keys remembered by a task.
HELD_VALUES = 1 << 22
MOST_SEEN = 1 << 18
# Runs in more texts than this come last when texts are told apart. Only the order depends on
# them, so the most widespread of them are enough: at most 16 MB.
WIDESPREAD = 10
MOST_WIDESPREAD = 1 << 20
# Most bits of the table that tells which runs texts of several groups have: 16 MB.
MOST_SHARED_BITS = 1 << 27
_BITMAP_BYTES = 4096

# Words are written as single characters from a range without surrogates.
FIRST_CHAR, CHARS = 0x3400, 0xD800 - 0x3400

SKETCH = "text_key long, n_words int, coded string, bands array<long>"
_MULTIPLIER = np.uint64(ODD)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, BANDS, dtype=np.uint64)


def labelled_runs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, each mixed with its number of earlier occurrences."""
    n = max(1, len(hashes) - RUN_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(RUN_WORDS, len(hashes))):
        runs = mixed(runs + hashes[k:k + n])
    order = np.argsort(runs, kind="stable")
    new = np.concatenate([[True], runs[order][1:] != runs[order][:-1]])
    if not new.all():
        at = np.arange(n)
        earlier = np.empty(n, np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        runs = mixed(runs + earlier * _MULTIPLIER)
    return runs


def band_keys(runs: np.ndarray) -> list[int]:
    """Per hash function, one key of the smallest runs in text order."""
    keys = np.zeros(BANDS, np.uint64)
    some = max(1, HELD_VALUES // len(runs))
    for first in range(0, BANDS, some):
        seeds = _SEEDS[first:first + some, None]
        values = mixed(runs[None, :] ^ seeds)
        if len(runs) > MINIMA:
            places = np.sort(np.argpartition(values, MINIMA - 1, axis=1)[:, :MINIMA], axis=1)
        else:
            places = np.tile(np.arange(len(runs)), (len(seeds), 1))
        key = seeds[:, 0]
        for k in range(places.shape[1]):
            key = mixed(key + runs[places[:, k]])
        keys[first:first + some] = key
    return keys.view(np.int64).tolist()


def _sketch_task(batches):
    """A sketch of each text with a word; most copies within a task are sketched once."""
    seen: set[int] = set()
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64()))
    for batch in (whole.slice(at, SKETCHED_ROWS) for whole in batches for at in range(0, whole.num_rows, SKETCHED_ROWS)):
        new = {}
        for row, key in enumerate(batch.column(0).to_pylist()):
            if key not in seen:
                new.setdefault(key, row)
        if len(seen) > MOST_SEEN:
            seen.clear()
        seen.update(new)
        texts = batch.column(1).take(pa.array(list(new.values()), pa.int64())).cast(pa.binary()).to_pylist()
        keys = list(new)
        for some in chunks(texts, SKETCHED_BYTES):
            _, _, hashes, bounds = word_hashes(texts[some])
            coded = (hashes % np.uint64(CHARS) + np.uint64(FIRST_CHAR)).astype("<u2")
            rows = [(key, b - a, coded[a:b].tobytes().decode("utf-16-le"), band_keys(labelled_runs(hashes[a:b])))
                    for key, a, b in zip(keys[some], bounds.tolist(), bounds[1:].tolist()) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)],
                                             ["text_key", "n_words", "coded", "bands"])


def _aligned(a: Column, b: Column, longest: Column, similarity: float) -> Column:
    """True when the edit distance of two coded texts stays in the band the similarity allows.

    Most true pairs differ little, so a band of a quarter of the width is tried first.
    """
    def within(share: float) -> Column:
        return F.call_function("levenshtein", a, b, F.floor(longest * share + 1e-9).cast("int")) >= 0

    return F.when(within((1 - similarity) / 4), F.lit(True)).otherwise(within(1 - similarity))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_key").alias(side), F.col("coded").alias(f"text_{side}"),
                                        F.col("n_words").alias(f"n_{side}")), side)
    return pairs.filter(_aligned(F.col("text_a"), F.col("text_b"), F.greatest("n_a", "n_b"), similarity)) \
        .select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its smallest connected node) for links ``a``-``b``.

    Alternates between tying each node's larger neighbours, and then its smaller ones,
    to the smallest: the links turn into stars in a few rounds, each written to the
    checkpoint folder. A node with very many links is only ever a join key.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u != v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = (both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
                       .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        before = now


def _runs(coded: str) -> np.ndarray:
    return labelled_runs(np.frombuffer(coded.encode("utf-16-le"), "<u2").astype(np.uint64)).view(np.int64)


def _run_task(batches):
    """The group and the labelled runs of coded texts."""
    for batch in batches:
        runs = pa.array([_runs(coded) for coded in batch.column(1).to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(2).take(pc.list_parent_indices(runs)), runs.flatten()],
                                         ["group", "run"])


def _first_runs_task(batches, shared: np.ndarray, widespread: np.ndarray, counts: np.ndarray, similarity: float):
    """Those of each text's first runs that other groups may have, and how many runs are left from each on.

    The order puts runs of one group first and widespread ones last.
    """
    for batch in batches:
        firsts, left, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for coded in batch.column(1).to_pylist():
            runs = _runs(coded)
            bit = runs & (8 * len(shared) - 1)
            elsewhere = (shared[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
            place = np.minimum(np.searchsorted(widespread, runs), len(widespread) - 1)
            count = np.where(widespread[place] == runs, counts[place], 0)
            first = np.lexsort((runs, count, elsewhere))[:len(runs) - math.ceil(len(runs) * similarity - 1e-9) + 1]
            at = np.flatnonzero(elsewhere[first])
            firsts.append(runs[first[at]])
            left.append(len(runs) - at)
            sizes.append((len(runs), len(at)))
        n_runs, n_first = np.array(sizes, np.int64).reshape(-1, 2).T
        text = pa.array(np.repeat(np.arange(len(n_first)), n_first))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(text), batch.column(2).take(text), pa.array(np.repeat(n_runs, n_first)),
             pa.array(np.concatenate(left)), pa.array(np.concatenate(firsts))],
            ["text_key", "group", "n_runs", "left", "run"])


def _split(members: DataFrame, key: str) -> DataFrame:
    """The members of those keys that more than one group holds."""
    open_keys = (members.groupBy(key).agg(F.min("group").alias("g0"), F.max("group").alias("g1"))
                 .filter("g0 != g1").select(key))
    return members.join(open_keys, key)


def _near_length(x: str, y: str, similarity: float) -> Column:
    return F.least(x, y) >= F.greatest(x, y) * similarity - 1e-9


def _with_another_member(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of each bucket's members with one drawn from it, another in every bucket.

    A text with many changes may be close to only some members of its group; over its
    buckets it meets different ones.
    """
    drawn = members.groupBy("bucket").agg(F.min_by(
        F.struct(F.col("text_key").alias("key"), F.col("n_words").alias("n"), F.col("group").alias("g")),
        F.xxhash64("text_key", "bucket")).alias("drawn"))
    return (members.join(drawn, "bucket")
            .filter((F.col("group") != F.col("drawn.g")) & _near_length("n_words", "drawn.n", similarity))
            .select(F.least("text_key", "drawn.key").alias("a"), F.greatest("text_key", "drawn.key").alias("b")))


def _shared_table(runs: DataFrame) -> np.ndarray:
    """A bit for each of ``runs``, at the place its last bits name; other runs may fall on the same bit."""
    bits = min(MOST_SHARED_BITS, max(8 * _BITMAP_BYTES, 1 << (8 * runs.count()).bit_length()))
    at = F.col("run").bitwiseAND(F.lit(bits - 1)) + 1
    parts = (runs.groupBy(F.bitmap_bucket_number(at).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    table = np.zeros((bits // 8 // _BITMAP_BYTES, _BITMAP_BYTES), np.uint8)
    for row in parts:
        table[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def first_shared_runs(own: DataFrame, similarity: float) -> DataFrame:
    """The first runs of texts (``text_key``, ``coded``, ``group``) by which they can meet texts of other groups.

    Whatever fixed order the runs are put in, two texts with the share ``similarity`` of their
    runs in common also have one in common among the first few of each: all but that share, and
    one more. Runs that no other group has come first and are left out, so a text that has only
    a common passage in common with others gives no row at all.
    """
    shared = staged(own.mapInArrow(_run_task, "group long, run long").groupBy("run")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("g0"), F.max("group").alias("g1"))
                    .filter("g0 != g1").select("run", "n"))
    common = (shared.filter(F.col("n") > WIDESPREAD).orderBy(F.desc("n"), "run").limit(MOST_WIDESPREAD)
              .toPandas().sort_values("run"))
    widespread, counts = (np.append(common[c].to_numpy(np.int64), last) for c, last in (("run", (1 << 63) - 1), ("n", 0)))
    table = _shared_table(shared)
    return own.mapInArrow(lambda batches: _first_runs_task(batches, table, widespread, counts, similarity),
                          "text_key long, group long, n_runs long, left long, run long")


def sharing_rare_runs(texts: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts in different groups that can share enough of their runs."""
    own = staged(coded.join(texts.select("text_key", "group"), "text_key").select("text_key", "coded", "group"))
    members = _split(staged(first_shared_runs(own, similarity)), "run")
    x, y = members.alias("x"), members.alias("y")
    # At the first run that two texts share, all they have in common is still ahead in both.
    needed = (F.col("x.n_runs") + F.col("y.n_runs")) * (similarity / (1 + similarity)) - 1e-9
    return (x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.text_key") < F.col("y.text_key"))
                   & (F.col("x.group") != F.col("y.group")) & (F.least("x.left", "y.left") >= needed))
            .select(F.col("x.text_key").alias("a"), F.col("y.text_key").alias("b")))


def text_classes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key`` and ``root`` of every text (``text_key``, ``text``) that has a near copy.

    In each bucket of colliding texts all are first aligned with one of them, which
    links a large group of copies without comparing its members with each other. Texts
    of buckets that are still in different groups are then aligned with another member
    of each bucket, and with the texts that share their rare runs, which finds every
    pair that shares at least ``similarity`` of its runs.
    """
    spark = texts.sparkSession
    ship_package(spark)
    path = os.path.join(scratch_dir(spark, "sketches"), "sketches")
    texts.mapInArrow(_sketch_task, SKETCH).write.parquet(path)
    sketches = spark.read.schema(SKETCH).parquet(path)
    placed = sketches.select("text_key", "n_words", F.explode("bands").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
              .filter("first != last").select("bucket", "first"))
    members = staged(placed.join(shared, "bucket").distinct())
    coded = staged(sketches.select("text_key", "n_words", "coded")
                   .join(members.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]))
    tried = staged(members.filter("text_key != first")
                   .select(F.col("first").alias("a"), F.col("text_key").alias("b")).distinct())
    links = staged(_verified(tried, coded, similarity))
    grouped = staged(members.join(components(links).withColumnRenamed("node", "text_key"), "text_key", "left")
                     .select("bucket", "text_key", "n_words", F.coalesce("root", "text_key").alias("group")))
    unsettled = staged(_split(grouped, "bucket"))
    texts_left = staged(unsettled.select("text_key", "n_words", "group").distinct())
    rest = (_with_another_member(unsettled, similarity)
            .unionByName(sharing_rare_runs(texts_left, coded, similarity)).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    return components(links.unionByName(_verified(rest, coded, similarity))).withColumnRenamed("node", "text_key")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The class of every row: ``doc_id``, ``text_key``, ``root``, ``class_id`` and ``class_size``.

    A class holds equal texts and what near copies connect; its id is its smallest
    document id. Only ``root``, the smallest text key of a class, tells classes apart
    where document ids are null or repeated. A null text counts as empty, and empty texts are copies of each
    other; texts under five words are one run. Repeated rows each count. Texts are
    told apart by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    roots = text_classes(keyed.select("text_key", "text"), similarity)
    rows = staged(keyed.drop("text").join(roots, "text_key", "left")
                  .withColumn("root", F.coalesce("root", "text_key")))
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "root").select("doc_id", "text_key", "root", "class_id", "class_size")
