"""Removing the passages that a text shares with an earlier document.

A passage counts from 13 words. Reference texts are dealt to shards, each shard keeps
its texts as a suffix automaton, and later documents are streamed against it for
matching statistics: how many words up to each place occur in an earlier document.

A shard is all text around one key, the least hash of five words in a row within a window
of 13. Equal windows have equal keys, so no text meets a shard that it cannot share a
window with. Only keys of several documents form shards. The texts themselves are
written once into blocks and stay there; only keys, passages and findings move.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package, staged
from .files import file_system
from .word_hashes import chunks, mixed, powers, word_hashes

WINDOW = 13
KEY_WORDS = 5
# Rows with a null id count as the last document.
NO_ID = (1 << 63) - 1

_PLACES = np.random.default_rng(17).integers(1, 1 << 63, KEY_WORDS, dtype=np.uint64) | np.uint64(1)


class Passages:
    """The words of some texts, and their windows in runs that share a key.

    ``bounds`` has the first word of each text. Run ``i`` belongs to text ``text[i]``; its
    windows start at the words ``start[i]``, ``start[i] + 1`` and so on, ``count[i]`` in all.
    ``content`` tells runs with different words apart.
    """

    def __init__(self, texts: list[bytes]):
        self.data, self.at, words, self.bounds = word_hashes(texts)
        self._runs(words)

    def _runs(self, words: np.ndarray) -> None:
        n = max(0, len(words) - WINDOW + 1)
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        at = np.flatnonzero(text[:n] == text[WINDOW - 1:][:n])
        if not len(at):
            self.key = self.content = np.zeros(0, np.int64)
            self.text = self.start = self.count = np.zeros(0, np.int64)
            return
        some = len(words) - KEY_WORDS + 1
        low = mixed(sum(words[k:k + some] * place for k, place in enumerate(_PLACES)))
        width, wanted = 1, WINDOW - KEY_WORDS + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        key = low[at]
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)]))
        self.key, self.start, self.text = key[first].view(np.int64), at[first], text[at[first]]
        self.count = np.diff(first, append=len(at))
        up, down = powers(len(words) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
        end = self.start + self.count + WINDOW - 1
        self.content = mixed((sums[end] - sums[self.start]) * down[self.start]).view(np.int64)

    def passage(self, run: int) -> bytes:
        """The text of a run's windows."""
        end = self.start[run] + self.count[run] + WINDOW - 1
        return self.data[self.at[self.start[run]]:self.at[end] if end < len(self.at) else None]


def _chunks(path: str) -> Iterator[tuple[list, np.ndarray, list[bytes]]]:
    """Ids, ids for comparison and texts of a block, some at a time."""
    files, inner = file_system(path)
    with files.open_input_file(inner) as f:
        for batch in pq.ParquetFile(f).iter_batches(4096, columns=["doc_id", "text"]):
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()
            order = ids.fill_null(NO_ID).to_numpy()
            ids = ids.to_pylist()
            for some in chunks(texts):
                yield ids[some], order[some], texts[some]


def _keys_task(batches) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each chunk with the first and last document that has them."""
    for batch in batches:
        for block, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for _, order, texts in _chunks(path):
                found = Passages(texts)
                by_key = np.argsort(found.key, kind="stable")
                key, ids = found.key[by_key], order[found.text[by_key]]
                first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else by_key
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[first]), pa.array(np.full(len(first), block)),
                         pa.array(np.minimum.reduceat(ids, first)), pa.array(np.maximum.reduceat(ids, first))],
                        ["key", "block", "low", "high"])


def _gathered(batches: Iterator[pa.RecordBatch], *columns: int) -> tuple[int, str, list[pa.Array]]:
    """The number and path of a block and its other rows' columns; the row with the path has nothing else."""
    path, parts = None, [[] for _ in columns]
    for batch in batches:
        block = batch.column("block")[0].as_py()
        paths = batch.column("path")
        if paths.null_count < len(paths):
            path = next(p for p in paths.to_pylist() if p)
        rest = batch.filter(paths.is_null())
        for part, column in zip(parts, columns):
            part.append(rest.column(column))
    return block, path, [pa.concat_arrays(part) for part in parts]


def _passages_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's passages under the given keys, each once a chunk with the first document that has it."""
    block, path, (keys,) = _gathered(batches, 2)
    keys = np.unique(keys.to_numpy())
    for _, order, texts in _chunks(path):
        found = Passages(texts)
        runs = np.flatnonzero(np.isin(found.key, keys))
        ids = order[found.text[runs]]
        runs = runs[np.lexsort((ids, found.content[runs]))]
        runs = runs[np.concatenate([[True], np.diff(found.content[runs]) != 0])] if len(runs) else runs
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.key[runs]), pa.array(order[found.text[runs]]), pa.array(found.content[runs]),
             pa.array([found.passage(r) for r in runs], pa.binary()), pa.array(np.full(len(runs), block))],
            ["key", "first", "content", "passage", "block"])


class SuffixAutomaton:
    """All runs of words of some texts, as states with the word that leads to the next."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, after: dict, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """The state for just the suffixes that ``word`` makes of ``state``."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest run ending there that some text has."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            found.append(length)
        return found


class Shard:
    """The reference texts of one key. Passages come in ascending order of their first document."""

    def __init__(self):
        self.automaton = SuffixAutomaton()
        self.known: dict[int, tuple[int, list[bool]]] = {}
        self.waiting: list[tuple[int, list[bytes]]] = []

    def judged(self, first: int, content: int, passage: bytes) -> tuple[int, list[bool]]:
        """The passage's first document, and which of its windows start in one before that."""
        if content not in self.known:
            words = passage.split()
            ready = [w for doc, w in self.waiting if doc < first]
            if ready:
                self.waiting = [(doc, w) for doc, w in self.waiting if doc >= first]
                for text in ready:
                    self.automaton.add(text)
            self.known[content] = first, [n >= WINDOW for n in self.automaton.matches(words)[WINDOW - 1:]]
            self.waiting.append((first, words))
        return self.known[content]


def _shards_task(batches) -> Iterator[pa.RecordBatch]:
    """Findings for passages that come sorted by key and document."""
    key, shard = None, None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in range(4)]
        findings = []
        for k, first, content, passage in zip(*columns):
            if k != key:
                key, shard = k, Shard()
            findings.append(shard.judged(first, content, passage))
        yield pa.RecordBatch.from_arrays(
            [batch.column(4), batch.column(2), pa.array([f for f, _ in findings], pa.int64()),
             pa.array([e for _, e in findings], pa.list_(pa.bool_()))], ["block", "content", "first", "earlier"])


class Findings:
    """What the shards found for the passages of one block."""

    def __init__(self, content: pa.Array, first: pa.Array, earlier: pa.Array):
        content = content.to_numpy()
        self.content, one = np.unique(content, return_index=True)
        self.first = first.to_numpy()[one]
        ends = np.cumsum(earlier.value_lengths().to_numpy())
        self.at = (np.concatenate([[0], ends])[:-1])[one] if len(one) else one
        self.earlier = earlier.flatten().to_numpy(zero_copy_only=False).astype(bool)

    def removed(self, found: Passages, order: np.ndarray) -> np.ndarray:
        """Which words lie in a window that also starts in an earlier document."""
        change = np.zeros(len(found.at) + 1, np.int64)
        if len(self.content):
            place = np.minimum(np.searchsorted(self.content, found.content), len(self.content) - 1)
            runs = np.flatnonzero(self.content[place] == found.content)
            place, count = place[runs], found.count[runs]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            shared = self.earlier[np.repeat(self.at[place], count) + within] \
                | np.repeat(self.first[place] < order[found.text[runs]], count)
            starts = (np.repeat(found.start[runs], count) + within)[shared]
            change += np.bincount(starts, minlength=len(change)) - np.bincount(starts + WINDOW, minlength=len(change))
        return np.cumsum(change[:-1]) > 0


RESULT = "doc_id long, n_words long, n_removed long, text string"


def _kept_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's documents without their shared passages."""
    _, path, columns = _gathered(batches, 2, 3, 4)
    findings = Findings(*columns)
    for ids, order, texts in _chunks(path):
        found = Passages(texts)
        removed = findings.removed(found, order)
        before = np.concatenate([[0], np.cumsum(removed)])[found.bounds]
        keep = ~removed
        kept = []
        for text, a, b, n in zip(texts, found.bounds, found.bounds[1:], np.diff(before)):
            words = text.split()
            kept.append(b" ".join(compress(words, keep[a:b].tolist()) if n else words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.diff(found.bounds)), pa.array(np.diff(before)),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` of every row, without what earlier documents have.

    A word goes if it lies in 13 words in a row that also occur in a document with a
    smaller id; whole input texts are compared, not what is left of them. The words kept
    are joined by single spaces. Rows with the same id don't take from each other, a null
    id comes after all others, and a null text has no words. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = os.path.join(scratch_dir(spark, "passages"), "texts")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .write.option("compression", "zstd").parquet(folder))
    written = spark.read.schema("doc_id long, text string").parquet(folder)
    blocks = staged(written.select(F.col("_metadata.file_name").alias("name")).distinct()
                    .select(F.xxhash64("name").alias("block"), F.concat(F.lit(folder + "/"), "name").alias("path")))
    everywhere = Window.partitionBy("key")
    # One row at most per key and chunk of texts, however many documents have the key.
    shared = (blocks.repartition(max(1, blocks.count()))
              .mapInArrow(_keys_task, "key long, block long, low long, high long")
              .withColumn("first", F.min("low").over(everywhere)).withColumn("last", F.max("high").over(everywhere))
              .filter("first < last").select("block", F.lit(None).cast("string").alias("path"), "key"))
    passages = (blocks.withColumn("key", F.lit(None).cast("long")).unionByName(shared).groupBy("block")
                .applyInArrow(_passages_task, "key long, first long, content long, passage binary, block long"))
    findings = (passages.repartition("key").sortWithinPartitions("key", "first")
                .mapInArrow(_shards_task, "block long, content long, first long, earlier array<boolean>"))
    none = [F.lit(None).cast(kind).alias(name)
            for name, kind in (("content", "long"), ("first", "long"), ("earlier", "array<boolean>"))]
    return (blocks.select("block", "path", *none)
            .unionByName(findings.withColumn("path", F.lit(None).cast("string"))).groupBy("block")
            .applyInArrow(_kept_task, RESULT))
