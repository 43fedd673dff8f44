"""Scoring texts with a language model that mixes bit predictors.

A text is its lower-cased words and an end. Every one is a series of yes-or-no
decisions: five bits for the size class of the word's rank by frequency, then the
rank's own bits. A word outside the vocabulary is one class, followed by the eight bits
of each of its bytes. Three contexts predict each decision from how it went in the
training texts: for ranks nothing, the preceding word, and the two preceding words; for
bytes the preceding 1, 2 and 4 of the word. Contexts are hashed into tables of counts.

A logistic mixer combines the three with weights chosen by which contexts are known. It
learns online while the training texts are counted: each task predicts a block from what
it has counted so far, adapts, and only then counts the block. A final curve
for each choice of weights maps the mix to the frequency seen there.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package, staged

CONTEXTS = 3
BYTES_BACK = (1, 2, 4)
# The most frequent words, which every task holds; all others are spelled, and joined to count them.
VOCABULARY = 1 << 18
CLASS_BITS = 5
OUTSIDE = (1 << CLASS_BITS) - 1
# Slots of a context table: one for 16 to 32 training tokens. Counting takes 24 bytes of memory for each.
TOKENS_PER_SLOT_BITS = 5
SMALLEST_TABLE, LARGEST_TABLE = 16, 24
# Words or bytes decided at once.
BLOCK = 1 << 15
LESSON_STEP = 4096
# Which contexts are known, for ranks and for bytes.
GATES = 2 << CONTEXTS
CURVE_STEPS = 257
CURVE_SPAN = 8.0
# Slots summed at once; the lessons are one more part.
PART_SLOTS = 1 << 16
LESSONS = -1
# Text that one counting task reads at least, where there are enough for all cores, and at most.
TASK_WORDS = (1 << 20, 1 << 28)
# Bytes of text that a task holds as words or decisions at once, unless a single text is longer.
PIECE_BYTES = 6 << 20
END = b"\n"


def _pieces(batches, column: int):
    """The same rows in batches of limited text."""
    for batch in batches:
        upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64))
        edges = [0, *(np.flatnonzero(np.diff(upto // PIECE_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _scramble(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint32(salt)) * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    return x * np.uint32(0x85EBCA6B)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in a row, and how many each text has."""
    if texts.offset:  # lower-casing misreads slices
        texts = texts.take(pa.array(range(len(texts))))
    # These functions touch only ASCII: exactly the six space characters and A-Z.
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    owner, words = np.repeat(np.arange(len(lists)), pc.list_value_length(lists)), pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), np.bincount(owner[np.asarray(real)], minlength=len(texts))


@dataclass
class Decisions:
    """Words and spelled bytes as bits to decide, each with its contexts and text."""

    codes: np.ndarray  # a leading one, then the bits
    lengths: np.ndarray
    contexts: np.ndarray
    owner: np.ndarray
    n_words: int  # the first ones are words, the rest bytes

    @classmethod
    def of(cls, ranks: np.ndarray, counts: np.ndarray, spelled: pa.Array) -> Decisions:
        """From each text's ranks (0 the end, -1 outside the vocabulary), their number, and the words outside."""
        size = np.frexp(np.maximum(ranks, 0).astype(float))[1].astype(np.uint32)
        low = np.maximum(size, 1) - np.uint32(1)
        outside = ranks < 0
        size[outside] = OUTSIDE
        one = np.uint32(1)
        rest = np.where(ranks > 0, ranks, 0).astype(np.uint32) & ((one << low) - one)
        codes = (((one << np.uint32(CLASS_BITS)) | size) << low) | rest
        first = np.cumsum(counts) - counts
        last = np.roll(ranks, 1)
        last[first] = -2
        before = np.roll(last, 1)
        before[first] = -3
        last, before = last.astype(np.uint32), _scramble(before.astype(np.uint32), 1)
        in_words = [np.zeros_like(last), _scramble(last, 2), _scramble(before + last, 3)]
        owner = np.repeat(np.arange(len(counts)), counts)

        n_bytes = np.asarray(pc.binary_length(spelled)).astype(np.int64) + 1
        data = np.frombuffer(b" ".join([*spelled.cast(pa.large_binary()).to_pylist(), b""]), np.uint8).astype(np.uint32)
        place = np.arange(len(data)) - np.repeat(np.cumsum(n_bytes) - n_bytes, n_bytes)
        context, in_bytes = np.zeros(len(data), np.uint32), []
        for back in range(1, max(BYTES_BACK) + 1):
            context = _scramble(context + np.where(place >= back, np.roll(data, back), 0).astype(np.uint32), 4)
            if back in BYTES_BACK:
                in_bytes.append(context)
        return cls(np.concatenate([codes, data | np.uint32(256)]),
                   np.concatenate([low + CLASS_BITS, np.full(len(data), 8)]).astype(np.uint8),
                   np.concatenate([in_words, in_bytes], axis=1).astype(np.uint32),
                   np.concatenate([owner, np.repeat(owner[outside], n_bytes)]), len(ranks))

    def blocks(self, table_bits: int):
        """For each block: its range, each one's first bit, the slots by context, the bits, and whether it is bytes."""
        edges = [*range(0, self.n_words, BLOCK), *range(self.n_words, len(self.codes), BLOCK), len(self.codes)]
        for start, end in zip(edges, edges[1:]):
            lengths = self.lengths[start:end].astype(np.int64)
            upto = np.cumsum(lengths)
            left = (np.repeat(upto, lengths) - np.arange(upto[-1]) - 1).astype(np.uint32)
            code = np.repeat(self.codes[start:end], lengths) >> left
            node = _scramble(code >> np.uint32(1), 5)
            slots = np.empty((CONTEXTS, len(code)), np.uint32)
            for k in range(CONTEXTS):
                mixed = (np.repeat(self.contexts[k, start:end], lengths) ^ node) * np.uint32(0xC2B2AE35)
                slots[k] = (mixed >> np.uint32(32 - table_bits)) + np.uint32(k << table_bits)
            yield slice(start, end), upto - lengths, slots, code & np.uint32(1), start >= self.n_words


def odds(counts: np.ndarray) -> np.ndarray:
    """Of pairs (no, yes): the log odds in steps of 1/256, then a bit for at least two decisions."""
    zeros, ones = counts.reshape(-1, 2).T.astype(np.float32)
    return (np.rint(np.log((ones + 0.05) / (zeros + 0.05)).clip(-12, 12) * 256).astype(np.int16) * np.int16(2)
            + (ones + zeros >= 2))


@dataclass
class Mixer:
    """Weights by gate, and how often each mix was followed by a no or a yes."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, CONTEXTS), 0.3, np.float32))
    learned: np.ndarray = field(default_factory=lambda: np.zeros(GATES))
    seen: np.ndarray = field(default_factory=lambda: np.zeros(GATES * CURVE_STEPS * 2))

    def mix(self, held: list[np.ndarray], spelled: bool) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Gates, mixed log odds and the single ones, from what the slots hold."""
        gate = np.full(len(held[0]), int(spelled), np.int64)
        for h in held:
            gate += gate + (h & 1)
        single = [(h >> 1) * np.float32(1 / 256) for h in held]
        return gate, sum(self.weights[:, k].take(gate) * x for k, x in enumerate(single)), single

    @staticmethod
    def cells(gate: np.ndarray, mixed: np.ndarray, bits: np.ndarray) -> np.ndarray:
        place = (mixed.clip(-CURVE_SPAN, CURVE_SPAN) + CURVE_SPAN) * ((CURVE_STEPS - 1) / 2 / CURVE_SPAN) + 0.5
        return (gate * CURVE_STEPS + place.astype(np.int64)) * 2 + bits

    def learn(self, held: list[np.ndarray], bits: np.ndarray, spelled: bool) -> None:
        """Predict a step, then adapt to it, until the block ends."""
        for at in range(0, len(bits), LESSON_STEP):
            part = slice(at, at + LESSON_STEP)
            gate, mixed, single = self.mix([h[part] for h in held], spelled)
            self.seen += np.bincount(self.cells(gate, mixed, bits[part]), minlength=len(self.seen))
            n = np.bincount(gate, minlength=GATES)
            self.learned += n
            missed = bits[part] - 1 / (1 + np.exp(-mixed))
            rate = 0.02 / np.maximum(n, 64)
            for k, x in enumerate(single):
                self.weights[:, k] += rate * np.bincount(gate, missed * x, GATES)

    def lessons(self) -> np.ndarray:
        """All that was learned, in a form whose sum over tasks is the whole."""
        return np.concatenate([(self.weights * self.learned[:, None]).ravel(), self.learned, self.seen])

    @classmethod
    def of_lessons(cls, total: np.ndarray) -> Mixer:
        weights, learned, seen = np.split(total, np.cumsum([GATES * CONTEXTS, GATES]))
        mean = weights.reshape(GATES, -1) / np.maximum(learned, 1)[:, None]
        return cls(np.where(learned[:, None] > 0, mean, 0.3).astype(np.float32), learned, seen)

    def curve(self) -> np.ndarray:
        """The log10 probability of a no and a yes for each gate and mix."""
        usual = 1 / (1 + np.exp(-np.linspace(-CURVE_SPAN, CURVE_SPAN, CURVE_STEPS)))
        seen = self.seen.reshape(GATES, CURVE_STEPS, 2) + 20 * np.stack([1 - usual, usual], axis=1)
        return np.log10(seen / seen.sum(axis=2, keepdims=True)).ravel()


@dataclass
class LanguageModel:
    words: pa.Array
    base: np.ndarray  # the smoothed log10 frequency by rank, the end first
    table: np.ndarray
    mixer: Mixer
    trained: bool

    def log10(self, decisions: Decisions, n_texts: int) -> np.ndarray:
        """The logarithm of each text's probability."""
        total, curve = np.zeros(n_texts), self.mixer.curve()
        for part, first, slots, bits, spelled in decisions.blocks((len(self.table) // CONTEXTS).bit_length() - 1):
            gate, mixed, _ = self.mixer.mix([self.table.take(s) for s in slots], spelled)
            each = np.add.reduceat(curve.take(Mixer.cells(gate, mixed, bits)), first)
            total += np.bincount(decisions.owner[part], each, n_texts)
        return total


def ranked(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Ranks of all words and ends (-1 outside the vocabulary), their number by text, the words outside, and the bytes."""
    words, counts = split_words(texts)
    found = pc.index_in(words, value_set=vocabulary)
    ends = np.cumsum(counts + 1) - 1
    ranks = np.zeros(len(words) + len(counts), np.int64)
    is_word = np.ones(len(ranks), bool)
    is_word[ends] = False
    ranks[is_word] = np.asarray(pc.fill_null(found, -2)).astype(np.int64) + 1
    upto = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(words)).astype(np.int64) + 1)])
    n_bytes = np.diff(upto[np.concatenate([[0], np.cumsum(counts)])]) + 1
    return ranks, counts + 1, words.filter(pc.is_null(found)), n_bytes


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of their id, is never learned from."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "utf-8")) % 5 == 1


def _count_words(batches):
    for batch in _pieces(batches, 0):
        counts = pc.value_counts(split_words(batch.column(0))[0])
        words, n = counts.field("values").cast(pa.binary()), counts.field("counts")
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array([END])]),
                                          pa.concat_arrays([n, pa.array([batch.num_rows], pa.int64())])], ["word", "n"])
    pa.default_memory_pool().release_unused()  # the worker goes on to count decisions


def _part_batch(part: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], ["part", "counts"])


def _count_decisions(batches, words: pa.Array, table_bits: int):
    """The outcomes in every slot over one task's texts, and what its mixer learned on the way."""
    counts, mixer = np.zeros(CONTEXTS << table_bits + 1, np.uint32), Mixer()
    pairs, one = counts.view(np.uint64), np.uint32(1)
    for batch in _pieces(batches, 0):
        ranks, by_text, outside, _ = ranked(batch.column(0), words)
        for _, _, slots, bits, spelled in Decisions.of(ranks, by_text, outside).blocks(table_bits):
            mixer.learn([odds(pairs.take(s).view(np.uint32)) for s in slots], bits, spelled)
            slots += slots
            slots += bits
            for s in slots:
                np.add.at(counts, s, one)
    if mixer.learned.any():
        yield _part_batch(LESSONS, mixer.lessons())
        for at in range(0, len(counts), 2 * PART_SLOTS):
            yield _part_batch(at // (2 * PART_SLOTS), counts[at:at + 2 * PART_SLOTS])


def _sum_part(rows: pa.Table) -> pa.Table:
    part = rows["part"][0].as_py()
    blobs = rows["counts"].combine_chunks()
    total = sum(np.frombuffer(b.as_buffer(), float if part == LESSONS else np.uint32).astype(float) for b in blobs)
    return pa.Table.from_batches([_part_batch(part, total if part == LESSONS else odds(total))])


def train(texts: DataFrame, words: pa.Array, base: np.ndarray, tokens: int) -> LanguageModel:
    """Fit the model to a column of texts with so many tokens.

    The tables grow with the texts up to the largest that a task can hold. The driver
    receives two bytes for each slot.
    """
    bits = min(max(tokens.bit_length() - TOKENS_PER_SLOT_BITS, SMALLEST_TABLE), LARGEST_TABLE)
    least, most = TASK_WORDS
    tasks = max(min(texts.sparkSession.sparkContext.defaultParallelism, tokens // least), tokens // most, 1)
    kind = "part int, counts binary"
    shared = texts.sparkSession.sparkContext.broadcast(words)
    summed = (texts.coalesce(tasks).mapInArrow(lambda b: _count_decisions(b, shared.value, bits), kind)
              .groupBy("part").applyInArrow(_sum_part, kind).toArrow())
    table, mixer = np.zeros(CONTEXTS << bits, np.int16), Mixer()
    for part, held in zip(summed["part"].to_pylist(), summed["counts"]):
        if part == LESSONS:
            mixer = Mixer.of_lessons(np.frombuffer(held.as_buffer(), float))
        else:
            table[part * PART_SLOTS:(part + 1) * PART_SLOTS] = np.frombuffer(held.as_buffer(), np.int16)
    return LanguageModel(words, base, table, mixer, tokens > 0)


SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, shared_known long, "
          "shared_base double, score double, others array<binary>")


def _score_batches(batches, shared):
    model, row = shared.value, TaskContext.get().partitionId() << 36
    for batch in _pieces(batches, 2):
        n = batch.num_rows
        ranks, counts, outside, n_bytes = ranked(batch.column(2), model.words)
        owner, known = np.repeat(np.arange(n), counts), ranks >= 0
        base = np.bincount(owner[known], model.base[ranks[known]], n)
        # Without training texts not even the end is known.
        n_known = np.bincount(owner[known], minlength=n) * model.trained
        upto = np.concatenate([[0], np.cumsum(np.bincount(owner[~known], minlength=n))])
        others = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), outside.cast(pa.binary()))
        score = model.log10(Decisions.of(ranks, counts, outside), n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(row, row + n)), batch.column(0), batch.column(1), pa.array(counts), pa.array(n_bytes),
             pa.array(n_known), pa.array(base), pa.array(score), others], [c.split()[0] for c in SCORED.split(", ")])
        row += n


def score_texts(docs: DataFrame, is_held_out: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every row with a model of the rows that are not held out.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, where
    ``train_tokens`` tokens were read. ``base_score`` is the smoothed word-frequency
    score and ``score`` the model's log10 probability; ``bits_per_byte`` relates it to
    the length. Training texts are scored with their own words among the counts. A null
    text is an empty one: an end alone. Repeated rows each get a row, and an empty
    table gives none. Texts are read where they lie; only word counts, context tables
    and the words outside the shared vocabulary are shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    flag = held_out(F.col(id_col)) if is_held_out is None else F.coalesce(is_held_out, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), flag.alias("held_out"), F.col(text_col).alias("text"))
    training = rows.filter("not held_out").select("text")
    vocabulary = staged(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total = tokens + 0.5 * (distinct + 1)
    ends = vocabulary.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Words seen once are spelled, which teaches how new words look.
    top = (vocabulary.filter((F.col("n") > 1) & (F.col("word") != F.lit(END)))
           .orderBy(F.col("n").desc(), "word").limit(VOCABULARY - 1).toArrow())
    words = top["word"].combine_chunks().cast(pa.large_string())
    base = np.log10((np.concatenate([[ends], np.array(top["n"], float)]) + 0.5) / total)
    shared = spark.sparkContext.broadcast(train(training, words, base, tokens))
    path = os.path.join(scratch_dir(spark, "language-model"), "scores")
    rows.mapInArrow(lambda b: _score_batches(b, shared), SCORED).write.parquet(path)
    scored = spark.read.schema(SCORED).parquet(path)
    n = F.coalesce("n", F.lit(0))
    others = (scored.select("row", F.explode("others").alias("word")).join(vocabulary, "word", "left")
              .groupBy("row").agg(F.sum(F.log10((n + 0.5) / total)).alias("other_base"),
                                  F.count("n").alias("other_known")))
    return (scored.drop("others").join(others, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("shared_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("shared_base") + F.coalesce("other_base", F.lit(0.0))).alias("base_score"), "score",
                    (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")))
