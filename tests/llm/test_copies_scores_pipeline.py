"""Near duplicates against a full comparison, language-model scores, and the pipeline."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_one_of_each_class, run
from shelfprice.llm import lm_scoring
from shelfprice.llm.lm_scoring import score_texts
from shelfprice.llm.near_duplicates import _sketch_task, first_shared_runs, near_duplicates, sharing_rare_runs


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def made_up_texts():
    """Random words: groups of copies with a few changed words, a shared passage, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage = [word() for _ in range(30)]
    texts = [None, "", "", "one", "one", "a b c", "a b c d"]
    for _ in range(12):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        texts.append(" ".join(passage + [word() for _ in range(90)]))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(120)] = word()
            texts.append(" ".join(copy))
    return texts


def test_classes_equal_a_full_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    root = list(range(len(texts)))
    words = [(t or "").split() for t in texts]
    for i, a in enumerate(words):
        for j in range(i):
            longest = max(len(a), len(words[j]))
            alike = min(len(a), len(words[j])) >= 0.8 * longest and word_distance(a, words[j]) <= 0.2 * longest
            if (texts[i] or "") == (texts[j] or "") or (alike and len(a) >= 5):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates(docs).collect()}
    sizes = Counter(root)
    assert got == {i: (r, sizes[r]) for i, r in enumerate(root)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rare_runs_pair_all_texts_that_share_most_runs(spark):
    """Made-up texts of single characters: a common passage, and copies with a few changes."""
    rng = random.Random(9)
    chars = lambda n: "".join(chr(0x4000 + rng.randrange(9000)) for _ in range(n))
    passage = chars(80)
    texts = [passage + chars(25) for _ in range(15)]
    for text in [chars(90) for _ in range(10)] + texts[:5]:
        for changes in (0, 1, 2, 4):
            copy = list(text)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = chars(1)
            texts.append("".join(copy) + chars(rng.randrange(4)))
    runs = [{t[i:i + 5] for i in range(len(t) - 4)} for t in texts]
    alike = {(i, j) for j in range(len(texts)) for i in range(j)
             if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])}
    rows = spark.createDataFrame([(i, len(t), t, i) for i, t in enumerate(texts)],
                                 "text_key long, n_words int, coded string, group long")
    found = [tuple(r) for r in sharing_rare_runs(rows.drop("coded"), rows.drop("group"), 0.8).collect()]
    assert len(alike) > 30 and alike <= set(found)
    # The texts that have only the passage in common are not paired.
    assert not any(j < 15 for _, j in found)


def test_texts_with_only_a_passage_in_common_give_no_runs(spark):
    """Made-up texts of single characters: many with one passage, of which two are near copies in different groups."""
    rng = random.Random(5)
    chars = lambda n: "".join(chr(0x4000 + rng.randrange(9000)) for _ in range(n))
    passage = chars(60)
    texts = [passage + chars(40) for _ in range(40)]
    texts.append(texts[0][:-1] + chars(1))
    own = spark.createDataFrame(list(enumerate(texts)), "text_key long, coded string").withColumn("group", F.col("text_key"))
    assert {r.text_key for r in first_shared_runs(own, 0.8).collect()} == {0, 40}


def test_sketches_take_little_memory_beside_their_texts():
    texts = [" ".join(f"{i}w{k}" for k in range(400)) for i in range(3000)]
    size = sum(map(len, texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["text_key", "text"])
    tracemalloc.start()
    keys = [key for sketches in _sketch_task([batch]) for key in sketches.column(0).to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys == list(range(len(texts))) and most < 4 * size


def test_scores(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    held = {r.doc_id: zlib.crc32(str("" if r.doc_id is None else r.doc_id).encode()) % 5 == 1 for r in docs.collect()}
    tokens = lambda r: [*(r.text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for r in docs.collect() if not held[r.doc_id] for w in tokens(r))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(r.doc_id), len(tokens(r)), sum(counts[w] > 0 for w in tokens(r)), n,
                   round(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in tokens(r)), 4))
                  for r in docs.collect())
    rows = score_texts(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    assert all(r.held_out == held[r.doc_id] and r.score < 0 for r in rows)
    unseen = [r for r in rows if r.held_out and r.n_tokens > 50]
    # Far fewer bits than the eight of a byte, on texts the model has not seen.
    assert sum(r.bits_per_byte for r in unseen) / len(unseen) < 3.2


def test_word_order_counts(spark):
    """Made-up texts: a passage that recurs in training, held out once as it is and once shuffled."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(60)]
    other = lambda: " ".join(rng.choices(words, k=60))
    rows = [(i, f"{other()} {' '.join(words)}", False) for i in range(20)]
    rows += [(100, " ".join(words), True), (101, " ".join(rng.sample(words, 60)), True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean").repartition(3)
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("out")).collect()}
    assert len(score) == 22 and score[100] > score[101] / 2


def test_scores_equal_a_bit_by_bit_calculation():
    """Counts under spelled-out contexts, one decision at a time, with the mixer's weights and curve."""
    texts = ["one two one two three", "two one  TWO", None, "", "one zwölf one two"]
    vocabulary = ["two", "one"]

    def decisions(text):
        words = [*(text or "").lower().split(), None]
        rank = lambda w: 0 if w is None else vocabulary.index(w) + 1 if w in vocabulary else -1
        last, before = "start", "before the start"
        for word in words:
            r = rank(word)
            size = 31 if r < 0 else r.bit_length()
            code = f"{size:05b}" + (f"{r:b}"[1:] if r > 0 else "")
            for i, bit in enumerate(code):
                yield [(k, c, code[:i]) for k, c in enumerate([0, last, (last, before)])], int(bit), 0
            data = (word + " ").encode() if r < 0 else b""
            for at, byte in enumerate(data):
                for i, bit in enumerate(f"{byte:08b}"):
                    preceding = [(bytes(4) + data[:at])[-n:] for n in (1, 2, 4)]
                    yield [(k, c, f"{byte:08b}"[:i]) for k, c in enumerate(preceding)], int(bit), 1
            last, before = r, last

    counts = Counter((c, bit) for text in texts for contexts, bit, _ in decisions(text) for c in contexts)
    column = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    words = pa.array(vocabulary, pa.large_string())
    held = {b.column(0)[0].as_py(): b.column(1)[0].as_py() for b in lm_scoring._count_decisions([column], words, 20)}
    table = lm_scoring.odds(np.frombuffer(b"".join(held[k] for k in sorted(held) if k >= 0), np.uint32))
    rng = np.random.default_rng(1)
    mixer = lm_scoring.Mixer(rng.random((lm_scoring.GATES, 3)).astype(np.float32))
    mixer.seen += rng.integers(0, 50, len(mixer.seen))
    model = lm_scoring.LanguageModel(words, np.zeros(3), table, mixer, True)
    ranks, by_text, outside, _ = lm_scoring.ranked(column.column(0), words)
    got = model.log10(lm_scoring.Decisions.of(ranks, by_text, outside), len(texts))

    curve = mixer.curve().reshape(lm_scoring.GATES, -1, 2)
    for text, score in zip(texts, got):
        want = 0
        for contexts, bit, gate in decisions(text):
            mixed = []
            for c in contexts:
                no, yes = counts[c, 0], counts[c, 1]
                gate = 2 * gate + (no + yes >= 2)
                mixed.append(round(256 * min(12, max(-12, math.log((yes + 0.05) / (no + 0.05))))) / 256)
            total = sum(w * x for w, x in zip(mixer.weights[gate].tolist(), mixed))
            want += curve[gate, int((min(8, max(-8, total)) + 8) * 16 + 0.5), bit]
        assert score == pytest.approx(want, abs=1e-6)


def test_scores_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 5.0), (1, None, None)], "doc_id long, text string, score double")
    rows = score_texts(docs, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(r.score < 0 and r.base_score == 0 for r in rows)
    assert score_texts(docs.limit(0)).count() == 0


def test_different_texts_under_null_and_repeated_ids_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    rows = list(zip([None, None, None, 7, 7, 7], texts)) + [(None, texts[0]), (8, texts[3]), (7, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in keep_one_of_each_class(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == list(zip([None, None, None, 7, 7, 7], texts))


def test_pipeline_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
        docs = kept
    assert run(spark, f"{data_dir}/sf0.001").agg({"n_tokens": "max"}).first()[0] <= 2048


def test_mixer_learns_from_every_decision():
    texts = pa.RecordBatch.from_arrays([pa.array(["one two three " * 9000, "two"])], ["text"])
    parts = {b.column(0)[0].as_py(): b.column(1)[0].as_py()
             for b in lm_scoring._count_decisions([texts], pa.array(["two", "one"], pa.large_string()), 16)}
    counted = np.frombuffer(b"".join(held for part, held in parts.items() if part >= 0), np.uint32).sum()
    learned = lm_scoring.Mixer.of_lessons(np.frombuffer(parts[lm_scoring.LESSONS], float)).learned.sum()
    assert learned == counted / lm_scoring.CONTEXTS > 0
