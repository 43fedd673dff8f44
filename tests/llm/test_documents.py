"""Quality rules, sharding and source mixing against plain Python versions."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from shelfprice.llm.mixing import fit_budget, mix_sources
from shelfprice.llm.quality_rules import quality_rules
from shelfprice.llm.sharding import shard_documents

WORD = re.compile("[^\x20\x09-\x0d]+")

# Texts made up for the tests.
REPEATS = " ".join(f"w{i % 11}" for i in range(90))
TEXTS = [None, "", " \n", "one", "the cat\nthe cat\n\nthe cat ", REPEATS, REPEATS, "a b c d e f g h a b c d e f g h",
         "x " * 5000, "é#1 | <b> " * 30, "long" * 9000, " ".join(f"the{i}" if i % 3 else "of" for i in range(400))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", s, i) for i, t in enumerate(TEXTS) for s in ("a", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(4)


def base_facts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_measures(docs):
    rows = quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == base_facts(r.doc.text), repr(r.doc.text)[:80]
        assert not (r.base_failed and r.kept)


def test_quality_measures_on_all_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    for r in quality_rules(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) \
            == base_facts(r.doc.text)


def test_quality_rules_follow_the_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    judged = quality_rules(spark.read.parquet(f"{root}/documents.parquet")).select("doc.doc_id", "kept", "base_failed")
    rows = judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    clean = [r for r in rows if r.quality == 1 and not r.base_failed]
    poor = [r for r in rows if r.quality == 0]
    assert sum(r.kept for r in clean) > 0.995 * len(clean)
    assert sum(not r.kept for r in poor) > 0.9 * len(poor)


def test_quality_plan_runs_no_python(docs, capsys):
    quality_rules(docs).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1  # the test's own repartition


def test_shards(docs):
    rows = shard_documents(docs, shards=5).collect()
    assert len(rows) == docs.count()
    slots = defaultdict(list)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        slots[r.shard].append(r.slot)
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert set(slots) <= set(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_near_equal_and_keep_copies_together(spark, data_dir):
    rows = shard_documents(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")).collect()
    held, groups = Counter(), defaultdict(set)
    for r in rows:
        held[r.shard] += r.size
        groups[r.text_crc32].add(r.shard)
    mean = sum(held.values()) / 16
    assert len(held) == 16 and max(held.values()) < 1.05 * mean and min(held.values()) > 0.95 * mean
    assert sum(len(s) > 1 for s in groups.values()) < 5


def test_shards_of_one_repeated_text_and_of_nothing(spark):
    same = spark.range(800).selectExpr("id doc_id", "'same text' text", "'en' lang", "'s' source")
    held = Counter(r.shard for r in shard_documents(same).collect())
    assert len(held) == 16 and max(held.values()) < 2 * min(held.values())
    assert shard_documents(same.limit(0)).count() == 0


def water_level(sizes, limit=3, weights=(5, 2, 1)):
    """Share the total by weight again and again, holding each target at its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if each * weight[s] > limit * sizes[s]}
        if not full:
            return target | {s: each * weight[s] for s in free}
        target |= {s: limit * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("small_sizes", [True, False])
def test_mix(spark, data_dir, docs, small_sizes):
    docs = docs if small_sizes else spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    targets = water_level(sizes)
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for s, target in targets.items():
        assert abs(taken[s] - target) <= (9000 if small_sizes else 2), s
    again = mix_sources(docs.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_mix_of_no_words(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string"))
    assert [(r.taken, r.target) for r in rows.collect()] == [(0, 0.0)] * 2


def test_book_length_documents_are_taken_where_they_fit():
    assert fit_budget(120_000, {100_000: 1, 90_000: 1}) == {100_000: 1, 90_000: 0}
    assert fit_budget(133_000, {100_000: 1, 60_000: 2}) == {100_000: 0, 60_000: 2}
    # Longer than any gap that is searched word by word.
    assert fit_budget(120_000_000, {100_000_000: 1, 90_000_000: 1}) == {100_000_000: 1, 90_000_000: 0}


def test_budget_is_met_exactly_where_lengths_allow():
    assert fit_budget(10, {7: 1, 6: 1, 4: 1}) == {7: 0, 6: 1, 4: 1}
    for budget in (0, 1, 999, 5000, 12345):
        counts = {3: 500, 10: 400, 57: 90, 1000: 8}
        taken = fit_budget(budget, counts)
        assert all(0 <= taken[x] <= counts[x] for x in counts)
        assert 0 <= budget - sum(x * n for x, n in taken.items()) <= (2 if budget > 5 else 3)
