"""Packing, token files and token counts against the vocabularies' own library."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from shelfprice.llm.packing import pack_documents, piece_table_of
from shelfprice.llm.token_counts import token_counts
from shelfprice.llm.token_files import read_token_files, write_token_files
from shelfprice.llm.token_ids import default_vocabulary, piece_table, text_id_bytes

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"

# Texts made up for the tests: empty, long, repeated, odd spaces, control and special strings.
TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "a  b\n\n c\t", "x\x1cy z", "foo<|endoftext|>bar <|x",
         "It's we'LL don't. 'tis", "é ́x", "日本 語　語", "\r\n\t q \t", "b" * 3000, "one two three " * 1500, "١٢ 34,5"]


def ids_of(name, text):
    return Tokenizer.from_file(default_vocabulary(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept apart") for i, t in enumerate(TEXTS)] + [(None, "no id", ""), (4, TEXTS[4], "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_pieces_give_the_ids_of_the_whole_text(name):
    table, rng = piece_table(default_vocabulary(name), "ids"), random.Random(5)
    letters = "ab'sSt é́,.;!?1 \n\t \x85\x1d<|A　"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for text in TEXTS[1:] + made:
        assert text_id_bytes(table, text) == array("I", table.encode(text)).tobytes(), repr(text)


@pytest.mark.parametrize("open_windows", [1, 4, 128])
def test_packing_holds_every_id_once(docs, open_windows):
    packed = pack_documents(docs, default_vocabulary(WORDS), length=256, open_windows=open_windows)
    rows = piece_table_of(packed).collect()
    whole = defaultdict(list)
    for r in docs.collect():
        whole[r.doc_id].append(ids_of(WORDS, r.text) + [1])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        ids = whole[r.doc_id][0]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == crc(ids[r.start:r.start + r.length])
    for doc_id, pieces in by_doc.items():
        found = sorted(t for p in pieces for t in range(p.start, p.start + p.length))
        assert found == sorted(t for ids in whole[doc_id] for t in range(len(ids)))
    assert set(by_doc) == set(whole)
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end and length > 0
            end += length
        assert end <= 256


def test_packing_leaves_little_padding(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = pack_documents(docs, default_vocabulary(WORDS)).agg({"n_tokens": "sum", "sequence_id": "count"}).first()
    assert got["sum(n_tokens)"] > 0.97 * 2048 * got["count(sequence_id)"]


def test_token_files_give_back_every_document(docs, tmp_path):
    files = write_token_files(docs, default_vocabulary(BYTES), length=64, folder=str(tmp_path))
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda x: -1 if x is None else x) and len(ids) == docs.count()
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for r in rows:
        want = ids_of(BYTES, texts[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), crc(want))
        start += len(want)


def test_token_file_sequences_have_equal_length(docs, tmp_path):
    import pyarrow as pa

    files = write_token_files(docs, default_vocabulary(BYTES), length=64, folder=str(tmp_path)).collect()
    for f in files:
        table = pa.ipc.open_file(pa.memory_map(f"{f.path}.arrow")).read_all()
        mask = table.column("mask").combine_chunks().flatten()
        assert table.schema.field("input_ids").type.list_size == 64 and sum(mask.to_pylist()) == f.n_tokens


def test_token_counts_equal_the_library(docs):
    want = sorted((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), len(ids_of(BYTES, r.text)))
                  for r in docs.collect())
    rows = token_counts(docs, default_vocabulary(BYTES), limit=100).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_table_of(pack_documents(none, default_vocabulary(WORDS))).count() == 0
    assert read_token_files(write_token_files(none, default_vocabulary(BYTES), folder=str(tmp_path))).count() == 0
    assert token_counts(none, default_vocabulary(BYTES)).count() == 0


def test_vocabulary_folder_comes_from_the_environment():
    assert default_vocabulary(WORDS) == os.path.join(os.environ["TOKENIZER_DIR"], WORDS)
