"""Token ids in Arrow files of equal-length sequences.

Every file holds record batches of fixed-size lists: the ids of consecutive
documents cut every ``length`` tokens, and a mask that is false where the last
sequence is padded. Any sequence can be read in place through a memory map. A
small file beside it lists the documents and their numbers of tokens.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package, staged
from .files import file_system
from .token_ids import id_bytes, piece_table, text_id_bytes

SEQUENCES_PER_BATCH = 512
MANIFEST = "part int, path string, n_docs long, n_tokens long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def _sequence_batch(ids: np.ndarray, n_tokens: int, length: int, schema: pa.Schema) -> pa.RecordBatch:
    mask = pa.array(np.arange(len(ids)) < n_tokens)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
         pa.FixedSizeListArray.from_arrays(mask, length)], schema=schema)


def _write_task(batches, vocabulary: str, end_id: int, length: int, folder: str):
    """Write one partition's documents to a file of this attempt's own name."""
    table, end = piece_table(vocabulary, "ids"), id_bytes([end_id])
    kind = np.uint16 if table.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                        ("mask", pa.list_(pa.bool_(), length))])
    part = TaskContext.get().partitionId()
    fs, base = file_system(f"{folder}/part-{part:05d}-{uuid.uuid4().hex}")
    docs = tokens = held = 0
    parts: list[np.ndarray] = []
    size = SEQUENCES_PER_BATCH * length
    writer = index = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if writer is None:
            sink, index_sink = fs.open_output_stream(f"{base}.arrow"), fs.open_output_stream(f"{base}.docs.arrow")
            writer, index = pa.ipc.new_file(sink, schema), pa.ipc.new_file(index_sink, _INDEX)
        counts = []
        for text in batch.column(1).to_pylist():
            ids = np.frombuffer(text_id_bytes(table, text) + end, dtype="<u4").astype(kind)
            counts.append(len(ids))
            parts.append(ids)
            held += len(ids)
            if held >= size:
                ids = np.concatenate(parts)
                full = held - held % size
                for at in range(0, full, size):
                    writer.write_batch(_sequence_batch(ids[at:at + size], size, length, schema))
                parts, held = [ids[full:]], held - full
        index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                                     schema=_INDEX))
        docs, tokens = docs + len(counts), tokens + sum(counts)
    if writer is None:
        return
    if held:
        ids = np.concatenate([*parts, np.zeros(-held % length, kind)])
        writer.write_batch(_sequence_batch(ids, held, length, schema))
    for x in (writer, sink, index, index_sink):
        x.close()
    yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{base.rsplit('/', 1)[1]}",
                                       "n_docs": docs, "n_tokens": tokens}],
                                     schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                       ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 2, length: int = 2048,
                      folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids, ended by ``end_id``, in ascending document order.

    Returns the list of files: ``part``, ``path`` (without ending), ``n_docs``,
    ``n_tokens`` and ``start``, the number of tokens in the files before it. A null
    text is written as the end id alone, null document ids come first, and an
    empty table gives no files. Documents are range-partitioned, so no task holds
    more than its share. A task that runs again writes a file of a new name, and
    only files in the list count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or scratch_dir(spark, "token-files")
    fs, local = file_system(folder)
    fs.create_dir(local, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = staged(ordered.mapInArrow(lambda b: _write_task(b, vocabulary, end_id, length, folder), MANIFEST))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    fs, local = file_system(path)
    mapped = isinstance(fs, pa.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(local) if mapped else fs.open_input_file(local))


def _read_task(batches):
    """Per document of the listed files: where its ids start, how many, and their checksum."""
    for batch in batches:
        for file in batch.to_pylist():
            sequences, index = _open(f"{file['path']}.arrow"), _open(f"{file['path']}.docs.arrow")
            flat, at, nxt, start = np.empty(0, np.uint32), 0, 0, file["start"]
            for k in range(index.num_record_batches):
                docs = index.get_batch(k)
                counts, starts, sums = docs.column(1).to_pylist(), [], []
                for n in counts:
                    left, crc = n, 0
                    while left:
                        if at == len(flat):
                            flat, at, nxt = sequences.get_batch(nxt).column(0).flatten().to_numpy(), 0, nxt + 1
                        take = min(left, len(flat) - at)
                        crc = zlib.crc32(flat[at:at + take].astype("<u4").tobytes(), crc)
                        at, left = at + take, left - take
                    starts.append(start)
                    sums.append(crc)
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [docs.column(0), pa.array(starts, pa.int64()), docs.column(1), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, read from the files."""
    ship_package(files.sparkSession)
    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(_read_task, "doc_id long, start long, n_tokens long, ids_crc32 long"))
