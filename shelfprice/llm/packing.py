"""Packing documents into fixed-length token sequences.

Each task keeps a fixed number of open windows. A document goes into the window
it fills best; when none has room, the fullest window is emitted and a new one is
opened. What is open at the end of the tasks is merged.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package
from .token_ids import id_bytes, piece_table, text_id_bytes

PIECES = "array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>"
SEQUENCES = f"sequence_id bigint, open boolean, n_tokens bigint, ids binary, pieces {PIECES}"
_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("open", pa.bool_()), ("n_tokens", pa.int64()), ("ids", pa.binary()),
    ("pieces", pa.list_(pa.struct([(n, pa.int64()) for n in
                                   ("doc_id", "start", "length", "doc_tokens", "offset")])))])
ROWS_PER_BATCH = 256
# Tasks whose leftovers one merging task takes.
MERGED_TASKS = 32


class _Writer:
    """Collects sequences and hands them out in Arrow batches."""

    def __init__(self, first_id: int):
        self.next_id, self.rows = first_id, []

    def add(self, window: list, still_open: bool = False) -> None:
        parts, pieces, offset = [], [], 0
        for doc_id, start, doc_tokens, ids in window:
            pieces.append({"doc_id": doc_id, "start": start, "length": len(ids) // 4,
                           "doc_tokens": doc_tokens, "offset": offset})
            parts.append(ids)
            offset += len(ids) // 4
        self.rows.append({"sequence_id": self.next_id, "open": still_open, "n_tokens": offset,
                          "ids": b"".join(parts), "pieces": pieces})
        self.next_id += 1

    def batches(self, least: int):
        if len(self.rows) >= least:
            yield pa.RecordBatch.from_pylist(self.rows, schema=_ARROW)
            self.rows = []


def _pack_task(batches, vocabulary: str, end_id: int, length: int, open_windows: int):
    """One task: best-fit into a fixed number of open windows."""
    table, end = piece_table(vocabulary, "ids"), id_bytes([end_id])
    out = _Writer(TaskContext.get().partitionId() << 32)
    windows: dict[int, list] = {}
    room: list[tuple[int, int]] = []  # (free tokens, window), ascending
    opened = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = text_id_bytes(table, text) + end
            n = len(ids) // 4
            whole = n - n % length
            for start in range(0, whole, length):
                out.add([(doc_id, start, n, ids[4 * start:4 * (start + length)])])
            if whole < n:
                need = n - whole
                at = bisect_left(room, (need, -1))
                if at < len(room):
                    free, window = room.pop(at)
                else:
                    if len(room) == open_windows:
                        out.add(windows.pop(room.pop(0)[1]))
                    free, window, opened = length, opened, opened + 1
                    windows[window] = []
                windows[window].append((doc_id, whole, n, ids[4 * whole:]))
                if free == need:
                    out.add(windows.pop(window))
                else:
                    insort(room, (free - need, window))
            yield from out.batches(ROWS_PER_BATCH)
    for window in windows.values():
        out.add(window, still_open=True)
    yield from out.batches(1)


def _merge_task(batches, length: int):
    """Leftover windows poured one after the other into full sequences."""
    out = _Writer((1 << 62) + (TaskContext.get().partitionId() << 32))
    window, used = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            for piece in row["pieces"]:
                at, start, left = piece["offset"], piece["start"], piece["length"]
                while left:
                    n = min(left, length - used)
                    window.append((piece["doc_id"], start, piece["doc_tokens"],
                                   row["ids"][4 * at:4 * (at + n)]))
                    at, start, left, used = at + n, start + n, left - n, used + n
                    if used == length:
                        out.add(window)
                        window, used = [], 0
        yield from out.batches(ROWS_PER_BATCH)
    if window:
        out.add(window)
    yield from out.batches(1)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, length: int = 2048,
                   open_windows: int = 128, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``length`` tokens that hold every token once.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)
    and ``pieces`` (which part of which document lies where). A null or empty text
    is a document of the end id alone; repeated rows are packed as often as they
    occur; an empty table gives no sequences. Documents are cut only where they
    are longer than a sequence or among the leftovers of the tasks. Sequences are
    written once below the checkpoint folder, so no text is encoded twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = os.path.join(scratch_dir(spark, "packing"), "sequences")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(lambda b: _pack_task(b, vocabulary, end_id, length, open_windows), SEQUENCES)
     .write.option("compression", "zstd").parquet(path))
    packed = spark.read.schema(SEQUENCES).parquet(path)
    left = packed.filter("open")
    tasks = max(1, docs.rdd.getNumPartitions() // MERGED_TASKS)
    merged = (left.repartition(tasks, F.shiftright("sequence_id", 32))
              .mapInArrow(lambda b: _merge_task(b, length), SEQUENCES))
    return packed.filter("not open").unionByName(merged).drop("open")


def piece_table_of(sequences: DataFrame) -> DataFrame:
    """One row per piece of the sequences, with the checksum of its ids."""
    p = F.col("piece")
    ids = F.col("ids").substr((p.offset * 4 + 1).cast("int"), (p.length * 4).cast("int"))
    return (sequences.withColumn("piece", F.explode("pieces"))
            .select(p.doc_id.alias("doc_id"), p.start.alias("start"), p.length.alias("length"),
                    F.crc32(ids).alias("ids_crc32"), p.doc_tokens.alias("doc_tokens"),
                    "sequence_id", p.offset.alias("offset")))
