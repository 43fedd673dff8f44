"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut in three at two of its token boundaries and written with marks before
its parts. Where boundaries lie is kept as a learned index: straight lines predict the
offset of each boundary from its rank, and one byte a boundary holds what the line is off.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Characters that a line may be off; with rounding it still fits a signed byte.
MAX_ERROR = 100
# Boundaries that a line is first tried on.
FIRST_REACH = 512

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def boundaries(text: str) -> np.ndarray:
    """Offsets, in code points, where tokens begin or end: a word with the white space before it is a token."""
    if not text:
        return np.zeros(1, np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    white = (points == 32) | ((points >= 9) & (points <= 13))
    return np.concatenate([[0], np.flatnonzero(white[1:] & ~white[:-1]) + 1, [len(points)]])


class BoundaryIndex:
    """Offsets by rank: a line for each stretch of ranks and a stored remainder for each boundary."""

    def __init__(self, offsets: np.ndarray):
        self.first, self.base, self.slope = [], [], []
        self.off_by = np.zeros(len(offsets), np.int8)
        at = 0
        while at < len(offsets):
            end, slope = _line(offsets, at)
            self.first.append(at)
            self.base.append(int(offsets[at]))
            self.slope.append(slope)
            self.off_by[at:end] = offsets[at:end] - self._predicted(len(self.first) - 1, np.arange(at, end))
            at = end
        self.first = np.array(self.first)

    def _predicted(self, line: int, rank):
        return self.base[line] + np.floor(self.slope[line] * (rank - self.first[line])).astype(np.int64)

    def offset(self, rank: int) -> int:
        line = int(np.searchsorted(self.first, rank, side="right")) - 1
        return int(self._predicted(line, np.int64(rank)) + self.off_by[rank])


def _line(offsets: np.ndarray, at: int) -> tuple[int, float]:
    """The end of the longest stretch from ``at`` that one line fits within the error, and its slope."""
    low, high, end, reach = 0.0, np.inf, at + 1, FIRST_REACH
    while end < len(offsets):
        stop = min(len(offsets), end + reach)
        run = np.arange(end - at, stop - at)
        rise = offsets[end:stop] - offsets[at]
        lows = np.maximum.accumulate(np.maximum((rise - MAX_ERROR) / run, low))
        highs = np.minimum.accumulate(np.minimum((rise + MAX_ERROR) / run, high))
        fits = int(np.count_nonzero(lows <= highs))
        if fits:
            low, high = float(lows[fits - 1]), float(highs[fits - 1])
        end += fits
        if end < stop:
            break
        reach *= 2
    return end, low if high == np.inf else (low + high) / 2


def _rearranged(doc_id: int | None, text: str, seed: int, share: int, suffix_first: int) -> tuple:
    draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    offsets = boundaries(text)
    n = len(offsets) - 1
    if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return doc_id, n, "plain", None, None, text
    index = BoundaryIndex(offsets)
    first, second = (index.offset(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first:
        return doc_id, n, "spm", first, second - first, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return doc_id, n, "psm", first, second - first, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _task(batches, *settings: int):
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            rows = [_rearranged(i, text, *settings)
                    for i, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its text rearranged, or plain.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` (code
    points, null for plain texts) and ``output``. ``share`` percent of the texts are
    cut, ``suffix_first`` percent of those are written suffix first (``spm``), the others
    prefix first (``psm``). The seed and the id alone decide, so repeated ids with equal texts
    give equal rows; null ids share one draw. Null texts count as empty; empty texts and
    texts that hold a mark stay plain. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(lambda batches: _task(batches, seed, share, suffix_first), RESULT))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. A cut text holds no marks, so the marks part it."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
