"""Token counts of whole texts without making their ids.

Pre-tokens repeat, so each distinct one is tokenized once per worker and its
number of tokens kept. A document's count is the sum of these numbers over its
own pre-token frequencies. The lookup happens where the text is read: nothing is
shuffled, and hot words cost no more than rare ones.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .token_ids import piece_table


def _count_task(batches, vocabulary: str):
    counts = piece_table(vocabulary, "counts")
    for batch in batches:
        totals = []
        for text in batch.column(1).to_pylist():
            frequencies = Counter(counts.pieces(text or ""))
            totals.append(sum(n * counts[piece] for piece, n in frequencies.items()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows each get a
    row. Strings of special tokens inside a text count as the vocabulary's library
    counts them.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(lambda b: _count_task(b, vocabulary), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
