"""Web archives (WARC): writing pages as segmented records and reading them back.

Large records are cut into segments. The reader groups continuation records by the
record they continue, orders them by segment number, verifies the total length and
decodes the chunked transfer framing. Pages with equal payloads are stored once.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..session import scratch_dir, ship_package, staged
from .files import file_system

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 8192
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
RECORD = ("page_id long, url string, record_type string, record_id string, payload_digest string, "
          "segment int, total_length long, block binary")
_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("record_id", pa.string()), ("payload_digest", pa.string()), ("segment", pa.int32()),
                    ("total_length", pa.int64()), ("block", pa.binary())])


def base32_of_hex(digest: Column) -> Column:
    """A hexadecimal SHA-1 in the base-32 form that archives use."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        piece = payload[at:at + CHUNK_BYTES]
        parts += [b"%X\r\n" % len(piece), piece, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload that a chunked body carries; a ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        parts.append(body[end + 2:at])
        at += 2


def http_payload(block: bytes) -> bytes:
    """The payload of a stored HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One archive record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    data = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(data, 1, mtime=0)


def page_records(page_id, url, digest: str, payload: bytes | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of a page: a response in segments, or a revisit when ``payload`` is null."""
    target = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id,
              "Content-Type": "application/http; msgtype=response"}
    if payload is None:
        yield record(fields | {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD}, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for n, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                      "WARC-Date": date, "WARC-Segment-Number": n,
                      "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                      "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + segment_bytes])


def _write_task(batches, folder: str, date: str, segment_bytes: int):
    fs, base = file_system(folder)
    name, sink = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None
    for batch in batches:
        for page_id, url, digest, payload in zip(*(c.to_pylist() for c in batch.columns)):
            sink = sink or fs.open_output_stream(f"{base}/{name}", compression=None)
            for data in page_records(page_id, url, digest, payload, date, segment_bytes):
                sink.write(data)
    if sink:
        sink.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})


def write_archives(pages: DataFrame, folder: str | None = None, segment_bytes: int = 32 << 10,
                   date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write a record for every row and return the ``path`` of each archive.

    Of rows with equal payloads the one with the largest id is a response and the
    others revisit it; if a row with that id is repeated, all its copies are
    responses. A null payload is an empty one. The join looks for (id, payload
    digest), which hardly repeats, so a payload that fills a third of the table is
    spread over all tasks.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or scratch_dir(spark, "archives")
    fs, local = file_system(folder)
    fs.create_dir(local, recursive=True)
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.sha1(payload).alias("digest"), payload.alias("payload"))
    kept = rows.groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.lit(True).alias("stored"))
    marked = rows.alias("r").join(
        kept.alias("k"), (F.col("r.digest") == F.col("k.digest")) & F.col("r.page_id").eqNullSafe(F.col("kept_id")),
        "left")
    records = marked.select("page_id", "url", base32_of_hex(F.col("r.digest")).alias("digest"),
                            F.when(F.col("stored"), F.col("payload")).alias("payload"))
    return staged(records.mapInArrow(lambda b: _write_task(b, folder, date, segment_bytes), "path string"))


def _members(stream) -> Iterator[bytes]:
    """The gzip members of an archive, one at a time."""
    left = b""
    while True:
        left = left or stream.read(READ_BYTES)
        if not left:
            return
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not left:
                left = stream.read(READ_BYTES)
                if not left:
                    raise EOFError("the archive ends within a record")
            parts.append(member.decompress(left))
            left = member.unused_data
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """A record's fields (by lower-case name) and its ``block``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    return fields | {"block": rest[:int(fields["content-length"])]}


def _read_task(batches, segmented: bool):
    """Records of the listed archives: the segmented ones, or all others with their payload."""
    rows, held = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            fs, local = file_system(path)
            with fs.open_input_stream(local, compression=None) as stream:
                for r in map(parse_record, _members(stream)):
                    if ("warc-segment-number" in r) != segmented:
                        continue
                    block = r["block"]
                    if not segmented:
                        block = http_payload(block) if r["warc-type"] == "response" else None
                    rows.append({
                        "page_id": int(r["page-id"]) if "page-id" in r else None, "url": r.get("warc-target-uri"),
                        "record_type": r["warc-type"],
                        "record_id": r.get("warc-segment-origin-id", r["warc-record-id"]),
                        "payload_digest": r.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "segment": int(r["warc-segment-number"]) if segmented else None,
                        "total_length": int(r["warc-segment-total-length"])
                        if "warc-segment-total-length" in r else None, "block": block})
                    held += len(block or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


@pandas_udf(T.BinaryType())
def _joined_payload(segments: pd.Series, total: pd.Series) -> pd.Series:
    """Payload of a record from its ordered segments; null where a part is missing."""
    def payload(parts, length):
        block = b"".join(parts)
        return http_payload(block) if len(block) == length else None

    return pd.Series([payload(p, n) for p, n in zip(segments, total)], dtype=object)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives (column ``path``), segments joined.

    ``page_id``, ``url``, ``record_type``, ``payload_digest`` and ``payload``, which is
    null for revisits and for records whose segments do not add up to the stated
    length. A group holds the segments of one record, never more.
    """
    ship_package(archives.sparkSession)
    paths = archives.select("path").repartition(max(1, archives.count()))
    whole = paths.mapInArrow(lambda b: _read_task(b, False), RECORD)
    parts = paths.mapInArrow(lambda b: _read_task(b, True), RECORD)
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = F.col("segment") == 1
    joined = parts.groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("page_id", "url", "record_type", "payload_digest")],
        F.max("total_length").alias("total_length"), ordered.alias("segments"))
    columns = ["page_id", "url", "record_type", "payload_digest"]
    return whole.select(*columns, F.col("block").alias("payload")).unionByName(
        joined.select(*columns, _joined_payload(F.col("segments.block"), F.col("total_length")).alias("payload")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the size and digest of its payload, and the page a revisit refers to."""
    facts = staged(records.select(
        "page_id", "record_type", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(base32_of_hex(F.sha1("payload")), F.col("payload_digest")).alias("payload_digest")))
    responses = facts.filter("record_type = 'response'")
    stored = responses.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"),
                                                     F.max("payload_bytes").alias("stored_bytes"))
    revisits = facts.filter("record_type = 'revisit'").join(stored, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(*columns).unionByName(
        revisits.drop("payload_bytes").withColumnRenamed("stored_bytes", "payload_bytes").select(*columns))
