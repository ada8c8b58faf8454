"""WARC archives with an index written first, read back by coalesced byte ranges."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import open_new, open_to_read
from tessera.llm.tables import attach_group_values, read_tasks
from tessera.session import fresh_dir, stored

SMALLEST_REVISIT = 100
MAX_GAP = 1 << 16
MAX_READ = 1 << 23
FLUSH_BYTES = 1 << 24
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def format_record(page: dict, date: str) -> bytes:
    """One record: WARC headers, the HTTP headers of the reply and, unless it is a revisit, the payload."""
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    lines = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: {_record_id(page['page_id'])}", f"WARC-Date: {date}"]
    if page["url"] is not None:
        # Visible characters stay as they are; control characters and spaces would break the header.
        lines.append("WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else quote(c) for c in page["url"]))
    lines.append(f"WARC-Payload-Digest: sha256:{page['payload_digest']}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(page['refers_to'])}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; a revisit has no payload of its own, only its length and digest."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(sizes["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
    }


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, size, digest, record type and the page a revisit refers to.

    Of pages with equal payloads of 100 bytes or more, the smallest ``page_id`` is the response
    (every row of it, if it is repeated) and the others revisit it; shorter ones are all
    responses. A null html is an empty payload. If all equal pages lack an id, all are responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    groups = rows.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("copies"), F.min("page_id").alias("first"))
    marked = attach_group_values(rows, stored(groups, "payloads"), "payload_digest", "copies")
    revisit = (F.col("payload_bytes") >= SMALLEST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return marked.select(
        *rows.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes one gzip archive per task into ``folder``; returns the stored index of all records.

    The index (file, offset, length, url, digest) names only files of tasks that finished, so what
    a lost task left behind is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        offset = 0
        for batch in batches:
            rows = []
            for at in range(batch.num_rows):
                page = {name: batch.column(n)[at].as_py() for n, name in enumerate(batch.schema.names)}
                if stream is None:
                    path, stream = open_new(folder, "pages", ".warc.gz")
                member = gzip.compress(format_record(page, date), compresslevel=1, mtime=0)
                stream.write(member)
                rows.append((path, offset, len(member), page["url"], page["payload_digest"]))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["file", "offset", "length", "url", "digest"],
                )
        if stream is not None:
            stream.close()

    return stored(pages.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to.

    Rows are sorted by file and offset and neighbouring ranges are joined into reads of up to 8 MB
    (longer only for a longer record), so choosing few records reads little and choosing all reads
    in sequence.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
        )
        path, source = None, None
        for name, spans in _coalesced(batches):
            if name != path:
                path, source = name, open_to_read(name)
            start, end = spans[0][0], max(a + n for a, n in spans)
            data = source.read_at(end - start, start)
            records = [parse_record(gzip.decompress(data[a - start : a - start + n])) for a, n in spans]
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    places = index.select("file", "offset", "length")
    ordered = places.repartitionByRange(read_tasks(places, "length"), "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD)


def _coalesced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of ``(offset, length)`` of one file that lie close enough together for one read."""
    name, spans = None, []
    for batch in batches:
        for file, offset, length in zip(*(batch.column(n).to_pylist() for n in range(3))):
            near = spans and offset - sum(spans[-1]) <= MAX_GAP and offset + length - spans[0][0] <= MAX_READ
            if spans and (file != name or not near):
                yield name, spans
                spans = []
            name = file
            spans.append((offset, length))
    if spans:
        yield name, spans


def archived_pages(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archives all ``pages`` and reports every record as read back from the archives."""
    index = write_archives(mark_revisits(pages), folder or fresh_dir(pages.sparkSession, "archives"), date)
    found = read_records(index)
    response = F.col("record_type") == "response"
    return found.select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
