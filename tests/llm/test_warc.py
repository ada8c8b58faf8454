import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tessera.llm.tables import read_documents
from tessera.llm.warc import archived_pages, mark_revisits, read_records, write_archives

PAGES = "page_id long, url string, html string"
LONG = "<p>made-up page</p>" * 10


def _expected(rows):
    first = {}
    for page_id, html in rows:
        data = (html or "").encode()
        if page_id is not None:
            first[data] = min(first.get(data, page_id), page_id)
    out = []
    for page_id, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 100 and page_id != first.get(data)
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[data] if revisit else None))
    return sorted(out, key=repr)


def test_archives_round_trip(spark, sf, odd):
    odd_rows = [(3, "u", LONG), (2, None, LONG), (2, "u", LONG), (None, "a b\nc", LONG), (5, "é", None), (6, "", ""), (7, "u", "漢\r\n\r\n" * 9)]
    for df in (spark.createDataFrame(odd_rows, PAGES), read_documents(spark, sf, "pages"), read_documents(spark, odd, "pages")):
        got = sorted((tuple(r) for r in archived_pages(df).collect()), key=repr)
        assert got == _expected([(r["page_id"], r["html"]) for r in df.collect()])
    assert archived_pages(spark.createDataFrame([], PAGES)).collect() == []


def test_selected_records_are_read_by_range(spark, tmp_path):
    rows = [(k, f"https://example.com/{k}", f"page {k} " * 40) for k in range(300)]
    index = write_archives(mark_revisits(spark.createDataFrame(rows, PAGES)), str(tmp_path), "2026-01-01T00:00:00Z")
    chosen = index.filter(F.col("url").endswith("7"))
    got = {r["url"]: bytes(r["payload"]).decode() for r in read_records(chosen).collect()}
    assert got == {url: html for _, url, html in rows if url.endswith("7")}
    whole = b"".join(gzip.decompress((tmp_path / name).read_bytes()) for name in os.listdir(tmp_path))
    assert whole.count(b"WARC/1.1\r\n") == 300
