"""Token-id files: documents in order of their id, ids packed into 64-bit words.

A file is a sequence of segments, each readable on its own. A segment holds, as little-endian
64-bit integers: a magic number, the numbers of documents, blocks, words and escaped values; per
document its id (or 0), whether it has one, and its number of ids; per block its first word, first
escaped value and number of ids; then the words and the escaped values. Blocks hold 65,536 ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.files import open_new, open_to_read
from tessera.llm.tables import read_tasks
from tessera.llm.tokens import load_encoder, tokenizer_file
from tessera.llm.word_coding import decode_words, encode_words
from tessera.session import fresh_dir, stored

MAGIC = 0x31424938534B4F54
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
MANIFEST = "part long, segment long, file string, offset long, bytes long, n_ids long"


def pack_segment(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One segment with the given documents' ids (little-endian unsigned 32-bit)."""
    values = np.frombuffer(b"".join(ids), dtype="<u4")
    blocks, words, escaped = [], [], []
    first_word = first_escaped = 0
    for at in range(0, len(values), BLOCK_IDS):
        block = values[at : at + BLOCK_IDS]
        w, e = encode_words(block)
        blocks.append((first_word, first_escaped, len(block)))
        words.append(w)
        escaped.append(e)
        first_word += len(w)
        first_escaped += len(e)
    docs = [(d or 0, int(d is not None), len(i) // 4) for d, i in zip(doc_ids, ids)]
    head = np.array([MAGIC, len(docs), len(blocks), first_word, first_escaped], dtype="<i8")
    tables = [np.array(t, dtype="<i8").reshape(-1) for t in (docs, blocks)]
    return b"".join(part.tobytes() for part in (head, *tables, *words, *escaped))


def unpack_segment(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each document in a segment."""
    magic, n_docs, n_blocks, n_words, _ = np.frombuffer(data, "<i8", 5).tolist()
    if magic != MAGIC:
        raise ValueError("not a token segment")
    docs = np.frombuffer(data, "<i8", 3 * n_docs, 40).reshape(-1, 3)
    blocks = np.frombuffer(data, "<i8", 3 * n_blocks, 40 + 24 * n_docs).reshape(-1, 3)
    rest = np.frombuffer(data, "<u8", -1, 40 + 24 * (n_docs + n_blocks))
    words, escaped = rest[:n_words], rest[n_words:]
    ends = [*blocks[1:, 0].tolist(), n_words]
    parts = [decode_words(words[a:b], escaped[e:], n) for (a, e, n), b in zip(blocks.tolist(), ends)]
    values = np.concatenate([np.empty(0, np.uint64), *parts]).astype("<u4")
    at = 0
    for doc_id, known, n in docs.tolist():
        yield doc_id if known else None, values[at : at + n]
        at += n


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes every whole text's ids, each followed by ``end_id``, in order of the document id (nulls last).

    Returns the stored manifest with one row per segment; files of tasks that did not finish are
    not in it. A null text counts as empty. Rows with equal ids are ordered by their text and
    split between files if there are many.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        path = stream = None
        doc_ids, ids, held, offset, rows = [], [], 0, 0, []

        def flush() -> None:
            nonlocal path, stream, doc_ids, ids, held, offset
            if stream is None:
                path, stream = open_new(folder, f"part-{part:06d}", ".tokens")
            segment = pack_segment(doc_ids, ids)
            stream.write(segment)
            rows.append((part, len(rows), path, offset, len(segment), held))
            offset += len(segment)
            doc_ids, ids, held = [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    flush()
        if doc_ids:
            flush()
        if rows:
            stream.close()
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            names = ["part", "segment", "file", "offset", "bytes", "n_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("tie"))
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text"), F.col("tie")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def _first_ids(manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``first``: how many ids all earlier segments hold. Only per-task totals share a window."""
    past = (Window.unboundedPreceding, -1)
    totals = manifest.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(*past)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*past)), F.lit(0))
    return manifest.withColumn("inside", inside).join(parts, "part").withColumn("first", F.col("before") + F.col("inside"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(id, start, ids)`` of every document in the files, ``start`` counting all ids before it in the whole corpus."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offset, size, start in zip(*(batch.column(n).to_pylist() for n in range(4))):
                with open_to_read(file) as source:
                    documents = list(unpack_segment(source.read_at(size, offset)))
                lengths = np.array([len(ids) for _, ids in documents])
                starts = start + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for d, _ in documents], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([ids.tobytes() for _, ids in documents], pa.binary()),
                    ],
                    names=["id", "start", "ids"],
                )

    segments = _first_ids(manifest).select("file", "offset", "bytes", "first")
    return segments.repartition(read_tasks(manifest, "bytes"), "file", "offset").mapInArrow(read, "id long, start long, ids binary")


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes all documents' token files and reports each document's ids as read back from them."""
    target = folder or fresh_dir(docs.sparkSession, "tokens")
    manifest = write_token_files(docs, target, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_token_files(manifest).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
