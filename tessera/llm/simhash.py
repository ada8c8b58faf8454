"""Near-duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import attach_group_values, row_key
from tessera.operators.components import connected_components
from tessera.session import stored

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, each counted as often as it occurs.

    Words are split at ASCII white space and A-Z is lower-cased. A bit is set if more than half
    of the shingles' XXH64 values have it. Fewer words than ``shingle`` form one shingle; no
    words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at : at + CHUNK], last[at : at + CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, row_key, fingerprint)`` per document; the fingerprint is a long holding the 64 bits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            columns = [batch.column("id"), batch.column("row_key"), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "row_key", "fingerprint"])

    key = row_key(id_col, text_col).alias("row_key")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), key, F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "id long, row_key long, fingerprint long")


def close_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits.

    If two fingerprints differ in three bits or fewer, one of their 32-bit halves differs in at most
    one. So each half is indexed as it is, and looked up with every value of its Hamming ball of
    radius one; matches are verified over all 64 bits. Halves one bit apart differ in parity, so
    only halves of odd parity enumerate their neighbours and each pair is met once per half.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("half")),
    )
    index = distinct.select("fingerprint", F.inline(halves))
    odd = F.bit_count("half") % 2 == 1
    ball = F.when(odd, F.expr("transform(sequence(0, 31), i -> half ^ shiftleft(1L, i))")).otherwise(F.expr("array()").cast("array<bigint>"))
    lookups = index.select(F.col("fingerprint").alias("a"), "side", F.explode(F.concat(F.array("half"), ball)).alias("half"), F.col("half").alias("own"))
    table = index.select(F.col("fingerprint").alias("b"), "side", "half")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("own") != F.col("half")) | (F.col("a") < F.col("b"))
    return lookups.join(table, ["side", "half"]).filter(close & once).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id, kept, row_key)`` per document.

    ``component_id`` is the smallest id linked to it, directly or through others, and ``kept`` marks
    the document of that id (all of its rows, if it is repeated).

    Documents without words share fingerprint 0 and are linked like any others; nulls count as
    empty. Copies share a fingerprint and are never paired: links join distinct fingerprints only.
    Null ids come back with the component of their fingerprint (null if it has no other id).
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    member = F.struct(F.col("id").isNull().alias("unknown"), "id", "row_key")
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"), F.min(member).alias("first")), "distinct-fingerprints"
    )
    roots = connected_components(close_fingerprints(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    linked = distinct.join(roots, "fingerprint")
    families = linked.groupBy("root").agg(F.min("first").alias("kept"))
    kept = linked.join(families, "root").select("fingerprint", "kept")
    groups = distinct.join(kept, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("kept", "first").alias("best"))
    found = attach_group_values(rows, stored(groups, "fingerprint-groups"), "fingerprint", "copies")
    return found.select(
        "id", "fingerprint", F.col("best.id").alias("component_id"), (F.col("row_key") == F.col("best.row_key")).alias("kept"), "row_key"
    )


def document_families(docs: DataFrame) -> DataFrame:
    """Every document with its fingerprint and the smallest document of its near-duplicate family."""
    found = near_duplicates(docs, shingle=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
