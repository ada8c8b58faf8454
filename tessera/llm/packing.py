"""Packs documents into training sequences by tiers of window length, with almost no padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import number_within, stored_rows
from tessera.llm.tokens import CACHED_WORDS, load_encoder, tokenizer_file

TIERS = (1024, 512, 256, 128)
STEP_TOKENS = 1 << 19
FLUSH_BYTES = 1 << 24
PIECE = "id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long"


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = TIERS[0],
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Token pieces of every whole text plus ``end_id``: full windows, then one remainder per document.

    A null or empty text is just the end id. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    end = end_id.to_bytes(4, "little")
    names = ["id", "start", "length", "ids", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer, cached_words)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        schema = pa.schema(list(zip(names, types)))
        rows, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc, at // 4, len(piece) // 4, piece, zlib.crc32(piece), len(ids) // 4))
                held += len(ids)
                if held > FLUSH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECE)


class _Plan:
    """Places counted lengths into ranges of like sequences; its size depends on the window, not on the data."""

    def __init__(self, counts: dict[int, int], top: int):
        self.left = Counter(counts)
        self.placed: Counter[int] = Counter()
        self.top = top
        self.gaps: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.sequences = 0
        self.table: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, n: int, first: int, offset: int) -> None:
        rank = self.placed[length]
        self.table.append((length, rank, rank + n, first, offset))
        self.placed[length] += n
        self.left[length] -= n

    def open(self, length: int, n: int, capacity: int) -> int:
        first = self.sequences
        self.sequences += n
        self.put(length, n, first, 0)
        if capacity > length:
            self.gaps[capacity - length].append((first, n, length))
        return first

    def fill(self, length: int) -> None:
        """Puts pieces into the tightest gaps that can take them."""
        gap = length
        while self.left[length] and gap < self.top:
            if not self.gaps[gap]:
                gap += 1
                continue
            first, n, used = self.gaps[gap].pop()
            take = min(n, self.left[length])
            self.put(length, take, first, used)
            if n > take:
                self.gaps[gap].append((first + take, n - take, used))
            if gap > length:
                self.gaps[gap - length].append((first, take, used + length))
                gap = max(length, gap - length)


def plan_sequences(counts: dict[int, int], tiers: Sequence[int] = TIERS) -> _Plan:
    """Where pieces of each length go, given how many there are.

    Each length belongs to the shortest tier that holds it. Pieces of the longest tier open its
    windows, whose gaps are filled from the shorter tiers, longest piece first. What is left of a
    shorter tier makes up windows of that tier as long as they come out exactly full, and moves up
    to the longest tier otherwise.
    """
    top = tiers[0]
    plan = _Plan(counts, top)
    second = tiers[1] if len(tiers) > 1 else 0
    for length in range(top, second, -1):
        if plan.left[length]:
            plan.open(length, plan.left[length], top)
    for length in range(second, 0, -1):
        plan.fill(length)
    for tier in tiers[1:]:
        for length in range(tier, tier // 2, -1):
            rest = tier - length
            n = min(plan.left[length], plan.left[rest]) if rest else plan.left[length]
            if n:
                first = plan.open(length, n, length)
                if rest:
                    plan.put(rest, n, first, length)
    for length in range(top, 0, -1):
        plan.fill(length)
        while plan.left[length]:
            each = top // length
            plan.open(length, -(-plan.left[length] // each), top)
            plan.fill(length)
    return plan


def pack_pieces(pieces: DataFrame, tiers: Sequence[int] = TIERS, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` (gapless in the sequence) and ``step``.

    Only the number of pieces per length (at most one row per possible length) reaches the driver.
    Each piece is numbered within its length and finds its place in the plan by that number.
    Neighbouring sequence numbers have like shapes, so dealing them round robin gives steps of
    balanced make-up and about half a million tokens. An empty table gives an empty result.
    """
    rows = stored_rows(pieces, "pieces")
    counts = dict(rows.groupBy(length_col).count().collect())
    plan = plan_sequences(counts, tiers)
    steps = max(1, round(sum(k * n for k, n in counts.items()) / STEP_TOKENS))
    columns = "_length long, _from long, _to long, _first long, offset long"
    places = F.broadcast(rows.sparkSession.createDataFrame(plan.table, columns))
    numbered = number_within(rows, length_col, "_rank")
    here = (F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    sequence = (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id")
    placed = numbered.join(places, here)
    return placed.select(*pieces.columns, sequence, "offset").withColumn("step", F.col("sequence_id") % steps)


def assemble_sequences(packed: DataFrame, pad_id: int = 0, window: int = TIERS[0]) -> DataFrame:
    """``(sequence_id, step, ids)`` with the pieces' ids in order, padded unless their number is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b"").cast("binary"), lambda acc, part: F.concat(acc, part["ids"]))
    rows = packed.groupBy("sequence_id", "step").agg(ids.alias("ids"))
    padding = F.unhex(F.expr(f"repeat('{pad_id.to_bytes(4, 'little').hex()}', {window} - int(octet_length(ids) / 4))"))
    full = F.bit_count((F.octet_length("ids") / 4).cast("int")) == 1
    return rows.withColumn("ids", F.when(full, F.col("ids")).otherwise(F.concat("ids", padding)))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 1024 tokens.

    Fewer ``cached_words`` take less memory and more time, where the same workers also do other stages.
    """
    pieces = cut_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), cached_words=cached_words)
    slim = pieces.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens")
    return pack_pieces(slim)
