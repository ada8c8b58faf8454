"""Stretches of a text in which the same words repeat over and over, found in tiles of every scale.

A run of period q is a stretch whose words equal those q words further on. For each octave of
periods a document is cut into overlapping tiles around evenly spaced anchors, so close that every run of
the octave has an anchor in its first words. A tile is solved on its own: Z-functions ahead of
and behind its anchor tell how far each period holds. The pieces of a run are then joined by document
and period. Tiles in which no words near the anchor return are left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_tasks, sized_batches
from tessera.session import stored

# A run has at least so many words, and its period at least so often.
LEAST_WORDS = 6
LEAST_TIMES = 4
FIRST_SPAN = 4
MIX = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start: long, period: long, length: long>"


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal the first words; the whole length for place 0."""
    n = len(words)
    z = [n] * n
    left = right = 0
    for at in range(1, n):
        same = min(right - at, z[at - left]) if at < right else 0
        while at + same < n and words[same] == words[at + same]:
            same += 1
        if at + same > right:
            left, right = at, at + same
        z[at] = same
    return z


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(first, last, anchor, span)`` of each tile that may hold part of a run with a period in ``span // 2`` to ``span - 1``.

    The first octave also has period 1. A run has at least four periods, so the ``span // 2`` words
    at its first anchor return one period later. The last anchor with such a return lies less than
    three spans before the end of the run, which is as far as its tile reaches.
    """
    n, span = len(words), FIRST_SPAN
    hashes = words.astype(np.uint64)
    width = 1
    while n >= max(LEAST_WORDS, LEAST_TIMES * (1 if span == FIRST_SPAN else span // 2)):
        while width < span // 2:
            hashes = (hashes[:-width] * MIX) ^ (hashes[width:] + MIX)
            hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
            width *= 2
        rows = np.zeros((-(-n // span), span), np.uint64)
        rows.reshape(-1)[: len(hashes)] = hashes | np.uint64(1)
        anchors = rows[:, :1]
        returns = rows[:, 1 if span == FIRST_SPAN else span // 2 :] == anchors
        for anchor in (np.flatnonzero((returns & (anchors != 0)).any(axis=1)) * span).tolist():
            yield max(0, anchor - span), min(n, anchor + 3 * span), anchor, span
        span *= 2


def solve_tile(words: list[int], anchor: int, span: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` of every stretch around ``anchor`` with at least two periods, as far as the tile shows it.

    Only smallest periods count: if the words from the anchor on repeat with a shorter period that divides
    a longer one, the longer one is left out.
    """
    ahead = z_function(words[anchor:])
    top = min(len(words), anchor + span)
    behind = z_function([*words[:anchor][::-1], -1, *words[:top][::-1]])
    multiple = bytearray(span)
    for period in range(1, min(span, len(ahead))):
        if multiple[period]:
            continue
        if ahead[period] >= period:
            again = range(2 * period, min(span, ahead[period] + period + 1), period)
            multiple[again.start : again.stop : period] = b"\1" * len(again)
        if period >= span // 2 or span == FIRST_SPAN:
            back = behind[1 + top - period] if anchor else 0
            if back + ahead[period] >= period:
                yield period, anchor - back, anchor + period + ahead[period]


def _cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, followed by its tiles. Only documents with tiles carry their words."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row, doc, text in zip(*(batch.column(n).to_pylist() for n in range(2)), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                numbers = defaultdict(count().__next__)
                coded = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                found = tiles(coded)
                first = next(found, None)
                content = b" ".join(words)
                yield row, doc, len(words), content, first is not None, None, None, None, None
                for start, end, anchor, span in chain([first] if first else [], found):
                    yield row, None, None, None, None, start, anchor - start, span, coded[start:end].tobytes()

    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ("row", "id", "n_words", "content", "tiled", "start", "anchor", "span", "tile")
    return sized_batches(rows(), pa.schema(list(zip(names, types))))


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row, start, anchor, span, tile in zip(*(batch.column(n).to_pylist() for n in range(5))):
                for period, a, b in solve_tile(np.frombuffer(tile, np.int32).tolist(), anchor, span):
                    yield row, period, start + a, start + b

    return sized_batches(rows(), pa.schema([(name, pa.int64()) for name in ("row", "period", "a", "b")]))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """``(row, start, period, length)`` of whole runs from their pieces ``(row, period, a, b)``.

    Two pieces belong to one run if they share at least a period of words; runs of equal period may share fewer.
    """
    ordered = Window.partitionBy("row", "period").orderBy("a", "b")
    reached = F.max("b").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("a") + F.col("period") > reached, F.lit(True)).cast("int")
    numbered = pieces.withColumn("opens", opens).withColumn("run", F.sum("opens").over(ordered))
    runs = numbered.groupBy("row", "period", "run").agg(F.min("a").alias("start"), (F.max("b") - F.min("a")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TIMES * F.col("period"))
    return runs.filter(long_enough).select("row", "start", "period", "length")


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves the first period of every run and drops the rest of it."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for at, (doc, n_words, runs) in enumerate(zip(*(batch.column(n).to_pylist() for n in range(3)))):
                words = batch.column(3)[at].as_py().split()
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                yield doc, n_words, runs, b" ".join(compress(words, keep))

    run = pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())])
    return sized_batches(rows(), pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.binary())]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` per document.

    ``runs`` holds ``(start, period, length)`` in words, by start and period, of every stretch that
    repeats its smallest period at least four times, has six words or more, and cannot be extended.
    ``collapsed`` is the text, its words joined by single spaces, without what repeats each run's first
    period. Words are separated by ASCII white space; a null or empty text has none. Repeated
    rows and null ids are kept as they are.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    layout = "row long, id long, n_words long, content binary, tiled boolean, start long, anchor long, span long, tile binary"
    cut = stored(rows.mapInArrow(_cut_documents, layout), "word-tiles")
    places = cut.filter(F.col("tile").isNotNull()).select("row", "start", "anchor", "span", "tile")
    tasks = read_tasks(places.select(F.octet_length("tile").alias("bytes")), "bytes")
    pieces = places.repartition(tasks, "row", "start", "span").mapInArrow(_solve_tiles, "row long, period long, a long, b long")
    found = join_pieces(pieces).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    whole = cut.filter(F.col("tile").isNull())
    tiled = whole.filter("tiled").join(found, "row", "left").withColumn("runs", F.coalesce("runs", F.array().cast(f"array<{RUN}>")))
    changed = tiled.select("id", "n_words", "runs", "content").mapInArrow(_collapse, f"id long, n_words long, runs array<{RUN}>, collapsed binary")
    plain = whole.filter("not tiled").select("id", "n_words", F.array().cast(f"array<{RUN}>").alias("runs"), F.col("content").alias("collapsed"))
    return changed.unionByName(plain).withColumn("collapsed", F.col("collapsed").cast("string"))


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest ratio of length to period, compared exactly; the first of equal ones."""

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), better)


def document_runs(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its most repeated run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", _most_repeated(F.col("runs")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
