"""Benchmark passages in a corpus, also when their numbers, names or units were changed."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import small_enough
from tessera.session import stored

WINDOW = 5
SIMILARITY = 0.8
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
PLACEHOLDERS = (NUMBER, NAME, UNIT)
# How an item's words were read: names as slots, names as plain words, or both alike for want of names. Short items are
# also taken literally.
AS_SLOTS, AS_WORDS, ALIKE, LITERAL = range(4)
# Units of measure and currency that may follow a number.
UNITS = (
    "mm|cm|dm|m|km|inch|inches|ft|feet|yards?|miles?|mg|g|kg|lbs?|oz|ml|cl|l|lit(?:er|re)s?|"
    "s|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|pounds?|cents?"
)
# A number with an optional unit, or capitalised words that do not open a sentence.
SLOTS = re.compile(
    rf"(\d+(?:[.,:/]\d+)*)(?: ?((?i:{UNITS})\b|[%$€£°]))?"
    r"|[A-ZÀ-ÖØ-Þ](?<=[^\s.!?:;|] .)[^\W\d_]+(?: [A-ZÀ-ÖØ-Þ][^\W\d_]+)*"
)
# What ends a sentence or sets a quoted passage apart.
BORDER = re.compile(r"[!?;|\"“”«»()\[\]\n\r]+|[.:](?=\s|$)")
PUNCTUATION = re.compile(r"[^\w\s\x01-\x03]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def template(text: str | None, names: bool = True) -> tuple[list[str], list[str]]:
    """``(words, values)``: lower-cased words with typed placeholders, and what each placeholder replaced.

    Without ``names``, names are words like others, and the template does not depend on capitals.
    """
    values: list[str] = []
    text = " ".join((text or "").split())

    def slot(match: re.Match) -> str:
        if match[1] is None:
            values.append(match[0])
            return f" {NAME} "
        values.append(match[1])
        if match[2] is None:
            return f" {NUMBER} "
        values.append(match[2])
        return f" {NUMBER} {UNIT} "

    return PUNCTUATION.sub("", SLOTS.sub(slot, text if names else text.lower())).lower().split(), values


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mix(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column) * MIX
        total ^= total >> np.uint64(29)
    return total


def _runs(words: list[str], width: int) -> np.ndarray:
    hashes = _word_hashes(words)
    return _mix([hashes[k : len(words) - width + 1 + k] for k in range(width)])


def window_hashes(words: list[str], values: list[str]) -> np.ndarray:
    """One 64-bit hash per run of five template words; a shorter text is one run, one without words has none.

    Runs of placeholders only say nothing about a template, so they are hashed with their values.
    """
    if not words:
        return np.empty(0, np.uint64)
    width = min(WINDOW, len(words))
    hashes = _runs(words, width)
    if len(values) >= width:
        plain = np.cumsum([0] + [w not in PLACEHOLDERS for w in words])
        bare = plain[width:] == plain[:-width]
        if bare.any():
            left = iter(values)
            hashes[bare] = _runs([next(left) if w in PLACEHOLDERS else w for w in words], width)[bare]
    return hashes


def opening_hashes(words: list[str], values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(places, hashes)`` of the runs that a passage would have if it opened with a word taken for a name.

    After other words, as in "1) What is", a capital does not tell the first word of a quoted
    passage from a name. Each word of a name is therefore also read as such a first word.
    """
    starts, first = [], []
    for at, value in zip((n for n, w in enumerate(words) if w in PLACEHOLDERS), values):
        if words[at] == NAME:
            opening = value.lower().split()
            starts += [at - 1] * (len(opening) - 1) + [at]
            first += opening
    places = np.array(starts, np.int64)
    fits = places + WINDOW <= len(words)
    if not fits.any():
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, hashes = places[fits], _word_hashes(words)
    return places, _mix([_word_hashes(first)[fits], *(hashes[places + k] for k in range(1, WINDOW))])


def _literal_words(text: str | None) -> tuple[list[str], set[int]]:
    """``(words, borders)``: lower-cased words without punctuation, and the places before which a sentence may begin or end."""
    words: list[str] = []
    borders = {0}
    for sentence in BORDER.split((text or "").lower()):
        words += PUNCTUATION.sub("", sentence).split()
        borders.add(len(words))
    return words, borders


def short_passages(text: str | None) -> np.ndarray:
    """Hashes of all passages of one to four words that stand on their own: they begin and end where a sentence may."""
    words, borders = _literal_words(text)
    found = [" ".join(words[a : a + n]) for a in borders for n in range(1, WINDOW) if a + n in borders]
    return _word_hashes([f"{LITERAL} {passage}" for passage in found])


def item_windows(text: str | None) -> list[tuple[int, np.ndarray]]:
    """``(reading, distinct window hashes)`` for each way to read a benchmark item."""
    words, values = template(text)
    windows = np.unique(window_hashes(words, values))
    plain = _literal_words(text)[0]
    short = [(LITERAL, _word_hashes([f"{LITERAL} {' '.join(plain)}"]))] if 0 < len(plain) and len(words) < WINDOW else []
    if NAME not in words:
        return [(ALIKE, windows), *short]
    return [(AS_SLOTS, windows), (AS_WORDS, np.unique(window_hashes(*template(text, names=False)))), *short]


def document_windows(text: str | None) -> np.ndarray:
    """The window hashes of a document in every reading, so that items are found whatever stands before them."""
    words, values = template(text)
    windows = window_hashes(words, values)
    if NAME not in words:
        return windows
    return np.concatenate([windows, opening_hashes(words, values)[1], window_hashes(*template(text, names=False))])


def _shifts(places: dict[int, list[int]], found: list[tuple[int, int]], reach: int) -> dict[int, int]:
    """How far each window of an item lies from its place in a text, for the windows found there.

    ``places`` has the item's windows, ``found`` the text's places and windows. Of several places the one
    nearest to the distance most windows agree on counts, so that all belong to one copy; its other stretches
    may be moved by inserted or deleted words. Places ``reach`` words off or more belong to another copy.
    """
    pairs = [(i, at - i) for at, h in found for i in places.get(h, ())]
    if not pairs:
        return {}
    main = Counter(shift for _, shift in pairs).most_common(1)[0][0]
    nearest: dict[int, int] = {}
    for i, shift in pairs:
        if abs(shift - main) < min(reach, abs(nearest.get(i, main + reach) - main)):
            nearest[i] = shift
    return nearest


def _agreeing(values: Counter) -> int:
    """How many of the values are the most frequent one; a name may have run into capitalised words beside the passage."""
    top = max(values, key=lambda v: (values[v], -len(v)))
    return sum(n for value, n in values.items() if f" {top} " in f" {value} ")


def slot_consistency(text: str, item: str, names: bool = True) -> tuple[int, int]:
    """``(slots, consistent)`` of ``item`` as found in ``text``.

    Each slot is looked up where the matching windows around it lie. An item value is consistent if
    the text puts one and the same value in all of its places, as a re-parameterised copy does.
    Without ``names``, only numbers and units are slots.
    """
    words, values = template(text, names)
    item_words, item_values = template(item, names)
    places = defaultdict(list)
    for at, h in enumerate(window_hashes(item_words, item_values).tolist()):
        places[h].append(at)
    openings = zip(*(part.tolist() for part in opening_hashes(words, values)))
    shifts = _shifts(places, [*enumerate(window_hashes(words, values).tolist()), *openings], len(item_words))
    if not shifts or not item_values:
        return len(item_values), 0
    at_word = dict(zip((n for n, w in enumerate(words) if w in PLACEHOLDERS), values))
    own = dict(zip((n for n, w in enumerate(item_words) if w in PLACEHOLDERS), item_values))
    starts = sorted(shifts)
    found = defaultdict(Counter)
    for n, value in own.items():
        # The last window that starts at or before the slot holds it if any does; else its neighbours tell the distance.
        after = bisect_right(starts, n)
        for start in starts[max(after - 1, 0) : after + 1]:
            place = n + shifts[start]
            if place >= 0 and words[place : place + 1] == [item_words[n]]:
                found[item_words[n], value][at_word[place]] += 1
                break
    return len(own), sum(map(_agreeing, found.values()))


def _item_windows(items: DataFrame) -> DataFrame:
    """``(item, reading, n_windows, window)``: one row per distinct window of each reading of ``items``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column("text")):
                for reading, windows in item_windows(text.as_py()):
                    row = batch.slice(at, 1)
                    lists = pa.array([windows.view(np.int64)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [row.column(0), row.column(1), pa.array([reading], pa.int32()), lists],
                        names=["id", "text_key", "reading", "windows"],
                    )

    rows = items.mapInArrow(scan, "id long, text_key long, reading int, windows array<long>")
    return rows.select(F.struct("id", "text_key").alias("item"), "reading", F.size("windows").alias("n_windows"), F.explode("windows").alias("window"))


def _document_windows(rows: DataFrame, wanted: Broadcast | None, short: bool) -> DataFrame:
    """``(id, text_key, window)``: the distinct windows of each text, only those in the sorted array ``wanted`` if given.

    With ``short``, passages of fewer words than a window count too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for text in batch.column("text"):
                windows = document_windows(text.as_py())
                if short:
                    windows = np.concatenate([windows, short_passages(text.as_py())])
                windows = windows.view(np.int64)
                if wanted is not None:
                    known = wanted.value
                    left, right = (np.searchsorted(known, windows, side) for side in ("left", "right"))
                    windows = windows[left < right]
                hashes.append(np.unique(windows))
            sizes = np.cumsum([0] + [len(h) for h in hashes]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([np.empty(0, np.int64), *hashes])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "text_key", "windows"])

    found = rows.mapInArrow(scan, "id long, text_key long, windows array<long>")
    return found.select("id", "text_key", F.explode("windows").alias("window"))


def _keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(text_col, F.lit(""))
    return df.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(id, text_key, item_id, similarity, slots, consistent_slots)`` for each document holding a benchmark item.

    A document holds an item if it has at least 80% of the item's distinct template windows and at
    least 80% of the item's numbers, names and units are replaced consistently. Names may also count as
    plain words, which finds copies in other letter case. Items of one to four words say too little for that:
    in longer texts they are found word for word where they stand on their own, as a sentence or quotation. ``text_key`` is the
    XXH64 of the text, which tells documents with equal ids apart. Items without words match
    nothing; null ids are kept as null.
    """
    items = stored(_keyed(benchmark, item_col, text_col).distinct(), "benchmark-items")
    known = stored(_item_windows(items), "benchmark-windows")
    few = small_enough(known)
    wanted = None
    if few:
        wanted = docs.sparkSession.sparkContext.broadcast(np.unique(known.select("window").toArrow().column("window").to_numpy()))
    short = not known.filter(F.col("reading") == LITERAL).isEmpty()
    windows = _document_windows(_keyed(docs, id_col, text_col), wanted, short)
    hits = windows.join(F.broadcast(known) if few else known, "window")
    shared = hits.groupBy("id", "text_key", "item", "reading").agg(
        F.countDistinct("window").alias("shared"), F.first("n_windows").alias("n_windows")
    )
    similar = shared.withColumn("similarity", F.col("shared") / F.col("n_windows")).filter(F.col("similarity") >= SIMILARITY)
    pairs = similar.groupBy("id", "text_key", "item").agg(
        F.max(F.when(F.col("reading").isin(AS_SLOTS, ALIKE), F.col("similarity"))).alias("as_slots"),
        F.max(F.when(F.col("reading").isin(AS_WORDS, ALIKE), F.col("similarity"))).alias("as_words"),
        F.bool_or(F.col("reading") == LITERAL).alias("literal"),
    )
    pairs = stored(pairs, "benchmark-pairs")

    def best(text: str, item: str, as_slots: float | None, as_words: float | None, literal: bool) -> tuple[float, int, int]:
        """Similarity and slots in the first reading whose slots are consistent, else in the last one similar."""
        if literal:
            slots = len(template(item)[1])
            return 1.0, slots, slots
        for similarity, names in ((as_slots, True), (as_words, False)):
            if similarity is not None:
                result = (similarity, *slot_consistency(text, item, names))
                if result[2] >= SIMILARITY * result[1]:
                    break
        return result

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [best(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "item_text", "as_slots", "as_words", "literal")))]
            similarity, slots, consistent = (pa.array([r[n] for r in results], t) for n, t in enumerate((pa.float64(), pa.int64(), pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], similarity, slots, consistent],
                names=["id", "text_key", "item_id", "similarity", "slots", "consistent_slots"],
            )

    suspects = pairs.select(F.col("text_key").alias("suspect")).distinct()
    texts = _keyed(docs, id_col, text_col).join(suspects, F.col("text_key") == F.col("suspect"), "left_semi")
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    item_texts = items.select(F.struct("id", "text_key").alias("item"), F.col("text").alias("item_text"))
    both = pairs.join(texts, "text_key").join(item_texts, pairs["item"].eqNullSafe(item_texts["item"]))
    checked = both.select("id", "text_key", pairs["item"]["id"].alias("item_id"), "as_slots", "as_words", "literal", "text", "item_text").mapInArrow(
        check, "id long, text_key long, item_id long, similarity double, slots long, consistent_slots long"
    )
    return checked.filter(F.col("consistent_slots") >= SIMILARITY * F.col("slots"))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it was found."""
    found = contaminated(docs, benchmark)
    return found.select(F.col("id").alias("doc_id"), "item_id", "similarity", "slots", "consistent_slots").distinct()
