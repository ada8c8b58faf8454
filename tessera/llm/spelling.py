"""Spelling variants: words one letter apart, grouped under the most frequent spelling.

Two words one letter apart have letter multisets that differ in at most two elements. Each multiset
is seen as a binary vector over (letter, occurrence) and its elements are dealt into five groups. Two differences
touch two groups at most, so such words agree in full on some choice of three groups; every choice
gives a signature, equal signatures are joined and the candidates verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

# A-Z in lower case and the letters U+00C0 to U+00FF, in UTF-8.
WORD = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")
GROUPS = 5
DIFFERENCES = 2
ENDS = 2
ROWS_A_BATCH = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word, n)``: each distinct word of each whole text, A-Z in lower case, and how often it occurs there.

    A null or empty text has none; repeated rows count each time.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_ids, held_words, held_counts = [], [], []

        def out() -> pa.RecordBatch:
            columns = [pa.array(held_ids, pa.int64()), pa.array(held_words, pa.binary()).cast(pa.string()), pa.array(held_counts, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["id", "word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(WORD.findall((text.as_py() or "").encode().lower()))
                held_ids += [doc] * len(counts)
                held_words += counts.keys()
                held_counts += counts.values()
                if len(held_words) > ROWS_A_BATCH:
                    yield out()
                    held_ids, held_words, held_counts = [], [], []
        if held_words:
            yield out()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(words, "id long, word string, n long")


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * MIX
    return values ^ (values >> np.uint64(31))


def signatures(words: list[str]) -> np.ndarray:
    """One row per word: a 64-bit signature for each choice of groups that two differences leave alone.

    A group's value is the sum of its elements' hashes, so it does not depend on the order of letters.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    places = np.arange(len(letters))
    opens = (np.diff(letters, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
    occurrence = places - np.maximum.accumulate(np.where(opens, places, 0))
    element = _scrambled((letters << 32 | occurrence).astype(np.uint64))
    groups = np.zeros((len(words), GROUPS), np.uint64)
    np.add.at(groups, (owner, (element >> np.uint64(40)) % np.uint64(GROUPS)), element)
    kept = combinations(range(GROUPS), GROUPS - DIFFERENCES)
    return np.stack([_scrambled(groups[:, choice].sum(axis=1, dtype=np.uint64) + np.uint64(n)) for n, choice in enumerate(kept)], axis=1)


def _signed(words: DataFrame) -> DataFrame:
    """``(signature, word, n)``: every signature of every word, once with its first and once with its last two letters.

    One changed letter leaves the first or the last two letters of a word of five or more alone.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = signatures(batch.column(0).to_pylist()).view(np.int64)
                offsets = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["word", "n", "signatures"])

    rows = words.mapInArrow(sign, "word string, n long, signatures array<long>")
    ends = F.array(F.concat(F.left("word", F.lit(ENDS)), F.lit(" ")), F.right("word", F.lit(ENDS)))
    rows = rows.select("word", "n", F.explode("signatures").alias("letters"), ends.alias("ends"))
    return rows.select("word", "n", "letters", F.explode("ends").alias("end")).select(F.xxhash64("letters", "end").alias("signature"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, n_a, b, n_b)``, a before b, of ``words`` (distinct, with counts ``n``) that differ by one letter.

    That is one code point inserted, deleted or replaced; words have five code points at least.
    """
    signed = stored(_signed(words.select("word", "n")), "word-signatures")
    a, b = (signed.select("signature", F.col("word").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    close = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "signature").filter(close).select("a", "n_a", "b", "n_b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``forms`` (word, form) ends up when forms are followed to the last.

    Every round doubles the steps taken, and forms at least double in count, so a few rounds do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        next_roots = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = stored(roots.join(next_roots, "root", "left").select("word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``counts`` (word, n; a word may have several rows).

    Words with fewer than ``least_letters`` (5 at least) or ``least_count`` occurrences are left out. ``form`` is the most frequent of the
    words one letter away, the first in code-point order if several are, provided it is ``ratio`` times as
    frequent (more than 1); ``root`` is the form's form and so on, or the word itself. Null words are left out.
    """
    if least_letters < 5 or ratio <= 1:
        raise ValueError("words need five letters at least, and forms must be more frequent than their variants")
    words = counts.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.filter(F.col("n") >= least_count), "counted-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("near_n", -F.col("best.rank"))
    fits = F.col("near_n") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("near_n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = follow_forms(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
