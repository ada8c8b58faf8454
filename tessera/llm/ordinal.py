"""Text quality by ordinal regression: one score from hashed text features, ordered thresholds between grades."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 18
SAMPLE_ROWS = 10_000
PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")
PREFIX = 5
RARE = 4
PENALTY = 5e-4
STEPS = 300
RATE = 0.5


def features(text: str | None) -> np.ndarray:
    """Sorted distinct hashed features of a text: its words (also by their
    first letters, which related words share), numbers, punctuation runs, and overall shape.
    """
    text = text or ""
    words = set(PARTS.findall(text.lower()))
    words |= {"\x00" + w[:PREFIX] for w in words if len(w) > PREFIX}
    letters = max(1, len(text))
    capitals = sum(map(text.count, "AEINORST"))
    shape = [f"\x00capitals{min(9, 40 * capitals // letters)}", f"\x00length{len(text).bit_length()}"]
    hashed = np.fromiter((zlib.crc32(w.encode()) for w in (*words, *shape)), np.uint32, len(words) + len(shape))
    return np.unique(hashed >> np.uint32(32 - BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(sum of the features' weights - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, found: np.ndarray) -> np.ndarray:
        """For each k the probability that the grade lies above k."""
        return _sigmoid(self.weights[found].sum() - self.thresholds)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _climb(
    index: np.ndarray, owner: np.ndarray, grades: np.ndarray, weights: np.ndarray, cuts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds after ``STEPS`` steps; ``index`` and ``owner`` pair features with rows, in order of rows."""
    n, n_cuts = len(grades), len(cuts)
    row_starts = _run_starts(owner)
    filled = owner[row_starts]
    by_feature = np.argsort(index, kind="stable")
    holders, feature_starts = owner[by_feature], _run_starts(index[by_feature])
    score = np.zeros(n)
    squares, cut_squares = np.full(len(weights), 1e-8), np.full(n_cuts, 1e-8)
    for _ in range(STEPS):
        if len(index):
            score[filled] = np.add.reduceat(weights[index], row_starts)
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        low, high = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        if len(index):
            slope = np.add.reduceat((1 - low - high)[holders], feature_starts) / n
            squares += slope**2
            step = RATE / np.sqrt(squares)
            weights = weights - step * slope
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        likely = np.maximum(high - low, 1e-12)
        above = np.bincount(grades, -high * (1 - high) / likely, n_cuts + 1)[:-1]
        cut_slope = (above + np.bincount(grades, low * (1 - low) / likely, n_cuts + 1)[1:]) / n
        cut_squares += cut_slope**2
        cuts = np.maximum.accumulate(cuts - RATE * cut_slope / np.sqrt(cut_squares))
    return weights, cuts


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Maximum likelihood: first with an L1 penalty, which leaves most words without any weight, then without
    it on the others, so that the penalty does not shrink them.

    Features of fewer than four rows are ignored. Without rows every grade is equally likely.
    """
    size = 1 << BITS
    cuts = -np.log(np.arange(n_grades - 1, 0, -1) / np.arange(1, n_grades))
    full = np.zeros(size, np.float32)
    if not rows:
        return OrdinalModel(full, cuts)
    index = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    chosen = np.bincount(index, minlength=size) >= RARE
    weights = np.zeros(size)
    for penalty in (PENALTY, 0.0):
        kept = chosen[index]
        index, owner = index[kept], owner[kept]
        used, places = np.unique(index, return_inverse=True)
        found, cuts = _climb(places, owner, grades, weights[used], cuts, penalty)
        weights[used] = found
        chosen = weights != 0
    full[used] = found
    return OrdinalModel(full, cuts)


def quality_grade(quality: Column, toxic: Column) -> Column:
    """Grade 2 for a good text, one less for each fault: poor writing, toxic words."""
    return quality.cast("int") + (1 - toxic.cast("int"))


def train(docs: DataFrame, grades: DataFrame, n_grades: int = 3, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fits on at most ``sample_rows`` graded documents, chosen by a hash of their id.

    ``grades`` has (doc_id, grade); null grades are left out, and of repeated ids the lowest grade counts.
    Only the sample's hashed features reach the driver.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], names=["grade", "features"])

    graded = grades.filter(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    sample = texts.mapInArrow(scan, "grade int, features binary").limit(sample_rows).collect()
    rows = [np.frombuffer(r["features"], np.int32) for r in sample]
    return fit(rows, np.array([r["grade"] for r in sample], dtype=np.int64), n_grades)


def score(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    Columns of these names are replaced; a null text is scored as an empty one.
    """
    kept = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            above = np.array([fitted.above(features(t.as_py())) for t in batch.column(text_col)]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                names=[*batch.schema.names, "expected_grade", "top_probability"],
            )

    graded = [T.StructField("expected_grade", T.DoubleType()), T.StructField("top_probability", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *graded])
    return kept.mapInArrow(scan, schema)


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's expected grade and the chance that it is free of faults; below one half it is rejected."""
    model = train(docs, labels.select("doc_id", quality_grade(F.col("quality"), F.col("toxic")).alias("grade")))
    scored = score(docs.select("doc_id", "text"), model).drop("text")
    return scored.withColumn("kept", F.col("top_probability") >= 0.5)
